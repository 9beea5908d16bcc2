"""Validation of raw observation text: missing markers, numerals and dates.

A raw element is skipped for the first reason that applies:
  missing      the value is null, '' or '.'
  not_numeric  the trimmed value is not a plain decimal numeral (optional sign,
               digits with at most one point, optional exponent) or, rounded
               half away from zero to 6 places, does not fit decimal(20,6)
  bad_date     the date is not a valid calendar date written yyyy-MM-dd
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrolake.schemas import VALUE_TYPE

# Text that stands for "no value" in the series API.
MISSING_MARKERS = ("", ".")

SKIP_MISSING = "missing"
SKIP_NOT_NUMERIC = "not_numeric"
SKIP_BAD_DATE = "bad_date"

_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Most values: no white space around them and no exponent, so that they need no other check.
_PLAIN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# White space removed around a value before it is read as a number.
_EDGE_SPACE = "".join(map(chr, (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# An exponent beyond any number that text can hold: its value is 0 or doesn't fit, and casting it would be costly.
_HUGE_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{6,}\z"
_ZERO = r"^[+-]?[0.]+([eE]|\z)"


def is_missing(raw_value: Column) -> Column:
    return raw_value.isNull() | raw_value.isin(*MISSING_MARKERS)


def parse_value(raw_value: Column) -> Column:
    """Decimal(20,6) value of a numeral, rounded half away from zero; null when not numeric."""
    text = F.trim(raw_value, F.lit(_EDGE_SPACE))
    zero = text.rlike(_ZERO) | text.rlike("[eE]-")
    extreme = F.when(zero, F.lit(0).cast(VALUE_TYPE))
    numeral = F.when(text.rlike(_NUMERAL), F.when(text.rlike(_HUGE_EXPONENT), extreme).otherwise(text.try_cast(VALUE_TYPE)))
    return F.when(raw_value.rlike(_PLAIN), raw_value.try_cast(VALUE_TYPE)).otherwise(numeral)


def parse_date(raw_date: Column) -> Column:
    """Calendar date of a yyyy-MM-dd text; null for anything else (2024-02-30, 2024, 03/01/2024)."""
    return F.when(raw_date.rlike(_ISO_DATE), raw_date.try_cast("date"))


def skip_reason(raw_value: Column, parsed_value: Column, parsed_date: Column) -> Column:
    """Why an element is not loaded, or null when it loads."""
    return (
        F.when(is_missing(raw_value), F.lit(SKIP_MISSING))
        .when(parsed_value.isNull(), F.lit(SKIP_NOT_NUMERIC))
        .when(parsed_date.isNull(), F.lit(SKIP_BAD_DATE))
    )
