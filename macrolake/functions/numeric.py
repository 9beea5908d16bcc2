"""Exact decimal arithmetic used by the changes, recession and quality layers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(current: Column, base: Column) -> Column:
    """(current - base) / base x 100 rounded half away from zero to 2 places, as double.

    Null when the base is null or zero. The divisor keeps its sign, so -2 to -1
    is -50.00. Arithmetic stays in decimals until the final cast.
    """
    nonzero_base = F.when(base != F.lit(0), base)
    return F.round(F.try_divide((current - base) * F.lit(100), nonzero_base), 2).cast("double")


def exact_mean(total: Column, count: Column) -> Column:
    """Decimal mean of a decimal sum, precise to at least 14 places."""
    return F.try_divide(total, count.cast("decimal(20,0)"))


def round_half_away(col: Column, places: int) -> Column:
    """Round a decimal half away from zero (Spark's decimal ``round``)."""
    return F.round(col, places)


def quality_score(passed: Column, total: Column) -> Column:
    """passed / total x 100 rounded to 2 places with ties to even; 0 when total is 0."""
    ratio = F.try_divide(passed.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.coalesce(F.bround(ratio, 2), F.lit(Decimal("0"))).cast("double")


def quality_status(score: Column, threshold: float = 99.0) -> Column:
    """'PASSED' when the rounded score reaches the threshold, else 'WARNING'."""
    return F.when(score >= F.lit(threshold), F.lit("PASSED")).otherwise(F.lit("WARNING"))
