"""Capture elements: flattening, parsing, skip reasons and per-capture quality.

A capture document holds a list of ``{date, value}`` elements. Loads parse each
element and skip it for the first reason in :mod:`macrolake.functions.parsing`.
Per-capture counts are computed on the list itself with higher-order functions,
so scoring a capture never explodes or shuffles its elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.functions.numeric import quality_score, quality_status
from macrolake.functions.parsing import (
    SKIP_BAD_DATE,
    SKIP_NOT_NUMERIC,
    parse_date,
    parse_value,
    skip_reason,
)
from macrolake.functions.timeparts import utc_date

PARSED_COLUMNS = [
    "capture_id",
    "position",
    "series_id",
    "captured_date",
    "captured_ts",
    "raw_date",
    "raw_value",
    "observation_date",
    "value",
    "skip_reason",
]


_DATE_LENGTH = len("yyyy-MM-dd")

CAPTURE_COLUMNS = ["capture_id", "series_id", "captured_date", "captured_ts", "observations"]


def unique_captures(captures: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each capture_id once.

    Re-delivered copies of a document are identical rows, so a distinct over
    the needed columns removes them. Documents are dealt by id first: few are
    copies, so looking for them before the shuffle would only fill the memory
    of tasks that read large files.
    """
    return captures.select(*(columns or CAPTURE_COLUMNS)).repartition("capture_id").distinct()


def element_skip_reason(element: Column) -> Column:
    raw_value, raw_date = element.getField("value"), element.getField("date")
    return skip_reason(raw_value, parse_value(raw_value), parse_date(raw_date))


def flatten_captures(captures: DataFrame, keep: tuple[str, ...] = (), keep_empty: bool = False) -> DataFrame:
    """One row per list element with its 0-based position.

    Empty or null lists give no rows, or one with a null position if ``keep_empty`` is set.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    base = ["capture_id", "series_id", "captured_date", "captured_ts", *keep]
    return captures.select(
        *base, explode("observations").alias("position", "_element")
    ).select(
        *base,
        F.col("position").cast("int").alias("position"),
        F.col("_element.date").alias("raw_date"),
        F.col("_element.value").alias("raw_value"),
    )


def parse_elements(flat: DataFrame) -> DataFrame:
    """Add the parsed date, the loadable value and the skip reason to flattened elements."""
    parsed = F.struct(parse_value(F.col("raw_value")).alias("_number"), parse_date(F.col("raw_date")).alias("observation_date"))
    reason = skip_reason(F.col("raw_value"), F.col("_number"), F.col("observation_date"))
    # as a list of one, so that an element is parsed once for all columns and filters that need it
    return flat.select("*", F.inline(F.array(parsed))).select(
        *flat.columns,
        "observation_date",
        F.when(reason.isNull(), F.col("_number")).alias("value"),
        reason.alias("skip_reason"),
    )


def parsed_observations(captures: DataFrame) -> DataFrame:
    """Every element of every distinct capture, parsed and tagged with why it is skipped."""
    return parse_elements(flatten_captures(unique_captures(captures))).select(*PARSED_COLUMNS)


def loadable_elements(captures: DataFrame) -> DataFrame:
    """The elements that load, those of re-delivered documents as often as they came.

    For steps to which an element that comes again under the same capture_id and position makes no
    difference, so that whole documents need not be shuffled to find the copies.
    """
    return loadable(parse_elements(flatten_captures(captures)).select(*PARSED_COLUMNS))


#: Names a document's elements as one text, and what stands between them. No date or number that loads has that character.
LISTED, _BETWEEN = "_listed", "\x01"


def with_listed(documents: DataFrame) -> DataFrame:
    """Put a document's elements into one text in place of its list, which takes far less room in shuffles.

    Dates of another length don't load, nor do missing values, so :func:`turning_elements` loses nothing.
    ``_single`` tells that the document lists no date twice.
    """

    def text(e: Column) -> Column:
        told = F.concat(e["date"], F.coalesce(e["value"], F.lit("")))
        return F.when((F.length(e["date"]) == _DATE_LENGTH) & ~F.contains(told, F.lit(_BETWEEN)), told)

    dates = F.transform("observations", lambda e: F.when(F.length(e["date"]) == _DATE_LENGTH, e["date"]))
    return documents.select(
        *[c for c in documents.columns if c != "observations"],
        F.array_join(F.transform("observations", text), _BETWEEN, "").alias(LISTED),
        (F.size(F.array_distinct(dates)) == F.size("observations")).alias("_single"),
    )


def turning_elements(documents: DataFrame, order: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The elements that load, without those that the series' documents just before and after repeat.

    Successive documents of a series list much the same observations, and an element between two equal
    ones changes no value. ``order`` sorts the documents of a series, first by a date or timestamp.
    Neighbours are sought within a span of it (see :func:`with_spans`), so that no task holds all documents of a
    series. ``repeated`` tells that the document before has the element too, and ``nth`` numbers the span's documents,
    so that those left out can be counted. Documents that list a date twice keep all their elements.
    """
    texts, base = F.col("_texts"), ["capture_id", "series_id", "captured_date", "captured_ts", *keep]
    spans = documents if SPAN in documents.columns else with_spans(documents, order[0])
    listed = (spans if LISTED in documents.columns else with_listed(spans)).select(*base, SPAN, LISTED, "_single")
    w = Window.partitionBy("series_id", SPAN).orderBy(*order)
    beside = listed.select(
        "*", F.dense_rank().over(w).alias("nth"),
        *[f(c).over(w).alias(c + side) for f, side in ((F.lag, "_before"), (F.lead, "_after")) for c in (LISTED, "_single")],
    ).withColumns({"_texts" + side: F.split(LISTED + side, _BETWEEN) for side in ("", "_before", "_after")})

    def lacking(side: str) -> Column:
        return F.when(F.col("_single" + side), F.array_except(texts, "_texts" + side)).otherwise(texts)

    def located(these: Column, repeated: bool) -> Column:
        return F.transform(these, lambda t: F.struct(
            (F.array_position(texts, t) - 1).cast("int").alias("position"), t.alias("text"), F.lit(repeated).alias("repeated")))

    turning = F.concat(located(F.col("_begins"), False), located(F.array_except("_ends", "_begins"), True))
    whole = F.transform(texts, lambda t, i: F.struct(i.alias("position"), t.alias("text"), F.lit(False).alias("repeated")))
    flat = (
        beside.withColumns({"_begins": lacking("_before"), "_ends": lacking("_after")})
        .select(*base, "nth", F.inline(F.when(F.col("_single"), turning).otherwise(whole)))
        .select(
            *base, "position", "nth", "repeated",
            F.left("text", F.lit(_DATE_LENGTH)).alias("raw_date"),
            F.substring("text", _DATE_LENGTH + 1, 2**31 - 1).alias("raw_value"),
        )
    )
    return loadable(parse_elements(flat))


#: Names the span of time in which a document is compared with others of its series, and how many it may hold.
SPAN, SPAN_DOCUMENTS = "_span", 1000


def with_spans(documents: DataFrame, column: str, most: int = SPAN_DOCUMENTS) -> DataFrame:
    """Add the span that each document falls in by a date or timestamp: a year in UTC, or a part of it.

    Years in which a series has more than ``most`` documents are cut into equal times, so that a series captured
    far more often than others is spread over tasks. Documents of one date or instant stay together.
    """
    is_date = documents.schema[column].dataType == T.DateType()
    at = F.unix_date(column) if is_date else F.unix_micros(column)
    dated = documents.withColumn("_year", F.year(F.col(column) if is_date else utc_date(F.col(column))))
    # at most one row for every `most` documents
    busy = dated.groupBy("series_id", "_year").agg(
        F.count("*").alias("_documents"), F.min(at).alias("_from"), F.max(at).alias("_to")
    ).where(F.col("_documents") > most)
    part = F.floor((at - F.col("_from")) / (F.col("_to") - F.col("_from") + 1) * F.ceil(F.col("_documents") / most))
    return dated.join(F.broadcast(busy), ["series_id", "_year"], "left").select(
        *documents.columns, F.struct("_year", F.coalesce(part, F.lit(0)).alias("part")).alias(SPAN)
    )


def loadable(parsed: DataFrame) -> DataFrame:
    """Elements that load: those without a skip reason."""
    return parsed.where(F.col("skip_reason").isNull())


def skipped_value_report(parsed: DataFrame) -> DataFrame:
    """Skipped elements per series and reason, with the captures they came from."""
    return (
        parsed.where(F.col("skip_reason").isNotNull())
        .groupBy("series_id", "skip_reason")
        .agg(F.count(F.lit(1)).alias("elements"), F.count_distinct("capture_id").alias("captures"))
    )


QUARANTINE_REASONS = (SKIP_NOT_NUMERIC, SKIP_BAD_DATE)


def quarantined_elements(parsed: DataFrame) -> DataFrame:
    """Elements set aside as bad rows (not numeric or bad date), with their raw text."""
    return parsed.where(F.col("skip_reason").isin(*QUARANTINE_REASONS)).select(
        "capture_id",
        "position",
        "series_id",
        "captured_date",
        "raw_date",
        "raw_value",
        F.col("skip_reason").alias("reason"),
    )


def with_load_counts(captures: DataFrame) -> DataFrame:
    """Add total, passed and failed element counts of each capture's list (0 for a null list)."""
    obs = F.col("observations")
    total = F.coalesce(F.size(obs), F.lit(0)).cast("long")
    passed = F.coalesce(
        F.size(F.filter(obs, lambda e: element_skip_reason(e).isNull())), F.lit(0)
    ).cast("long")
    return captures.withColumn("total_records", total).withColumn("passed_records", passed).withColumn(
        "failed_records", F.col("total_records") - F.col("passed_records")
    )


def with_quality(counted: DataFrame) -> DataFrame:
    score = quality_score(F.col("passed_records"), F.col("total_records"))
    return counted.withColumn("quality_score", score).withColumn(
        "status", quality_status(F.col("quality_score"))
    )


def capture_quality(captures: DataFrame) -> DataFrame:
    """Load counts, quality score and status of every distinct capture document."""
    return with_quality(with_load_counts(unique_captures(captures))).select(
        "capture_id",
        "series_id",
        "captured_date",
        "total_records",
        "passed_records",
        "failed_records",
        "quality_score",
        "status",
    )


def newest_per_day(captures: DataFrame, in_spans: bool = False) -> DataFrame:
    """For each series and capture day, the one document a daily load reads.

    The greatest captured_ts wins, ties going to the larger capture_id.
    Documents are dealt by series and day before they are sorted, since most
    are their day's only one and tasks that read large files would sort them all.
    ``in_spans`` keeps a series' documents of a span together and names it, for steps that compare neighbouring days.
    """
    spans = [SPAN] if in_spans else []
    found = with_spans(captures, "captured_date") if in_spans else captures
    w = Window.partitionBy("series_id", *spans, "captured_date").orderBy(
        F.col("captured_ts").desc(), F.col("capture_id").desc()
    )
    dealt = found.repartition("series_id", *(spans or ["captured_date"]))
    return dealt.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def newest_capture_per_day(captures: DataFrame) -> DataFrame:
    """Chosen document per series and day, with the number of distinct versions that day."""
    latest = F.max_by(F.struct("capture_id", "captured_ts"), F.struct("captured_ts", "capture_id"))
    return (
        captures.groupBy("series_id", "captured_date")
        .agg(latest.alias("_pick"), F.count_distinct("capture_id").alias("versions"))
        .select(
            "series_id",
            "captured_date",
            F.col("_pick.capture_id").alias("capture_id"),
            F.col("_pick.captured_ts").alias("captured_ts"),
            "versions",
        )
    )
