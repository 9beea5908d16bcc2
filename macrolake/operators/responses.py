"""Capture runs: stored API replies to capture documents, outcomes and run summaries.

A run is one ``run_ts``; every watch-list series takes part in every run. A
reply succeeds when it has no error, a 2xx status and a body that is one JSON
object. Bodies are parsed once against a declared schema of the observation list,
which skips all other keys; observations are then filtered, sorted and
cut to the newest N with higher-order functions on the array, so no reply is
ever exploded or shuffled element by element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.keys import capture_key
from macrolake.functions.parsing import is_missing
from macrolake.functions.timeparts import utc_date
from macrolake.schemas import STRICT_JSON

# Request parameters of a capture run: first observation date kept (inclusive)
# and how many of the newest observations each capture keeps.
OBSERVATION_START = "2020-01-01"
OBSERVATION_LIMIT = 100

ELEMENT_TYPE = "struct<date:string,value:string>"
ELEMENTS_TYPE = f"array<{ELEMENT_TYPE}>"

NO_RESPONSE = "no response"
MALFORMED_BODY = "malformed body"


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Add ``parses``, ``has_observations`` and the declared-schema ``elements`` list.

    ``parses`` is true for one well-formed JSON object and nothing after it; of a key that it repeats,
    the last value counts. ``elements`` is null unless the body has an ``observations`` array.
    """
    # as the only element of a list, since a parser stops after the first object of a plain text
    listed = F.concat(F.lit("["), F.col("body"), F.lit("]"))

    def observations(kind: str) -> tuple[Column, Column]:
        objects = F.from_json(listed, f"array<struct<observations: {kind}>>", STRICT_JSON)
        return (F.size(objects) == 1) & F.get(objects, 0).isNotNull(), F.get(objects, 0)["observations"]

    alone, elements = observations(ELEMENTS_TYPE)
    parses = F.coalesce(alone & F.rtrim("body", F.lit(" \t\r\n")).endswith("}"), F.lit(False))
    # An element that is no object makes the typed list unreadable; only then is the list read element by element.
    as_texts = F.transform(observations("array<string>")[1], lambda text: F.from_json(text, ELEMENT_TYPE, STRICT_JSON))
    decoded = responses.select("*", parses.alias("parses"), F.when(parses, F.coalesce(elements, as_texts)).alias("elements"))
    return decoded.select(*responses.columns, "parses", F.col("elements").isNotNull().alias("has_observations"), "elements")


def describe_bodies(decoded: DataFrame) -> DataFrame:
    """What each body holds: element count, date range and missing values."""
    elements = F.col("elements")
    dates = F.transform(elements, lambda e: e.getField("date"))
    missing = F.size(F.filter(elements, lambda e: e.isNull() | is_missing(e.getField("value"))))
    parses = F.col("parses")
    return decoded.select(
        "response_id",
        "series_id",
        "parses",
        "has_observations",
        F.when(parses, F.coalesce(F.size(elements), F.lit(0))).cast("long").alias("observation_count"),
        F.array_min(dates).alias("min_date"),
        F.array_max(dates).alias("max_date"),
        F.when(parses, F.coalesce(missing, F.lit(0))).cast("long").alias("missing_values"),
    )


def is_success(status_code: Column, error: Column, parses: Column) -> Column:
    return F.coalesce(error.isNull() & status_code.between(200, 299) & parses, F.lit(False))


def failure_reason(status_code: Column, error: Column, parses: Column) -> Column:
    """Why a reply failed: its error text, a malformed body, or a non-2xx status without text."""
    return (
        F.when(error.isNotNull(), error)
        .when(~parses, F.lit(MALFORMED_BODY))
        .otherwise(F.concat(F.lit("http status "), F.coalesce(status_code.cast("string"), F.lit("missing"))))
    )


def kept_observations(elements: Column, start: str = OBSERVATION_START, limit: int = OBSERVATION_LIMIT) -> Column:
    """Elements dated on or after ``start``, the ``limit`` newest first; missing values keep their slot."""
    recent = F.filter(elements, lambda e: e.getField("date") >= F.lit(start))
    newest_first = F.array_sort(
        recent,
        lambda a, b: F.when(a.getField("date") > b.getField("date"), -1)
        .when(a.getField("date") < b.getField("date"), 1)
        .otherwise(0),
    )
    return F.slice(F.coalesce(newest_first, F.array().cast(ELEMENTS_TYPE)), 1, limit)


def run_replies(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per run and watch-list series, the reply that counts (largest response_id), decoded."""
    tracked = responses.join(watchlist.select("series_id"), "series_id", "left_semi")
    w = Window.partitionBy("run_ts", "series_id").orderBy(F.col("response_id").desc())
    latest = tracked.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
    decoded = decode_bodies(latest)
    ok = is_success(F.col("status_code"), F.col("error"), F.col("parses"))
    return decoded.select(
        "run_ts",
        "series_id",
        "response_id",
        ok.alias("success"),
        F.when(ok, kept_observations(F.coalesce(F.col("elements"), F.array().cast(ELEMENTS_TYPE)))).alias("kept"),
        F.when(~ok, failure_reason(F.col("status_code"), F.col("error"), F.col("parses"))).alias("error"),
    )


def run_grid(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every watch-list series in every run.

    The grid is the output itself (one row per run and series): the run side
    holds one row per run_ts, a set bounded by the polling schedule, and is
    broadcast.
    """
    runs = responses.select("run_ts").distinct()
    return watchlist.select("series_id", "series_name", "position").crossJoin(F.broadcast(runs))


def response_outcomes(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Success with a record count, or failure with a reason, per run and watch-list series."""
    replies = run_replies(responses, watchlist)
    grid = run_grid(responses, watchlist)
    joined = grid.join(replies, ["run_ts", "series_id"], "left")
    has_reply = F.col("response_id").isNotNull()
    success = F.coalesce(F.col("success"), F.lit(False))
    return joined.select(
        "run_ts",
        "series_id",
        "series_name",
        "position",
        F.when(success, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(success, F.size("kept")).cast("long").alias("records"),
        F.when(success, F.lit(None).cast("string"))
        .when(has_reply, F.col("error"))
        .otherwise(F.lit(NO_RESPONSE))
        .alias("error"),
        F.col("kept"),
    )


def latest_observations(responses: DataFrame) -> DataFrame:
    """Elements each successful reply keeps, one row each, rank 1 for the newest."""
    decoded = decode_bodies(responses)
    ok = is_success(F.col("status_code"), F.col("error"), F.col("parses"))
    kept = kept_observations(F.coalesce(F.col("elements"), F.array().cast(ELEMENTS_TYPE)))
    return decoded.where(ok).select(
        "response_id", "series_id", F.posexplode(kept).alias("_pos", "_e")
    ).select(
        "response_id",
        "series_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.date").alias("date"),
        F.col("_e.value").alias("value"),
    )


def capture_documents(outcomes: DataFrame) -> DataFrame:
    """Per series and UTC day, the last successful capture of that day, as a landed document."""
    ok = outcomes.where(F.col("status") == "success").withColumn("captured_date", utc_date(F.col("run_ts")))
    w = Window.partitionBy("series_id", "captured_date").orderBy(F.col("run_ts").desc())
    last = ok.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
    return last.select(
        "series_id",
        "series_name",
        "captured_date",
        F.col("run_ts").alias("captured_ts"),
        F.size("kept").cast("long").alias("record_count"),
        F.col("kept").alias("observations"),
        capture_key(F.col("series_id"), F.col("captured_date")).alias("file_key"),
    )


def run_summaries(outcomes: DataFrame) -> DataFrame:
    """One summary per run date describing the latest run of that date, lists in catalog order."""
    with_day = outcomes.withColumn("pipeline_run_date", utc_date(F.col("run_ts")))
    last_run = with_day.groupBy("pipeline_run_date").agg(F.max("run_ts").alias("run_ts"))
    rows = with_day.join(last_run, ["pipeline_run_date", "run_ts"], "left_semi")
    success = F.col("status") == "success"
    result = F.struct(
        F.col("series_id"),
        F.col("status"),
        F.col("records"),
        capture_key(F.col("series_id"), F.col("pipeline_run_date")).alias("file_key"),
    )
    failure = F.struct(F.col("series_id"), F.col("error"))

    def in_catalog_order(item: Column, keep: Column) -> Column:
        collected = F.collect_list(F.when(keep, F.struct(F.col("position").alias("p"), item.alias("v"))))
        return F.transform(F.array_sort(collected), lambda x: x.getField("v"))

    return rows.groupBy("pipeline_run_date").agg(
        F.max("run_ts").alias("pipeline_run_ts"),
        F.count(F.lit(1)).alias("total_series"),
        F.count_if(success).alias("successful"),
        F.count_if(~success).alias("failed"),
        in_catalog_order(result, success).alias("series_results"),
        in_catalog_order(failure, ~success).alias("failed_series"),
    )
