"""Stored values that their source has stopped reporting.

Loads insert and update but never delete, so such values stay until someone looks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.parsing import SKIP_MISSING, parse_date
from macrolake.operators.merge import KEY
from macrolake.operators.observations import flatten_captures, parse_elements

ABSENT = "absent"


def newest_dated_captures(captures: DataFrame) -> DataFrame:
    """Each series' newest capture among those that have an observation with a valid date."""
    dated = captures.where(F.exists("observations", lambda e: parse_date(e["date"]).isNotNull()))
    newest_first = Window.partitionBy("series_id").orderBy(F.desc("captured_ts"), F.desc("capture_id"))
    return dated.withColumn("_pick", F.row_number().over(newest_first)).where("_pick = 1").drop("_pick")


def withdrawn_observations(fact: DataFrame, captures: DataFrame) -> DataFrame:
    """Stored values within the span of their series' newest capture for which it reports none.

    ``reason`` is 'absent' if no element has the date and 'missing' if all that have it are marked as
    missing. A value that can't be read still counts as reported. Dates outside the span say nothing,
    since a document holds only the newest observations.
    """
    elements = parse_elements(flatten_captures(newest_dated_captures(captures))).where("observation_date IS NOT NULL")
    reported = elements.groupBy("capture_id", *KEY).agg(
        F.bool_or(~F.col("skip_reason").eqNullSafe(F.lit(SKIP_MISSING))).alias("has_value")
    )
    spans = reported.groupBy("series_id", "capture_id").agg(
        F.min("observation_date").alias("first_date"), F.max("observation_date").alias("last_date")
    )
    within = fact.where(F.col("value").isNotNull()).join(spans, "series_id").where("observation_date BETWEEN first_date AND last_date")
    return (
        within.join(reported.select(*KEY, "has_value"), KEY, "left")
        .where(~F.coalesce("has_value", F.lit(False)))
        .select(*KEY, "value", F.when(F.col("has_value").isNull(), ABSENT).otherwise(SKIP_MISSING).alias("reason"), "capture_id")
    )
