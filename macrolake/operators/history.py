"""What the dashboard said at past instants, from data captured by then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.timeparts import utc_instant
from macrolake.operators.changes import YEAR_LAG
from macrolake.operators.mart import labelled_changes
from macrolake.operators.merge import KEY
from macrolake.operators.recession import TARGET_SERIES
from macrolake.operators.staging import PASSED_FLAG

HISTORY_COLUMNS = [
    "as_of",
    "series_id",
    "observation_date",
    "current_value",
    "yoy_change_pct",
    "mom_change_pct",
    "trend_direction",
    "value_status",
    "economic_regime",
    "settled_value",
]


def dashboard_history(fact: DataFrame, batch: DataFrame, instants: Sequence[str], target: str = TARGET_SERIES) -> DataFrame:
    """Each series' latest dashboard row at each instant, with the value that its observation has in the end.

    ``fact`` is the table before all captures and ``batch`` their loadable elements, which are read once
    for all instants: the last value of a key between two instants holds until the next one that has
    a value. Of each series and instant only the rows that its latest one looks back on are kept.
    """
    times = F.array(*[utc_instant(t) for t in sorted(instants)])
    # the first instant that knows an element
    first = F.size(F.filter(times, lambda t: t < F.col("captured_ts")))
    loaded = batch.repartition(*KEY).groupBy(*KEY, first.alias("first")).agg(
        F.max_by("value", F.struct("captured_ts", "capture_id", "position")).alias("value"), F.lit(True).alias("passed")
    )
    passed = F.coalesce(F.col("quality_flag") == F.lit(PASSED_FLAG), F.lit(False))
    stored = fact.select(*KEY, F.lit(-1).alias("first"), "value", passed.alias("passed"))
    in_order = Window.partitionBy(*KEY).orderBy("first")
    versions = stored.unionByName(loaded).select(
        *KEY,
        "value",
        F.first("passed").over(in_order).alias("staged"),  # an existing key keeps its flag
        F.last("value").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("settled_value"),
        F.greatest("first", F.lit(0)).alias("first"),
        (F.coalesce(F.lead("first").over(in_order), F.size(times)) - 1).alias("last"),
    )
    known = versions.where("staged AND value IS NOT NULL AND first <= last").select(
        F.explode(F.slice(times, F.col("first") + 1, F.col("last") - F.col("first") + 1)).alias("as_of"),
        *KEY,
        F.col("value").alias("observation_value"),
        "settled_value",
    )
    newest_first = Window.partitionBy("as_of", "series_id").orderBy(F.desc("observation_date"))
    recent = known.withColumn("age", F.row_number().over(newest_first)).where(F.col("age") <= YEAR_LAG + 1)
    date = F.col("observation_date")
    parts = {"obs_year": F.year(date), "obs_month": F.month(date), "obs_quarter": F.quarter(date)}
    rows = labelled_changes(recent.withColumns(parts), target, version=["as_of"], keep=["age", "settled_value"])
    return rows.where("age = 1").select(*HISTORY_COLUMNS)
