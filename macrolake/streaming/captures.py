"""Structured Streaming over landing capture documents.

``capture_source`` reads documents as they land in a folder (Parquet or a
glob-filtered file set). Three kinds of stream jobs run on it:

* :class:`StreamLoader` applies each micro-batch to the fact table in arrival
  order (landed_ts, then capture_id) inside ``foreachBatch``. Every batch
  merges onto the last committed fact version with the same set-based merge
  as batch loads, writes the buckets of the series it touches anew, then the
  quality-log rows, revision alerts and recession-regime changes, and commits last. A batch replayed after a
  restart finds its commit and is skipped; a batch that died mid-write is
  redone over its own folders. Re-delivered capture ids are dropped against
  the log of applied ids, so each capture applies once, at its first arrival.
* :func:`stream_quality` scores each capture once with the built-in streaming
  de-duplication (state kept in the checkpoint) and an exactly-once file sink.
* :func:`hourly_counts` counts captures per UTC hour of capture time with a
  30-day watermark, so captures landing up to 30 days late still count.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql import types as T

from macrolake.operators import merge as mg
from macrolake.operators import observations as ob
from macrolake.operators.changes import LONG_FRAME, SHORT_FRAME
from macrolake.operators.recession import TARGET_SERIES, recession_columns, sahm_gap
from macrolake.operators.staging import PASSED_FLAG
from macrolake.plans.loading import quality_rows
from macrolake.schemas import CAPTURE, FACT
from macrolake.sources.buckets import BucketedTable
from macrolake.sources.store import StateStore, read_if_written

ARRIVAL_ORDER = ["landed_ts", "capture_id", "position"]


def capture_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of capture documents landing under a path or pattern."""
    reader = spark.readStream.schema(CAPTURE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Each capture id once, at its earliest landing in the batch."""
    w = Window.partitionBy("capture_id").orderBy("landed_ts")
    # dealt first, so that no task sorts all documents of the files that it reads
    return batch.repartition("capture_id").withColumn("_arrival", F.row_number().over(w)).where(F.col("_arrival") == 1).drop("_arrival")


# ---------------------------------------------------------------------------
# Revision alerts and recession-regime changes of one batch


def revision_alerts(base: DataFrame, elements: DataFrame) -> DataFrame:
    """Every element that replaces a different non-null value, in arrival order per key.

    ``elements`` carry key, value, capture_id, position and landed_ts; the
    stored value of a touched key precedes its first element.
    """
    key = mg.KEY
    touched = elements.select(*key).distinct()
    stored = base.join(touched, key, "left_semi").select(
        *key,
        F.col("value"),
        F.lit(None).cast("long").alias("capture_id"),
        F.lit(-1).alias("position"),
        F.lit(None).cast("timestamp").alias("landed_ts"),
        F.lit(0).alias("_src"),
    )
    rows = elements.select(*key, "value", "capture_id", "position", "landed_ts", F.lit(1).alias("_src"))
    w = Window.partitionBy(*key).orderBy("_src", "landed_ts", "capture_id", "position")
    seq = stored.unionByName(rows).withColumn("old_value", F.lag("value").over(w))
    return seq.where(
        (F.col("_src") == 1) & F.col("old_value").isNotNull() & (F.col("old_value") != F.col("value"))
    ).select(
        "capture_id",
        "position",
        "series_id",
        "observation_date",
        "old_value",
        F.col("value").alias("new_value"),
        "landed_ts",
    )


REGIME_CHANGE = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("recession_signal", T.BooleanType()),
        T.StructField("economic_regime", T.StringType()),
        T.StructField("sahm_rule_value", T.DoubleType()),
    ]
)


def value_versions(base: DataFrame, elements: DataFrame, targets: list[str]) -> DataFrame:
    """Each value that a staged date of a target series takes, from the stored one on, with the capture that sets it.

    ``at`` orders the versions: the stored row first, then captures as they arrive. Elements that repeat
    the current value are left out, and so are dates whose stored row is not flagged as passed, since
    they keep that flag and are never staged.
    """
    watched = F.col("series_id").isin(*targets)
    instant, number = F.col("landed_ts"), F.col("capture_id")
    stored = base.where(watched).select(
        *mg.KEY,
        F.struct(F.lit(0).alias("step"), F.lit(None).cast("timestamp").alias("landed_ts"),
                 F.lit(None).cast("long").alias("capture_id")).alias("at"),
        "value",
        F.coalesce(F.col("quality_flag") == F.lit(PASSED_FLAG), F.lit(False)).alias("passed"),
    )
    loaded = elements.where(watched).groupBy(*mg.KEY, "landed_ts", "capture_id").agg(
        F.max_by("value", "position").alias("value")
    ).select(
        *mg.KEY,
        F.struct(F.lit(1).alias("step"), instant, number).alias("at"),
        "value",
        F.lit(True).alias("passed"),
    )
    in_order = Window.partitionBy(*mg.KEY).orderBy("at")
    return (
        stored.unionByName(loaded)
        .select("*", F.first("passed").over(in_order).alias("staged"), F.lag("value").over(in_order).alias("before"))
        .where(F.col("staged") & F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("before")))
        .select(*mg.KEY, "at", "value")
    )


def regime_changes(base: DataFrame, elements: DataFrame, targets: list[str]) -> DataFrame:
    """Recession-regime changes each target-series capture of a batch causes.

    A changed value reaches its own date and the eleven staged dates after it, so only those are
    computed again, each from the twelve dates that were staged at that moment. The only list kept
    together is the calendar of a series, with one entry for each date.
    """
    versions = value_versions(base, elements, targets)
    calendar = versions.groupBy(*mg.KEY).agg(F.min("at").alias("since")).groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("observation_date", "since"))).alias("calendar")
    )

    def known(condition: Callable[[Column], Column]) -> Column:
        dates = F.filter("calendar", lambda c: (c["since"] <= F.col("at")) & condition(c["observation_date"]))
        return F.transform(dates, lambda c: c["observation_date"])

    later = known(lambda date: date >= F.col("observation_date"))
    reached = (
        versions.join(calendar, "series_id")
        .select("series_id", "at", F.explode(F.slice(later, 1, LONG_FRAME)).alias("observation_date"))
        .distinct()
    )
    earlier = F.reverse(known(lambda date: date <= F.col("observation_date")))
    frames = reached.join(calendar, "series_id").select(
        "series_id", "at", F.col("observation_date").alias("shown_date"),
        F.posexplode(F.slice(earlier, 1, LONG_FRAME)).alias("age", "observation_date"),
    )
    # The value of a date at a moment is the last version up to it.
    so_far = Window.partitionBy(*mg.KEY).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    values = (
        frames.unionByName(versions, allowMissingColumns=True)
        .withColumn("value", F.last("value", ignorenulls=True).over(so_far))
        .where(F.col("shown_date").isNotNull())
    )
    recent = F.when(F.col("age") < SHORT_FRAME, F.col("value"))
    gap = sahm_gap(F.col("total"), F.col("rows"), F.col("low"))
    shown = values.groupBy("series_id", "shown_date", "at").agg(
        F.sum(recent).alias("total"), F.count(recent).alias("rows"), F.min("value").alias("low")
    ).select("series_id", F.col("shown_date").alias("observation_date"), "at", *recession_columns(gap))
    label = F.struct("recession_signal", "economic_regime")
    previous = F.lag(label).over(Window.partitionBy(*mg.KEY).orderBy("at"))
    return (
        shown.withColumn("changed", ~label.eqNullSafe(previous))
        .where(F.col("changed") & (F.col("at.step") == 1))
        .select("at.capture_id", *REGIME_CHANGE.fieldNames()[1:])
    )


# ---------------------------------------------------------------------------
# The loader


class StreamLoader:
    """Applies landing captures to the fact table micro-batch by micro-batch, exactly once."""

    def __init__(self, spark: SparkSession, initial_fact: DataFrame, state_root: str,
                 targets: tuple[str, ...] = (TARGET_SERIES,)):
        self.spark = spark
        self.initial_fact = initial_fact
        self.store = StateStore(spark, state_root)
        self.root = state_root.rstrip("/")
        self.fact = BucketedTable(spark, f"{self.root}/fact", FACT)
        self.targets = list(targets)

    def _last_commit(self) -> tuple[str, dict[str, str]] | None:
        """Name of the last committed step and the fact version of each bucket after it."""
        last = self.store.last_commit()
        return (last["step"], json.loads(last["info"])["buckets"]) if last else None

    def current_fact(self) -> DataFrame:
        last = self._last_commit()
        return self.fact.read(last[1]) if last else self.initial_fact

    def applied_ids(self) -> DataFrame:
        return self.store.read_committed("applied", T.StructType([T.StructField("capture_id", T.LongType())]))

    def alerts(self) -> DataFrame:
        return self.store.read_committed("alerts", ALERT)

    def regime_changes(self) -> DataFrame:
        return self.store.read_committed("regime_changes", REGIME_CHANGE)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step = f"b{batch_id:012d}"
        last = self._last_commit()
        if last and last[0] >= step:
            return
        # The batch feeds five outputs; keep it for their duration instead of recomputing it.
        arrivals = first_arrivals(batch).join(self.applied_ids(), "capture_id", "left_anti").persist()
        turning = ob.turning_elements(arrivals, ["landed_ts", "capture_id"], keep=("landed_ts",))
        elements = turning.select(*mg.KEY, "value", "captured_date", "captured_ts", *ARRIVAL_ORDER).persist()
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        # The first batch stores the whole table; later ones read and write only the buckets of their series.
        current = last[1] if last else {}
        touched = self.fact.touched(elements)
        base = self.fact.read(current, touched) if last else self.initial_fact
        if touched or not last:
            current = self.fact.write(mg.merge_observations(base, elements, ARRIVAL_ORDER), step, current, touched)
        self.store.append_quality_log(quality_rows(arrivals, run_ts), step)
        self.store.write_step(revision_alerts(base, elements), "alerts", step)
        self.store.write_step(regime_changes(base, elements, self.targets), "regime_changes", step)
        self.store.write_step(arrivals.select("capture_id"), "applied", step)
        self.store.commit(step, self.fact.root, "", "", {"batch_id": batch_id, "buckets": current})
        elements.unpersist()
        arrivals.unpersist()

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything available now, then stop (restartable from ``checkpoint``)."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


ALERT = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("old_value", FACT["value"].dataType),
        T.StructField("new_value", FACT["value"].dataType),
        T.StructField("landed_ts", T.TimestampType()),
    ]
)


# ---------------------------------------------------------------------------
# Built-in stateful streams


def stream_quality(source: DataFrame, sink_path: str, checkpoint: str) -> StructType:
    """Score each capture at its first arrival; re-delivered copies produce nothing. Gives the schema of the sink."""
    first = source.dropDuplicates(["capture_id"])
    scored = ob.with_quality(ob.with_load_counts(first)).select(
        "capture_id",
        "series_id",
        "captured_date",
        "landed_ts",
        "total_records",
        "passed_records",
        "failed_records",
        "quality_score",
        "status",
    )
    query = (
        scored.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return scored.schema


LATE_ARRIVAL_LIMIT = "30 days"


def hourly_counts(source: DataFrame, sink_path: str, checkpoint: str, late_limit: str = LATE_ARRIVAL_LIMIT) -> None:
    """Captures and elements per UTC hour of capture time, counting captures up to ``late_limit`` late."""
    deduped = source.withWatermark("captured_ts", late_limit).dropDuplicatesWithinWatermark(["capture_id"])
    counts = deduped.groupBy(F.window("captured_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.sum(F.coalesce(F.size("observations"), F.lit(0))).cast("long").alias("elements"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("window.start").alias("window_start"), "captures", "elements", F.lit(batch_id).alias("batch_id")
        ).write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id:012d}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_hourly_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current count per window: the row of the latest batch that updated it."""
    schema = T.StructType.fromDDL("window_start timestamp, captures bigint, elements bigint, batch_id bigint")
    rows = read_if_written(spark, lambda: spark.read.parquet(sink_path), schema)
    w = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "window_start", "captures", "elements"
    )
