"""Alerts on tracked series that fall silent.

At every UTC midnight that the stream of landing captures passes, each tracked series whose newest
capture is older than its frequency allows gets an alert, whether or not anything of it has landed
since. All series share one clock, the newest landing time, so a batch decides every midnight since
the batch before it at once: per series the newest capture is a step function of time, and its alerts
are the days on which a step is too old. State is one row a series. A document that lands late never
withdraws an alert, and one that is read late counts from the next midnight on.

A batch writes the captures it knows, then its alerts, and commits last. A batch that runs again after
its commit is skipped, and one that died before it writes its folders anew; so a restart neither
repeats nor skips an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.functions.timeparts import micros_between, utc_date, utc_day_start
from macrolake.operators.analytics import series_frequency
from macrolake.sources.store import StateStore

#: Days that may pass between captures of a series, by its frequency.
ALLOWED_DAYS = {"daily": 1, "weekly": 7, "monthly": 31, "quarterly": 92, "annual": 366}
#: For series whose frequency is not known.
DEFAULT_ALLOWED_DAYS = 1

NEWEST = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("since", T.DateType()),
        T.StructField("captured_ts", T.TimestampType()),
    ]
)

GAP_ALERT = T.StructType(
    [
        T.StructField("alert_date", T.DateType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("last_captured_ts", T.TimestampType()),
        T.StructField("age_days", T.LongType()),
    ]
)


def allowed_days(frequency: Column) -> Column:
    pairs = [F.lit(x) for pair in ALLOWED_DAYS.items() for x in pair]
    return F.coalesce(F.create_map(*pairs)[frequency], F.lit(DEFAULT_ALLOWED_DAYS))


def watched_series(watchlist: DataFrame, series_meta: DataFrame) -> DataFrame:
    """Tracked series with the one frequency that their metadata agree on, if any."""
    return watchlist.select("series_id").distinct().join(series_frequency(series_meta), "series_id", "left")


def gap_alerts(newest: DataFrame, watched: DataFrame, until: dt.date) -> DataFrame:
    """Alerts of all midnights up to the one that begins ``until``.

    ``newest`` says since which midnight a series has a capture with a certain stamp; the greatest
    stamp so far counts.
    """
    in_order = Window.partitionBy("series_id").orderBy("since")
    steps = newest.select(
        "series_id",
        "since",
        F.max("captured_ts").over(in_order).alias("last_captured_ts"),
        F.coalesce(F.date_sub(F.lead("since").over(in_order), 1), F.lit(until)).alias("end"),
    )
    # The first midnight that is more than the allowed days after the capture.
    too_old = F.date_add(utc_date(F.col("last_captured_ts")), allowed_days(F.col("frequency")) + 1)
    spans = steps.join(watched, "series_id").withColumn("start", F.greatest("since", too_old)).where("start <= end")
    alerts = spans.select("*", F.explode(F.sequence("start", "end")).alias("alert_date"))
    age = micros_between(utc_day_start(F.col("alert_date")), F.col("last_captured_ts"))
    whole_days = F.floor(age / F.lit(86_400_000_000)).cast("long")
    return alerts.select("alert_date", "series_id", "frequency", "last_captured_ts", whole_days.alias("age_days"))


class GapWatch:
    """Watches landing captures batch by batch and keeps its alerts under ``state_root``."""

    def __init__(self, spark: SparkSession, watchlist: DataFrame, series_meta: DataFrame, state_root: str):
        self.spark = spark
        self.watched = watched_series(watchlist, series_meta)
        self.store = StateStore(spark, state_root)

    def alerts(self) -> DataFrame:
        return self.store.read_committed("alerts", GAP_ALERT)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step, last = f"b{batch_id:012d}", self.store.last_commit()
        if last and last["step"] >= step:
            return
        landed = batch.agg(F.max(utc_date(F.col("landed_ts")))).first()[0]
        if landed is None:
            return
        checked = dt.date.fromisoformat(last["last_date"]) if last else None
        until = max(landed, checked or landed)
        # A capture counts from the first midnight after its landing that is still to be checked.
        since = F.date_add(utc_date(F.col("landed_ts")), 1)
        if checked:
            since = F.greatest(since, F.lit(checked + dt.timedelta(days=1)))
        newest = batch.groupBy("series_id", since.alias("since")).agg(F.max("captured_ts").alias("captured_ts"))
        if checked:
            known = self.store.read_step("newest", last["step"], NEWEST).groupBy("series_id").agg(
                F.lit(checked + dt.timedelta(days=1)).alias("since"), F.max("captured_ts").alias("captured_ts")
            )
            newest = newest.unionByName(known)
        self.store.write_step(newest, "newest", step)
        alerts = gap_alerts(self.store.read_step("newest", step, NEWEST), self.watched, until)
        self.store.write_step(alerts, "alerts", step)
        self.store.commit(step, "", str(landed), str(until), {"batch_id": batch_id})

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything that has landed, then stop; a later run goes on from ``checkpoint``."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
