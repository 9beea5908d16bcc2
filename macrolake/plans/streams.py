"""Streaming jobs over a warehouse folder: the stored captures replayed as a landing stream.

Each job streams the captures table as if its documents were landing,
processes everything available, and returns the final result read back from
what the stream wrote. Checkpoints and outputs go to a fresh folder under the
shared checkpoint folder, so a rerun with the same folder resumes instead of
starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolake.plans.loading import read_fact
from macrolake.session import new_work_dir
from macrolake.sources.tables import read_table, table_path
from macrolake.streaming import captures as cs
from macrolake.streaming.gaps import GapWatch


def _source(spark: SparkSession, folder: str) -> DataFrame:
    """The captures table as a stream. A pattern as path finds one file as well as a folder of part files."""
    return cs.capture_source(spark, table_path(folder, "captures")[:-1] + "[t]")


def _loader(spark: SparkSession, folder: str, root: str | None) -> cs.StreamLoader:
    root = root or new_work_dir(spark, "capture_stream")
    loader = cs.StreamLoader(spark, read_fact(spark, folder), f"{root}/state")
    loader.run(_source(spark, folder), f"{root}/checkpoint")
    return loader


def capture_stream_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The fact table after applying every landing capture in arrival order."""
    return _loader(spark, folder, root).current_fact()


def revision_alert_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Alerts for every landing element that changes a stored value."""
    return _loader(spark, folder, root).alerts()


def recession_signal_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Recession-regime changes each landing unemployment-rate capture causes."""
    return _loader(spark, folder, root).regime_changes()


def capture_stream_quality(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quality of each capture scored once, at its first arrival."""
    root = root or new_work_dir(spark, "stream_quality")
    schema = cs.stream_quality(_source(spark, folder), f"{root}/quality", f"{root}/checkpoint")
    return spark.read.schema(schema).parquet(f"{root}/quality")


def hourly_capture_counts_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Captures and elements per hour of capture time, late arrivals included."""
    root = root or new_work_dir(spark, "hourly_counts")
    cs.hourly_counts(_source(spark, folder), f"{root}/counts", f"{root}/checkpoint")
    return cs.latest_hourly_counts(spark, f"{root}/counts")


def capture_gap_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """For each midnight, the tracked series whose newest capture is older than their frequency allows."""
    root = root or new_work_dir(spark, "capture_gaps")
    watch = GapWatch(spark, read_table(spark, folder, "watchlist"), read_table(spark, folder, "series_meta"), f"{root}/state")
    watch.run(_source(spark, folder), f"{root}/checkpoint")
    return watch.alerts()
