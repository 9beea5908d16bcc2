"""Capture jobs over a warehouse folder: catalog, replies, capture runs and landing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.operators import captures as cp
from macrolake.operators import responses as rs
from macrolake.operators.observations import unique_captures
from macrolake.schemas import CAPTURE
from macrolake.session import new_work_dir
from macrolake.sources import capture_json
from macrolake.sources.tables import read_table

CAPTURE_DOCUMENT = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("captured_date", T.DateType()),
        T.StructField("captured_ts", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
        T.StructField(
            "observations",
            T.ArrayType(T.StructType([T.StructField("date", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField("file_key", T.StringType()),
    ]
)

RUN_SUMMARY = T.StructType(
    [
        T.StructField("pipeline_run_date", T.DateType()),
        T.StructField("pipeline_run_ts", T.TimestampType()),
        T.StructField("total_series", T.LongType()),
        T.StructField("successful", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField(
            "series_results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("series_id", T.StringType()),
                        T.StructField("status", T.StringType()),
                        T.StructField("records", T.LongType()),
                        T.StructField("file_key", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "failed_series",
            T.ArrayType(T.StructType([T.StructField("series_id", T.StringType()), T.StructField("error", T.StringType())])),
        ),
    ]
)

DOCUMENT_COLUMNS = [f.name for f in CAPTURE_DOCUMENT.fields]
SUMMARY_COLUMNS = [f.name for f in RUN_SUMMARY.fields]


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The watch list in catalog order with its 1-based rank.

    The rank runs over the catalog, a table of one row per tracked series.
    """
    w = Window.orderBy("position")
    return read_table(spark, folder, "watchlist").select(
        "series_id", "series_name", "position", F.rank().over(w).cast("long").alias("rank")
    )


def parsed_response_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """What every stored reply body holds."""
    return rs.describe_bodies(rs.decode_bodies(read_table(spark, folder, "api_responses")))


def response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every watch-list series in every capture run."""
    outcomes = rs.response_outcomes(read_table(spark, folder, "api_responses"), read_table(spark, folder, "watchlist"))
    return outcomes.select("run_ts", "series_id", "status", "records", "error")


def latest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Elements successful replies keep: since the start date, newest 100, newest first."""
    return rs.latest_observations(read_table(spark, folder, "api_responses"))


class CaptureRun:
    """A capture run over stored replies: documents and summaries written under a landing root."""

    def __init__(self, spark: SparkSession, landing_root: str):
        self.spark = spark
        self.captures_path = f"{landing_root.rstrip('/')}/captures"
        self.summaries_path = f"{landing_root.rstrip('/')}/summaries"

    def run(self, responses: DataFrame, watchlist: DataFrame) -> None:
        # Replies are decoded once; documents and summaries both read the stored outcomes.
        path = f"{new_work_dir(self.spark, 'outcomes')}/outcomes"
        found = rs.response_outcomes(responses, watchlist)
        found.write.parquet(path)
        outcomes = self.spark.read.schema(found.schema).parquet(path)
        capture_json.add_captures(rs.capture_documents(outcomes).select(*DOCUMENT_COLUMNS), self.captures_path)
        capture_json.write_summaries(rs.run_summaries(outcomes).select(*SUMMARY_COLUMNS), self.summaries_path)

    def documents(self, days=None) -> DataFrame:
        return capture_json.read_captures(self.spark, self.captures_path, CAPTURE_DOCUMENT, days).select(
            *DOCUMENT_COLUMNS
        )

    def summaries(self) -> DataFrame:
        return capture_json.read_partitioned_json(
            self.spark, self.summaries_path, RUN_SUMMARY, "pipeline_run_date"
        ).select(*SUMMARY_COLUMNS)


def _run(spark: SparkSession, folder: str, landing_root: str | None) -> CaptureRun:
    run = CaptureRun(spark, landing_root or new_work_dir(spark, "capture_run"))
    run.run(read_table(spark, folder, "api_responses"), read_table(spark, folder, "watchlist"))
    return run


def capture_run(spark: SparkSession, folder: str, landing_root: str | None = None) -> DataFrame:
    """Run the stored replies through a capture run; returns the landed documents as read back."""
    return _run(spark, folder, landing_root).documents()


def capture_run_summary(spark: SparkSession, folder: str, landing_root: str | None = None) -> DataFrame:
    """Run summaries written by a capture run, one per run date, as read back."""
    return _run(spark, folder, landing_root).summaries()


def landing_key_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed landing object, classified, with capture day and path id."""
    return cp.landing_key_parse(read_table(spark, folder, "landing_listing"))


def payload_vs_path_id(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose file-name id differs from the document's id."""
    return cp.payload_vs_path_id(read_table(spark, folder, "captures"))


def late_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delays per capture day."""
    return cp.late_captures(read_table(spark, folder, "captures"))


def capture_freshness(spark: SparkSession, folder: str, as_of: str = "2025-01-01 00:00:00",
                      stale_days: int = 7) -> DataFrame:
    """Last capture and staleness of every tracked series."""
    return cp.capture_freshness(
        read_table(spark, folder, "captures"), read_table(spark, folder, "watchlist"), as_of, stale_days
    )


def capture_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Documents delivered more than once and whether the copies agree."""
    return cp.capture_redeliveries(read_table(spark, folder, "captures"))


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that only the landing listing or only the capture documents have."""
    return cp.landing_reconciliation(read_table(spark, folder, "landing_listing"), read_table(spark, folder, "captures"))


def raw_capture_scan(spark: SparkSession, folder: str, day: str = "2024-03-01") -> DataFrame:
    """One landing day's capture documents, newest version per listed key."""
    return cp.raw_capture_scan(read_table(spark, folder, "landing_listing"), read_table(spark, folder, "captures"), day)


def capture_json_roundtrip(spark: SparkSession, folder: str, landing_root: str | None = None) -> DataFrame:
    """Write each distinct capture as JSON under day folders and read all of them back."""
    path = f"{landing_root or new_work_dir(spark, 'capture_json')}/captures"
    captures = read_table(spark, folder, "captures")
    capture_json.write_captures(unique_captures(captures, captures.columns), path)
    return capture_json.read_captures(spark, path, CAPTURE).select(*[f.name for f in CAPTURE.fields])
