"""Reading the stored tables of a warehouse folder.

Every table is one Parquet dataset named ``{folder}/{table}.parquet``. Reads
are lazy: Catalyst prunes the columns a job uses and pushes its filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "watchlist",
    "series_meta",
    "api_responses",
    "captures",
    "landing_listing",
    "fact_observations",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one stored table of the warehouse folder."""
    return spark.read.parquet(table_path(folder, name))
