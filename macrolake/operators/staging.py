"""Staging layer: usable fact rows, renamed value and calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only rows carrying exactly this flag reach the models (case and white space matter).
PASSED_FLAG = "PASSED"

STAGED_COLUMNS = [
    "series_id",
    "observation_date",
    "observation_value",
    "captured_date",
    "captured_ts",
    "is_revised",
    "quality_flag",
    "obs_year",
    "obs_month",
    "obs_quarter",
]


def is_staged(value, flag):
    return value.isNotNull() & (flag == F.lit(PASSED_FLAG))


def stage_observations(fact: DataFrame) -> DataFrame:
    """Keep fact rows with a value and the PASSED flag; add year, month and quarter."""
    d = F.col("observation_date")
    return fact.where(is_staged(F.col("value"), F.col("quality_flag"))).select(
        "series_id",
        "observation_date",
        F.col("value").alias("observation_value"),
        "captured_date",
        "captured_ts",
        "is_revised",
        "quality_flag",
        F.year(d).alias("obs_year"),
        F.month(d).alias("obs_month"),
        F.quarter(d).alias("obs_quarter"),
    )


def staging_drop_report(fact: DataFrame) -> DataFrame:
    """Per series: rows, rows dropped for a null value, rows dropped for a flag other than PASSED."""
    null_value = F.col("value").isNull()
    bad_flag = F.col("value").isNotNull() & ~F.coalesce(
        F.col("quality_flag") == F.lit(PASSED_FLAG), F.lit(False)
    )
    return (
        fact.groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(null_value).alias("null_value"),
            F.count_if(bad_flag).alias("flag_not_passed"),
        )
        .withColumn("staged_rows", F.col("total_rows") - F.col("null_value") - F.col("flag_not_passed"))
    )
