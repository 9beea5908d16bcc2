"""Declared schemas of the datasets the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Options for reading JSON by the letter of its standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Stored observation values: exact decimals, so thresholds and ties are repeatable.
VALUE_TYPE = T.DecimalType(20, 6)

OBSERVATION_ELEMENT = T.StructType(
    [
        T.StructField("realtime_start", T.StringType()),
        T.StructField("realtime_end", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CAPTURE_ELEMENT = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("value", T.StringType())]
)

CAPTURE = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("captured_date", T.DateType()),
        T.StructField("captured_ts", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("observations", T.ArrayType(OBSERVATION_ELEMENT)),
        T.StructField("file_key", T.StringType()),
        T.StructField("landed_ts", T.TimestampType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("value", VALUE_TYPE),
        T.StructField("captured_date", T.DateType()),
        T.StructField("captured_ts", T.TimestampType()),
        T.StructField("is_revised", T.BooleanType()),
        T.StructField("quality_flag", T.StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT.fields]

QUALITY_LOG = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("quality_score", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)
QUALITY_LOG_COLUMNS = [f.name for f in QUALITY_LOG.fields]

MART_COLUMNS = [
    "series_id",
    "series_name",
    "frequency",
    "units",
    "source",
    "observation_date",
    "current_value",
    "value_1yr_ago",
    "value_1mo_ago",
    "yoy_change_pct",
    "mom_change_pct",
    "rolling_12mo_avg",
    "rolling_3mo_avg",
    "obs_year",
    "obs_month",
    "obs_quarter",
    "sahm_rule_value",
    "recession_signal",
    "economic_regime",
    "trend_direction",
    "value_status",
]
