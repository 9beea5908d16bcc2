"""Changes layer: lags, trailing means and period-over-period percent changes.

All windows count rows, not calendar periods: "a year ago" is 12 rows ago,
which is three years for a quarterly series. Lags and frames share one
partitioning (by series) and one sort, so the whole layer is a single
exchange and a single Window operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.numeric import exact_mean, percent_change

YEAR_LAG = 12
MONTH_LAG = 1
LONG_FRAME = 12
SHORT_FRAME = 3

CHANGES_COLUMNS = [
    "series_id",
    "observation_date",
    "current_value",
    "value_1yr_ago",
    "value_1mo_ago",
    "rolling_12mo_avg",
    "rolling_3mo_avg",
    "obs_year",
    "obs_month",
    "obs_quarter",
    "yoy_change_pct",
    "mom_change_pct",
]


def series_order(by: Sequence[str] = ("series_id",), order: str = "observation_date"):
    return Window.partitionBy(*by).orderBy(order)


def trailing(window, rows: int):
    """Frame of the current row and up to ``rows - 1`` rows before it."""
    return window.rowsBetween(-(rows - 1), Window.currentRow)


def window_columns(value: Column, long_frame: int = LONG_FRAME, short_frame: int = SHORT_FRAME,
                   year_lag: int = YEAR_LAG, month_lag: int = MONTH_LAG,
                   by: Sequence[str] = ("series_id",)) -> dict[str, Column]:
    """Lag and trailing-frame aggregates over the series order, all in one window spec."""
    w = series_order(by)
    long_w, short_w = trailing(w, long_frame), trailing(w, short_frame)
    return {
        "value_1yr_ago": F.lag(value, year_lag).over(w),
        "value_1mo_ago": F.lag(value, month_lag).over(w),
        "_sum_long": F.sum(value).over(long_w),
        "_cnt_long": F.count(value).over(long_w),
        "_sum_short": F.sum(value).over(short_w),
        "_cnt_short": F.count(value).over(short_w),
        "_min_long": F.min(value).over(long_w),
    }


def with_window_columns(staged: DataFrame, **params) -> DataFrame:
    """Staged rows plus the raw window aggregates the changes, recession and mart layers use."""
    cols = window_columns(F.col("observation_value"), **params)
    return staged.select("*", *[c.alias(name) for name, c in cols.items()]).withColumnRenamed(
        "observation_value", "current_value"
    )


def change_columns() -> list[Column]:
    """Derived change columns over the output of :func:`with_window_columns`."""
    return [
        F.col("series_id"),
        F.col("observation_date"),
        F.col("current_value"),
        F.col("value_1yr_ago"),
        F.col("value_1mo_ago"),
        exact_mean(F.col("_sum_long"), F.col("_cnt_long")).cast("double").alias("rolling_12mo_avg"),
        exact_mean(F.col("_sum_short"), F.col("_cnt_short")).cast("double").alias("rolling_3mo_avg"),
        F.col("obs_year"),
        F.col("obs_month"),
        F.col("obs_quarter"),
        percent_change(F.col("current_value"), F.col("value_1yr_ago")).alias("yoy_change_pct"),
        percent_change(F.col("current_value"), F.col("value_1mo_ago")).alias("mom_change_pct"),
    ]


def period_changes(staged: DataFrame) -> DataFrame:
    """The changes model: lags, trailing means and yoy / mom percent changes per series."""
    return with_window_columns(staged).select(*change_columns())


def lagged_values(staged: DataFrame) -> DataFrame:
    w = series_order()
    v = F.col("observation_value")
    return staged.select(
        "series_id",
        "observation_date",
        v.alias("current_value"),
        F.lag(v, YEAR_LAG).over(w).alias("value_1yr_ago"),
        F.lag(v, MONTH_LAG).over(w).alias("value_1mo_ago"),
    )


def rolling_averages(staged: DataFrame) -> DataFrame:
    w = series_order()
    v = F.col("observation_value")
    long_w, short_w = trailing(w, LONG_FRAME), trailing(w, SHORT_FRAME)
    return staged.select(
        "series_id",
        "observation_date",
        exact_mean(F.sum(v).over(long_w), F.count(v).over(long_w)).cast("double").alias("rolling_12mo_avg"),
        exact_mean(F.sum(v).over(short_w), F.count(v).over(short_w)).cast("double").alias("rolling_3mo_avg"),
    )
