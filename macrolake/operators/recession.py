"""Recession layer on the unemployment-rate series.

The Sahm-style gap here is the trailing 3-row mean minus the trailing 12-row
minimum of raw values, both frames ending at the current row, so the gap is
never negative. The signal and regime use the unrounded gap; the shown value
is rounded. :func:`published_sahm_rule` gives the published form for contrast.

The windows are partitioned by series, so many target series run in parallel
and no window collapses into a single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.labels import SIGNAL_THRESHOLD, economic_regime, recession_signal
from macrolake.functions.numeric import exact_mean
from macrolake.operators.changes import LONG_FRAME, SHORT_FRAME, series_order, trailing

# Series the recession layer watches by default (the monthly jobless rate).
TARGET_SERIES = "URATE"


def sahm_gap(sum_short: Column, cnt_short: Column, min_long: Column) -> Column:
    """Unrounded gap between the short trailing mean and the long trailing minimum, as a decimal."""
    return exact_mean(sum_short, cnt_short) - min_long


def recession_columns(gap: Column) -> list[Column]:
    return [
        F.round(gap, 2).cast("double").alias("sahm_rule_value"),
        recession_signal(gap).alias("recession_signal"),
        economic_regime(gap).alias("economic_regime"),
    ]


def target_rows(staged: DataFrame, target: str = TARGET_SERIES) -> DataFrame:
    """Staged rows of the target series; the equality filter reaches the Parquet scan."""
    return staged.where(F.col("series_id") == F.lit(target))


def _windowed(staged: DataFrame, target: str) -> DataFrame:
    w = series_order()
    v = F.col("observation_value")
    long_w, short_w = trailing(w, LONG_FRAME), trailing(w, SHORT_FRAME)
    return target_rows(staged, target).select(
        "series_id",
        "observation_date",
        v.alias("unrate"),
        F.sum(v).over(short_w).alias("_sum_short"),
        F.count(v).over(short_w).alias("_cnt_short"),
        F.min(v).over(long_w).alias("unrate_12mo_min"),
    )


def sahm_windows(staged: DataFrame, target: str = TARGET_SERIES) -> DataFrame:
    """Trailing 3-row mean and 12-row minimum of the target series."""
    return _windowed(staged, target).select(
        "observation_date",
        "unrate",
        exact_mean(F.col("_sum_short"), F.col("_cnt_short")).cast("double").alias("unrate_3mo_avg"),
        "unrate_12mo_min",
    )


def _indicator(staged: DataFrame, target: str) -> DataFrame:
    gap = sahm_gap(F.col("_sum_short"), F.col("_cnt_short"), F.col("unrate_12mo_min"))
    return _windowed(staged, target).select(
        "series_id",
        "observation_date",
        "unrate",
        exact_mean(F.col("_sum_short"), F.col("_cnt_short")).cast("double").alias("unrate_3mo_avg"),
        "unrate_12mo_min",
        *recession_columns(gap),
    )


def recession_indicator(staged: DataFrame, target: str = TARGET_SERIES) -> DataFrame:
    """Sahm-style value, signal and regime for each target observation."""
    return _indicator(staged, target).drop("series_id")


def regime_spells(staged: DataFrame, target: str = TARGET_SERIES) -> DataFrame:
    """Maximal runs of consecutive target observations sharing one economic regime."""
    w = series_order()
    rows = _indicator(staged, target)
    changed = F.coalesce(F.col("economic_regime") != F.lag("economic_regime").over(w), F.lit(True))
    numbered = rows.withColumn("_changed", changed.cast("int")).withColumn(
        "_spell", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("series_id", "_spell").agg(
        F.min("observation_date").alias("spell_start"),
        F.max("observation_date").alias("spell_end"),
        F.any_value("economic_regime").alias("economic_regime"),
        F.count(F.lit(1)).alias("observations"),
        F.max("sahm_rule_value").alias("max_sahm_value"),
    ).select("spell_start", "spell_end", "economic_regime", "observations", "max_sahm_value")


def published_sahm_rule(staged: DataFrame, target: str = TARGET_SERIES,
                        threshold: Decimal = SIGNAL_THRESHOLD) -> DataFrame:
    """Published Sahm rule: 3-row mean against the low of the previous 12 such means.

    The mean needs three rows and the low needs twelve non-null means, so the
    first 14 rows have no signal.
    """
    w = series_order()
    v = F.col("observation_value")
    short_w = trailing(w, SHORT_FRAME)
    prior_w = w.rowsBetween(-LONG_FRAME, -1)
    with_mean = target_rows(staged, target).select(
        "series_id",
        "observation_date",
        F.when(
            F.count(v).over(short_w) == SHORT_FRAME, exact_mean(F.sum(v).over(short_w), F.lit(SHORT_FRAME))
        ).alias("_mean"),
    )
    with_low = with_mean.select(
        "*",
        F.when(F.count("_mean").over(prior_w) == LONG_FRAME, F.min("_mean").over(prior_w)).alias("_low"),
    )
    diff = F.col("_mean") - F.col("_low")
    return with_low.select(
        "observation_date",
        F.col("_mean").cast("double").alias("unrate_3mo_avg"),
        F.col("_low").cast("double").alias("prior_12mo_low"),
        F.round(diff, 2).cast("double").alias("sahm_value"),
        F.when(diff.isNotNull(), diff >= F.lit(threshold)).alias("recession_signal"),
    )
