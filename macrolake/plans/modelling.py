"""Modelling jobs over a warehouse folder: staging, changes, recession and mart layers.

Each job takes a session and the folder holding the stored tables and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolake.operators import changes as ch
from macrolake.operators import mart as mt
from macrolake.operators import recession as rc
from macrolake.operators import staging as st
from macrolake.sources.tables import read_table


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return st.stage_observations(read_table(spark, folder, "fact_observations"))


def staged_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Usable fact rows with the value renamed and calendar parts added."""
    return staged(spark, folder).select(*st.STAGED_COLUMNS)


def staging_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the staging filter drops per series, by reason."""
    return st.staging_drop_report(read_table(spark, folder, "fact_observations"))


def lagged_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values 12 rows and 1 row earlier in the same series."""
    return ch.lagged_values(staged(spark, folder))


def rolling_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 12-row and 3-row means per series."""
    return ch.rolling_averages(staged(spark, folder))


def period_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The changes model: lags, trailing means, yoy and mom percent changes."""
    return ch.period_changes(staged(spark, folder))


def sahm_windows(spark: SparkSession, folder: str, target: str = rc.TARGET_SERIES) -> DataFrame:
    """Trailing 3-row mean and 12-row minimum of the unemployment-rate series."""
    return rc.sahm_windows(staged(spark, folder), target)


def recession_indicator(spark: SparkSession, folder: str, target: str = rc.TARGET_SERIES) -> DataFrame:
    """Sahm-style recession value, signal and regime of the unemployment-rate series."""
    return rc.recession_indicator(staged(spark, folder), target)


def regime_spells(spark: SparkSession, folder: str, target: str = rc.TARGET_SERIES) -> DataFrame:
    """Consecutive runs of one economic regime."""
    return rc.regime_spells(staged(spark, folder), target)


def published_sahm_rule(spark: SparkSession, folder: str, target: str = rc.TARGET_SERIES) -> DataFrame:
    """The published Sahm rule, for comparison with the dashboard's variant."""
    return rc.published_sahm_rule(staged(spark, folder), target)


def series_metadata_join(spark: SparkSession, folder: str) -> DataFrame:
    """Changes rows with name, frequency, units and source of every matching metadata row."""
    return mt.series_metadata_join(
        ch.period_changes(staged(spark, folder)), read_table(spark, folder, "series_meta")
    )


def recession_join(spark: SparkSession, folder: str, target: str = rc.TARGET_SERIES) -> DataFrame:
    """Changes rows with recession columns on the target series only."""
    return mt.recession_join(staged(spark, folder), target)


def trend_and_status(spark: SparkSession, folder: str) -> DataFrame:
    """Trend label from the rounded mom change and band position against the 12-row mean."""
    return mt.trend_and_status(staged(spark, folder))


def dashboard_mart(spark: SparkSession, folder: str, target: str = rc.TARGET_SERIES) -> DataFrame:
    """The dashboard table over the stored fact table and series dimension."""
    return mt.dashboard_mart(staged(spark, folder), read_table(spark, folder, "series_meta"), target)


def latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard header: each series' latest mart rows."""
    return mt.latest_values(dashboard_mart(spark, folder))


def mart_trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series counts of trend and band labels."""
    return mt.mart_trend_summary(mt.labelled_changes(staged(spark, folder)))
