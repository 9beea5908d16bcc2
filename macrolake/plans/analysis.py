"""Analytics jobs over a warehouse folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from macrolake.operators import activity as ac
from macrolake.operators import analytics as an
from macrolake.operators import changes as ch
from macrolake.operators import observations as ob
from macrolake.operators import profiles as pr
from macrolake.operators import withdrawals as wd
from macrolake.operators.recession import TARGET_SERIES
from macrolake.plans.loading import CAPTURE_ORDER, load_documents, quality_rows, read_captures, read_fact
from macrolake.plans.modelling import staged
from macrolake.sources.tables import read_table


def series_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, span, range, mean and spread of every staged series."""
    return an.series_value_stats(staged(spark, folder))


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Series of any frequency aligned to calendar months."""
    return an.monthly_rollup(staged(spark, folder))


def calendar_yoy_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change against the value dated one calendar year earlier."""
    return an.calendar_yoy_changes(staged(spark, folder))


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing periods inside each series of known frequency."""
    return an.observation_gaps(staged(spark, folder), read_table(spark, folder, "series_meta"))


def value_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Observations far from the mean of the 12 rows before them."""
    return an.value_anomalies(staged(spark, folder))


def missing_value_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays missing inside daily series, interpolated linearly."""
    return an.missing_value_interpolation(staged(spark, folder), read_table(spark, folder, "series_meta"))


def cross_series_correlation(spark: SparkSession, folder: str, target: str = TARGET_SERIES) -> DataFrame:
    """Correlation of each series' mom changes with the unemployment rate's."""
    return an.cross_series_correlation(ch.period_changes(staged(spark, folder)), target)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each staged series."""
    return an.approx_value_quantiles(staged(spark, folder))


def approx_distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct observation dates each series reported."""
    return an.approx_distinct_dates(ob.parsed_observations(read_captures(spark, folder)))


def series_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line trend of the last 24 values and the next three rows."""
    return an.series_trend_forecast(staged(spark, folder))


def quality_trend(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Load quality per series over all load dates of a full backfill."""
    stamp = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return an.quality_trend(quality_rows(load_documents(ob.with_load_counts(read_captures(spark, folder))), stamp))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Vintages of every observation across captures."""
    return an.revision_history(ob.turning_elements(read_captures(spark, folder), CAPTURE_ORDER))


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series revision counts and mean revision size."""
    return an.revision_summary(revision_history(spark, folder))


def revision_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, how long after the observation date its values stop being revised."""
    return an.revision_lag_profile(revision_history(spark, folder))


def withdrawn_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values that the source's newest document no longer reports."""
    return wd.withdrawn_observations(read_fact(spark, folder), read_captures(spark, folder))


def regime_series_profile(spark: SparkSession, folder: str, target: str = TARGET_SERIES) -> DataFrame:
    """How every series moved under each economic regime."""
    return pr.regime_series_profile(staged(spark, folder), target)


def constant_price_values(spark: SparkSession, folder: str, prices: str = pr.PRICE_SERIES) -> DataFrame:
    """Every dollar series in constant prices."""
    return pr.constant_price_values(staged(spark, folder), read_table(spark, folder, "series_meta"), prices)


def activity_index(spark: SparkSession, folder: str, target: str = TARGET_SERIES) -> DataFrame:
    """One index of economic activity from the monthly movements of all series."""
    return ac.activity_index(an.monthly_rollup(staged(spark, folder)), target)


def seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonally adjusted values of not-seasonally-adjusted monthly and quarterly series."""
    return an.seasonal_adjustment(staged(spark, folder), read_table(spark, folder, "series_meta"))


def series_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of series whose normalized mom change paths move alike."""
    return an.series_clustering(ch.period_changes(staged(spark, folder)))
