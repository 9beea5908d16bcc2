"""How series move under each economic regime, and what their values are worth in constant prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.functions.numeric import percent_change
from macrolake.operators.changes import YEAR_LAG, period_changes, series_order
from macrolake.operators.lookups import with_latest
from macrolake.operators.recession import TARGET_SERIES, recession_indicator

#: Regime of rows dated before the first one of the target series.
UNKNOWN_REGIME = "UNKNOWN"

#: Series of consumer prices by which dollar values are deflated.
PRICE_SERIES = "CPIU"


def _mean_percent(percent: Column) -> Column:
    """Mean of percentages with two places: their sum is exact."""
    return F.try_divide(F.sum(percent.cast("decimal(28,2)")).cast("double"), F.count(percent))


def regime_series_profile(staged: DataFrame, target: str = TARGET_SERIES) -> DataFrame:
    """Per series and economic regime: rows, mean changes and the share of rows that rose."""
    regimes = recession_indicator(staged, target).select("observation_date", "economic_regime")
    changes = period_changes(staged).select("series_id", "observation_date", "mom_change_pct", "yoy_change_pct")
    mom, yoy = F.col("mom_change_pct"), F.col("yoy_change_pct")
    regime = F.coalesce("economic_regime", F.lit(UNKNOWN_REGIME)).alias("economic_regime")
    return with_latest(changes, regimes).groupBy("series_id", regime).agg(
        F.count("*").alias("observations"),
        _mean_percent(mom).alias("mean_mom_change_pct"),
        _mean_percent(yoy).alias("mean_yoy_change_pct"),
        F.try_divide(F.count_if(mom > 0), F.count(mom)).alias("rising_share"),
    )


def _units(value: Column) -> Column:
    """A stored value in millionths, so that products of two values stay exact."""
    return (value * 1_000_000).cast("decimal(20,0)")


def constant_price_values(staged: DataFrame, series_meta: DataFrame, prices: str = PRICE_SERIES) -> DataFrame:
    """Dollar series in prices of the latest date that the price series has.

    A series is in dollars if any of its metadata rows says so. Values before the first price, or with
    a price of zero, have no constant value.
    """
    price = staged.where(F.col("series_id") == prices).select("observation_date", F.col("observation_value").alias("price_level"))
    latest = price.select(F.max_by("price_level", "observation_date")).scalar()
    dollars = series_meta.where(F.lower("units").contains("dollars")).select("series_id").distinct()
    rows = staged.join(dollars, "series_id", "left_semi").select("series_id", "observation_date", "observation_value")
    value, level = F.col("observation_value"), F.when(F.col("price_level") != 0, F.col("price_level"))
    year_ago = lambda c: F.lag(c, YEAR_LAG).over(series_order())
    valued = with_latest(rows, price).select(
        "*",
        # the same price gives the value itself, with no rounding
        F.when(level == latest, value.cast("double"))
        .otherwise(value.cast("double") * latest.cast("double") / level.cast("double"))
        .alias("constant_value"),
        year_ago(value).alias("_value_then"),
        year_ago(level).alias("_level_then"),
    )
    # Both constant values are compared at their common denominator; the latest price cancels out.
    now, then = _units(value) * _units(F.col("_level_then")), _units(F.col("_value_then")) * _units(level)
    return valued.select(
        "series_id",
        "observation_date",
        "observation_value",
        "price_level",
        "constant_value",
        percent_change(value, F.col("_value_then")).alias("yoy_change_pct"),
        F.when(latest != 0, percent_change(now, then)).alias("constant_yoy_change_pct"),
    )
