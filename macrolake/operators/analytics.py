"""Analytics over staged series: statistics, calendar alignment, gaps, anomalies and trends.

Everything here is partitioned by series: per-series aggregates combine on the
map side, and per-series windows share one exchange. Where a computation looks
up another row of the same series (a calendar year earlier, the neighbours of
a gap), it uses a window frame over the series' own order instead of a
self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.numeric import exact_mean, percent_change
from macrolake.functions.timeparts import utc_date
from macrolake.operators.changes import series_order

FREQUENCIES = ("daily", "weekly", "monthly", "quarterly", "annual")


def series_value_stats(staged: DataFrame) -> DataFrame:
    """Count, date span, range, exact mean and sample standard deviation per series."""
    v = F.col("observation_value")
    return staged.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        exact_mean(F.sum(v), F.count(v)).cast("double").alias("mean_value"),
        F.stddev_samp(v).cast("double").alias("stddev_value"),
    )


def monthly_rollup(staged: DataFrame) -> DataFrame:
    """Per series and calendar month: count, exact mean, last value and extremes."""
    v = F.col("observation_value")
    return staged.groupBy("series_id", F.trunc("observation_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("observations"),
        exact_mean(F.sum(v), F.count(v)).cast("double").alias("mean_value"),
        F.max_by(v, F.col("observation_date")).alias("last_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def calendar_yoy_changes(staged: DataFrame) -> DataFrame:
    """Change against the observation dated exactly one calendar year earlier.

    A year back is 365 or 366 days, so a range frame of those two day offsets
    holds at most two rows of the series; the one dated on the base date is
    picked from it. No self-join and no extra shuffle.
    """
    day = F.unix_date(F.col("observation_date"))
    year_back = Window.partitionBy("series_id").orderBy(day).rangeBetween(-366, -365)
    base_date = F.add_months(F.col("observation_date"), -12)
    candidates = F.collect_list(F.struct("observation_date", "observation_value")).over(year_back)
    with_base = staged.select(
        "series_id",
        "observation_date",
        F.col("observation_value").alias("current_value"),
        base_date.alias("base_date"),
        candidates.alias("_candidates"),
    )
    match = F.filter(F.col("_candidates"), lambda c: c.getField("observation_date") == F.col("base_date"))
    value_year_ago = F.get(match, 0).getField("observation_value")
    return with_base.select(
        "series_id",
        "observation_date",
        "current_value",
        "base_date",
        value_year_ago.alias("value_year_ago"),
        percent_change(F.col("current_value"), value_year_ago).alias("calendar_yoy_pct"),
    )


def normalized_frequency(frequency: Column) -> Column:
    """Lower-cased first word with white space and a trailing comma removed; null if not a known frequency."""
    word = F.lower(F.regexp_replace(F.regexp_extract(frequency, r"^\s*(\S+)", 1), ",$", ""))
    return F.when(word.isin(*FREQUENCIES), word)


def series_frequency(series_meta: DataFrame) -> DataFrame:
    """One frequency per series whose metadata rows agree on a known frequency."""
    words = series_meta.select("series_id", normalized_frequency(F.col("frequency")).alias("frequency")).where(
        F.col("frequency").isNotNull()
    )
    return (
        words.groupBy("series_id")
        .agg(F.min("frequency").alias("frequency"), F.count_distinct("frequency").alias("_kinds"))
        .where(F.col("_kinds") == 1)
        .drop("_kinds")
    )


def _first_on_or_after(day: Column, unit: str, months: int) -> Column:
    start = F.trunc(day, unit)
    return F.when(start == day, start).otherwise(F.add_months(start, months))


def _grid_size(first: Column, last: Column, start: Column, step: str) -> Column:
    return F.when(start > last, F.lit(0)).otherwise(F.size(F.sequence(start, last, F.expr(step))))


def on_grid(freq: Column, day: Column, first: Column) -> Column:
    dow = F.dayofweek(day)
    return (
        F.when(freq == "daily", ~dow.isin(1, 7))
        .when(freq == "weekly", F.pmod(F.datediff(day, first), F.lit(7)) == 0)
        .when(freq == "monthly", F.dayofmonth(day) == 1)
        .when(freq == "quarterly", (F.dayofmonth(day) == 1) & F.month(day).isin(1, 4, 7, 10))
        .when(freq == "annual", (F.dayofmonth(day) == 1) & (F.month(day) == 1))
        .otherwise(F.lit(False))
    )


def observation_gaps(staged: DataFrame, series_meta: DataFrame) -> DataFrame:
    """Grid periods missing between each series' first and last staged observation."""
    freq = series_frequency(series_meta)
    span = Window.partitionBy("series_id")
    rows = staged.join(freq, "series_id", "inner").select(
        "series_id",
        "frequency",
        "observation_date",
        F.min("observation_date").over(span).alias("first_date"),
        F.max("observation_date").over(span).alias("last_date"),
    )
    per_series = rows.groupBy("series_id", "frequency", "first_date", "last_date").agg(
        F.count_if(on_grid(F.col("frequency"), F.col("observation_date"), F.col("first_date"))).alias("present")
    )
    first, last, f = F.col("first_date"), F.col("last_date"), F.col("frequency")
    weekdays = F.size(F.filter(F.sequence(first, last), lambda d: ~F.dayofweek(d).isin(1, 7)))
    expected = (
        F.when(f == "daily", weekdays)
        .when(f == "weekly", F.floor(F.datediff(last, first) / 7) + 1)
        .when(f == "monthly", _grid_size(first, last, _first_on_or_after(first, "month", 1), "interval 1 month"))
        .when(f == "quarterly", _grid_size(first, last, _first_on_or_after(first, "quarter", 3), "interval 3 months"))
        .when(f == "annual", _grid_size(first, last, _first_on_or_after(first, "year", 12), "interval 12 months"))
    ).cast("long")
    return per_series.select(
        "series_id",
        "frequency",
        "first_date",
        "last_date",
        expected.alias("expected"),
        F.col("present").cast("long").alias("present"),
        (expected - F.col("present")).cast("long").alias("missing"),
    )


def value_anomalies(staged: DataFrame, lookback: int = 12, threshold: float = 3.0) -> DataFrame:
    """Observations more than ``threshold`` sample deviations from the mean of the rows before them."""
    v = F.col("observation_value")
    before = series_order().rowsBetween(-lookback, -1)
    scored = staged.select(
        "series_id",
        "observation_date",
        "observation_value",
        F.count(v).over(before).alias("_n"),
        exact_mean(F.sum(v).over(before), F.count(v).over(before)).cast("double").alias("trailing_mean"),
        F.stddev_samp(v).over(before).cast("double").alias("trailing_std"),
    )
    z = (F.col("observation_value").cast("double") - F.col("trailing_mean")) / F.col("trailing_std")
    return (
        scored.where((F.col("_n") == lookback) & (F.col("trailing_std") > 0))
        .select("series_id", "observation_date", "observation_value", "trailing_mean", "trailing_std", z.alias("z_score"))
        .where(F.abs(F.col("z_score")) > threshold)
    )


def missing_value_interpolation(staged: DataFrame, series_meta: DataFrame) -> DataFrame:
    """Weekdays missing inside daily series, filled linearly between the neighbouring observations."""
    daily = series_frequency(series_meta).where(F.col("frequency") == "daily").select("series_id")
    w = series_order()
    pairs = staged.join(daily, "series_id", "left_semi").select(
        "series_id",
        F.col("observation_date").alias("_d1"),
        F.col("observation_value").alias("_v1"),
        F.lead("observation_date").over(w).alias("_d2"),
        F.lead("observation_value").over(w).alias("_v2"),
    ).where(F.datediff(F.col("_d2"), F.col("_d1")) > 1)
    inside = F.filter(
        F.sequence(F.date_add("_d1", 1), F.date_sub("_d2", 1)), lambda d: ~F.dayofweek(d).isin(1, 7)
    )
    filled = pairs.select("*", F.explode(inside).alias("observation_date"))
    offset = F.datediff(F.col("observation_date"), F.col("_d1")).cast("decimal(10,0)")
    span = F.datediff(F.col("_d2"), F.col("_d1")).cast("decimal(10,0)")
    value = F.col("_v1") + (F.col("_v2") - F.col("_v1")) * offset / span
    return filled.select("series_id", "observation_date", F.round(value, 6).cast("decimal(20,6)").alias("value"))


def cross_series_correlation(changes: DataFrame, target: str, min_common: int = 12) -> DataFrame:
    """Pearson correlation of each series' mom changes with the target's on common dates.

    The target side is one series, so Spark can broadcast it by its size
    estimate; the correlation itself is an ordinary grouped aggregate.
    """
    target_moves = changes.where(F.col("series_id") == F.lit(target)).select(
        "observation_date", F.col("mom_change_pct").alias("_y")
    ).where(F.col("_y").isNotNull())
    others = changes.where((F.col("series_id") != F.lit(target)) & F.col("mom_change_pct").isNotNull())
    joined = others.join(target_moves, "observation_date").select("series_id", F.col("mom_change_pct").alias("_x"), "_y")
    stats = joined.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("common_dates"),
        F.covar_pop("_x", "_y").alias("_cov"),
        (F.stddev_pop("_x") * F.stddev_pop("_y")).alias("_spread"),
        ((F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))).alias("_varies"),
    )
    return stats.where(F.col("common_dates") >= min_common).select(
        "series_id",
        "common_dates",
        F.when(F.col("_varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("_cov", "_spread")))).alias("correlation"),
    )


def approx_value_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per series (values are the series' own)."""
    q = F.percentile_approx("observation_value", [0.5, 0.9], accuracy)
    return staged.groupBy("series_id").agg(F.count(F.lit(1)).alias("observations"), q.alias("_q")).select(
        "series_id",
        "observations",
        F.col("_q").getItem(0).alias("p50"),
        F.col("_q").getItem(1).alias("p90"),
    )


def approx_distinct_dates(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct observation dates per series across all capture elements."""
    return (
        parsed.where(F.col("observation_date").isNotNull())
        .groupBy("series_id")
        .agg(
            F.approx_count_distinct("observation_date", rsd).alias("distinct_dates"),
            F.count(F.lit(1)).alias("elements"),
        )
    )


def series_trend_forecast(staged: DataFrame, points: int = 24, steps: int = 3) -> DataFrame:
    """Least-squares line through each series' last ``points`` values; forecasts of the next rows."""
    newest_first = Window.partitionBy("series_id").orderBy(F.col("observation_date").desc())
    last = staged.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= points)
    t = (F.lit(points) - F.col("_rn")).cast("double")
    y = F.col("observation_value").cast("double")
    sums = last.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(t).alias("_st"),
        F.sum(y).alias("_sy"),
        F.sum(t * y).alias("_sty"),
        F.sum(t * t).alias("_stt"),
    ).where(F.col("_n") == points)
    n = F.col("_n").cast("double")
    slope = (n * F.col("_sty") - F.col("_st") * F.col("_sy")) / (n * F.col("_stt") - F.col("_st") * F.col("_st"))
    fitted = sums.select("series_id", slope.alias("slope"), "_st", "_sy", "_n")
    intercept = (F.col("_sy") - F.col("slope") * F.col("_st")) / F.col("_n")
    return fitted.select(
        "series_id", "slope", intercept.alias("_a"), F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    ).select(
        "series_id",
        F.col("step").cast("int").alias("step"),
        (F.col("_a") + F.col("slope") * (F.lit(points - 1) + F.col("step"))).alias("forecast"),
        "slope",
    )


def quality_trend(log: DataFrame) -> DataFrame:
    """Per series over all load dates: loads, mean and worst score, warnings, last status."""
    return log.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.avg("quality_score").alias("mean_score"),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
        F.min("quality_score").alias("worst_score"),
        F.max("run_date").alias("last_run_date"),
        F.max_by("status", F.struct("run_date", "run_ts")).alias("last_status"),
    )


def revision_history(loadable: DataFrame) -> DataFrame:
    """Successive distinct values reported for each observation (its vintages).

    Elements are sorted once. A vintage is known by its first element, and ends before the next
    vintage's first one; elements of one capture lie side by side, so captures are counted as they change.
    Of elements that successive captures repeat, the first and last are enough if ``repeated`` and ``nth`` tell
    how many captures lie between them (see :func:`macrolake.operators.observations.turning_elements`).
    """
    key = ["series_id", "observation_date"]
    w = Window.partitionBy(*key).orderBy("captured_ts", "capture_id", "position")
    all_rows = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = F.coalesce(F.col("value") != F.lag("value").over(w), F.lit(True))
    new = F.coalesce(F.col("capture_id") != F.lag("capture_id").over(w), F.lit(True)).cast("int")
    if "repeated" in loadable.columns:
        new = F.when(F.col("repeated"), F.col("nth") - F.lag("nth").over(w)).otherwise(new)
    ordered = loadable.select(
        *key, "value", "captured_ts", "capture_id", "position", starts.alias("_starts"),
        new.alias("_new"),
        F.lag("captured_ts").over(w).alias("_before_ts"),
        F.last("captured_ts").over(all_rows).alias("_last_ts"),
    )
    # captures that began before an element's own, and whether its own goes on from the vintage before
    so_far = F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = ordered.select("*", so_far.alias("_captures"), F.sum("_new").over(all_rows).alias("_all"))
    following = F.lead(F.struct("_before_ts", (F.col("_captures") - F.col("_new")).alias("n"))).over(w)
    return counted.where("_starts").select(
        *key,
        F.row_number().over(w).alias("vintage"),
        "value",
        F.col("captured_ts").alias("first_seen_ts"),
        F.when(following.isNull(), F.col("_last_ts")).otherwise(following["_before_ts"]).alias("last_seen_ts"),
        (F.coalesce(following["n"], F.col("_all")) - F.col("_captures") + 1).alias("captures"),
    )


def revision_summary(history: DataFrame) -> DataFrame:
    """Per series: observations, how many were revised, revision count and mean size in percent."""
    key = ["series_id", "observation_date"]
    w = Window.partitionBy(*key).orderBy("vintage")
    old = F.lag("value").over(w)
    pct = F.when(old != 0, F.abs(F.col("value") - old) / F.abs(old) * 100)
    per_obs = history.select(*key, "vintage", pct.alias("_pct")).groupBy(*key).agg(
        F.max("vintage").alias("_vintages"), F.sum("_pct").alias("_pct_sum"), F.count("_pct").alias("_pairs")
    )
    return per_obs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("_vintages") > 1).alias("revised_observations"),
        F.sum(F.col("_vintages") - 1).cast("long").alias("revisions"),
        F.try_divide(F.sum("_pct_sum"), F.sum("_pairs")).cast("double").alias("mean_abs_revision_pct"),
    )


def revision_lag_profile(history: DataFrame) -> DataFrame:
    """Per series, by how many days after the observation date half, nine tenths and all revised values were final.

    Each figure is a lag that occurs. Observations are first counted by series and lag, so a series has
    no more rows to order than it has different lags.
    """
    last = history.groupBy("series_id", "observation_date").agg(
        F.max("vintage").alias("vintages"), F.max_by("first_seen_ts", "vintage").alias("settled_ts")
    )
    lag = F.when(F.col("vintages") > 1, F.datediff(utc_date(F.col("settled_ts")), "observation_date").cast("long"))
    counts = last.groupBy("series_id", lag.alias("lag")).agg(F.count("*").alias("n"))
    series = Window.partitionBy("series_id")
    revised = F.when(F.col("lag").isNotNull(), F.col("n"))
    so_far = counts.select(
        "*", F.sum(revised).over(series.orderBy("lag")).alias("settled"), F.sum(revised).over(series).alias("revised")
    )

    def within(percent: int) -> Column:
        return F.min(F.when(F.col("settled") * 100 >= F.col("revised") * percent, F.col("lag")))

    return so_far.groupBy("series_id").agg(
        F.sum("n").alias("observations"),
        F.coalesce(F.max("revised"), F.lit(0)).alias("revised_observations"),
        within(50).alias("settled_50_days"),
        within(90).alias("settled_90_days"),
        within(100).alias("settled_all_days"),
    )


SEASONAL_PERIODS = {"monthly": 12, "quarterly": 4}


def seasonal_adjustment(staged: DataFrame, series_meta: DataFrame) -> DataFrame:
    """Additive seasonal adjustment of not-seasonally-adjusted monthly and quarterly series.

    Classical decomposition: a centred 2xP moving average estimates the trend
    (P = 12 for monthly, 4 for quarterly series); the seasonal effect of a
    period of the year is the mean deviation from trend in that period,
    centred to sum to zero over the year; the adjusted value is the
    observation minus its seasonal effect. An additive model stays valid for
    zero and negative values (trade balances, spreads). Rows at the ends of a
    series without a full centred window still get the seasonal effect of
    their period.
    """
    freq = series_frequency(series_meta).where(F.col("frequency").isin(*SEASONAL_PERIODS))
    nsa = series_meta.where(F.lower(F.col("seasonal_adjustment")).startswith("not seasonally")).select("series_id").distinct()
    rows = staged.join(freq, "series_id").join(nsa, "series_id", "left_semi").select(
        "series_id", "frequency", "observation_date", F.col("observation_value").cast("double").alias("_y")
    )
    w = series_order()

    def centred(p: int) -> Column:
        inner = F.sum("_y").over(w.rowsBetween(-(p // 2 - 1), p // 2 - 1))
        ends = F.lag("_y", p // 2).over(w) + F.lead("_y", p // 2).over(w)
        return (inner + ends / 2) / p

    trend = F.when(F.col("frequency") == "monthly", centred(12)).otherwise(centred(4))
    season = F.when(F.col("frequency") == "monthly", F.month("observation_date")).otherwise(
        F.quarter("observation_date")
    )
    detrended = rows.select("*", trend.alias("trend"), season.alias("season"))
    effects = detrended.where(F.col("trend").isNotNull()).groupBy("series_id", "season").agg(
        F.avg(F.col("_y") - F.col("trend")).alias("_raw_effect")
    )
    centred_effects = effects.select(
        "series_id",
        "season",
        (F.col("_raw_effect") - F.avg("_raw_effect").over(Window.partitionBy("series_id"))).alias("seasonal_effect"),
    )
    return detrended.join(centred_effects, ["series_id", "season"], "left").select(
        "series_id",
        "observation_date",
        F.col("_y").alias("observation_value"),
        "trend",
        "seasonal_effect",
        (F.col("_y") - F.coalesce(F.col("seasonal_effect"), F.lit(0.0))).alias("adjusted_value"),
    )


def normalized_change_paths(changes: DataFrame, min_points: int = 12) -> DataFrame:
    """Per series and month: its mom change z-scored over the series (monthly-aligned paths)."""
    monthly = changes.where(F.col("mom_change_pct").isNotNull()).groupBy(
        "series_id", F.trunc("observation_date", "month").alias("month")
    ).agg(F.avg("mom_change_pct").alias("_x"))
    s = Window.partitionBy("series_id")
    varies = F.min("_x").over(s) < F.max("_x").over(s)
    z = F.when(varies, F.try_divide(F.col("_x") - F.avg("_x").over(s), F.stddev_pop("_x").over(s)))
    return monthly.select("series_id", "month", z.alias("z"), F.count(F.lit(1)).over(s).alias("_n")).where(
        (F.col("_n") >= min_points) & F.col("z").isNotNull() & ~F.isnan("z")
    ).drop("_n")


UNGROUPED = -1


def series_clustering(changes: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Group series whose normalized month-over-month change paths move alike (k-means).

    Each series becomes a vector of its z-scored monthly changes over the
    common calendar months (absent months count as 0, the series mean); Spark
    ML's k-means groups the vectors. Series with fewer than 12 changes or
    without any variation have no path to compare and form cluster -1.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    paths = normalized_change_paths(changes).persist()
    # One column per calendar month; the month list is bounded by the date span.
    months = [r[0] for r in paths.select("month").distinct().orderBy("month").collect()]
    assigned = paths.select("series_id", F.lit(UNGROUPED).alias("cluster")).limit(0)
    if months:
        wide = paths.groupBy("series_id").pivot("month", months).agg(F.first("z")).na.fill(0.0)
        kinds = wide.drop("series_id").distinct().limit(k).count()  # k-means needs as many different paths as groups
        if kinds > 1:
            columns = [c for c in wide.columns if c != "series_id"]
            vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(wide)
            model = KMeans(k=kinds, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
            assigned = model.transform(vectors).select("series_id", F.col("cluster").cast("int"))
        else:
            assigned = wide.select("series_id", F.lit(0).alias("cluster"))
    every = changes.select("series_id").distinct().join(assigned, "series_id", "left")
    named = every.select("series_id", F.coalesce("cluster", F.lit(UNGROUPED)).alias("cluster"))
    return named.withColumn("cluster_size", F.count(F.lit(1)).over(Window.partitionBy("cluster")))
