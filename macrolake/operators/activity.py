"""An index of economic activity: what the monthly movements of all series have in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.operators.recession import TARGET_SERIES

INDEX_TYPE = "month_start date, series_count bigint, activity_index double, explained_share double"


def standardized_changes(monthly: DataFrame) -> DataFrame:
    """Changes from one calendar month to the next with mean 0 and deviation 1 in each series.

    Series with fewer than two changes, or only equal ones, are left out.
    """
    in_order = Window.partitionBy("series_id").orderBy("month_start")
    before = F.lag(F.struct("month_start", "last_value")).over(in_order)
    follows = before["month_start"] == F.add_months("month_start", -1)
    changes = monthly.select("series_id", "month_start", F.when(follows, F.col("last_value") - before["last_value"]).alias("change"))
    series, change = Window.partitionBy("series_id"), F.col("change").cast("double")
    return (
        changes.where("change IS NOT NULL")
        .select(
            "series_id",
            "month_start",
            (F.min("change").over(series) < F.max("change").over(series)).alias("varies"),
            F.try_divide(change - F.avg(change).over(series), F.stddev_pop(change).over(series)).alias("z"),
        )
        .where("varies")
        .drop("varies")
    )


def _common_products(changes: DataFrame, months: int) -> np.ndarray:
    """For each pair of months, the sum over all series of the products of their changes.

    Each task adds up its own series and gives one row for each month; what reaches the driver has the
    size of the calendar, however many series there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((months, months))
        for batch in batches:
            paths = np.zeros((len(batch), months))
            sizes = np.diff(batch["path"].offsets.to_numpy())
            at, z = batch["path"].flatten().flatten()
            paths[np.repeat(np.arange(len(batch)), sizes), at.to_numpy()] = z.to_numpy()
            total += paths.T @ paths
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(months * months)), pa.array(total.ravel())], ["cell", "value"])

    paths = changes.groupBy("series_id").agg(F.collect_list(F.struct("at", "z")).alias("path")).select("path")
    sums = paths.mapInArrow(add, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.orderBy("cell").toArrow()["value"].to_numpy().reshape(months, months)


def activity_index(monthly: DataFrame, target: str = TARGET_SERIES) -> DataFrame:
    """The first principal component of all series' standardized monthly changes, a row for each month with any.

    ``monthly`` has each series' last value of a month. The index has mean square 1, and falls when the
    target series, an unemployment rate, rises.
    """
    spark, changes = monthly.sparkSession, standardized_changes(monthly).persist()
    # one row for each calendar month
    calendar = changes.groupBy("month_start").agg(F.count("*").alias("n")).orderBy("month_start").collect()
    if not calendar:
        changes.unpersist()
        return spark.createDataFrame([], INDEX_TYPE)
    months = {r["month_start"]: i for i, r in enumerate(calendar)}
    places = spark.createDataFrame(list(months.items()), "month_start date, at int")
    products = _common_products(changes.join(F.broadcast(places), "month_start"), len(months))
    falling = np.zeros(len(months))
    for r in changes.where(F.col("series_id") == target).collect():
        falling[months[r["month_start"]]] = r["z"]
    changes.unpersist()
    strengths, directions = np.linalg.eigh(products)
    index = directions[:, -1] * np.sqrt(len(months))
    if index @ falling > 0:
        index = -index
    share = float(strengths[-1] / np.trace(products))
    return spark.createDataFrame([(r["month_start"], r["n"], float(x), share) for r, x in zip(calendar, index)], INDEX_TYPE)
