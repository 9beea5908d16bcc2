"""Whitening of embeddings: uncorrelated components of equal variance.

Equal vectors are grouped first. Each distinct vector then enters sums and covariances once, weighted by how many rows
have it, and is whitened once; the rows get their result back by a join. A vector that very many rows share is one row in
all steps but that join, where it is sent to the rows instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.text import free_name, stored

#: A vector is sent to all tasks if at least one row in so many has it; so there are at most that many of them.
SHARED_BY = 200
_KEY = "high bigint, low bigint"


@dataclass
class Whitening:
    """Mean, unit components (one a column) and their variances, by falling variance, of `rows` vectors."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(1, self.rows)) @ self.components / np.sqrt(self.variances)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of one length as a matrix."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def as_integers(vectors: DataFrame, vector: str, steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """The rows with a usable vector, which becomes integers: floor(steps * entry) + shift.

    Rows whose vector is null or has an entry that is null or not finite go. Shorter vectors are filled up with zeros to
    the longest one's length. Entries beyond 2^40 steps count as that.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows, most = vectors.where(F.col(vector).isNotNull() & usable), float(1 << 40)
    length = max(1, rows.agg(F.max(F.size(vector))).first()[0] or 0)
    whole = F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), c.cast("double") * steps))) + shift)
    missing = F.array_repeat(F.lit(shift).cast("bigint"), F.lit(length) - F.size(vector))
    return rows.withColumn(vector, F.concat(whole, missing))


def distinct_vectors(vectors: DataFrame, vector: str, weights: str = "counts") -> DataFrame:
    """Each vector once, with its key, its number of rows and its weight in a fit (`counts` or `one`)."""
    if weights not in ("counts", "one"):
        raise ValueError("weights are 'counts' or 'one'")
    grouped = vectors.groupBy(F.col(vector).alias("x")).agg(F.count("*").alias("rows"))
    weight = F.col("rows") if weights == "counts" else F.lit(1).cast("bigint")
    return grouped.select(*_keys(F.col("x")), "x", "rows", weight.alias("weight"))


def _keys(x: Column) -> list[Column]:
    """A vector's 128-bit key, which is narrower to shuffle than the vector."""
    return [F.xxhash64(x).alias("high"), F.xxhash64(F.lit(1), x).alias("low")]


def _summed(distinct: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all distinct vectors of what `part` gives for a matrix of them and their weights.

    Each task adds up its batches, and Spark adds up the tasks' entries; the driver gets one number for each entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch["x"]), np.asarray(batch["weight"])).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    parts = distinct.select("x", "weight").mapInArrow(add, f"entry bigint, value {kind}")
    return parts.groupBy("entry").agg(F.sum("value").alias("value")).orderBy("entry").toArrow()["value"].to_numpy()


def covariance(distinct: DataFrame, rows: int, mean: np.ndarray, values: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> np.ndarray:
    """The weighted covariance, divided by `rows`, of what `values` makes of the vectors; centred before it is multiplied."""

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = values(x) - mean
        return (centred * weight[:, None]).T @ centred

    return _summed(distinct, products, "double").reshape(len(mean), len(mean)) / rows


def fit_whitening(distinct: DataFrame, most: int = 32) -> Whitening:
    """Components of the weighted distinct vectors, at most `most`.

    Directions without variance can't be scaled to any and are left out, so one vector alone has no component.
    """
    size = distinct.select(F.size("x").alias("n")).first()
    if size is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _summed(distinct, lambda x, weight: np.append(weight.sum(), weight @ x), "bigint")
    rows, sums = int(sums[0]), sums[1:]
    spread = covariance(distinct, rows, sums / rows)
    variances, components = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-variances, kind="stable")[:most]
    order = order[variances[order] > max(variances.max(), 0) * len(sums) * np.finfo(float).eps]
    return Whitening(rows, sums, components[:, order], variances[order], float(np.trace(spread)))


def identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    if not len(fit.variances):
        return 0.0
    mean = _summed(distinct, lambda x, weight: weight @ fit.apply(x), "double") / fit.rows
    return float(np.abs(covariance(distinct, fit.rows, mean, fit.apply) - np.eye(len(mean))).max())


def _deviations(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """Sum over dimensions of (rows * x - sums)^2; null where that is no 64-bit number."""
    rough = ((float(fit.rows) * x - fit.sums) ** 2).sum(1)
    if rough.max(initial=0) < 2.0**62:
        return ((fit.rows * x - fit.sums) ** 2).sum(1).tolist()
    exact = [sum((fit.rows * a - s) ** 2 for a, s in zip(row, fit.sums.tolist())) for row in x.tolist()]
    return [v if v < 1 << 63 else None for v in exact]


def whitened_vectors(distinct: DataFrame, fit: Whitening) -> DataFrame:
    """Key, number of rows, deviation from the mean and whitened components of each distinct vector."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                white = fit.apply(x)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
                columns = [batch["high"], batch["low"], batch["rows"], pa.array(_deviations(x, fit), pa.int64()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["high", "low", "rows", "deviation", "whitened"])

    return distinct.select("high", "low", "x", "rows").mapInArrow(whiten, f"{_KEY}, rows bigint, deviation bigint, whitened array<double>")


def whiten(spark: SparkSession, vectors: DataFrame, vector: str, most: int = 32, weights: str = "counts") -> tuple[DataFrame, Whitening, float]:
    """Adds `deviation` and `whitened` (up to `most` components) to every row of a table with integer vectors.

    All vectors need one length. Rows come back whole, repeated ones too. A column of the table that has a new one's name
    stays, and the new one gets underscores. Also gives the fit and its identity error.
    """
    distinct = stored(spark, distinct_vectors(vectors, vector, weights), "distinct-vectors")
    fit = fit_whitening(distinct, most)
    white = stored(spark, whitened_vectors(distinct, fit), "whitened-vectors")
    high, low = free_name(vectors, "high"), free_name(vectors, "low")
    keyed = vectors.select("*", *(k.alias(name) for k, name in zip(_keys(F.col(vector)), (high, low))))
    many = F.col("rows") * SHARED_BY >= (white.agg(F.sum("rows")).first()[0] or 1)
    results = [free_name(vectors, "deviation"), free_name(vectors, "whitened")]
    found = white.select("high", "low", "deviation", "whitened", many).toDF("_high", "_low", *results, "_many")
    same = (F.col(high) == F.col("_high")) & (F.col(low) == F.col("_low"))
    shared = F.broadcast(found.where("_many"))
    columns = [*vectors.columns, *results]
    usual = keyed.join(F.broadcast(found.where("_many").select("_high", "_low")), same, "left_anti")
    rows = keyed.join(shared, same).select(columns).unionByName(usual.join(found.where("NOT _many"), same).select(columns))
    return rows, fit, identity_error(distinct, fit)
