"""Whitened embeddings against a plain numpy version over all rows."""

import math
import os
import random

import numpy as np
import pytest

from macrolake.llm import queries
from macrolake.llm.whitening import as_integers, whiten

SCHEMA = "vec_id bigint, embedding array<float>, high string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: a third are one and the same, some repeat, and some can't be used."""
    draw = random.Random(2)
    vectors = [[draw.gauss(0, 1 + i) + (i == 2) * 5 for i in range(6)] for _ in range(300)]
    vectors += [vectors[0]] * 150 + vectors[10:20]
    vectors += [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [0.5, -0.5]]
    return [(i, v, "own") for i, v in enumerate(vectors)]


def plain(rows, weights):
    kept = [(i, np.array([*v, *[0.0] * (6 - len(v))], np.float32)) for i, v, _ in rows
            if v is not None and None not in v and np.isfinite(v).all()]
    x = np.floor(np.array([v for _, v in kept], float) * 64).astype(int) + 1_000_000
    fit = x if weights == "counts" else np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    return [i for i, _ in kept], x, fit, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("weights", ["counts", "one"])
def test_equals_a_plain_version(spark, rows, weights):
    out, fit, error = whiten(spark, as_integers(spark.createDataFrame(rows, SCHEMA), "embedding"), "embedding", 4, weights)
    ids, x, fitted, values, vectors = plain(rows, weights)
    assert fit.rows == len(fitted) and error < 1e-9
    assert np.allclose(fit.variances, values[:4]) and math.isclose(fit.total_variance, values.sum())
    got = {r.vec_id: r for r in out.collect()}
    assert sorted(got) == ids and out.count() == len(ids)
    want = (x - fitted.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    white = np.array([got[i].whitened for i in ids])
    sign = np.sign((white * want).sum(0))
    assert np.allclose(white, want * sign, atol=1e-8)
    exact = ((len(fitted) * x - fitted.sum(0)) ** 2).sum(1)
    assert [got[i].deviation for i in ids] == exact.tolist()
    assert {r.high for r in got.values()} == {"own"}


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(spark, vectors):
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    out, fit, error = whiten(spark, as_integers(table, "embedding"), "embedding")
    got = out.collect()
    assert len(got) == sum(v is not None for v in vectors)
    assert all(r.whitened == [] and r.deviation == 0 for r in got) and error == 0


def test_deviations_too_large_for_a_number_are_null(spark):
    table = spark.createDataFrame([(0, [3e38], ""), (1, [-3e38], ""), (2, [0.0], "")], SCHEMA)
    out, _, _ = whiten(spark, as_integers(table, "embedding"), "embedding")
    assert {r.vec_id: r.deviation for r in out.collect()} == {0: None, 1: None, 2: 0}


def test_report_of_a_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = queries.whitened_embeddings(spark, folder).toPandas()
    n = spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert len(got) == 32 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert sorted(set(got.component)) == [*range(1, 33)]
    by = got.groupby("component")
    assert np.allclose(by.whitened.mean(), 0) and np.allclose(by.whitened.var(ddof=0), 1)
    assert (np.diff(by.explained.first()) <= 0).all() and by.explained.first().sum() < 1
