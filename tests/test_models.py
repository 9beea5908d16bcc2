"""Models as views or tables, the dashboard at past instants, and the activity index."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from macrolake.operators import activity
from macrolake.plans import analysis


def test_the_activity_index_is_the_first_principal_component(spark, small_dir):
    rollup = {(r.series_id, r.month_start): r.last_value for r in analysis.monthly_rollup(spark, small_dir).collect()}
    before = lambda m: (m - dt.timedelta(days=1)).replace(day=1)
    changes = {}
    for (series, month), value in rollup.items():
        if (series, before(month)) in rollup:
            changes.setdefault(series, {})[month] = float(value - rollup[series, before(month)])
    changes = {s: c for s, c in changes.items() if len(set(c.values())) > 1}
    months = sorted({m for c in changes.values() for m in c})
    matrix = np.zeros((len(months), len(changes)))
    for column, own in enumerate(changes.values()):
        values = np.array(list(own.values()))
        matrix[[months.index(m) for m in own], column] = (values - values.mean()) / values.std()
    left, strengths, _ = np.linalg.svd(matrix, full_matrices=False)
    index = left[:, 0] * np.sqrt(len(months))
    if index @ matrix[:, list(changes).index("URATE")] > 0:
        index = -index
    found = analysis.activity_index(spark, small_dir).orderBy("month_start").collect()
    assert [r.month_start for r in found] == months
    assert [r.series_count for r in found] == [sum(m in c for c in changes.values()) for m in months]
    assert np.allclose([r.activity_index for r in found], index, atol=1e-8)
    assert found[0].explained_share == pytest.approx(strengths[0] ** 2 / (strengths**2).sum())


def test_series_without_movement_give_no_index(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 5)]
    rows = [("FLAT", m, i) for i, m in enumerate(months)] + [("SHORT", months[0], 1), ("SHORT", months[1], 5)]
    monthly = spark.createDataFrame(rows, "series_id string, month_start date, last_value int")
    assert activity.activity_index(monthly).count() == 0
    moving = spark.createDataFrame([*rows, *(("URATE", m, i * i) for i, m in enumerate(months))], monthly.schema)
    found = activity.activity_index(moving).orderBy("month_start").collect()
    assert [(r.month_start.month, r.series_count, round(r.activity_index, 9), r.explained_share) for r in found] == [(2, 1, 1.0, 1.0), (3, 1, -1.0, 1.0)]
