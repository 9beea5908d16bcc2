"""Recession-regime changes that captures cause, on small hand-made rows."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

import pytest

from macrolake.streaming.captures import regime_changes


def test_the_largest_values_of_the_fact_table_are_replayed(spark):
    jan, feb, at = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.datetime(2024, 3, 1)
    base = spark.createDataFrame(
        [("URATE", jan, Decimal("4"), "PASSED")],
        "series_id string, observation_date date, value decimal(20,6), quality_flag string",
    )
    elements = spark.createDataFrame(
        [("URATE", at, 1, 0, feb, Decimal("10000000000000"))],
        "series_id string, landed_ts timestamp, capture_id bigint, position int, observation_date date, value decimal(20,6)",
    )
    rows = regime_changes(base, elements, ["URATE"]).collect()
    assert [(r.capture_id, r.observation_date) for r in rows] == [(1, feb)]


def labels_by_date(state):
    """Signal, regime and value of each staged date, computed one date at a time with exact fractions."""
    dates = sorted(d for d, (value, passed) in state.items() if passed and value is not None)
    labels = {}
    for i, date in enumerate(dates):
        values = [Fraction(state[d][0]) for d in dates[max(0, i - 11) : i + 1]]
        gap = sum(values[-3:]) / len(values[-3:]) - min(values)
        regime = next(
            (name for bound, name in ((5, "RECESSION SIGNAL"), (3, "ELEVATED RISK"), (1, "WATCH")) if 10 * gap >= bound),
            "NORMAL",
        )
        labels[date] = (2 * gap >= 1, regime, int(gap * 100 + Fraction(1, 2)) / 100)
    return labels


def replayed(stored, elements):
    """Applies captures one after the other and computes every label again after each."""
    state = {date: (value, flag == "PASSED") for _, date, value, flag in stored}
    before, changes = labels_by_date(state), []
    for capture, rows in groupby(sorted(elements, key=lambda r: r[1:4]), key=lambda r: r[1:3]):
        for *_, date, value in rows:
            state[date] = (value, state.get(date, (None, True))[1])
        after = labels_by_date(state)
        changes += [(capture[1], d, *new) for d, new in after.items() if before.get(d, ())[:2] != new[:2]]
        before = after
    return sorted(changes)


@pytest.mark.parametrize("seed", range(3))
def test_changes_equal_a_replay_of_one_capture_after_the_other(spark, seed):
    """Made-up series with gaps that fill later, repeated dates in a capture, null values and failed flags."""
    rng = random.Random(seed)
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(40)]
    value = lambda: Decimal(rng.randint(38, 48)) / 10
    stored = [
        ("URATE", d, value() if rng.random() < 0.9 else None, rng.choice(["PASSED"] * 6 + ["FAILED", None]))
        for d in rng.sample(months, 15)
    ]
    elements = [
        ("URATE", dt.datetime(2024, 1, 1 + capture // 2), capture, position, rng.choice(months), value())
        for capture in range(25)
        for position in range(rng.randint(1, 6))
    ]
    base = spark.createDataFrame(
        stored, "series_id string, observation_date date, value decimal(20,6), quality_flag string"
    )
    loaded = spark.createDataFrame(
        elements + [("OTHER", *row[1:]) for row in elements],
        "series_id string, landed_ts timestamp, capture_id bigint, position int, observation_date date, value decimal(20,6)",
    )
    expected = replayed(stored, elements)
    assert expected
    assert sorted(tuple(r) for r in regime_changes(base, loaded, ["URATE"]).collect()) == expected
