"""Reports on stored tables: hand-worked cases, and plain Python over the small tables."""

import datetime as dt
import os
import tempfile
from bisect import bisect_right
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from macrolake.operators import analytics, profiles, staging, withdrawals
from macrolake.operators.dimension import series_dimension
from macrolake.plans import analysis, capturing, loading, modelling
from macrolake.schemas import CAPTURE, FACT
from macrolake.sources.tables import read_table

NOON = dt.datetime(2024, 3, 1, 12)


def day(text):
    return dt.date.fromisoformat(text)


def facts(spark, rows):
    """Stored rows from (series, date, value)."""
    return spark.createDataFrame(
        [(s, day(d), None if v is None else Decimal(v), NOON.date(), NOON, False, "PASSED") for s, d, v in rows], FACT
    )


def documents(spark, rows):
    """Captures from (capture id, series, capture time, elements, file key)."""
    return spark.createDataFrame(
        [(i, s, s, t.date(), t, len(e), [("", "", d, v) for d, v in e], key, t) for i, s, t, e, key in rows], CAPTURE
    )


# ---------------------------------------------------------------------------
# Changes of the dashboard


# ---------------------------------------------------------------------------
# Series dimension


def test_spellings_of_one_id_become_one_row(spark):
    """Made-up registrations: repeated, differently spelled, without a name, and untracked ones."""
    tracked = spark.createDataFrame([("A", "Alpha", 1), ("B", "Beta ", 2), ("C", "Gamma", 3)], "series_id string, series_name string, position long")
    at = lambda n: dt.datetime(2024, 1, n)
    rows = [
        ("A", "old", "Daily", None, "x", at(1)), ("A", "new", "Weekly", None, "x", at(2)), ("a ", "newest", "Annual", None, "x", at(9)),
        ("b", None, "Daily", "u", "x", at(3)), ("b ", "no date", "Daily", "u", "x", None),
        (" z", "second", None, None, "x", at(5)), ("Z", "first", None, None, None, at(5)), ("z", "old", None, None, None, at(1)),
    ]
    meta = spark.createDataFrame(rows, "series_id string, series_name string, frequency string, units string, source string, last_updated timestamp")
    found = sorted(tuple(r) for r in series_dimension(tracked, meta).collect())
    assert found == [
        (" z", "second", None, None, "x"), ("A", "new", "Weekly", None, "x"), ("B", "Beta ", "Daily", "u", "x"), ("C", "Gamma", None, None, None),
    ]


# ---------------------------------------------------------------------------
# Withdrawn values, revision lags, the landing area


def test_withdrawn_values_lie_within_the_newest_document(spark):
    stored = [("S", f"2024-01-{d:02d}", str(d)) for d in range(1, 10)] + [("S", "2024-01-10", None), ("OTHER", "2024-01-05", "1")]
    elements = [
        ("2024-01-08", "."), ("2024-01-07", "oops"), ("2024-01-06", "."), ("2024-01-06", "6"), ("2024-01-05", None),
        ("2024-01-02", "2"), ("2024-01-44", "9"), ("2024-01-03", ""), ("2024-01-03", "."),
    ]
    docs = [(1, "S", NOON, [("2024-01-01", "1")], ""), (2, "S", NOON, elements, ""), (2, "S", NOON, elements, ""),
            (3, "S", NOON + dt.timedelta(days=1), [("someday", "1")], ""), (4, "OTHER", NOON, [], "")]
    found = withdrawals.withdrawn_observations(facts(spark, stored), documents(spark, docs)).collect()
    assert {(r.observation_date.day, r.reason, r.capture_id) for r in found} == {(8, "missing", 2), (5, "missing", 2), (3, "missing", 2), (4, "absent", 2)}
    assert {r.series_id for r in found} == {"S"} and len(found) == 4


def test_withdrawn_values_of_the_small_tables(spark, small_dir):
    newest, spans = {}, {}
    parsed = analysis.ob.parsed_observations(loading.read_captures(spark, small_dir)).where("observation_date IS NOT NULL").collect()
    for r in parsed:
        newest[r.series_id] = max(newest.get(r.series_id, ()), (r.captured_ts, r.capture_id))
    reported = defaultdict(list)
    for r in parsed:
        if r.capture_id == newest[r.series_id][1]:
            reported[r.series_id, r.observation_date].append(r.skip_reason)
            low, high = spans.get(r.series_id, (r.observation_date,) * 2)
            spans[r.series_id] = min(low, r.observation_date), max(high, r.observation_date)
    expected = set()
    for r in loading.read_fact(spark, small_dir).where("value IS NOT NULL").collect():
        if r.series_id in spans and spans[r.series_id][0] <= r.observation_date <= spans[r.series_id][1]:
            reasons = reported.get((r.series_id, r.observation_date), [])
            if all(x == "missing" for x in reasons):
                expected.add((r.series_id, r.observation_date, r.value, "missing" if reasons else "absent", newest[r.series_id][1]))
    assert {tuple(r) for r in analysis.withdrawn_observations(spark, small_dir).collect()} == expected


def test_revision_lags_are_lags_that_occur(spark):
    rows = []
    for i, lag in enumerate([10, 20, 30, 40]):
        date = dt.date(2024, 1, 1 + i)
        seen = dt.datetime.combine(date, dt.time(23)) + dt.timedelta(days=lag)
        rows += [("S", date, 1, seen - dt.timedelta(days=5)), ("S", date, 2, seen)]
    rows += [("S", dt.date(2024, 2, 1), 1, NOON), ("T", dt.date(2024, 2, 1), 1, NOON)]
    rows += [("EARLY", dt.date(2024, 3, 5), 1, NOON), ("EARLY", dt.date(2024, 3, 5), 2, NOON)]
    history = spark.createDataFrame(rows, "series_id string, observation_date date, vintage int, first_seen_ts timestamp")
    found = {r[0]: tuple(r[1:]) for r in analytics.revision_lag_profile(history).collect()}
    assert found == {"S": (5, 4, 20, 40, 40), "T": (1, 0, None, None, None), "EARLY": (1, 1, -4, -4, -4)}


def test_revision_lags_of_the_small_tables(spark, small_dir):
    last, lags = {}, defaultdict(list)
    for r in analysis.revision_history(spark, small_dir).collect():
        last[r.series_id, r.observation_date] = max(last.get((r.series_id, r.observation_date), (0,)), (r.vintage, r.first_seen_ts))
    for (series, date), (vintage, seen) in last.items():
        lags[series].append((seen.date() - date).days if vintage > 1 else None)
    expected = set()
    for series, all_lags in lags.items():
        known = sorted(x for x in all_lags if x is not None)
        at = [next((x for i, x in enumerate(known, 1) if 100 * i >= p * len(known)), None) for p in (50, 90, 100)]
        expected.add((series, len(all_lags), len(known), *at))
    assert {tuple(r) for r in analysis.revision_lag_profile(spark, small_dir).collect()} == expected


def test_reconciliation_loses_no_key_of_the_small_tables(spark, small_dir):
    found = capturing.landing_reconciliation(spark, small_dir).collect()
    captured = {r.file_key for r in read_table(spark, small_dir, "captures").select("file_key").collect()}
    keys = read_table(spark, small_dir, "landing_listing").select("object_key")
    listed = {r[0] for r in keys.collect() if r[0].startswith("raw/indicators/2") and r[0].endswith(".json") and "pipeline_summary" not in r[0]}
    assert len(found) == len({r.file_key for r in found})
    assert {r.file_key for r in found if r.issue == "no_document"} == listed - captured
    assert {r.file_key for r in found if r.issue == "no_object"} == captured - listed


# ---------------------------------------------------------------------------
# Lookups by date


def test_each_row_takes_the_latest_regime_on_or_before_it(spark, small_dir):
    regimes = sorted((r.observation_date, r.economic_regime) for r in modelling.recession_indicator(spark, small_dir).collect())
    dates, groups = [d for d, _ in regimes], defaultdict(list)
    for r in modelling.period_changes(spark, small_dir).collect():
        at = bisect_right(dates, r.observation_date)
        groups[r.series_id, regimes[at - 1][1] if at else "UNKNOWN"].append((r.mom_change_pct, r.yoy_change_pct))
    found = analysis.regime_series_profile(spark, small_dir).collect()
    assert {(r.series_id, r.economic_regime) for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        rows = groups[r.series_id, r.economic_regime]
        moms, yoys = ([Fraction(str(x[i])) for x in rows if x[i] is not None] for i in (0, 1))
        assert r.observations == len(rows)
        for mean, values in ((r.mean_mom_change_pct, moms), (r.mean_yoy_change_pct, yoys)):
            assert mean == (pytest.approx(float(sum(values) / len(values)), rel=1e-12) if values else None)
        assert r.rising_share == (sum(v > 0 for v in moms) / len(moms) if moms else None)


def test_without_the_target_series_all_regimes_are_unknown(spark):
    staged = staging.stage_observations(facts(spark, [("S", "2024-01-01", "1"), ("S", "2024-02-01", "2")]))
    assert [tuple(r) for r in profiles.regime_series_profile(staged).collect()] == [("S", "UNKNOWN", 2, 100.0, None, 1.0)]


def rounded(x):
    return float((Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_constant_prices(spark, small_dir):
    prices = {r.observation_date: r.observation_value for r in modelling.staged(spark, small_dir).where("series_id = 'CPIU'").collect()}
    dates, latest = sorted(prices), Fraction(prices[max(prices)])
    dollars = {r.series_id for r in read_table(spark, small_dir, "series_meta").collect() if "dollars" in (r.units or "").lower()}
    series = defaultdict(list)
    for r in modelling.staged(spark, small_dir).orderBy("series_id", "observation_date").collect():
        if r.series_id in dollars:
            series[r.series_id].append(r)
    found = {(r.series_id, r.observation_date): r for r in analysis.constant_price_values(spark, small_dir).collect()}
    assert len(found) == sum(map(len, series.values())) > 0
    for rows in series.values():
        values = []
        for r in rows:
            at, got = bisect_right(dates, r.observation_date), found[r.series_id, r.observation_date]
            price = prices[dates[at - 1]] if at else None
            values.append(Fraction(r.observation_value) * latest / Fraction(price) if price else None)
            then = values[-13] if len(values) > 12 else None
            assert got.price_level == price
            assert got.constant_value == (None if values[-1] is None else pytest.approx(float(values[-1]), rel=1e-12))
            expected = rounded((values[-1] - then) / then * 100) if values[-1] is not None and then else None
            assert got.constant_yoy_change_pct == expected


def test_values_since_the_latest_price_stay_as_they_are(spark):
    rows = [("CPIU", "2020-01-01", "3"), ("CPIU", "2020-06-01", "7"), ("USD", "2019-12-01", "10"), ("USD", "2020-05-31", "0.1"), ("USD", "2021-01-01", "0.3")]
    meta = spark.createDataFrame([("USD", "Millions of DOLLARS"), ("USD", None), ("CPIU", "Index")], "series_id string, units string")
    found = profiles.constant_price_values(staging.stage_observations(facts(spark, rows)), meta).orderBy("observation_date").collect()
    assert [r.constant_value for r in found] == [None, pytest.approx(0.7 / 3), 0.3]
    assert [r.price_level for r in found] == [None, 3, 7]
