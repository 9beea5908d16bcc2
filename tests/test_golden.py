"""Golden cases for the modelling, parsing, merge, quality and data-test rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macrolake.operators import  merge, observations
from macrolake.schemas import CAPTURE, FACT

TS = dt.datetime(2024, 3, 1, 6, 0, 0)

# Month, value, then the expected 3-row mean, sahm value, signal, regime, mom %, yoy %, trend, status.
G1 = [
    ("2020-01", "4.0", 4.0, 0.00, False, "NORMAL", None, None, "FLAT", "NORMAL"),
    ("2020-02", "4.0", 4.0, 0.00, False, "NORMAL", 0.00, None, "FLAT", "NORMAL"),
    ("2020-03", "4.0", 4.0, 0.00, False, "NORMAL", 0.00, None, "FLAT", "NORMAL"),
    ("2020-04", "4.3", 4.1, 0.10, False, "WATCH", 7.50, None, "UP", "ABOVE_AVERAGE"),
    ("2020-05", "4.3", 4.2, 0.20, False, "WATCH", 0.00, None, "FLAT", "NORMAL"),
    ("2020-06", "4.3", 4.3, 0.30, False, "ELEVATED RISK", 0.00, None, "FLAT", "NORMAL"),
    ("2020-07", "4.5", 4.366667, 0.37, False, "ELEVATED RISK", 4.65, None, "UP", "ABOVE_AVERAGE"),
    ("2020-08", "4.5", 4.433333, 0.43, False, "ELEVATED RISK", 0.00, None, "FLAT", "ABOVE_AVERAGE"),
    ("2020-09", "4.5", 4.5, 0.50, True, "RECESSION SIGNAL", 0.00, None, "FLAT", "ABOVE_AVERAGE"),
    ("2020-10", "4.49", 4.496667, 0.50, False, "ELEVATED RISK", -0.22, None, "DOWN", "NORMAL"),
    ("2020-11", "4.2", 4.396667, 0.40, False, "ELEVATED RISK", -6.46, None, "DOWN", "NORMAL"),
    ("2020-12", "4.2", 4.296667, 0.30, False, "WATCH", 0.00, None, "FLAT", "NORMAL"),
    ("2021-01", "4.2", 4.2, 0.20, False, "WATCH", 0.00, 5.00, "FLAT", "NORMAL"),
    ("2021-02", "4.2", 4.2, 0.20, False, "WATCH", 0.00, 5.00, "FLAT", "NORMAL"),
    ("2021-03", "4.2", 4.2, 0.00, False, "NORMAL", 0.00, 5.00, "FLAT", "NORMAL"),
]


def fact_rows(spark, series_id, values, flag="PASSED"):
    rows = [
        (series_id, dt.date.fromisoformat(d + "-01") if len(d) == 7 else dt.date.fromisoformat(d), Decimal(v),
         TS.date(), TS, False, flag)
        for d, v in values
    ]
    return spark.createDataFrame(rows, FACT)


def meta(spark, ids):
    return spark.createDataFrame([(i, f"name {i}", "Monthly", "Percent", "src") for i in ids],
                                 "series_id string, series_name string, frequency string, units string, source string")


# Two-row series: first value, second value, then mom %, trend and status of the second row.
G2 = [
    ("0", "5", None, "FLAT", "ABOVE_AVERAGE"),
    ("-2", "-1", -50.00, "DOWN", "ABOVE_AVERAGE"),
    ("-10", "-10", 0.00, "FLAT", "ABOVE_AVERAGE"),
    ("100000", "100001", 0.00, "FLAT", "NORMAL"),
    ("40", "7.31", -81.73, "DOWN", "BELOW_AVERAGE"),
    ("95", "105", 10.53, "UP", "NORMAL"),
    ("105", "95", -9.52, "DOWN", "NORMAL"),
]


def capture_frame(spark, captures):
    """Captures as (capture_id, series_id, captured_ts, [(date, value), ...])."""
    rows = [
        (cid, sid, "name", ts.date(), ts, len(obs) if obs is not None else None,
         None if obs is None else [("x", "x", d, v) for d, v in obs],
         f"raw/indicators/{ts:%Y/%m/%d}/{sid}_{ts:%Y-%m-%d}.json", ts)
        for cid, sid, ts, obs in captures
    ]
    return spark.createDataFrame(rows, CAPTURE)


# Raw text made up for the test: values and dates that must load or be skipped for a given reason.
G3 = [
    ("4.2", "2024-01-01", None), (" 4.2 ", "2024-01-01", None), ("1e3", "2024-01-01", None),
    ("+5", "2024-01-01", None), (".5", "2024-01-01", None), ("4.2e0", "2024-01-01", None),
    (".", "2024-01-01", "missing"), ("", "2024-01-01", "missing"), (None, "2024-01-01", "missing"),
    (" ", "2024-01-01", "not_numeric"), ("abc", "2024-01-01", "not_numeric"), ("1,000", "2024-01-01", "not_numeric"),
    ("1.5d", "2024-01-01", "not_numeric"), ("NaN", "2024-01-01", "not_numeric"), ("inf", "2024-01-01", "not_numeric"),
    ("1_000", "2024-01-01", "not_numeric"), ("1e30", "2024-01-01", "not_numeric"), ("-", "2024-01-01", "not_numeric"),
    ("#N/A", "2024-01-01", "not_numeric"), ("1", "2024-02-30", "bad_date"), ("1", "2024", "bad_date"),
    ("1", None, "bad_date"), ("1", "03/01/2024", "bad_date"), ("1", "2024-13-01", "bad_date"),
]


def test_g3_raw_values(spark):
    caps = capture_frame(spark, [(1, "A", TS, [(d, v) for v, d, _ in G3])])
    got = observations.parsed_observations(caps).orderBy("position").collect()
    assert [r.skip_reason for r in got] == [reason for *_, reason in G3]
    assert got[1].value == Decimal("4.200000") and got[2].value == Decimal("1000.000000")
    assert all((r.value is None) == (r.skip_reason is not None) for r in got)


# Successive loads of one key: capture day, raw value, then stored value, stored capture day, revised flag.
G4 = [
    (1, "100", "100", 1, False),
    (2, "101", "101", 2, True),
    (3, ".", "101", 2, True),
    (4, "101", "101", 4, False),
    (1, "100", "100", 1, True),
]


def _load(spark, fact, caps, order):
    parsed = observations.loadable(observations.parsed_observations(caps))
    return merge.merge_observations(fact, parsed, order)


def test_g4_successive_loads_and_batch_equals_sequential(spark):
    stored = spark.createDataFrame([("K", dt.date(2024, 1, 1), None, None, None, None, "FAILED")], FACT)
    fact = stored
    for i, (day, raw, value, cap_day, revised) in enumerate(G4, start=1):
        ts = dt.datetime(2024, 3, day, 6)
        fact = _load(spark, fact, capture_frame(spark, [(i, "S", ts, [("2024-02-01", raw)])]),
                     ["captured_ts", "capture_id", "position"])
        fact = spark.createDataFrame(fact.collect(), FACT)
        row = fact.where(F.col("series_id") == "S").collect()[0]
        assert (row.value, row.captured_date.day, row.is_revised) == (Decimal(value), cap_day, revised)
        assert row.quality_flag == "PASSED"
        assert fact.where(F.col("series_id") == "K").collect()[0].quality_flag == "FAILED"
    batch = capture_frame(spark, [(i, "S", dt.datetime(2024, 3, d, 6), [("2024-02-01", raw)])
                                  for i, (d, raw, *_) in enumerate(G4[:4], start=1)])
    row = _load(spark, stored, batch, ["captured_ts", "capture_id", "position"]).where(
        F.col("series_id") == "S").collect()[0]
    assert (row.value, row.captured_date.day, row.is_revised) == (Decimal("101"), 4, False)


def test_redelivered_copies_never_pose_as_revisions(spark):
    first = (1, "S", dt.datetime(2024, 3, 1, 6), [("2024-02-01", "100")])
    second = (2, "S", dt.datetime(2024, 3, 2, 6), [("2024-02-01", "101")])
    caps = capture_frame(spark, [first, second, second])
    empty = spark.createDataFrame([], FACT)
    row = _load(spark, empty, caps, ["captured_ts", "capture_id", "position"]).collect()[0]
    assert (row.value, row.is_revised) == (Decimal("101"), True)


# Quality score cases: passed, total, score, status.
G5 = [(99, 100, 99.0, "PASSED"), (98, 99, 98.99, "WARNING"), (24749, 25000, 99.0, "PASSED"),
      (1, 32, 3.12, "WARNING"), (0, 0, 0.0, "WARNING")]


def test_g5_quality_score(spark):
    df = spark.createDataFrame([(p, t) for p, t, *_ in G5], "passed_records long, total_records long")
    got = observations.with_quality(df).collect()
    assert [(r.quality_score, r.status) for r in got] == [(s, st) for *_, s, st in G5]


def test_empty_and_null_lists_score_zero(spark):
    caps = capture_frame(spark, [(1, "A", TS, []), (2, "B", TS, None)])
    got = {r.capture_id: r for r in observations.capture_quality(caps).collect()}
    assert got[1].total_records == 0 and got[1].quality_score == 0.0 and got[1].status == "WARNING"
    assert got[2].total_records == 0 and got[2].failed_records == 0
