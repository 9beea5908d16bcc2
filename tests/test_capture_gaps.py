"""Alerts on silent series, against a replay of one midnight after the other."""

import datetime as dt
import random
import tempfile

import pytest

from macrolake.plans import streams
from macrolake.plans.loading import read_captures
from macrolake.schemas import CAPTURE
from macrolake.sources.tables import read_table
from macrolake.streaming.captures import capture_source
from macrolake.streaming.gaps import GapWatch

DAY = dt.timedelta(days=1)
ALLOWED = {"daily": 1, "weekly": 7, "monthly": 31, "quarterly": 92, "annual": 366, None: 1}


def replay(captures, frequencies):
    """Every midnight, every tracked series: `captures` are (series, captured, landed), `frequencies` by series."""
    landings = [landed for *_, landed in captures]
    midnight = dt.datetime.combine(min(landings).date() + DAY, dt.time())
    alerts = set()
    while midnight <= max(landings):
        for series, frequency in frequencies.items():
            known = [captured for s, captured, landed in captures if s == series and landed < midnight]
            if known and midnight - max(known) > ALLOWED[frequency] * DAY:
                alerts.add((midnight.date(), series, frequency, max(known), (midnight - max(known)).days))
        midnight += DAY
    return alerts


def found(watch):
    rows = [tuple(r) for r in watch.alerts().collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def tables(spark, frequencies):
    watchlist = spark.createDataFrame([(s, s, i) for i, s in enumerate(frequencies)], "series_id string, series_name string, position long")
    meta = spark.createDataFrame([(s, f) for s, f in frequencies.items() if f], "series_id string, frequency string")
    return watchlist, meta


def batch(spark, captures):
    rows = [(i, s, s, captured.date(), captured, 0, [], "", landed) for i, (s, captured, landed) in enumerate(captures)]
    return spark.createDataFrame(rows, CAPTURE)


@pytest.mark.parametrize("seed", range(3))
def test_alerts_of_landing_batches_equal_a_replay(spark, seed):
    """Made-up captures in order of landing, some late, repeated or at midnight; series without frequency or captures."""
    rng = random.Random(seed)
    frequencies = {"D": "daily", "W": "weekly", "M": "monthly", "NONE": None, "SILENT": "daily", "NEVER": "daily"}
    start, captures = dt.datetime(2024, 1, 3, 5), []
    for _ in range(40):
        captured = start + dt.timedelta(hours=rng.randint(0, 24 * 90))
        if rng.random() < 0.3:
            captured = dt.datetime.combine(captured.date(), dt.time())
        landed = captured + rng.choice([dt.timedelta(0), dt.timedelta(minutes=3), dt.timedelta(days=rng.randint(1, 20))])
        captures.append((rng.choice(["D", "D", "W", "M", "NONE", "UNTRACKED"]), captured, landed))
    captures += [("SILENT", start, start), captures[0]]
    captures.sort(key=lambda c: c[2])
    watch = GapWatch(spark, *tables(spark, frequencies), tempfile.mkdtemp(prefix="macrolake-test-"))
    cuts = [0, *sorted(rng.sample(range(1, len(captures)), 3)), len(captures)]
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        watch.process(batch(spark, captures[a:b]), number)
        watch.process(batch(spark, captures[a:b]), number)  # as after a restart that repeats the last batch
    expected = replay(captures, frequencies)
    assert any(series == "SILENT" for _, series, *_ in expected)
    assert found(watch) == expected


def test_exactly_the_allowed_age_raises_no_alert(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    watch = GapWatch(spark, *tables(spark, {"D": "daily", "X": "weekly"}), tempfile.mkdtemp(prefix="macrolake-test-"))
    watch.process(batch(spark, [("D", at(1), at(1)), ("X", at(4), at(4))]), 0)
    assert {(a.day, s, age) for a, s, _, _, age in found(watch)} == {(3, "D", 2), (4, "D", 3)}


def test_a_batch_that_died_before_its_commit_is_done_again(spark):
    at = lambda day: dt.datetime(2024, 1, day, 6)
    watch = GapWatch(spark, *tables(spark, {"D": "daily"}), tempfile.mkdtemp(prefix="macrolake-test-"))
    watch.process(batch(spark, [("D", at(1), at(1)), ("E", at(4), at(4))]), 0)
    before = found(watch)
    second = batch(spark, [("E", at(8), at(8))])
    commit, watch.store.commit = watch.store.commit, lambda *_: None
    watch.process(second, 1)
    assert found(watch) == before
    watch.store.commit = commit
    watch.process(second, 1)
    assert found(watch) == replay([("D", at(1), at(1)), ("E", at(8), at(8))], {"D": "daily"})


def test_a_restarted_stream_repeats_and_skips_nothing(spark, small_dir):
    watchlist, meta = read_table(spark, small_dir, "watchlist"), read_table(spark, small_dir, "series_meta")
    captures = read_captures(spark, small_dir)
    landing, root = (tempfile.mkdtemp(prefix="macrolake-test-") for _ in range(2))
    for number, part in enumerate(("landed_ts < '2024-05-20 12:00:00'", "landed_ts >= '2024-05-20 12:00:00'")):
        captures.where(part).write.parquet(f"{landing}/part{number}")
        watch = GapWatch(spark, watchlist, meta, f"{root}/state")
        watch.run(capture_source(spark, f"{landing}/*"), f"{root}/checkpoint")
    frequencies = {r.series_id: r.frequency for r in watch.watched.collect()}
    rows = [(r.series_id, r.captured_ts, r.landed_ts) for r in captures.select("series_id", "captured_ts", "landed_ts").distinct().collect()]
    expected = replay(rows, frequencies)
    assert found(watch) == expected
    assert {tuple(r) for r in streams.capture_gap_alerts(spark, small_dir).collect()} == expected
