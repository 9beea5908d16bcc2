"""What keeps jobs over captures within bounds when the tables are large: few shuffles, elements parsed once."""

import contextlib
import datetime as dt
import io
import pathlib
import random
from decimal import Decimal
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.operators import analytics, merge, observations
from macrolake.plans import loading
from macrolake.schemas import CAPTURE, FACT

DAY = dt.date(2024, 3, 1)
START = dt.datetime(2024, 3, 1, 6, tzinfo=dt.timezone.utc)


def document(number, elements, series="RATE", name="Rate", key="k"):
    at = START + dt.timedelta(hours=number)
    listed = [("2024-03-01", "2024-03-01", date, value) for date, value in elements]
    return (number, series, name, DAY, at, len(listed), listed, key, at + dt.timedelta(microseconds=7))


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_an_element_is_parsed_once_for_all_that_needs_it(spark):
    rows = spark.createDataFrame([document(1, [("2024-01-01", "4.2")])], CAPTURE)
    text = plan(observations.loadable(observations.parsed_observations(rows)))
    assert text.count("as date)") == 1


def test_finding_vintages_shuffles_elements_and_no_documents(spark):
    rows = spark.createDataFrame([document(1, [("2024-01-01", "4.2")])], CAPTURE)
    assert plan(analytics.revision_history(observations.loadable_elements(rows))).count("Exchange") == 1


def test_merging_ranks_elements_only_after_they_are_dealt_by_key(spark):
    rows = spark.createDataFrame([document(1, [("2024-01-01", "4.2")])], CAPTURE)
    text = plan(merge.last_two_per_key(observations.loadable_elements(rows), ["captured_ts", "capture_id", "position"]))
    assert text.count("Exchange") == 1 and "Sort" not in text[text.index("Exchange"):]


def test_vintages_equal_a_plain_replay(spark):
    draw = random.Random(3)
    dates = ["2024-01-01", "2024-02-01"]
    docs = [document(n, [(draw.choice(dates), draw.choice(["1", "2.0", "2"])) for _ in range(3)]) for n in range(40)]
    docs += docs[::5]  # delivered again
    elements = observations.loadable_elements(spark.createDataFrame(docs, CAPTURE))
    got = {(str(r.observation_date), r.vintage): (r.value, r.first_seen_ts, r.last_seen_ts, r.captures)
           for r in analytics.revision_history(elements).collect()}
    stamps = {r.capture_id: r.captured_ts for r in elements.select("capture_id", "captured_ts").distinct().collect()}
    expected = {}
    for date in dates:
        seen = [(d[0], Decimal(e[3])) for d in docs[:40] for e in d[6] if e[2] == date]
        for vintage, (value, run) in enumerate(groupby(seen, key=lambda x: x[1]), 1):
            ids = [n for n, _ in run]
            expected[date, vintage] = (value, stamps[ids[0]], stamps[ids[-1]], len(set(ids)))
    assert got == expected


ORDER = ["captured_ts", "capture_id"]


def drawn_documents(seed, count=60):
    """Documents invented for the test, most of which repeat the one before; some list a date twice or can't be loaded."""
    draw = random.Random(seed)
    elements, docs = {f"2024-0{m}-01": "1" for m in range(1, 6)}, []
    for number in range(count):
        elements[draw.choice(list(elements))] = draw.choice(["1", "1.0", "2", ".", None, "x"])
        listed = list(elements.items())
        if draw.random() < 0.15:
            listed += [(draw.choice(list(elements)), "3"), ("2024-1-1", "5"), (None, "6")]
        docs.append(document(number * 37, listed))
    return docs + docs[::7]  # delivered again


def test_what_neighbouring_documents_repeat_is_compared_only_at_its_ends(spark):
    rows = spark.createDataFrame([document(n, [("2024-01-01", "4.2"), ("2024-02-01", "5")]) for n in range(30)], CAPTURE)
    assert observations.turning_elements(rows, ORDER).count() == 4
    history = analytics.revision_history(observations.turning_elements(rows, ORDER)).collect()
    assert [(r.vintage, r.captures) for r in history] == [(1, 30)] * 2


def test_leaving_out_repeated_elements_changes_no_vintage_and_no_merge(spark):
    for seed in range(4):
        rows = spark.createDataFrame(drawn_documents(seed), CAPTURE)
        every, turning = observations.loadable_elements(rows), observations.turning_elements(rows, ORDER)
        assert turning.count() < every.count()
        assert sorted(analytics.revision_history(turning).collect()) == sorted(analytics.revision_history(every).collect())
        fact = spark.createDataFrame([("RATE", dt.date(2024, 1, 1), Decimal(9), DAY, START, False, None)], FACT)
        merged = [sorted(merge.merge_observations(fact, e, [*ORDER, "position"]).collect(), key=str) for e in (every, turning)]
        assert merged[0] == merged[1]


def test_documents_are_compared_as_one_text_each(spark):
    # made-up lists with control characters, empty and null elements, none, and no list at all
    odd = [("2024-01-01", "1\x01"), ("2024\x0101-01", "2"), ("", ""), (None, None), ("2024-02-01", " 3 ")]
    docs = [document(n, elements) for n, elements in enumerate([odd, [], [], [("2024-03-01", "3"), ("2024-04-01", "")]])]
    docs[2] = (*docs[2][:6], None, *docs[2][7:])
    rows = spark.createDataFrame(docs, CAPTURE)
    assert not any(isinstance(f.dataType, T.ArrayType) for f in observations.with_listed(rows).schema)
    found = observations.turning_elements(rows, ORDER).select("captured_ts", "position", "value").orderBy("captured_ts").collect()
    every = observations.loadable_elements(rows).select("captured_ts", "position", "value").orderBy("captured_ts").collect()
    assert len(found) == 2 and found == every


def test_no_task_compares_all_documents_of_a_series_captured_very_often(spark):
    rows = spark.createDataFrame([document(n, [("2024-01-01", str(n // 700)), ("2024-02-01", "5")]) for n in range(5000)], CAPTURE)
    every, turning = observations.loadable_elements(rows), observations.turning_elements(rows, ORDER)
    assert turning.agg(F.max("nth")).first()[0] < 1200
    assert turning.count() < 100
    assert sorted(analytics.revision_history(turning).collect()) == sorted(analytics.revision_history(every).collect())


def test_change_counts_equal_a_replay_of_the_days(spark):
    docs = [d[:3] + (DAY + dt.timedelta(days=n),) + d[4:] for n, d in enumerate(drawn_documents(5)[:60])]
    rows = spark.createDataFrame(docs, CAPTURE)
    state, expected = {"2024-01-01": Decimal(9)}, {}
    for doc in docs:
        loaded = {e[2]: Decimal(e[3]) for e in doc[6] if e[2] and len(e[2]) == 10 and e[3] not in (None, ".", "x")}
        inserted = sum(d not in state for d in loaded)
        revised = sum(d in state and state[d] != v for d, v in loaded.items())
        expected[doc[3]] = (inserted, revised, len(loaded) - inserted - revised)
        state |= loaded
    fact = spark.createDataFrame([("RATE", dt.date(2024, 1, 1), Decimal(9), DAY, START, False, None)], FACT)
    found = loading.load_change_counts(fact, loading.load_documents(rows))
    assert {r.load_date: (r.inserted, r.revised, r.rewritten) for r in found.collect()} == expected
    assert "SortAggregate" not in plan(merge.day_changes(fact, loading.load_batch(rows), "captured_date", "position"))


def test_the_quality_log_shuffles_no_lists(spark):
    rows = spark.createDataFrame([document(1, [("2024-01-01", "4.2")])], CAPTURE)
    text = plan(loading.quality_rows(loading.load_documents(observations.with_load_counts(rows)), START))
    assert "observations" not in text[:text.index("Exchange")]
