"""Job properties: stepwise loads equal one merge, restarts, round trips, streams."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from macrolake.functions import parsing
from macrolake.operators import analytics, merge, observations, responses
from macrolake.plans import capturing, loading, streams
from macrolake.schemas import FACT_COLUMNS
from macrolake.sources.store import StateStore
from macrolake.streaming import captures as cs


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def fresh():
    return tempfile.mkdtemp(prefix="macrolake-test-")


def test_day_by_day_backfill_equals_one_merge(spark, small_dir):
    fact, caps = loading.read_fact(spark, small_dir), loading.read_captures(spark, small_dir)
    days = loading.capture_days(caps)[:6]
    one = loading.run_backfill(spark, fact, caps, fresh(), days[0], days[-1])
    daily = loading.run_backfill(spark, fact, caps, fresh(), days[0], days[-1], days_per_step=1)
    assert daily.commits().count() == len(days)
    assert same_rows(loading.backfilled_fact(one, fact), loading.backfilled_fact(daily, fact))


def test_restart_after_a_partial_write_equals_an_uninterrupted_run(spark, small_dir):
    fact, caps = loading.read_fact(spark, small_dir), loading.read_captures(spark, small_dir)
    days = loading.capture_days(caps)
    root = fresh()
    loading.run_backfill(spark, fact, caps, root, days_per_step=120, stop_after=days[150], run_ts="2025-01-01")
    store = StateStore(spark, root)
    committed = store.commits().count()
    # A step that died mid-write: its fact folder and log rows exist but no commit marker.
    fact.limit(3).write.mode("overwrite").parquet(store.fact_path(loading.step_name(committed)))
    resumed = loading.run_backfill(spark, fact, caps, root, days_per_step=120, run_ts="2025-01-01")
    assert resumed.commits().count() > committed
    whole = loading.run_backfill(spark, fact, caps, fresh(), run_ts="2025-01-01")
    assert same_rows(loading.backfilled_fact(resumed, fact), loading.backfilled_fact(whole, fact))
    log = resumed.read_quality_log()
    assert log.count() == log.distinct().count()
    expected = loading.quality_run_log(spark, small_dir, run_ts="2025-01-01")
    assert same_rows(log.select(*expected.columns), expected)


def test_backfill_fact_rows_match_load_totals(spark, small_dir):
    totals = loading.load_totals_job(spark, small_dir).orderBy("load_date").collect()
    final = loading.backfill_load(spark, small_dir).count()
    assert totals[-1].fact_rows == final
    assert all(a.fact_rows <= b.fact_rows for a, b in zip(totals, totals[1:]))


def test_capture_json_round_trip_is_lossless(spark, small_dir):
    back = capturing.capture_json_roundtrip(spark, small_dir, fresh())
    source = observations.unique_captures(loading.read_captures(spark, small_dir), back.columns)
    assert same_rows(back, source)


def test_stream_in_two_runs_equals_the_batch_merge(spark, small_dir):
    caps = loading.read_captures(spark, small_dir)
    landing, root = fresh(), fresh()
    ordered = caps.withColumn("_part", F.when(F.col("landed_ts") < F.lit("2024-07-01"), 0).otherwise(1))
    ordered.where("_part = 0").drop("_part").write.parquet(f"{landing}/part0")
    fact = loading.read_fact(spark, small_dir)
    loader = cs.StreamLoader(spark, fact, f"{root}/state")
    loader.run(cs.capture_source(spark, f"{landing}/*"), f"{root}/checkpoint")
    ordered.where("_part = 1").drop("_part").write.parquet(f"{landing}/part1")
    loader.run(cs.capture_source(spark, f"{landing}/*"), f"{root}/checkpoint")
    parsed = observations.parse_elements(observations.flatten_captures(
        cs.first_arrivals(caps), keep=("landed_ts",)))
    batch = observations.loadable(parsed)
    expected = merge.merge_observations(fact, batch, cs.ARRIVAL_ORDER)
    assert same_rows(loader.current_fact().select(*FACT_COLUMNS), expected)
    assert loader.applied_ids().count() == caps.select("capture_id").distinct().count()


def test_streams_read_a_folder_of_part_files(spark, small_dir):
    folder = fresh()
    loading.read_captures(spark, small_dir).repartition(3).write.parquet(f"{folder}/captures.parquet")
    loading.read_fact(spark, small_dir).write.parquet(f"{folder}/fact_observations.parquet")
    for job in (streams.hourly_capture_counts_stream, streams.capture_stream_quality, streams.capture_stream_load):
        whole = job(spark, small_dir)
        assert whole.count() > 0
        assert same_rows(job(spark, folder), whole)


def test_loads_go_on_from_the_last_commit(spark, small_dir):
    fact, caps = loading.read_fact(spark, small_dir), loading.read_captures(spark, small_dir)
    root, both, (first, next_day) = fresh(), fresh(), loading.capture_days(caps)[:2]
    loading.daily_load(spark, small_dir, first, root)
    second = loading.daily_load(spark, small_dir, next_day, root)
    store = loading.run_backfill(spark, fact, caps, both, first, next_day)
    assert same_rows(second, loading.backfilled_fact(store, fact))
    before = StateStore(spark, root).read_quality_log().count()
    again = loading.daily_load(spark, small_dir, next_day, root)
    log = StateStore(spark, root).read_quality_log()
    assert log.count() == before + log.where(F.col("run_date") == next_day).count() / 2
    report = loading.load_report(StateStore(spark, root)).orderBy("step").collect()
    assert len(report) == 3 and report[-1].fact_rows == again.count() and report[0].files_found > 0


def test_a_new_day_and_another_step_size_repeat_nothing(spark, small_dir):
    fact, caps = loading.read_fact(spark, small_dir), loading.read_captures(spark, small_dir)
    days, root = loading.capture_days(caps)[:5], fresh()
    loading.run_backfill(spark, fact, caps, root, days[0], days[3], days_per_step=2)
    store = loading.run_backfill(spark, fact, caps, root, days[0], days[4], days_per_step=3)
    log = store.read_quality_log()
    assert log.count() == log.select("run_date", "series_id").distinct().count()
    whole = loading.run_backfill(spark, fact, caps, fresh(), days[0], days[4])
    assert same_rows(loading.backfilled_fact(store, fact), loading.backfilled_fact(whole, fact))


def test_the_quality_log_grows_with_each_run(spark, small_dir):
    root = fresh()
    once = loading.quality_run_log(spark, small_dir, state_root=root).count()
    assert loading.quality_run_log(spark, small_dir, state_root=root).count() == 2 * once > 0


def _changes(spark, series):
    rows = [(s, dt.date(2020 + i // 12, i % 12 + 1, 1), v) for s, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, observation_date date, mom_change_pct double")


def test_constant_and_short_series_stay_in_the_analytics(spark):
    moving = [float(i % 5) for i in range(24)]
    changes = _changes(spark, {"T": moving, "SAME": moving, "FLAT": [0.1] * 24, "SHORT": [1.0, 2.0]})
    found = {r.series_id: r.correlation for r in analytics.cross_series_correlation(changes, "T").collect()}
    assert found["FLAT"] is None and abs(found["SAME"] - 1) < 1e-9
    groups = {r.series_id: r.cluster for r in analytics.series_clustering(changes, k=2).collect()}
    assert set(groups) == {"T", "SAME", "FLAT", "SHORT"}
    assert groups["FLAT"] == groups["SHORT"] == analytics.UNGROUPED != groups["T"] == groups["SAME"]


def test_text_that_only_looks_like_a_value_date_or_object(spark):
    values = ["1e-999999999", "1e999999999", "0e999999999", " 4.2 ", "4.2x", "-5e-1"]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(parsing.parse_value(F.col("v")).alias("x")).collect()
    assert [None if r.x is None else float(r.x) for r in got] == [0.0, None, 0.0, 4.2, None, -0.5]
    dates = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "d string")
    assert [r.x is None for r in dates.select(parsing.parse_date(F.col("d")).alias("x")).collect()] == [False, True]
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', "[1]", "{}", "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    assert [r.parses for r in responses.decode_bodies(rows).orderBy("id").collect()] == [True, True, *[False] * 4, True, False, False]
