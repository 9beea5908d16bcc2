"""Load jobs: daily load, day-by-day backfill with restart, batch merge and load reports.

A daily load reads one capture day, keeps the newest document per series,
applies its loadable elements in list order after the stored row, writes the
merged fact table to a new folder and appends one quality-log row per
document. Applying days in order is the same as one merge whose batch is
ordered by (load day, list position), because each series has one document
per day. Backfills therefore run as one set-based merge per step of days,
not one job per day, and the step size only decides how often progress is
committed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolake.operators import history as hs
from macrolake.operators import merge as mg
from macrolake.operators import observations as ob
from macrolake.functions.timeparts import utc_instant
from macrolake.schemas import CAPTURE, FACT, QUALITY_LOG_COLUMNS
from macrolake.session import new_work_dir
from macrolake.sources.store import StateStore
from macrolake.sources.tables import table_path

LOAD_ORDER = ["captured_date", "position"]
CAPTURE_ORDER = ["captured_ts", "capture_id"]
BATCH_COLUMNS = ["series_id", "observation_date", "value", "captured_date", "captured_ts"]


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures with their declared schema."""
    return spark.read.schema(CAPTURE).parquet(table_path(folder, "captures"))


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FACT).parquet(table_path(folder, "fact_observations"))


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def load_documents(captures: DataFrame, first_day=None, last_day=None, in_spans: bool = False) -> DataFrame:
    """Documents a day-by-day load reads: per series and capture day, the newest capture."""
    if first_day is not None:
        captures = captures.where(F.col("captured_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        captures = captures.where(F.col("captured_date") <= F.lit(last_day).cast("date"))
    return ob.newest_per_day(captures, in_spans)


def load_batch(documents: DataFrame) -> DataFrame:
    """Loadable elements of the chosen documents with their load order."""
    parsed = ob.parse_elements(ob.flatten_captures(documents))
    return ob.loadable(parsed).select(*BATCH_COLUMNS, "position")


def quality_rows(documents: DataFrame, run_ts) -> DataFrame:
    """One quality-log row per loaded document.

    Elements are counted here unless the documents come with their counts, as from ``with_load_counts``
    before ``load_documents``, which then shuffles no lists.
    """
    counted = documents if "passed_records" in documents.columns else ob.with_load_counts(documents)
    scored = ob.with_quality(counted)
    return scored.select(
        F.col("captured_date").alias("run_date"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        "series_id",
        "total_records",
        "passed_records",
        "failed_records",
        "quality_score",
        "status",
    )


def merge_days(fact: DataFrame, documents: DataFrame) -> DataFrame:
    """The fact table after applying the documents day by day in date order."""
    return mg.merge_observations(fact, ob.turning_elements(documents, ["captured_date"]), LOAD_ORDER)


def load_totals(fact: DataFrame, documents: DataFrame) -> DataFrame:
    """Per load day: files used, rows loaded and skipped, and fact rows after the day."""
    parsed = ob.parse_elements(ob.flatten_captures(documents, keep_empty=True))
    listed = F.col("position").isNotNull()
    loaded = listed & F.col("skip_reason").isNull()
    per_key = parsed.groupBy(
        "series_id",
        F.when(loaded, F.col("observation_date")).alias("observation_date"),
        F.col("captured_date").alias("load_date"),
    ).agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("files_found"),
        F.count_if(loaded).alias("rows_loaded"),
        F.count_if(listed & ~loaded).alias("rows_skipped"),
    )
    first_load = F.row_number().over(Window.partitionBy(*mg.KEY).orderBy("load_date")) == 1
    stored_keys = fact.select(*mg.KEY).distinct().withColumn("stored", F.lit(True))
    inserted = F.col("first_load") & F.col("observation_date").isNotNull() & F.col("stored").isNull()
    per_day = (
        per_key.withColumn("first_load", first_load)
        .join(stored_keys, mg.KEY, "left")
        .groupBy("load_date")
        .agg(*[F.sum(c).alias(c) for c in ("files_found", "rows_loaded", "rows_skipped")],
             F.count_if(inserted).alias("inserted"))
    )
    # The running sum runs over one row per load day, a table bounded by the date range.
    running = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fact_rows = F.col("stored_rows") + F.sum("inserted").over(running)
    return per_day.join(fact.agg(F.count(F.lit(1)).alias("stored_rows"))).select(
        "load_date", "files_found", "rows_loaded", "rows_skipped", fact_rows.alias("fact_rows")
    )


def load_change_counts(fact: DataFrame, documents: DataFrame) -> DataFrame:
    """Per load day: keys inserted, revised and rewritten unchanged."""
    batch = load_batch(documents)
    changes = mg.day_changes(fact, batch, "captured_date", "position")
    counts = mg.change_counts(changes, "captured_date")
    days = documents.select(F.col("captured_date")).distinct()
    return days.join(counts, "captured_date", "left").select(
        F.col("captured_date").alias("load_date"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("revised", F.lit(0)).cast("long").alias("revised"),
        F.coalesce("rewritten", F.lit(0)).cast("long").alias("rewritten"),
    )


# ---------------------------------------------------------------------------
# Backfill with commits and restart


def _date_steps(days: Sequence[dt.date], days_per_step: int | None) -> list[list[dt.date]]:
    if not days:
        return []
    size = days_per_step or len(days)
    return [list(days[i : i + size]) for i in range(0, len(days), size)]


def capture_days(captures: DataFrame, first_day=None, last_day=None) -> list[dt.date]:
    """Distinct capture days in range (one small row per day reaches the driver)."""
    docs = captures
    if first_day is not None:
        docs = docs.where(F.col("captured_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        docs = docs.where(F.col("captured_date") <= F.lit(last_day).cast("date"))
    return [r[0] for r in docs.select("captured_date").distinct().orderBy("captured_date").collect()]


def run_backfill(
    spark: SparkSession,
    fact: DataFrame,
    captures: DataFrame,
    state_root: str,
    first_day=None,
    last_day=None,
    days_per_step: int | None = None,
    stop_after=None,
    run_ts=None,
    again: bool = False,
) -> StateStore:
    """Apply every capture day in range, in order, committing after each step of days.

    Each step merges its days onto the fact version of the last commit under
    ``state_root`` (``fact`` if there is none), writes the result to its own
    folder, writes its quality-log rows, and only then records a commit with
    the dates it applied and the load's totals. A later call skips dates that are
    committed, whatever its range or step size, unless ``again`` asks to load
    and log them once more; output of an interrupted step is overwritten.
    ``stop_after`` ends the run after the step holding that day.
    """
    store = StateStore(spark, state_root)
    run_ts = run_ts or _utc_now()
    commits = sorted(store.commits().collect(), key=lambda r: r["step"])
    done = set() if again else {d for r in commits for d in json.loads(r["info"])["dates"]}
    base_path, number = commits[-1]["fact_path"] if commits else None, len(commits)
    days = [d for d in capture_days(captures, first_day, last_day) if str(d) not in done]
    stop_day = dt.date.fromisoformat(str(stop_after)) if stop_after is not None else None
    for step_days in _date_steps(days, days_per_step):
        if stop_day is not None and step_days[0] > stop_day:
            break
        step = step_name(number)
        base = store.read_fact(base_path) if base_path else fact
        counted = ob.with_load_counts(captures.where(F.col("captured_date").isin(step_days)))
        documents = load_documents(ob.with_listed(counted), in_spans=True)
        base_path = store.write_fact(merge_days(base, documents), step)
        store.append_quality_log(quality_rows(documents, run_ts), step)
        logged = store.read_quality_log(committed_only=False, batch=step)
        totals = logged.agg(
            F.count("*").alias("files_found"),
            F.coalesce(F.sum("passed_records"), F.lit(0)).alias("rows_loaded"),
            F.coalesce(F.sum("failed_records"), F.lit(0)).alias("rows_skipped"),
        ).first().asDict()
        totals["fact_rows"] = store.read_fact(base_path).count()
        info = {"dates": [str(d) for d in step_days], **totals}
        store.commit(step, base_path, str(step_days[0]), str(step_days[-1]), info)
        number += 1
        if stop_day is not None and step_days[-1] >= stop_day:
            break
    return store


def step_name(number: int) -> str:
    """Name of the commit with this number, in an order that text keeps."""
    return f"{number:08d}"


def backfilled_fact(store: StateStore, initial: DataFrame) -> DataFrame:
    """The fact table after the last committed step (the initial table when none ran)."""
    last = store.last_commit()
    return store.read_fact(last["fact_path"]) if last else initial


# ---------------------------------------------------------------------------
# Jobs over a warehouse folder


def parsed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture element, parsed, with its skip reason."""
    return ob.parsed_observations(read_captures(spark, folder))


def skipped_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Skipped elements per series and reason."""
    return ob.skipped_value_report(ob.parsed_observations(read_captures(spark, folder)))


def capture_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Load counts, score and status of every capture document."""
    return ob.capture_quality(read_captures(spark, folder))


def newest_capture_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The document a daily load reads, per series and capture day."""
    return ob.newest_capture_per_day(read_captures(spark, folder))


def quality_run_log(spark: SparkSession, folder: str, run_ts=None, state_root: str | None = None) -> DataFrame:
    """Score every document of a day-by-day load of all captures and append the rows to the quality log.

    Returns the whole log as read back; another run under the same ``state_root`` appends its rows again.
    """
    store = StateStore(spark, state_root or new_work_dir(spark, "quality_run_log"))
    documents = load_documents(ob.with_load_counts(read_captures(spark, folder)))
    store.append_quality_log(quality_rows(documents, run_ts or _utc_now()), uuid.uuid4().hex)
    return store.read_quality_log(committed_only=False)


def upsert_observations(spark: SparkSession, folder: str) -> DataFrame:
    """All capture documents merged as one batch, ordered by capture time, id and position."""
    batch = ob.turning_elements(read_captures(spark, folder), CAPTURE_ORDER)
    return mg.merge_observations(read_fact(spark, folder), batch, [*CAPTURE_ORDER, "position"])


def revision_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per touched key of the batch merge: replaced value, new value, new-key and revised flags."""
    batch = ob.turning_elements(read_captures(spark, folder), CAPTURE_ORDER)
    return mg.revision_flags(read_fact(spark, folder), batch, [*CAPTURE_ORDER, "position"])


def as_of_snapshot(spark: SparkSession, folder: str, as_of="2024-07-01 00:00:00") -> DataFrame:
    """The fact table as it stood at an instant: stored rows plus captures taken by then."""
    captures = read_captures(spark, folder).where(F.col("captured_ts") <= utc_instant(as_of))
    batch = ob.turning_elements(captures, CAPTURE_ORDER)
    return mg.merge_observations(read_fact(spark, folder), batch, [*CAPTURE_ORDER, "position"])


#: The UTC midnights that begin the months from 2024-02 to 2025-01.
MONTH_ENDS = tuple(f"{2024 + m // 12}-{m % 12 + 1:02d}-01 00:00:00" for m in range(1, 13))


def dashboard_history(spark: SparkSession, folder: str, instants: Sequence[str] = MONTH_ENDS) -> DataFrame:
    """What the dashboard said about every series at each instant, from captures taken by then."""
    batch = ob.loadable_elements(read_captures(spark, folder))
    return hs.dashboard_history(read_fact(spark, folder), batch, instants)


def load_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of a full backfill: files, rows loaded and skipped, fact rows after the day."""
    return load_totals(read_fact(spark, folder), load_documents(read_captures(spark, folder)))


def load_change_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of a full backfill: keys inserted, revised and rewritten."""
    return load_change_counts(read_fact(spark, folder), load_documents(read_captures(spark, folder)))


def daily_load(spark: SparkSession, folder: str, day="2024-03-01", state_root: str | None = None) -> DataFrame:
    """Load one capture day onto the last load under ``state_root``; returns the new fact table as written.

    ``load_report`` gives the load's totals. Loading a day once more applies and logs it again.
    """
    state_root = state_root or new_work_dir(spark, "daily_load")
    store = run_backfill(spark, read_fact(spark, folder), read_captures(spark, folder), state_root, day, day, again=True)
    return backfilled_fact(store, read_fact(spark, folder))


def backfill_load(spark: SparkSession, folder: str, first_day=None, last_day=None,
                  state_root: str | None = None, days_per_step: int | None = None) -> DataFrame:
    """Every capture day in range applied in order; returns the final fact table as written."""
    state_root = state_root or new_work_dir(spark, "backfill")
    store = run_backfill(spark, read_fact(spark, folder), read_captures(spark, folder), state_root,
                         first_day, last_day, days_per_step)
    return backfilled_fact(store, read_fact(spark, folder))


def load_restart(spark: SparkSession, folder: str, days_per_step: int = 61, stop_after="2024-06-30",
                 state_root: str | None = None) -> DataFrame:
    """A backfill stopped after a day and resumed; the final table equals an uninterrupted run."""
    state_root = state_root or new_work_dir(spark, "load_restart")
    fact, captures = read_fact(spark, folder), read_captures(spark, folder)
    run_backfill(spark, fact, captures, state_root, days_per_step=days_per_step, stop_after=stop_after)
    store = run_backfill(spark, fact, captures, state_root, days_per_step=days_per_step)
    return backfilled_fact(store, fact)


def load_report(store: StateStore) -> DataFrame:
    """Files found, rows loaded, rows skipped and fact rows after the load, for each committed step."""
    totals = "files_found bigint, rows_loaded bigint, rows_skipped bigint, fact_rows bigint"
    return store.commits().select("step", "first_date", "last_date", F.from_json("info", totals).alias("t")).select(
        "step", "first_date", "last_date", "t.*"
    )


def bad_row_quarantine(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Quarantine non-numeric and bad-date elements to their own folder by capture day; read them back."""
    out_root = out_root or new_work_dir(spark, "quarantine")
    rows = ob.quarantined_elements(ob.parsed_observations(read_captures(spark, folder)))
    path = f"{out_root}/quarantine"
    rows.write.mode("overwrite").partitionBy("captured_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(
        "capture_id", "position", "series_id", F.col("captured_date").cast("date").alias("captured_date"),
        "raw_date", "raw_value", "reason",
    )

