"""Set-based merge of loaded elements into the fact table (last load wins).

Applying elements one at a time, in load order after the stored row, leaves
each key with the last element's value and capture stamps, and
``is_revised`` true exactly when the value it replaced was non-null and
different. Only the last two rows of each key decide that, so the merge keeps
the two latest batch rows per key, then full-outer joins them to the stored
table:

* elements are dealt by key before they are ranked, so no task sorts more than
  its share, however large the files are that it reads;
* ``dense_rank`` gives re-delivered copies (identical rows, identical order)
  the same rank, so copies never pose as a revision;
* stored rows are read once and keep every column when no element touches them;
* the quality flag of an existing key is carried over, even when null; a new
  key gets ``PASSED``.

The result equals the sequential application for any batch size, which is
what makes one merge per day, one merge per backfill, and one merge per
streaming micro-batch interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.operators.staging import PASSED_FLAG
from macrolake.schemas import FACT_COLUMNS

KEY = ["series_id", "observation_date"]


def _desc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).desc() for c in order]


def last_two_per_key(batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per key: the last batch row (value and capture stamps) and the value just before it."""
    w = Window.partitionBy(*KEY).orderBy(*_desc(order))
    ranked = batch.repartition(*KEY).withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= 2)
    last = F.struct(F.col("value"), F.col("captured_date"), F.col("captured_ts"))
    return ranked.groupBy(*KEY).agg(
        F.max(F.when(F.col("_rank") == 1, last)).alias("_last"),
        F.max(F.when(F.col("_rank") == 2, F.lit(True))).alias("_has_prev"),
        F.max(F.when(F.col("_rank") == 2, F.col("value"))).alias("_prev_value"),
    )


def _joined(fact: DataFrame, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    stored = fact.select(
        *KEY,
        F.col("value").alias("_s_value"),
        F.col("captured_date").alias("_s_captured_date"),
        F.col("captured_ts").alias("_s_captured_ts"),
        F.col("is_revised").alias("_s_is_revised"),
        F.col("quality_flag").alias("_s_quality_flag"),
        F.lit(True).alias("_stored"),
    )
    return stored.join(last_two_per_key(batch, order), KEY, "full_outer").select(
        "*",
        F.coalesce(F.col("_stored"), F.lit(False)).alias("_exists"),
        F.col("_last").isNotNull().alias("_touched"),
        # The value the last row replaced: the batch row before it, else the stored value.
        F.when(F.col("_has_prev"), F.col("_prev_value")).otherwise(F.col("_s_value")).alias("_replaced"),
    )


def _revised(replaced: Column, value: Column) -> Column:
    return F.coalesce(replaced.isNotNull() & (replaced != value), F.lit(False))


def merge_observations(fact: DataFrame, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Apply loaded elements to the fact table in ``order`` after the stored row.

    ``batch`` holds loadable elements: series_id, observation_date, value
    (non-null), captured_date, captured_ts and the ``order`` columns, which
    must order the rows of one key uniquely up to identical copies.
    """
    j = _joined(fact, batch, order)
    touched = F.col("_touched")
    return j.select(
        *KEY,
        F.when(touched, F.col("_last.value")).otherwise(F.col("_s_value")).alias("value"),
        F.when(touched, F.col("_last.captured_date")).otherwise(F.col("_s_captured_date")).alias("captured_date"),
        F.when(touched, F.col("_last.captured_ts")).otherwise(F.col("_s_captured_ts")).alias("captured_ts"),
        F.when(touched, _revised(F.col("_replaced"), F.col("_last.value")))
        .otherwise(F.col("_s_is_revised"))
        .alias("is_revised"),
        F.when(F.col("_exists"), F.col("_s_quality_flag")).otherwise(F.lit(PASSED_FLAG)).alias("quality_flag"),
    ).select(*FACT_COLUMNS)


def revision_flags(fact: DataFrame, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per key the batch touches: the value replaced last, the new value and the revision flag."""
    j = _joined(fact, batch, order).where(F.col("_touched"))
    return j.select(
        *KEY,
        F.col("_replaced").alias("previous_value"),
        F.col("_last.value").alias("value"),
        (~F.col("_exists")).alias("is_new"),
        _revised(F.col("_replaced"), F.col("_last.value")).alias("is_revised"),
    )


def day_changes(fact: DataFrame, batch: DataFrame, day: str, order: str) -> DataFrame:
    """Per key and load day: the key's value before and after that day's elements.

    ``batch`` rows carry the load day in column ``day``; within a day,
    the number in ``order`` sorts the elements. Returns key, day, existed-before flag, the
    value before the day and the value after it.
    """
    last_of_day = F.max_by("value", order)
    per_day = batch.groupBy(*KEY, day).agg(last_of_day.alias("_after"))
    stored = fact.select(*KEY, F.col("value").alias("_s_value"), F.lit(True).alias("_stored"))
    w = Window.partitionBy(*KEY).orderBy(day)
    seq = per_day.join(stored, KEY, "left").select(
        *KEY,
        day,
        "_after",
        F.lag("_after").over(w).alias("_prev_day"),
        F.row_number().over(w).alias("_nth"),
        F.coalesce(F.col("_stored"), F.lit(False)).alias("_stored"),
        "_s_value",
    )
    first = F.col("_nth") == 1
    return seq.select(
        *KEY,
        day,
        (~first | F.col("_stored")).alias("existed"),
        F.when(first, F.col("_s_value")).otherwise(F.col("_prev_day")).alias("before"),
        F.col("_after").alias("after"),
    )


def change_counts(changes: DataFrame, day: str) -> DataFrame:
    """Inserted, revised and rewritten keys per load day."""
    existed, before, after = F.col("existed"), F.col("before"), F.col("after")
    revised = existed & before.isNotNull() & (before != after)
    return changes.groupBy(day).agg(
        F.count_if(~existed).alias("inserted"),
        F.count_if(revised).alias("revised"),
        F.count_if(existed & ~revised).alias("rewritten"),
    )
