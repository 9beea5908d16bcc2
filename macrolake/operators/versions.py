"""Comparison of two versions of a keyed table, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEW, CHANGED = "new", "changed"


def compare_versions(before: DataFrame, after: DataFrame, key: Sequence[str], columns: Sequence[str],
                     show: Sequence[str] = ()) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or that differ there in any of ``columns``; null equals null.

    ``change`` is 'new' or 'changed', and ``changed_columns`` names what differs, in the order of
    ``columns`` (nothing for new rows). Each column of ``show`` is given as ``old_`` and ``new_``.
    Keys must be unique and not null in both versions; rows that ``after`` lacks are not reported.
    """
    # One struct a side, so that a missing row can be told from a row of nulls.
    old, new = (df.select(*key, F.struct(*columns).alias(side)) for df, side in ((before, "_old"), (after, "_new")))

    def name_if_changed(column: str) -> Column:
        return F.when(~F.col(f"_old.{column}").eqNullSafe(F.col(f"_new.{column}")), F.lit(column))

    is_new = F.col("_old").isNull()
    named = F.array_compact(F.array(*[name_if_changed(c) for c in columns]))
    changed = F.when(is_new, F.array().cast("array<string>")).otherwise(named)
    shown = [F.col(f"{side}.{c}").alias(f"{side[1:]}_{c}") for c in show for side in ("_old", "_new")]
    return (
        new.join(old, list(key), "left")
        .select(*key, F.when(is_new, F.lit(NEW)).otherwise(F.lit(CHANGED)).alias("change"), *shown,
                changed.alias("changed_columns"))
        .where((F.col("change") == NEW) | (F.size("changed_columns") > 0))
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables have the same rows, repeated ones as often, in any order."""
    rows = a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1)))
    return rows.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()
