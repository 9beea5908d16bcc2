"""The series dimension: one row of metadata for each series, whatever the source registered.

Sources register some series twice and spell some ids with another case or a trailing space. A mart
joined to such rows repeats or loses its own; joined to this dimension it keeps exactly one row per
observation.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.operators.mart import META_COLUMNS


def normal_id(series_id: Column) -> Column:
    """The form in which spellings of one id are equal: no spaces around it, a to z in upper case."""
    return F.translate(F.trim(series_id), ascii_lowercase, ascii_uppercase)


def _preferred() -> list[Column]:
    """Newest metadata first; of equally new rows the one that sorts first."""
    return [F.col("last_updated").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in META_COLUMNS]]


def _first(rows: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group; planned with a partial choice before the shuffle."""
    return rows.withColumn("_pick", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where("_pick = 1").drop("_pick")


def series_dimension(watchlist: DataFrame, series_meta: DataFrame) -> DataFrame:
    """One row per tracked series, spelled as in the watch list, and one per untracked series.

    Metadata comes from one row with a matching id: for a tracked series one with exactly its spelling
    if there is any, then the newest. A tracked series without metadata, or without a name in it, is
    named as in the watch list.
    """
    # The best row of each spelling decides; so repeated registrations never meet in one group.
    spelled = _first(series_meta.select(*META_COLUMNS, "last_updated"), ["series_id"], _preferred())
    meta = spelled.withColumn("_normal", normal_id(F.col("series_id")))
    tracked = watchlist.select(
        F.col("series_id").alias("_tracked"), F.col("series_name").alias("_tracked_name"), normal_id(F.col("series_id")).alias("_normal")
    )
    exact = F.coalesce(F.col("_tracked") == F.col("series_id"), F.lit(False))
    chosen = _first(
        tracked.join(meta, "_normal", "full_outer").withColumn("_group", F.coalesce("_tracked", "_normal")).withColumn(
            "_is_tracked", F.col("_tracked").isNotNull()
        ),
        ["_is_tracked", "_group"],
        [exact.desc(), *_preferred()],
    )
    return chosen.select(
        F.coalesce("_tracked", "series_id").alias("series_id"),
        F.coalesce("series_name", "_tracked_name").alias("series_name"),
        "frequency",
        "units",
        "source",
    )
