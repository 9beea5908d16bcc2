"""Looking up what was in force on a date: each row takes the latest entry on or before its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, entries: DataFrame, date: str = "observation_date") -> DataFrame:
    """Adds to each row the other columns of the latest entry dated on or before it; null where there is none.

    ``entries`` has one row a date, such as the rows of one series. They become a calendar with a row
    for each day, which is joined by date. Its size is bounded by the span of the dates, so it is sent
    to all tasks and the rows stay where they are.
    """
    last = rows.select(F.max(date)).scalar()
    following = F.lead(date).over(Window.orderBy(date))
    end = F.coalesce(F.date_sub(following, 1), F.greatest(last, date))
    others = [c for c in entries.columns if c != date]
    days = entries.select(*others, F.sequence(date, end).alias("_days")).select(F.explode("_days").alias(date), *others)
    return rows.join(F.broadcast(days), date, "left")
