"""For each row the next event of its kind, however long it takes.

A window over all times of one key would put a busy key into one task. Here
each day of a key is searched on its own, and only the first event of each day
is compared across days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event(rows: DataFrame, events: DataFrame, on: Sequence[str], at: str, time: str, out: str) -> DataFrame:
    """Add ``out``: the earliest ``time`` of an event equal on ``on`` that is not before the row's ``at``.

    NULL where there is none, and for rows with a NULL in ``on`` or ``at``.
    Rows are neither dropped nor multiplied. Times that occur often count once
    in the search, so a day of one key holds at most as many rows as it has
    different times.
    """
    keys = [*on, "_at"]
    asked = rows.select(*on, F.col(at).alias("_at"), F.lit(True).alias("_asked"))
    known = events.select(*on, F.col(time).alias("_at"), F.lit(False).alias("_asked"))
    times = (
        asked.union(known)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max("_asked").alias("_asked"), F.when(F.bool_and("_asked"), None).otherwise(F.col("_at")).alias("_event"))
        .withColumn("_day", F.to_date("_at"))
    )
    from_the_end = Window.partitionBy(*on, "_day").orderBy(F.col("_at").desc()).rowsBetween(Window.unboundedPreceding, 0)
    later_days = Window.partitionBy(*on).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    same_day = times.withColumn("_next", F.last("_event", ignorenulls=True).over(from_the_end)).where("_asked")
    days = times.groupBy(*on, "_day").agg(F.min("_event").alias("_first"))
    days = days.withColumn("_later", F.last("_first", ignorenulls=True).over(later_days)).drop("_first")
    found = same_day.join(days, [*on, "_day"]).select(*keys, F.coalesce("_next", "_later").alias(out))
    return rows.withColumn("_at", F.col(at)).join(found, keys, "left").select(*rows.columns, out)
