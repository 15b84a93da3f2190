"""Sweeps over time: when does a running count reach a limit?

Every change is an event ``(keys, at, change)``. A key's events meet in one task, which counts them in order of time. For a very
busy key that would be too many, so those are swept day by day: each day starts from the sum of all earlier days,
which is a window over at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.sources.locations import written

BUSY = 1_000_000  # events that a key may have to be swept as a whole


def crossings(events: DataFrame, keys: Sequence[str], needed: str) -> DataFrame:
    """``(*keys, at, change)``: 1 where the running count reaches ``needed``, -1 where it falls below again.

    ``events`` has the key columns, ``at`` (wall-clock time), ``change`` (by how much the count changes then) and ``needed``,
    a column of positive numbers that is constant per key. Changes at the same moment count together, so that a
    period that ends as the next begins goes on unbroken. NULL keys form a key of their own. The events are read
    more than once, so they should come from a table.
    """
    keys = list(keys)
    busy = written(events.groupBy(*keys).count().where(F.col("count") > BUSY).select(*[F.col(k).alias(f"_{k}") for k in keys]), "busy-keys")
    if busy.isEmpty():
        return _swept_whole(events, keys, needed)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (_swept_whole(events.join(busy, same, "left_anti"), keys, needed)
            .union(_swept_by_day(events.join(busy, same, "left_semi"), keys, needed)))


def _swept_whole(events: DataFrame, keys: list[str], needed: str) -> DataFrame:
    # Dealt by key first, the events are summed and counted where they are.
    moments = (events.repartition(*keys).groupBy(*keys, "at").agg(F.sum("change").alias("change"), F.max(needed).alias("needed"))
               .where("change != 0"))
    return _changes(moments, keys, F.sum("change").over(Window.partitionBy(*keys).orderBy("at")))


def _swept_by_day(events: DataFrame, keys: list[str], needed: str) -> DataFrame:
    day = F.col("at").cast("date").alias("day")
    moments = (events.groupBy(*keys, day, "at").agg(F.sum("change").alias("change"), F.max(needed).alias("needed"))
               .where("change != 0"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Sums of a day come from the events again: they are partly aggregated before their shuffle.
    carried = (events.groupBy(*keys, day).agg(F.sum("change").alias("sum"))
               .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("day").alias("_day"),
                       F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried")))
    joined = moments.join(carried, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, "day"]])
    within = Window.partitionBy(*keys, "day").orderBy("at")
    return _changes(joined, keys, F.col("carried") + F.sum("change").over(within))


def _changes(moments: DataFrame, keys: list[str], after: Column) -> DataFrame:
    return (moments.withColumn("after", after).withColumn("before", F.col("after") - F.col("change"))
            .select(*keys, "at", ((F.col("after") >= F.col("needed")).cast("int") - (F.col("before") >= F.col("needed")).cast("int"))
                    .alias("change")).where("change != 0"))
