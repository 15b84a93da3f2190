"""Ranking within groups without sending a whole group to one task.

A window ``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts every group in
a single task, which breaks down when one group holds a large share of all
rows. :func:`rank_within_groups` computes the same competition rank
(1 + the number of rows of the group with a strictly larger value) in three
bounded steps:

1. approximate quantiles of each group's values give up to ``buckets - 1``
   splitters per group (a bounded summary per group);
2. each row falls into the bucket of its value, so equal values always share
   a bucket; per-(group, bucket) row counts give, by a window over at most
   ``buckets`` rows per group, the number of rows in higher buckets;
3. inside a bucket, distinct values are ranked by a window over that bucket
   only.

The splitters only balance the work; the counts are exact, so the rank is
exact whatever the splitters are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Null-safe inner join on ``keys`` of two frames that may share lineage."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def rank_within_groups(df: DataFrame, groups: Sequence[str], value: str, rank_column: str = "rank",
                       buckets: int = 64) -> DataFrame:
    """Add ``rank_column``: 1 + rows of the same group with a strictly larger ``value``.

    NULL group values form a group of their own. Rows with a NULL ``value``
    are ranked after all others (they count as smaller than any value).
    """
    keys = list(groups)
    fractions = [i / buckets for i in range(1, buckets)]
    splitters = df.groupBy(*keys).agg(F.percentile_approx(value, fractions, 1000).alias("_splits"))
    tagged = _join_on(df, splitters, keys)
    bucket = F.size(F.filter("_splits", lambda s: s < F.col(value)))
    tagged = tagged.withColumn("_bucket", F.when(F.col(value).isNull(), F.lit(-1)).otherwise(bucket)) \
        .drop("_splits")

    levels = tagged.groupBy(*keys, "_bucket", value).agg(F.count(F.lit(1)).alias("_m"))

    per_bucket = levels.groupBy(*keys, "_bucket").agg(F.sum("_m").alias("_n"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    above = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))

    before = Window.partitionBy(*keys, "_bucket").orderBy(F.col(value).desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    inner = levels.select(*keys, "_bucket", value, F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_inner"))

    ranks = _join_on(inner, above, keys + ["_bucket"]).select(
        *keys, "_bucket", value, (F.col("_above") + F.col("_inner") + 1).cast("int").alias(rank_column))
    return _join_on(tagged, ranks, keys + ["_bucket", value]).drop("_bucket")
