"""Reducing a change extract to its current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: Sequence[str] | str, order_by: str,
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value.

    Implemented as a grouped ``max_by`` over a struct of all columns, so Spark
    runs a partial aggregate on each partition before the shuffle: a key with
    millions of versions sends at most one row per partition across the
    network, and no group is ever materialized as a list. Rows equal in the key
    and ``order_by`` are expected to be identical, so the choice is unique.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    if drop_null_keys:
        df = df.dropna(subset=keys)
    others = [c for c in cols if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_by)).alias("_row")))
    return picked.select(*[F.col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in others]) \
        .select(*cols)
