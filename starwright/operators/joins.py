"""Join helpers.

The warehouse joins treat NULL keys as equal (a NULL key on one side matches a
NULL key on the other), so every join here is built from ``eqNullSafe``. Spark
plans ``<=>`` as an ordinary equi-join (hash or sort-merge on the coalesced
key), so this costs nothing over ``==``.

Broadcasting is decided by a bounded row count, never by guessing: the check
reads at most ``max_rows + 1`` rows of the candidate side. A side above the
bound is joined with a shuffle; adaptive query execution then splits any
skewed (hot-key) partition of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast. At a few dozen
# bytes per bridge row this keeps every broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def keep_if_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    max_rows = min(int(max_rows), 2**31 - 2)
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small."""
    return F.broadcast(df) if keep_if_bounded(df, max_rows) else df


def join_null_safe(left: DataFrame, right: DataFrame, left_keys: Sequence[str] | str,
                   right_keys: Sequence[str] | str | None = None, how: str = "inner") -> DataFrame:
    """Join on key columns where NULL matches NULL.

    With equal key names, the right-hand key columns are dropped so each key
    appears once (like ``USING``); with differently named keys both are kept.
    """
    lk = [left_keys] if isinstance(left_keys, str) else list(left_keys)
    rk = lk if right_keys is None else ([right_keys] if isinstance(right_keys, str) else list(right_keys))
    cond = None
    for a, b in zip(lk, rk):
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    out = left.join(right, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    for a, b in zip(lk, rk):
        if a == b:
            out = out.drop(right[b])
    return out
