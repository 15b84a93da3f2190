"""Relational building blocks: null-safe joins, bounded broadcasts, latest versions, ranking."""

from starwright.operators.joins import broadcast_if_bounded, join_null_safe, keep_if_bounded
from starwright.operators.ranking import rank_within_groups
from starwright.operators.versions import latest_version

__all__ = ["broadcast_if_bounded", "join_null_safe", "keep_if_bounded", "latest_version", "rank_within_groups"]
