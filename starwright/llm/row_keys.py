"""Tell documents apart that share a ``doc_id`` or have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(*contents: str) -> Column:
    """A key of ``doc_id`` and a hash of the named columns; keys without ``doc_id`` sort last.

    Rows with equal keys are alike in these columns, so whatever is decided by them holds for all such rows.
    """
    return F.struct(F.isnull("doc_id").alias("missing"), F.col("doc_id").alias("id"),
                    F.xxhash64(*contents, *[F.isnull(c) for c in contents]).alias("contents"))


def join_by_key(docs: DataFrame, keys: DataFrame, how: str, *contents: str) -> DataFrame:
    """Semi or anti join of ``docs`` with the keys that the ``doc_id`` column of ``keys`` holds."""
    keys = keys.select(F.col("doc_id.id").alias("key_id"), F.col("doc_id.contents").alias("key_contents"))
    own = row_key(*contents)
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["key_id"]) & (own["contents"] == keys["key_contents"]), how)
