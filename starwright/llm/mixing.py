"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source gets a number of words to contribute. A source that must contribute r times
its own size takes every document ``floor(r)`` times, and once more those whose hash lies
below a threshold. The threshold is found through histograms: words are summed by source
and hash bucket, the bucket in which the budget runs out is split into finer buckets, and
so on for ``LEVELS`` levels. Each level reads only the boundary buckets of the level above.

The document at the threshold may be far longer than what is left of the budget. So the rest
is filled by a further threshold for documents no longer than the rest, and that one's rest by
another, ``FILLS`` thresholds in all. What a source gives misses its target by a few words.

Targets: weights 3, 1, 2 repeat over the sources in code-point order, NULL last. The mix
has 1.5 times all words, shared by weight; no source gives more than twice its size, and
what it cannot give is shared again by weight among the others.

NULL texts have no words. Rows with the same ``doc_id`` are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import kept

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words in the mix, as a multiple of all words
MOST_REPEATS = 2
LEVEL_BITS, LEVELS = 12, 4  # 4096 buckets per source and level; 48 of 64 hash bits
FILLS = 4


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, size)``.

    At level ``t``, a source gives ``min(cap, t * weight)``. Ordered by cap / weight, the
    first sources are capped, and ``t`` is what remains for each unit of weight of the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    weighted = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                .withColumn("weight", weights[(F.row_number().over(by_name) - 1) % len(WEIGHTS)])
                .withColumn("cap", F.col("source_size") * float(MOST_REPEATS)))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("fill", level).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("fill") * F.col("weight"), F.col("cap"))).alias("target"))


def _bucket(level: int):
    """The hash bits of one level, as a number from 0."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * (level + 1)).bitwiseAND((1 << LEVEL_BITS) - 1)


def _prefix() -> Column:
    """The hash bits that thresholds are compared with."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * LEVELS)


def hash_thresholds(sized: DataFrame, budgets: DataFrame, nearest: bool = False) -> DataFrame:
    """``(source_key, threshold, rest)``: per source, documents with smaller hash prefixes fit its budget.

    ``sized`` has ``(source_key, hash, size)`` and ``budgets`` has ``(source_key, budget)``.
    ``rest`` is what they leave of the budget. With ``nearest``, the document at the
    threshold is taken too when that comes nearer to the budget.
    """
    state = budgets.select("source_key", "budget", F.lit(0).cast("long").alias("threshold"))
    inside, order = sized, Window.partitionBy("source_key").orderBy("bucket")
    for level in range(LEVELS):
        sums = inside.groupBy("source_key", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        edge = (sums.withColumn("upto", F.sum("words").over(order)).join(state, "source_key")
                .where("upto - words <= budget").groupBy("source_key", "budget", "threshold")
                .agg(F.max(F.struct("bucket", "upto", "words")).alias("edge")))
        left, words = F.col("budget") - (F.col("edge.upto") - F.col("edge.words")), F.col("edge.words")
        whole = F.lit(False) if level < LEVELS - 1 else left * 2 > words if nearest else left >= words
        state = kept(edge.select(
            "source_key", (left - F.when(whole, words).otherwise(0)).alias("budget"),
            (F.col("threshold") * (1 << LEVEL_BITS) + F.col("edge.bucket") + whole.cast("long")).alias("threshold")), "thresholds")
        if level < LEVELS - 1:
            prefix = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * (level + 1))
            at = state.select("source_key", F.col("threshold").alias("prefix"))
            inside = (sized.withColumn("prefix", prefix).join(at, ["source_key", "prefix"], "left_semi")
                      .select("source_key", "hash", "size"))
    return state.select("source_key", "threshold", F.col("budget").alias("rest"))


def _taken() -> Column:
    """Whether one of the ``steps`` takes a document."""
    return F.exists("steps", lambda s: (F.col("size") <= s["longest"]) & (_prefix() < s["threshold"]))


def fill_steps(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source_key, steps)``: a step takes documents no longer than ``longest`` with hash prefixes below ``threshold``.

    The last step may go over the budget where that comes nearer to it.
    """
    state = budgets.select("source_key", "budget", F.array().cast("array<struct<longest:double,threshold:long>>").alias("steps"))
    for fill in range(FILLS):
        last = fill == FILLS - 1
        longest = F.lit(float("inf")) if fill == 0 else F.col("budget") * (2.0 if last else 1.0)
        state = state.withColumn("longest", longest)
        left = (sized.join(state, "source_key").where((F.col("size") <= F.col("longest")) & ~_taken())
                .select("source_key", "hash", "size"))
        found = hash_thresholds(left, state, nearest=last)
        state = state.join(found, "source_key", "left").select(
            "source_key", F.coalesce("rest", "budget").alias("budget"),
            F.when(F.col("threshold").isNull(), F.col("steps")).otherwise(
                F.array_append("steps", F.struct("longest", "threshold"))).alias("steps"))
        state = kept(state, "steps")
    return state.select("source_key", "steps")


def _hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))


def _source_limits(sized: DataFrame) -> DataFrame:
    """Per source, whole repeats of all its documents and the threshold for one more."""
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = kept(source_targets(sized).select(
        F.struct("source").alias("source_key"), "source_size", "target", whole.alias("whole"),
        (F.col("target") - whole * F.col("source_size")).alias("budget")), "targets")
    return targets.join(fill_steps(sized.where("size > 0"), targets), "source_key", "left")


def _repeats() -> Column:
    return (F.col("whole") + F.coalesce(_taken() & (F.col("budget") > 0), F.lit(False)).cast("int")).cast("int")


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """``(doc_id, source, size, hash, source_key)``; a struct as key also matches NULL sources."""
    return kept(docs.select("doc_id", "source", _size().alias("size"), _hash(seed).alias("hash"),
                            F.struct("source").alias("source_key")), "sizes")


def mixed(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, repeats, taken)`` for every row of ``docs (doc_id, text, source)``."""
    sized = document_sizes(docs, seed)
    return (sized.drop("source").join(_source_limits(sized), "source_key").withColumn("repeats", _repeats())
            .select("doc_id", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")))


def mixture(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as it is taken."""
    limits = _source_limits(document_sizes(docs, seed)).select("source_key", "whole", "budget", "steps")
    row = docs.select(F.struct(*docs.columns).alias("row"), _size().alias("size"), _hash(seed).alias("hash"),
                      F.struct("source").alias("source_key"))
    return (row.join(limits, "source_key").select("row", F.explode(F.array_repeat(F.lit(0), _repeats())))
            .select("row.*"))
