"""Find runs of lines that repeat an earlier run, within and across documents.

Lines become ids, and a suffix array over their sequence is built by distributed prefix
doubling: in round k, the rank of every position orders the 2^k lines that begin there. Ranks of
round k + 1 come from sorting the pairs (rank here, rank 2^k lines on). Only lines that occur
more than once take part.

Any two positions share a common prefix of n lines exactly when their ranks agree at the
largest 2^k <= n, both at the start and 2^k lines before the end. So each position is grouped with
all others that share its next lines, as many as make up ``MIN_WORDS`` words: an interval of the
suffix array with that longest common prefix. The same is done with the lines before each
position. The first copy stays, lines of later copies go.

Together these windows cover every maximal repeated run of ``MIN_WORDS`` words, and nothing else: a
line with too few words of the run after it has enough before it, or lies in the window of an
earlier line. As a line has a word at least, ``log2(MIN_WORDS)`` rounds are enough, however long
the texts are.

Blank lines are no part of runs and always stay. NULL texts have no lines. Copies are ordered by
``doc_id`` (NULL first) and line. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import kept

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, at, line, id, words)``: non-blank lines, ``at`` counting them and ``line`` all lines."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.filter(
        F.transform(F.split("text", "\n"), lambda x, i: F.struct(
            i.alias("line"), F.xxhash64(x).alias("id"), F.regexp_count(x, F.lit(WORD)).alias("words"))),
        lambda x: x["words"] > 0).alias("lines"))
    return rows.select("row", "doc_id", F.posexplode("lines").alias("at", "x")).select("row", "doc_id", "at", "x.*")


def next_ranks(ranks: DataFrame, step: int) -> DataFrame:
    """Ranks ``(row, at, rank)`` of runs of ``2 * step`` lines from those of ``step`` lines."""
    after = ranks.select("row", (F.col("at") - step).alias("at"), F.col("rank").alias("next"))
    pairs = ranks.join(after, ["row", "at"])
    order = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").select("rank", "next")
    order = kept(order.repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
                 .withColumn("new", F.monotonically_increasing_id()), "run-order")
    return kept(pairs.join(order, ["rank", "next"]).select("row", "at", F.col("new").alias("rank")), "ranks")


def _repeated_stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Unbroken stretches of lines that occur more than once, of at least ``min_words`` words.

    ``start`` and ``end`` count the stretch's words before and up to the end of each line, ``total`` all of them.
    """
    shared = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    stretch = Window.partitionBy("row", "stretch")
    return (lines.join(shared, "id", "left_semi")
            .withColumn("stretch", F.col("at") - F.row_number().over(Window.partitionBy("row").orderBy("at")))
            .withColumn("end", F.sum("words").over(stretch.orderBy("at")))
            .withColumn("total", F.max("end").over(stretch)).where(F.col("total") >= min_words)
            .withColumn("start", F.col("end") - F.col("words")))


def _windows(stretches: DataFrame, min_words: int) -> DataFrame:
    """``(row, doc_id, at, n)``: the fewest lines from each line on, and up to each line, with ``min_words`` words."""
    stretch = Window.partitionBy("row", "stretch")
    ahead = stretch.orderBy("start").rangeBetween(0, min_words - 1)
    behind = stretch.orderBy("end").rangeBetween(1 - min_words, 0)
    sized = (stretches.withColumn("ahead", F.count("*").over(ahead).cast("int"))
             .withColumn("behind", F.count("*").over(behind).cast("int"))
             .withColumn("first", F.min("start").over(behind)))
    onward = F.when(F.col("total") - F.col("start") >= min_words, F.struct("at", F.col("ahead").alias("n")))
    # With enough words even before this line, the window up to it is not also one from its first line on.
    back = F.when(F.col("start") - F.col("first") >= min_words,
                  F.struct((F.col("at") - F.col("behind") + 1).alias("at"), F.col("behind").alias("n")))
    return sized.select("row", "doc_id", F.explode(F.array_compact(F.array(onward, back))).alias("x")).select("row", "doc_id", "x.*")


def repeated_run_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, n_lines, removed)`` per row of ``docs (doc_id, text)``.

    ``n_lines`` counts non-blank lines; ``removed`` lists the numbers, from 0, of lines in later copies.
    """
    lines = kept(numbered_lines(docs), "lines")
    stretches = kept(_repeated_stretches(lines, min_words), "stretches")
    runs = kept(_windows(stretches, min_words), "runs")
    ranks = stretches.select("row", "at", F.col("id").alias("rank"))
    copies, step = None, 1
    while step <= min_words:
        here = runs.where(F.col("n").between(step, 2 * step - 1)).select("row", "doc_id", "at", "n")
        ends = ranks.select("row", (F.col("at") + step).alias("end"), F.col("rank").alias("last"))
        keyed = (here.join(ranks, ["row", "at"]).withColumn("end", F.col("at") + F.col("n")).join(ends, ["row", "end"]))
        first = keyed.groupBy("n", "rank", "last").agg(
            F.min(F.struct("doc_id", "row", "at")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
        found = (keyed.join(first, ["n", "rank", "last"])
                 .where((F.col("row") != F.col("first.row")) | (F.col("at") != F.col("first.at"))).select("row", "at", "n"))
        copies = found if copies is None else copies.union(found)
        step *= 2
        if step <= min_words:
            ranks = next_ranks(ranks, step // 2)
    covered = (kept(copies, "copies").select("row", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at"))
               .distinct().withColumn("gone", F.lit(True)))
    counted = (lines.join(covered, ["row", "at"], "left").groupBy("row", "doc_id")
               .agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list(F.when(F.col("gone"), F.col("line")))).alias("removed")))
    blank = docs.where(F.coalesce(~F.col("text").rlike(WORD), F.lit(True))).select(
        "doc_id", F.lit(0).cast("long").alias("n_lines"), F.array().cast("array<int>").alias("removed"))
    return counted.select("doc_id", "n_lines", "removed").union(blank)


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``; ``doc_id`` must be unique."""
    cuts = kept(repeated_run_lines(docs, min_words).where("size(removed) > 0").select(
        F.col("doc_id").alias("cut_id"), "removed"), "cuts")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(cuts["removed"], i))
    text = F.when(cuts["removed"].isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return docs.join(cuts, docs["doc_id"] == cuts["cut_id"], "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
