"""Deal documents into shards of equal row counts that keep related documents together.

Documents are linked by what they share: equal texts always, other texts through the smallest hashes
of their five-word shingles, which near copies have in common. A link is a row per text
and shared hash, never a pair of documents.

Balanced label propagation: every text starts with a label, its shard, that its hash decides. In
each round, every shared hash favours the shard where most of its documents are, and a text asks to move
to the shard that most of its neighbours are in. A shard accepts only as many documents as its
quota has room for, chosen by shared hash, so neighbours move together and loads stay even
while fewer links are cut.

The last step makes counts exact: documents are ordered by their settled shard and cut into equal
runs, so row counts differ by at most one. Documents without links lie at both ends of each shard's
run, where the cuts fall, so that a cut rarely parts linked ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import kept
from starwright.llm.words import hashed_words, mix, shingles

ROUNDS = 8
SLACK = 0.02  # by how much a shard may exceed its even share between rounds
SHARED_HASHES = 3  # smallest hashes per text; texts with similarity s have each in common with chance s


def _fraction(*columns: Column | str) -> Column:
    """A number in [0, 1) that the columns decide."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def with_smallest_hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``hashes``: its smallest shingle hash under each of a few hash functions."""
    others = [c for c in docs.columns if c != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(len(others))):
                values, first = shingles(words, 5)
                some = np.diff(first) > 0
                least = [np.minimum.reduceat(mix(values + np.uint64(k)), first[:-1][some]) if some.any() else values
                         for k in range(SHARED_HASHES)]
                ends = np.concatenate([[0], np.cumsum(some)]) * SHARED_HASHES
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.stack(least, axis=1).ravel().view(np.int64)))
                rows = batch.slice(words.begin, len(some))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], [*others, "hashes"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, "text").mapInArrow(add, f"{kinds}, hashes array<long>")


def links_of(texts: DataFrame) -> DataFrame:
    """``(link, n, shard, hash)`` for every hash that several of ``texts (link, n, shard, hashes)`` share."""
    each = texts.select("link", "n", "shard", F.explode(F.array_distinct("hashes")).alias("hash"))
    shared = kept(each.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash"), "shared-hashes")
    return kept(each.join(shared, "hash", "left_semi"), "links")


def _favourites(links: DataFrame) -> DataFrame:
    """``(hash, favourite, votes)``: the shard that holds most documents of each hash; a hash settles ties."""
    votes = links.groupBy("hash", "shard").agg(F.sum("n").alias("votes"))
    best = votes.groupBy("hash").agg(F.max(F.struct("votes", F.xxhash64("hash", "shard"), "shard")).alias("best"))
    return kept(best.select("hash", F.col("best.shard").alias("favourite"), "best.votes"), "favourites")


def propagate(links: DataFrame, loads: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``links`` with texts moved towards their neighbours' shards, within quotas.

    ``loads (shard, load)`` counts all documents by their first shard. Quotas are counted with a row per shard.
    """
    quota = (1 + SLACK) * (loads.agg(F.sum("load")).first()[0] or 0) / shards
    begun = links.select("link", "n", "shard").distinct().groupBy("shard").agg(F.sum("n").alias("linked"))
    others = kept(loads.join(begun, "shard", "left").select("shard", (F.col("load") - F.coalesce("linked", F.lit(0))).alias("others")), "loads")
    for turn in range(rounds):
        wishes = (links.join(_favourites(links), "hash")
                  .groupBy("link", "n", "shard", "favourite").agg(F.sum("votes").alias("votes"), F.min("hash").alias("near"))
                  .groupBy("link", "n", "shard").agg(
                      F.max(F.struct("votes", F.xxhash64("favourite"), "favourite"))["favourite"].alias("favourite"), F.min("near").alias("near")))
        wishes = kept(wishes, "wishes")
        moving = F.col("favourite") != F.col("shard")
        entering = wishes.where(moving).groupBy("favourite").agg(F.sum("n").alias("entering"))
        staying = wishes.where(~moving).groupBy("favourite").agg(F.sum("n").alias("staying"))
        if entering.isEmpty():
            break
        room = quota - F.coalesce("staying", F.lit(0)) - F.coalesce("others", F.lit(0))
        accepted = (entering.join(staying, "favourite", "left").join(others.withColumnRenamed("shard", "favourite"), "favourite", "left")
                    .select("favourite", (F.greatest(room, F.lit(0.0)) / F.col("entering")).alias("accepted")))
        moves = (wishes.where(moving).join(F.broadcast(accepted), "favourite")  # one row per shard
                 .where(_fraction("near", F.lit(turn)) < F.col("accepted")).select("link", "favourite"))
        links = kept(links.join(kept(moves, "moves"), "link", "left")
                     .select("link", "n", F.coalesce("favourite", "shard").alias("shard"), "hash"), "links")
    return links


def positions(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` from 0 in the given order, counted per partition of a range sort."""
    placed = kept(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (placed.withColumn("part", part).join(F.broadcast(offsets), "part")  # one row per partition
            .withColumn("position", F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1))
            .drop("part", "place", "offset"))


def dealt(docs: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``docs (doc_id, link, hashes, ...)`` with ``shard`` and ``slot``, its place in the shard from 0.

    Rows with equal ``link`` belong together and have equal ``hashes``. All rows stay, and all columns but ``hashes``; the others
    must not be named ``shard``, ``slot``, ``home``, ``side``, ``near`` or ``position``.
    """
    names = [c for c in docs.columns if c != "hashes"]
    rows = kept(docs, "unsharded")
    texts = kept(rows.groupBy("link").agg(F.count("*").alias("n"), F.max("hashes").alias("hashes"))
                 .withColumn("shard", F.pmod("link", F.lit(shards)).cast("int")), "texts")
    settled = propagate(links_of(texts), texts.groupBy("shard").agg(F.sum("n").alias("load")), shards, rounds)
    homes = settled.groupBy("link").agg(F.any_value("shard").alias("settled"), F.min("hash").alias("near"))
    alone = F.col("near").isNull() & (F.col("n") == 1)
    side = F.when(alone, F.when(F.xxhash64("link") % 2 == 0, -1).otherwise(1)).otherwise(0)
    homes = kept(texts.join(homes, "link", "left").select(
        "link", F.coalesce("settled", "shard").alias("home"), side.alias("side"), "near"), "homes")
    placed = positions(rows.join(homes, "link").select(*names, "home", "side", "near"), "home", "side", "near", "link", "doc_id")
    total = rows.count()
    size, larger = divmod(total, shards)
    at, edge = F.col("position"), larger * (size + 1)
    shard = F.when(at < edge, F.floor(at / (size + 1))).otherwise(larger + F.floor((at - edge) / max(size, 1)))
    begin = F.col("shard") * size + F.least("shard", F.lit(larger))
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", at - begin).select(*names, "shard", "slot"))


def sharded_documents(docs: DataFrame, shards: int = 24, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for ``docs (doc_id, text)``.

    NULL counts as an empty text. ``size`` is the text's bytes plus 8. ``law`` names the rule that
    shards obey: ``rows``, counts at most one apart.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                           F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"), "text")
    return dealt(with_smallest_hashes(measured), shards, rounds).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
