"""Link documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

PartEnum signatures. Two sets A and B are similar enough exactly when at most
(|A| + |B|) / 9 shingles belong to only one of them. So the shingle domain is
dealt into partitions, more of them than such a pair can differ in, and a set's
signature is the content of one non-empty partition: similar sets share some.
The number of partitions is fixed per band of set sizes, each band twice as wide
as the one below; a set that could have a partner in the next band also signs there.

Signatures decide which sets are compared; the decision itself is exact:

1. Equal sets are one from the start (their 64-bit set hash is their id).
2. Every set is compared with the hub of its signature groups, the member that
   shares most with others. This joins large groups of near copies with one
   comparison per set instead of one per pair.
3. Signature groups that still hold several components are compared fully, but few
   sets are left there. A set shares at least ``slack`` signatures with any similar set, so it
   may leave its ``slack - 1`` largest groups and still meets each partner in another one. A
   set with fewer shared signatures than that has no partner at all. A first round compares
   neighbours only, which joins most of what belongs together; the last one compares all
   pairs of sets that are still in different components.

NULL or blank texts have no shingles and link with nothing. A text of fewer than
five words counts as one shingle. Rows that repeat a ``doc_id`` are each returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.components import linked_components
from starwright.llm.row_keys import join_by_key, row_key
from starwright.llm.storage import kept
from starwright.llm.words import distinct_sorted, hashed_words, key_filter, may_contain, mix, shingles

SHINGLE_WORDS = 5
SMALLEST_BAND = 4  # smaller sets are similar only when equal
PER_PARTITION = 3  # shingles per partition, at a band's upper end
HUB_SHARE = 4  # one in so many signatures takes part in the search for hubs
CHAINS = 1  # rounds in which groups are compared along a chain, before all their pairs are
JOINED = 16  # members up to which all pairs of a signature group are joined
BLOCK = 4096  # members of a larger group that meet in one task, from each of two parts
SKETCH_BITS = 1024
REMEMBERED = 1_000_000  # set ids that a task remembers, to emit equal sets once


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, shingles, where each text's begin, set ids)`` for consecutive texts."""
    for words in hashed_words(texts):
        values, first = distinct_sorted(*shingles(words, SHINGLE_WORDS))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix(values ^ np.uint64(0x5E7)), out=sums[1:])
        sizes = np.diff(first).astype(np.uint64)
        yield words.begin, values, first, mix(sums[first[1:]] - sums[first[:-1]] + sizes)


def _bands(sizes: np.ndarray, step: int) -> np.ndarray:
    """Each set's own band (``step`` 0), or the next one where it could have a partner, else -1."""
    own = np.floor(np.log2(np.maximum(sizes, 1) / SMALLEST_BAND)).astype(np.int64)
    if step:
        own = np.where(5 * sizes >= 4 * SMALLEST_BAND * 2.0 ** (own + 1), own + 1, -1)
    return np.where(sizes >= SMALLEST_BAND, own, -1)


def signatures(values: np.ndarray, first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(signatures, their text, slack of each text)`` in the band that ``step`` names.

    A signature's lowest bit is that of its band, which tells a set's two bands apart. Slack is how many signatures a set must share with any similar set; sets
    with none get one more signature, common to all such sets of the band.
    """
    sizes = np.diff(first)
    bands = _bands(sizes, step)
    tops = SMALLEST_BAND * 2 ** (np.maximum(bands, 0) + 1)
    parts = np.where(bands < 0, 0, np.where(tops <= 64, tops, -(-tops // PER_PARTITION)))
    begin = np.concatenate([[0], np.cumsum(parts)])
    of = np.repeat(np.arange(len(sizes)), sizes)
    used = bands[of] >= 0
    of, values = of[used], values[used]
    slot = begin[of] + (((values >> np.uint64(32)) * parts[of].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    spread = mix(values ^ np.uint64(0xA11))
    low = np.bincount(slot, (spread & np.uint64(0xFFFFFFFF)).astype(float), begin[-1]).astype(np.uint64)
    high = np.bincount(slot, (spread >> np.uint64(32)).astype(float), begin[-1]).astype(np.uint64)
    filled = np.flatnonzero((low != 0) | (high != 0))
    text = np.searchsorted(begin, filled, "right") - 1
    place = (bands[text] << 40) + filled - begin[text]
    found = mix(low[filled] + (high[filled] << np.uint64(32)) + mix(place.astype(np.uint64) + np.uint64(1)))
    slack = np.where(bands < 0, np.iinfo(np.int64).max, np.bincount(text, minlength=len(sizes)) - sizes // 4)
    bare = np.flatnonzero(slack <= 0)
    found = np.concatenate([found, mix((bands[bare] + (1 << 50)).astype(np.uint64))])
    text = np.concatenate([text, bare])
    return found & ~np.uint64(1) | (bands[text] & 1).astype(np.uint64), text, np.maximum(slack, 0)


def _new_ids(ids: np.ndarray, seen: set[int]) -> np.ndarray:
    """Mark ids that this task has not met yet."""
    if len(seen) > REMEMBERED:
        seen.clear()
    fresh = np.zeros(len(ids), bool)
    for i, value in enumerate(ids.tolist()):
        if value not in seen:
            seen.add(value)
            fresh[i] = True
    return fresh


def _restricted(values: np.ndarray, first: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(first)
    return values[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])])


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def set_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_id, slacks)`` per row; ``set_id`` is NULL for an empty set.

    ``slacks`` holds the slack in the even and in the odd band.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, values, first, ids in shingle_sets(batch.column(1)):
                sizes = np.diff(first)
                slacks = np.stack([signatures(values, first, step)[2] for step in (0, 1)], axis=1)
                odd = _bands(sizes, 0) & 1 == 1
                slacks[odd] = slacks[odd][:, ::-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(sizes)), pa.array(sizes),
                     pa.array(ids.view(np.int64), mask=sizes == 0), pa.array(list(slacks), pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "slacks"])

    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, slacks array<long>")


def signature_rows(docs: DataFrame) -> DataFrame:
    """``(signature, set_id)`` of every set; a task emits equal sets once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, values, first, ids in shingle_sets(batch.column(0)):
                fresh = _new_ids(ids, seen)
                values, first = _restricted(values, first, fresh)
                for step in (0, 1):
                    found, text, _ = signatures(values, first, step)
                    yield pa.RecordBatch.from_arrays([_longs(found), _longs(ids[fresh][text])],
                                                     ["signature", "set_id"])

    return docs.select("text").mapInArrow(sign, "signature long, set_id long")


def set_contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set_id, shingles)`` of the wanted set ids."""
    marked = docs.sparkSession.sparkContext.broadcast(key_filter(wanted))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, values, first, ids in shingle_sets(batch.column(0)):
                keep = may_contain(marked.value, ids)
                keep[keep] = _new_ids(ids[keep], seen)
                values, first = _restricted(values, first, keep)
                lists = pa.LargeListArray.from_arrays(pa.array(first), _longs(values)).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([_longs(ids[keep]), lists], ["set_id", "shingles"])

    sets = docs.select("text").mapInArrow(emit, "set_id long, shingles array<long>")
    return kept(sets.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.any_value("shingles").alias("shingles")),
                "sets")


def similar_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``(src, dst)`` of set ids whose sets really are similar enough."""
    both = (pairs.join(sets.toDF("src", "a"), "src").join(sets.toDF("dst", "b"), "dst")
            .withColumn("common", F.size(F.array_intersect("a", "b"))))
    return kept(both.where(100 * F.col("common") >= 80 * (F.size("a") + F.size("b") - F.col("common")))
                .select("src", "dst"), "links")


def _slacks(sizes: DataFrame) -> DataFrame:
    """``(set_id, slacks)`` of every set."""
    return sizes.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.any_value("slacks").alias("slacks"))


def _hub_pairs(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """At most one pair per set: with the hub that it meets in most of its signature groups.

    Hubs only decide which comparisons come first, so some of the signatures are enough to
    find them, and sets that rarely meet their hub are left to the full comparison.
    """
    # The lowest bit is that of the band, and all bands take part.
    some = groups.where(F.pmod(F.shiftright("signature", 1), F.lit(HUB_SHARE)) == 0)
    weights = some.groupBy("set_id").agg(F.sum("members").alias("weight"))
    own = F.struct("weight", "set_id")
    met = (some.join(weights, "set_id").select("signature", "set_id", own.alias("own"))
           .withColumn("hub", F.max("own").over(Window.partitionBy("signature")))
           .where(F.col("hub.set_id") != F.col("set_id")).groupBy("set_id", "hub").agg(F.count("*").alias("times")))
    best = met.groupBy("set_id").agg(F.max(F.struct("times", "hub")).alias("best"))
    return (best.join(_slacks(sizes), "set_id").where(2 * HUB_SHARE * F.col("best.times") >= F.array_min("slacks"))
            .select(F.col("best.hub.set_id").alias("src"), F.col("set_id").alias("dst")))


def _labelled(sets: DataFrame, components: DataFrame) -> DataFrame:
    """``sets`` with their ``component``; a set without links is its own."""
    found = components.withColumnRenamed("node", "set_id")
    return sets.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def _mixed(groups: DataFrame) -> DataFrame:
    """The signature groups that hold several components."""
    mixed = (groups.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("signature"))
    return groups.join(mixed, "signature", "left_semi")


def _open_groups(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(signature, set_id)``: mixed groups without the sets that can do without them."""
    odd = F.col("signature").bitwiseAND(1)
    largest_first = Window.partitionBy("set_id", odd).orderBy(F.desc("members"), "signature")
    return (_mixed(groups).join(_slacks(sizes), "set_id").withColumn("place", F.row_number().over(largest_first))
            .where(F.col("place") >= F.get("slacks", odd.cast("int"))).select("signature", "set_id"))


def _chained(groups: DataFrame, turn: int) -> DataFrame:
    """Each set with its neighbour of another component in every group, in an order that changes by turn."""
    order = Window.partitionBy("signature").orderBy(F.xxhash64("set_id", F.lit(turn)), "set_id")
    before = F.lag(F.struct("set_id", "component")).over(order)
    return (groups.withColumn("before", before).where(F.col("before.component") != F.col("component"))
            .select(F.least("set_id", "before.set_id").alias("src"), F.greatest("set_id", "before.set_id").alias("dst"))
            .distinct())


def set_sketches(sets: DataFrame) -> DataFrame:
    """``(set_id, size, sketch)``: for each of ``SKETCH_BITS`` bits, whether an odd number of shingles falls on it.

    A shingle that only one of two sets has flips one bit, so their sketches never differ in
    more bits than the sets differ in shingles.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            bits = (mix(lists.flatten().to_numpy().view(np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
            of = np.repeat(np.arange(len(sizes)), sizes)
            odd = np.bincount(of * SKETCH_BITS + bits, minlength=len(sizes) * SKETCH_BITS).reshape(-1, SKETCH_BITS) & 1
            rows = [row.tobytes() for row in np.packbits(odd.astype(np.uint8), axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()), pa.array(rows, pa.binary())],
                                             ["set_id", "size", "sketch"])

    return sets.select("set_id", "shingles").mapInArrow(sketch, "set_id long, size int, sketch binary")


def _near_in_block(table: pa.Table) -> pa.Table:
    """Pairs of different components in one block whose sketches allow them to be similar."""
    ids, component, size = (table[c].to_numpy() for c in ("set_id", "component", "size"))
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
    pairs = []
    for i in range(len(ids) - 1):
        apart = np.bitwise_count(sketch[i + 1:] ^ sketch[i]).sum(1, dtype=np.int64)
        near = np.flatnonzero((9 * apart <= size[i + 1:].astype(np.int64) + size[i]) & (component[i + 1:] != component[i]))
        pairs += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in near + i + 1]
    return pa.table({"src": pa.array([p[0] for p in pairs], pa.int64()), "dst": pa.array([p[1] for p in pairs], pa.int64())})


def _all_pairs(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different components that share a group and may be similar.

    Members of small groups are joined. Larger groups are dealt into parts, and each two parts
    are compared as a block of bounded size, which passes on only what the sketches leave.
    """
    sizes = groups.groupBy("signature").agg(F.count("*").alias("n"))
    rows = groups.select("signature", "set_id", "component").join(sizes, "signature")
    small = rows.where(F.col("n") <= JOINED)
    a, b = small.alias("a"), small.alias("b")
    joined = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.set_id") < F.col("b.set_id"))
                    & (F.col("a.component") != F.col("b.component"))
                    ).select(F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst"))
    parts = F.ceil(F.col("n") / BLOCK)
    part = F.pmod(F.xxhash64("set_id"), parts)
    blocks = (rows.where(F.col("n") > JOINED).join(set_sketches(sets), "set_id")
              .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
              .withColumn("block", F.struct(F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))))
    near = blocks.groupBy("signature", "block").applyInArrow(_near_in_block, "src long, dst long")
    return joined.union(near).distinct()


def similar_components(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. Extra columns of ``docs`` are ignored.
    """
    sizes = kept(set_sizes(docs), "set-sizes")
    group = Window.partitionBy("signature")
    groups = (signature_rows(docs)
              .select("*", F.lag("set_id").over(group.orderBy("set_id")).alias("before"), F.count("*").over(group).alias("members"),
                      F.min("set_id").over(group).alias("low"), F.max("set_id").over(group).alias("high"))
              .where("low < high and (before is null or before != set_id)").select("signature", "set_id", "members"))
    groups = kept(groups, "signature-groups")
    hubs = kept(_hub_pairs(groups, sizes), "hub-pairs")
    links = similar_pairs(set_contents(docs, hubs.select(F.col("src").alias("set_id")).union(hubs.select("dst")).distinct()), hubs)
    components = linked_components(links)
    left = kept(_open_groups(_labelled(groups, components), sizes), "open-groups")
    sets = set_contents(docs, left.select("set_id").distinct())
    for turn in range(CHAINS + 1):
        mixed = kept(_mixed(_labelled(left, components)), "mixed-groups")
        if mixed.isEmpty():
            break
        links = similar_pairs(sets, _chained(mixed, turn) if turn < CHAINS else _all_pairs(mixed, sets))
        components = linked_components(components.toDF("src", "dst").union(links))
    labelled = _labelled(sizes, components)
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``, and all columns.

    Rows that share or lack a ``doc_id`` are told apart by their text. Texts without shingles all stay.
    """
    found = kept(similar_components(docs.select(row_key("text").alias("doc_id"), "text")), "components").where("n_shingles > 0")
    left = join_by_key(docs, found.where("component_id != doc_id").select("doc_id"), "left_anti", "text")
    repeated = kept(found.where("component_id = doc_id").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
                    .select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left
    once = join_by_key(left, repeated, "left_semi", "text").dropDuplicates(["doc_id", "text"])
    return join_by_key(left, repeated, "left_anti", "text").union(once)
