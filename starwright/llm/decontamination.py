"""Find benchmark passages inside documents.

Every document is read whole, in one scan. A benchmark item of n five-word shingles
is looked for in windows of n shingles. A text that is shorter than the item, but
has at least 80% of its shingles, is one window:

1. A window is worth a fingerprint only if the shingles in it that are unknown to the
   benchmark are at most 25% of the item's number; any other has a similarity below 0.8.
2. The window's 64-bit SimHash is compared with those of the items of its size.
   Fingerprints are cut into ``RADIUS + 1`` blocks: two that differ in at most
   ``RADIUS`` bits agree in some block, so an index by block finds all of them.
3. Candidates are verified exactly: weighted Jaccard similarity of the two shingle
   multisets. A shingle of the item that k different items of the benchmark share weighs
   1 / k, any other as much as the item's shingles on average.

The benchmark reaches the tasks in parts of at most ``PART_WORDS`` words, each a
bounded broadcast; a larger benchmark takes several scans.

Items of fewer than five words and NULL texts match nothing. Repeated items are
reported under each of their ids. Extra columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.row_keys import join_by_key, row_key
from starwright.llm.storage import kept
from starwright.llm.words import hashed_words, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 19  # a similarity of 0.8 moves 9.7 of 64 bits on average, with a deviation of 2.9
PART_WORDS = 2_000_000  # benchmark words per broadcast, about 16 MB of shingles

MATCH_SCHEMA = "item_id {item}, doc_id {doc}, first_word long, n_words long, similarity double"


def _signs(values: np.ndarray) -> np.ndarray:
    """Each shingle's 64 votes, +1 or -1."""
    bits = np.unpackbits(mix(values ^ np.uint64(0x51)).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()


def _block_keys(prints: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Block number and content, for each of ``radius + 1`` blocks."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    for block, (low, high) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        yield np.uint64(block << 32) + ((prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1))


def _spare(similarity: float) -> float:
    """How many unknown shingles a similar window may hold, as a share of the item's."""
    return 1 / similarity - 1


@dataclass
class ItemIndex:
    """Fingerprints of benchmark items by size and block."""

    ids: list
    runs: list[np.ndarray]
    shares: dict[int, float]  # weights of the shingles that several items have
    radius: int = RADIUS
    blocks: dict[int, dict[int, list[int]]] = field(default_factory=dict)

    def __post_init__(self):
        self.known = np.unique(np.concatenate(self.runs))
        self.prints = np.array([_fingerprints(_signs(r).sum(0, keepdims=True))[0] for r in self.runs])
        for i, run in enumerate(self.runs):
            index = self.blocks.setdefault(len(run), defaultdict(list))
            for keys in _block_keys(self.prints[i:i + 1], self.radius):
                index[int(keys[0])].append(i)

    def is_known(self, values: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, values)
        return self.known[np.minimum(at, len(self.known) - 1)] == values

    def near(self, size: int, prints: np.ndarray) -> set[tuple[int, int]]:
        """``(window, item)`` for all fingerprints within the radius."""
        pairs = set()
        for keys in _block_keys(prints, self.radius):
            for key in np.unique(keys).tolist():
                items = self.blocks[size].get(key)
                if items:
                    windows = np.flatnonzero(keys == np.uint64(key))
                    apart = np.bitwise_count(prints[windows, None] ^ self.prints[items][None, :])
                    w, i = np.nonzero(apart <= self.radius)
                    pairs.update(zip(windows[w].tolist(), np.asarray(items)[i].tolist()))
        return pairs

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's and an item's shingle multisets."""
        run = self.runs[item]
        values, at = np.unique(np.concatenate([window, run]), return_inverse=True)
        in_window = np.bincount(at[:len(window)], minlength=len(values))
        in_item = np.bincount(at[len(window):], minlength=len(values))
        weights = np.array([self.shares.get(v, 1.0) for v in values.tolist()])
        weights[in_item == 0] = (weights * in_item).sum() / len(run)
        return float((weights * np.minimum(in_window, in_item)).sum() / (weights * np.maximum(in_window, in_item)).sum())

    def matches(self, run: np.ndarray, known: np.ndarray, similarity: float) -> Iterator[tuple[int, int, int, float]]:
        """The best window of each item that the text contains: ``(item, first shingle, size, similarity)``."""
        unknown = np.concatenate([[0], np.cumsum(~known)])
        votes = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(run), axis=0, dtype=np.int32)])
        best: dict[int, tuple[float, int]] = {}
        for size in self.blocks:
            width = min(size, len(run))
            if width < similarity * size - 1e-9:
                continue
            misses = unknown[width:] - unknown[:-width]
            starts = np.flatnonzero(misses <= _spare(similarity) * size + 1e-9)
            if not len(starts):
                continue
            for window, item in self.near(size, _fingerprints(votes[starts + width] - votes[starts])):
                at = int(starts[window])
                found = self.similarity(run[at:at + width], item)
                if found >= similarity - 1e-12:
                    best[item] = max(best.get(item, (0.0, 0)), (found, -at))
        for item, (found, at) in best.items():
            yield item, -at, min(len(self.runs[item]), len(run)), found


def _item_runs(benchmark: DataFrame) -> DataFrame:
    """Shingles of every item in text order, with a running part number."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                values, first = shingles(words, SHINGLE_WORDS, keep_short=False)
                lists = pa.LargeListArray.from_arrays(pa.array(first), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.begin, len(words.counts)), lists.cast(pa.list_(pa.int64()))],
                    ["item_id", "run"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(emit, f"item_id {kind}, run array<long>").where("size(run) > 0")


def _shared_shingles(runs: DataFrame) -> DataFrame:
    """``(shingle, items)``: how many different items have each shingle that more than one has."""
    return (runs.select("run").distinct().select(F.explode(F.array_distinct("run")).alias("shingle"))
            .groupBy("shingle").agg(F.count("*").alias("items")).where("items > 1"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(item_id, doc_id, first_word, n_words, similarity)``: the best window of each item in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    """
    runs = kept(_item_runs(benchmark), "benchmark-runs")
    total = runs.agg(F.coalesce(F.sum(F.size("run")), F.lit(0))).first()[0]
    parts = max(1, -(-total // PART_WORDS))
    schema = MATCH_SCHEMA.format(item=runs.schema["item_id"].dataType.simpleString(),
                                 doc=docs.schema["doc_id"].dataType.simpleString())
    shared = kept(_shared_shingles(runs), "shared-shingles")
    found = [_scan(docs, runs.where(F.pmod(F.xxhash64("run"), F.lit(parts)) == part), shared, similarity, schema)
             for part in range(parts)]
    return reduce(DataFrame.union, found)


def _scan(docs: DataFrame, runs: DataFrame, shared: DataFrame, similarity: float, schema: str) -> DataFrame:
    items = runs.collect()  # at most about PART_WORDS shingles
    spark = docs.sparkSession
    if not items:
        return spark.createDataFrame([], schema)
    own = shared.join(runs.select(F.explode("run").alias("shingle")), "shingle", "left_semi")
    shares = {r.shingle % (1 << 64): 1 / r["items"] for r in own.collect()}  # no more than the items' shingles
    index = spark.sparkContext.broadcast(
        ItemIndex([r.item_id for r in items], [np.array(r.run, np.int64).view(np.uint64) for r in items], shares))
    smallest = min(len(r.run) for r in items)
    names = [part.split()[0] for part in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = index.value
        for batch in batches:
            ids, rows = batch.column(0), []
            for words in hashed_words(batch.column(1)):
                values, first = shingles(words, SHINGLE_WORDS, keep_short=False)
                known = wanted.is_known(values)
                hits = np.concatenate([[0], np.cumsum(known)])
                least = (similarity - _spare(similarity)) * smallest  # a short text of which some is unknown
                enough = np.flatnonzero(hits[first[1:]] - hits[first[:-1]] >= least - 1e-9)
                for text in enough.tolist():
                    a, b = int(first[text]), int(first[text + 1])
                    doc = ids[words.begin + text].as_py()
                    rows += [(wanted.ids[item], doc, at, size + SHINGLE_WORDS - 1, found)
                             for item, at, size, found in wanted.matches(values[a:b], known[a:b], similarity)]
            if rows:
                types = [pa.infer_type(wanted.ids[:1]), ids.type, pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark passage, with all their columns."""
    keyed = docs.select(row_key("text").alias("doc_id"), "text")
    leaks = kept(benchmark_matches(keyed, benchmark).select("doc_id").distinct(), "leaks")
    return join_by_key(docs, leaks, "left_anti", "text")
