"""Group the spelling variants of words by their most frequent near spelling.

Two words are near if they differ by one inserted, deleted or replaced letter. A word whose most frequent near
word is at least twice as frequent is a variant of it; following these steps leads to the root.

Near words are found with a bit-sliced index: for every position and letter, a bitset over the vocabulary says
which words have that letter there. Reading a query letter by letter, two sets are kept up to date with a few word-parallel
operations: words that agree so far, and words that agree but for one letter. A missing letter
shifts the position that is compared from there on. The recurrences run over whole matrices, a row per query.

The vocabulary is indexed in parts. One difference leaves the first or the last half of a
word as it is, so near words share their first or their last letters; only words that do are compared. Where very many
words share them, these are dealt into smaller parts, and every two parts are compared.

NULL and empty texts have no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import kept

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS, MIN_COUNT = 5, 3
KEY_LETTERS = 3  # that near words share at one end, fewer in short words
HELD_WORDS = 1_000_000  # words that a task counts before it passes them on
PART = 16_384  # words that share a key and are compared at once
BUCKET_ROWS = 50_000  # keys are handled together up to about this many rows
CELLS = 1 << 20  # 64-bit words of one matrix


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and no other letters, in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` of all runs of Latin letters in ``docs (text)``, A-Z read as a-z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    held.update(LETTERS.findall(lower_ascii(text.as_py())))
                if len(held) >= HELD_WORDS:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(words: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])


def _bitsets(letters: np.ndarray, alphabet: int) -> np.ndarray:
    """For one position, a row per letter: which words have it there."""
    rows = np.packbits(letters == np.arange(alphabet)[:, None], axis=1, bitorder="little")
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and position of all bits."""
    row, column = np.nonzero(sets)
    bits = np.unpackbits(sets[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return row[at], column[at] * 64 + bit


def near_words(queries: np.ndarray, words: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) that differ by one letter.

    ``queries`` and ``words`` hold a word per row as numbers below ``alphabet``. All queries have the same length; words have it
    too, or one letter more.
    """
    length, longer = queries.shape[1], words.shape[1] > queries.shape[1]
    width = -(-len(words) // 64)
    found = []
    for begin in range(0, len(queries), max(1, CELLS // width)):
        block = queries[begin:begin + max(1, CELLS // width)]
        equal = np.full((len(block), width), ~np.uint64(0))
        off_by_one = np.zeros_like(equal)
        index = _bitsets(words[:, 0], alphabet)
        for i in range(length):
            here = index[block[:, i]]
            if i + 1 < words.shape[1]:
                index = _bitsets(words[:, i + 1], alphabet)
            if longer:  # once a letter was left out, positions are one further on
                off_by_one = (off_by_one | equal) & index[block[:, i]]
            else:
                off_by_one = off_by_one & here | equal & ~here
            equal = equal & here
        row, at = _members(off_by_one | equal if longer else off_by_one)
        inside = at < len(words)
        found.append((row[inside] + begin, at[inside]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def _near_in_bucket(table: pa.Table) -> pa.Table:
    """Per word, its near words among those that share a key: how many, and the most frequent one."""
    table = table.sort_by([("length", "ascending"), ("at_end", "ascending"), ("key", "ascending"), ("part", "ascending"), ("other", "ascending")])
    words, n = np.array(table["word"].to_pylist()), table["n"].to_numpy()
    codes = words.view(np.uint32).reshape(len(words), -1)
    alphabet, letters = np.unique(codes, return_inverse=True)
    letters, sizes = letters.reshape(codes.shape), (codes > 0).sum(1)
    length, asks, listed, at_end = (table[c].to_numpy() for c in ("length", "asks", "listed", "at_end"))
    changes = np.zeros(len(words), bool)
    for column in ("length", "at_end", "key", "part", "other"):
        values = table[column].combine_chunks()
        values = values.dictionary_encode().indices.to_numpy() if column == "key" else values.to_numpy(zero_copy_only=False)
        changes[1:] |= values[1:] != values[:-1]
    edges = [0, *np.flatnonzero(changes).tolist(), len(words)]
    left, right = [], []
    for low, high in zip(edges[:-1], edges[1:]):
        size = int(length[low])
        own = np.arange(low, high)[asks[low:high] & (sizes[low:high] == size)]
        if not len(own):
            continue
        for more in (0, 1):
            others = np.arange(low, high)[listed[low:high] & (sizes[low:high] == size + more)]
            if len(others) and (more or len(others) > 1 or others[0] != own[0]):
                q, w = near_words(letters[own, :size], letters[others, :size + more], len(alphabet))
                q, w = own[q], others[w]
                if at_end[low]:  # pairs that share their first letters too were found there
                    new = (letters[q, :_key_letters(size)] != letters[w, :_key_letters(size)]).any(1)
                    q, w = q[new], w[new]
                left += [q, w] if more else [q]
                right += [w, q] if more else [w]
    if not left:
        return pa.table([pa.array([], k) for k in (pa.string(), pa.int64(), pa.int64(), pa.string())], ["word", "n_near", "near_n", "near"])
    a, b = np.concatenate(left), np.concatenate(right)
    # Of equally frequent near words the smallest counts.
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words, -n))] = np.arange(len(words))
    # A word may stand in several rows; its copies are told by its text.
    _, name = np.unique(words, return_inverse=True)
    order = np.lexsort((rank[b], name[a]))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(name[a], prepend=-1))
    return pa.table([pa.array(words[a[first]].tolist(), pa.string()), pa.array(np.diff(first, append=len(a)), pa.int64()),
                     pa.array(n[b[first]], pa.int64()), pa.array(words[b[first]].tolist(), pa.string())], ["word", "n_near", "near_n", "near"])


def _key_letters(length: int) -> int:
    """Letters that two near words share at one end at least, the shorter of which has ``length``."""
    return min(length // 2, KEY_LETTERS)


def _keyed(vocabulary: DataFrame) -> DataFrame:
    """Each word with its first and last letters, for pairs in which it is the shorter or equal, and for those in which it is the longer."""
    def keys(length: Column) -> list[Column]:
        k = F.least(F.floor(length / 2).cast("int"), F.lit(KEY_LETTERS))
        return [F.struct(length.alias("length"), F.lit(False).alias("at_end"), F.left("word", k).alias("key")),
                F.struct(length.alias("length"), F.lit(True).alias("at_end"), F.right("word", k).alias("key"))]

    size = F.length("word")
    every = F.array(*keys(size), *keys(size - 1))
    return vocabulary.select("word", "n", F.explode(every).alias("k")).select("word", "n", "k.*").where("length > 0")


def _near(vocabulary: DataFrame) -> DataFrame:
    """``(word, n_near, near)`` for words with near words; ``near`` is ``(minus its n, word)`` of the most frequent one."""
    keyed = _keyed(vocabulary)
    # At most one key in PART rows is crowded.
    crowded = (keyed.groupBy("length", "at_end", "key").agg(F.count("*").alias("rows")).where(F.col("rows") > PART)
               .select("length", "at_end", "key", F.ceil(F.col("rows") / PART).cast("int").alias("parts")))
    own, last = F.pmod(F.hash("word"), F.col("parts")), F.col("parts") - 1

    def place(part: Column, other: Column, listed: bool, asks: bool) -> Column:
        return F.struct(part.alias("part"), other.alias("other"), F.lit(listed).alias("listed"), F.lit(asks).alias("asks"))

    places = F.when(F.col("parts").isNull(), F.array(place(F.lit(0), F.lit(0), True, True))).otherwise(F.concat(
        F.transform(F.sequence(F.lit(0), last), lambda i: place(own, i, True, False)),
        F.transform(F.sequence(F.lit(0), last), lambda i: place(i, own, False, True))))
    # Words of a bucket have similar lengths, and a bucket of long words holds fewer, so that they fill a table well.
    buckets = F.lit(1 + 4 * vocabulary.count() // BUCKET_ROWS) * F.ceil(F.col("length") / 32)
    dealt = (keyed.join(F.broadcast(crowded), ["length", "at_end", "key"], "left").withColumn("place", F.explode(places))
             .select("word", "n", "length", "at_end", "key", "place.*")
             .withColumn("bucket", F.struct(F.floor(F.log2("length")).alias("size"),
                                            F.pmod(F.hash("length", "at_end", "key", "part", "other"), buckets).alias("at"))))
    found = dealt.groupBy("bucket").applyInArrow(_near_in_bucket, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("near"))


def _roots(steps: DataFrame) -> DataFrame:
    """``(word, root)`` from ``steps (word, form)``. Each round doubles the steps taken; frequencies double with each, so few are needed."""
    roots = kept(steps.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("via"), F.col("root").alias("next"))
        if roots.join(onward, F.col("root") == F.col("via"), "left_semi").isEmpty():
            return roots
        roots = kept(roots.join(onward, F.col("root") == F.col("via"), "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_forms(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of all words of ``docs (text)`` that are long and frequent enough.

    ``form`` is the near word with the greatest count, the smallest of equal ones, if it has at least
    twice the word's count ``n``; else NULL. ``root`` is where following forms ends.
    """
    vocabulary = kept(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    form = F.when(-F.col("near.less") >= 2 * F.col("n"), F.col("near"))
    found = kept(vocabulary.join(_near(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form["near"].alias("form"), (-form["less"]).alias("form_n")), "near-words")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
