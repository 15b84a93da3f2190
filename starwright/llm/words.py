"""Hash the words and word shingles of Arrow text columns with NumPy.

Texts stay UTF-8 bytes: word boundaries come from a table of separator bytes,
and each word's 64-bit hash is a difference of prefix sums of a polynomial over
randomly numbered bytes. No Python object is built per word, and a text is
processed whole. Two different words share a hash with a chance of about 2^-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2^64
SLICE_BYTES = 1 << 21  # texts are hashed in groups of about this size; a longer text is one group
FILTER_BITS = 1 << 26  # a key filter takes 8 MB, whatever the number of keys


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = _byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_LETTERS = _byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_numbers = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_numbers[65:91] = _numbers[97:123]  # A-Z count as a-z
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` of the slice owns ``first[i]:first[i + 1]``."""

    begin: int  # row of the slice's first text within its batch
    first: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray | None = None  # a row per word: hashes of its first letters, for each length asked for

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def hashed_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, heads: tuple[int, ...] = ()) -> Iterator[Words]:
    """Word hashes of a text column, A-Z read as a-z; NULL counts as an empty text.

    ``heads`` asks for hashes of words' beginnings of these lengths too; a shorter word is its own beginning.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, "right")) - 1)
        yield _hash_slice(data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin],
                          begin, separators, heads)
        begin = end


def _hash_slice(data: np.ndarray, bounds: np.ndarray, begin: int, separators: np.ndarray, heads: tuple[int, ...] = ()) -> Words:
    n = len(data)
    gap = separators[data]
    before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
    before[1:], after[:n] = gap, gap
    before[bounds] = after[bounds] = True
    starts = np.flatnonzero(~gap & before[:n])
    ends = np.flatnonzero(~gap & after[1:]) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_numbers[data] * up[:n], out=sums[1:])
    words = Words(begin, np.searchsorted(starts, bounds), mix((sums[ends] - sums[starts]) * down[starts]))
    if heads:
        letter = (data & 0xC0) != 0x80  # a UTF-8 character's first byte
        places, at = np.append(np.flatnonzero(letter), n), (np.cumsum(letter) - 1)[starts]
        words.heads = np.empty((len(starts), len(heads)), np.uint64)
        for i, length in enumerate(heads):
            stops = np.minimum(places[np.minimum(at + length, len(places) - 1)], ends)
            words.heads[:, i] = mix((sums[stops] - sums[starts]) * down[starts])
    return words


def shingles(words: Words, length: int, keep_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, in text order, and where each text's runs begin.

    With ``keep_short``, a text of fewer words has one run, its whole sequence.
    """
    h, counts = words.hashes, words.counts
    short = (counts < length) & (counts > 0) & keep_short
    sizes = np.where(short, 1, np.maximum(counts - length + 1, 0))
    first = np.concatenate([[0], np.cumsum(sizes)])
    factors = [np.uint64(pow(BASE, k + 1, 1 << 64)) for k in range(length)]
    runs = np.zeros(max(len(h) - length + 1, 0), np.uint64)
    for k, factor in enumerate(factors):
        runs += h[k:k + len(runs)] * factor
    inside = np.ones(len(h), bool)
    for k in range(1, length):
        last = words.first[1:] - k
        inside[last[last >= 0]] = False
    out = np.empty(first[-1], np.uint64)
    whole = np.ones(len(out), bool)
    whole[first[:-1][short]] = False
    out[whole] = mix(runs[inside[:len(runs)]])
    for n in range(1, length):
        of = np.flatnonzero(short & (counts == n))
        run = np.full(len(of), n, np.uint64)
        for k in range(n):
            run += h[words.first[of] + k] * factors[k]
        out[first[of]] = mix(run)
    return out, first


def distinct_sorted(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values and keep one of each; sorts ``values`` in place."""
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][np.diff(first) > 0]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit array of fixed size in which every key of the one BIGINT column is marked.

    ``may_contain`` then answers yes for each marked key and, rarely, for
    others; at most 8 MB reach Spark's driver, however many keys there are.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS)) + 1  # bit positions count from 1
    parts = (keys.where(F.col(keys.columns[0]).isNotNull()).select(bit.alias("bit"))
             .groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    size = FILTER_BITS // 8
    out = np.zeros(size, np.uint8)
    for part, bits in parts.toLocalIterator():
        at = ((part - 1) * 4096) % size
        out[at:at + 4096] |= np.frombuffer(bits, np.uint8)
    return out


def may_contain(marked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the filter; never false for a marked key."""
    bit = keys & np.uint64(FILTER_BITS - 1)
    return (marked[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
