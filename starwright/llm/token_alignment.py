"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE given as ranks, tokenizer B a SentencePiece model. B puts a blank before every
text, so A gets one too. Where tokens of both end at the same byte, the text is cut into groups; the
two tokens that end there are linked. How often a pair of ids is linked in the whole corpus tells which token of
one vocabulary stands for which of the other.

Texts are shuffled whole, so that each distinct text is encoded and aligned once; its links count as
often as the text occurs, and its measures are joined back to all its documents. Within a worker
process, words met before are not encoded again: no token of either vocabulary reaches from a word
into the blank after it, so words can be encoded one by one.

Texts that are NULL or empty, or that a tokenizer changes (its tokens' bytes do not add up to the text),
have no tokens and zeros as measures.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import kept

# How a byte-level vocabulary of this kind splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANK = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
WORD_BEGINS = re.compile(r"(?s)(?<=\S)(?= .)")
IRREGULAR = re.compile(r"^ |\s | $")  # blanks that splitting at each blank would misplace
CACHED_WORDS = 300_000  # a worker's cache takes about 200 MB at most
TEXTS_AT_ONCE = 250
LINKS_AT_ONCE = 1 << 20
PAIRS_AT_ONCE = 2_000_000  # id pairs that are broadcast together, at 17 bytes each


class Aligner:
    """Encodes and aligns texts, remembering words."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("the SentencePiece model has tokens that reach over a blank between words")
        self.a_bytes = {rank: token for token, rank in table.items()}
        self.b_bytes = [bytes([int(byte[1], 16)]) if (byte := BYTE_PIECE.fullmatch(p)) else p.replace(BLANK, " ").encode()
                        for p in pieces]
        self.width = len(pieces)  # a pair of ids is the number a * width + b
        self._forget()

    def _forget(self) -> None:
        # Plain values in flat lists, which Python's garbage collector need not visit.
        self.places: dict[str, int] = {}
        self.groups: list[str] = []  # of each word, as text
        self.links: list[bytes] = []  # of each word
        self.sizes = np.empty((0, 2), np.int64)  # numbers of A and of B tokens; negative if they do not spell the word

    def _add(self, word: str, a: list[int], b: list[int]) -> tuple[int, int]:
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        spelled = (" " + word).encode()
        self.places[word] = len(self.groups)
        if b"".join(a_bytes) != spelled or b"".join(b_bytes) != spelled:
            self.groups.append("")
            self.links.append(b"")
            return -1, -1
        a_ends = list(accumulate(map(len, a_bytes)))
        b_ends = list(accumulate(map(len, b_bytes)))
        groups, links, i_from, j_from = [], [], 0, 0
        for end in sorted(set(a_ends).intersection(b_ends)):
            i, j = a_ends.index(end, i_from) + 1, b_ends.index(end, j_from) + 1
            groups.append(f"{','.join(map(str, a[i_from:i]))}|{','.join(map(str, b[j_from:j]))}")
            links.append(a[i - 1] * self.width + b[j - 1])
            i_from, j_from = i, j
        self.groups.append(";".join(groups))
        self.links.append(struct.pack(f"<{len(links)}Q", *links))
        return len(a), len(b)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """Numbers of tokens, groups as text, and linked pairs of each text; all empty if its tokens do not spell it."""
        split = [[w[1:] for w in WORD_BEGINS.split(" " + text)] if IRREGULAR.search(text) else text.split(" ") for text in texts]
        if len(self.groups) > CACHED_WORDS:
            self._forget()
        known = self.places
        new = list({word for words in split for word in words if word not in known})
        added = [self._add(word, self.a.encode_ordinary(" " + word), b) for word, b in zip(new, self.b.encode(new, num_threads=1))]
        self.sizes = sizes = np.concatenate([self.sizes, np.array(added, np.int64).reshape(-1, 2)])
        for words in split:
            places = [known[word] for word in words]
            n = sizes[places]
            if n.min() < 0:
                yield 0, 0, "", b""
            else:
                yield *n.sum(0).tolist(), ";".join([self.groups[i] for i in places]), b"".join([self.links[i] for i in places])


@lru_cache(maxsize=1)
def aligner(ranks: bytes, model: bytes) -> Aligner:
    """The worker process's aligner; later tasks find the words that earlier ones met."""
    return Aligner(ranks, model)


def aligned_texts(texts: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``(key, copies, n_a, n_b, groups_sha256, links)`` per row of ``texts (key, copies, text)``.

    ``links`` holds the linked pairs as little-endian unsigned 64-bit numbers ``a * size of B + b``.
    """
    shared = texts.sparkSession.sparkContext.broadcast((ranks, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                rows = [(n_a, n_b, hashlib.sha256(groups.encode()).hexdigest() if groups else "", links)
                        for n_a, n_b, groups, links in own.align(part.column(2).to_pylist())]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64(), pa.int64(), pa.string(), pa.binary()])]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns],
                                                 ["key", "copies", "n_a", "n_b", "groups_sha256", "links"])

    return texts.select("key", "copies", "text").mapInArrow(
        align, "key binary, copies long, n_a long, n_b long, groups_sha256 string, links binary")


def _flat(links: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The column's pairs in stretches of limited size: its rows, their pairs, and how many each row has."""
    _, offsets, data = links.buffers()
    offsets = np.frombuffer(offsets, np.int32)[links.offset:links.offset + len(links) + 1] // 8
    pairs = np.frombuffer(data, "<u8") if data is not None and data.size else np.empty(0, np.uint64)
    begin = 0
    while begin < len(links):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + LINKS_AT_ONCE, "right")) - 1)
        yield slice(begin, end), pairs[offsets[begin]:offsets[end]], np.diff(offsets[begin:end + 1])
        begin = end


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n)``: how many links hold each pair of ids, copies of texts included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column(1).to_numpy()
            for rows, pairs, sizes in _flat(batch.column(0)):
                values, at = np.unique(pairs, return_inverse=True)
                # Sums of whole numbers below 2^53 are exact.
                n = np.bincount(at, np.repeat(copies[rows], sizes), len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(n)], ["pair", "n"])

    return aligned.select("links", "copies").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _measures(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(key, n_best, count_sum)`` of the links whose pair is in ``pairs (pair, n, best)``."""
    table = pairs.toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(np.uint64), table["n"].to_numpy(np.int64), table["best"].to_numpy(bool)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            for rows, pairs, sizes in _flat(batch.column(1)):
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                here = known[at] == pairs
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[0], np.cumsum(np.where(here, x[at], 0))]) for x in (best, n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], *[pa.array(s[ends] - s[ends - sizes], pa.int64()) for s in sums]],
                    ["key", "n_best", "count_sum"])

    return aligned.select("key", "links").where("length(links) > 0").mapInArrow(measure, "key binary, n_best long, count_sum long")


def link_measures(aligned: DataFrame, width: int) -> DataFrame:
    """``(key, n_best, count_sum)``: links that are the most frequent of their B id, ties included, and the sum of all counts.

    The two vocabularies bound the number of pairs. They are broadcast in parts of limited size, and each
    part adds its share to the measures.
    """
    counts = kept(pair_counts(aligned), "pair-counts")
    most = counts.groupBy((F.col("pair") % width).alias("b")).agg(F.max("n").alias("most"))
    rated = kept(counts.join(most, F.col("pair") % width == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")),
                 "rated-pairs")
    parts = -(-rated.count() // PAIRS_AT_ONCE)
    if parts <= 1:
        return _measures(aligned, rated) if parts else aligned.select("key", F.lit(0).alias("n_best"), F.lit(0).alias("count_sum")).limit(0)
    shares = None
    for part in range(2 * parts):  # twice as many, so that none outgrows the limit by chance
        share = _measures(aligned, rated.where(F.pmod(F.xxhash64("pair"), F.lit(2 * parts)) == part))
        shares = share if shares is None else shares.union(share)
    return shares.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_alignment(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every row of ``docs (doc_id, text)``.

    ``ranks`` and ``model`` are the contents of a tiktoken rank file and of a SentencePiece model. ``groups_sha256``
    is the digest of ``a1,a2|b1;a3|b2,b3``, the ids of all groups; it is empty for texts without tokens.
    """
    import sentencepiece

    key = F.unhex(F.md5("text"))
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(key.alias("key"), "copies", "text")
    aligned = kept(aligned_texts(texts, ranks, model), "aligned-texts")
    width = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    groups = aligned.select(F.col("key").alias("of"), "n_a", "n_b", F.floor(F.length("links") / 8).alias("n_groups"), "groups_sha256")
    measures = kept(groups.join(link_measures(aligned, width), F.col("of") == F.col("key"), "left").drop("key"), "text-measures")
    found = docs.select("doc_id", key.alias("key")).join(measures, F.col("key") == F.col("of"), "left")
    zero = F.lit(0).cast("long")
    # Only one token of each vocabulary ends where a group ends, so a group has one link.
    return found.select("doc_id", *[F.coalesce(F.col(of), zero).alias(name) for name, of in (
        ("n_a", "n_a"), ("n_b", "n_b"), ("n_groups", "n_groups"), ("n_links", "n_groups"), ("n_best", "n_best"), ("count_sum", "count_sum"))],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
