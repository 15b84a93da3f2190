"""Store token ids in bit- or byte-plane files, and read them back.

Documents are encoded in ascending ``doc_id`` order. Consecutive whole documents form a
chunk of about ``CHUNK_IDS`` ids. Within a chunk, blocks of ``BLOCK_IDS`` ids are transposed into
planes: all lowest bytes (or bits), then all second ones, and so on. Planes of high
bytes are almost constant, so each compresses well on its own with zstandard.

Below the given path lie two Parquet tables: ``chunks``, one row per chunk with its planes,
and ``index``, which says for each chunk where its ids begin in the whole stream and which
documents it holds. Spark's writers commit them, so any store that Spark writes will do, and
a lost executor leaves no half-written or doubled chunk.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_IDS = 1 << 20
BLOCK_IDS = 1 << 16
END_ID = 1
CACHED_WORDS, CACHED_PIECES = 250_000, 750_000  # a worker's caches take about 200 MB

# Letters that lower-casing and composition leave one by one, then marks that tokenize apart from them.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:*$%&#|]*)")

# Byte-level vocabularies write bytes without a visible character of their own as characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words met before.

    This equals encoding the whole text for vocabularies that drop white space. With
    ``plain_words``, for byte-level vocabularies that also ignore case and split letters from
    punctuation, words that differ only there share their remembered pieces, and a run of
    letters goes straight to the vocabulary's merges.
    """

    def __init__(self, vocabulary: str, plain_words: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.plain_words = plain_words
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

        self.merges = self.tokenizer.model

    def _piece(self, piece: str, letters: bool = False) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= CACHED_PIECES:
                self.pieces.clear()
            if letters:
                found = [token.id for token in self.merges.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS))]
            else:
                found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = self.pieces[piece] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        parts = self.plain_words and LETTERS_THEN_MARKS.fullmatch(text)
        if parts:
            return self._piece(parts[1].lower(), letters=True) + (self._piece(parts[2]) if parts[2] else b"")
        return self._piece(text)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        words = text.encode().split()
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        known = self.words
        for word in set(words):
            if word not in known:
                known[word] = self._word(word)
        return b"".join([known[word] for word in words])


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str, plain_words: bool) -> WordEncoder:
    """The worker process's encoder; later tasks find the words that earlier ones met."""
    return WordEncoder(vocabulary, plain_words)


def to_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """Compressed planes of a block of ids: 4 planes of bytes, or 32 of bits."""
    columns = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        planes = np.packbits(np.unpackbits(columns, axis=1, bitorder="little").T, axis=1)
    else:
        planes = np.ascontiguousarray(columns.T)
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block; their number of planes tells bits from bytes."""
    unpacker = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1, bitorder="little")
        return np.ascontiguousarray(rows).view("<u4").ravel()
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_tokens(docs: DataFrame, path: str, vocabulary: str, plain_words: bool = False, end_id: int = END_ID,
                 bits: int = 8) -> None:
    """Encode ``docs (doc_id, text)`` into a new folder ``path``.

    ``vocabulary`` is the JSON text of a ``tokenizers`` vocabulary that drops white space. ``end_id``
    ends every document; NULL texts have that id only. Equal ``doc_id`` values stay apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part int, chunk int, doc_ids array<{kind}>, lengths array<long>, n_ids long, planes array<binary>"
    end = np.array([end_id], "<u4").tobytes()

    def pack(part: int, chunk: int, ids: list, lengths: list[int], stream: list[bytes], id_type) -> pa.RecordBatch:
        values = np.frombuffer(b"".join(stream), "<u4")
        planes = [p for a in range(0, len(values), BLOCK_IDS) for p in to_planes(values[a:a + BLOCK_IDS], bits)]
        columns = [([part], pa.int32()), ([chunk], pa.int32()), ([ids], pa.list_(id_type)), ([lengths], pa.list_(pa.int64())),
                   ([len(values)], pa.int64()), ([planes], pa.list_(pa.binary()))]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns],
                                          ["part", "chunk", "doc_ids", "lengths", "n_ids", "planes"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = word_encoder(shared.value, plain_words), TaskContext.get().partitionId(), 0
        ids, lengths, stream, held, id_type = [], [], [], 0, pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                tokens = encoder.encode(text.as_py() or "") + end
                ids.append(doc_id.as_py())
                lengths.append(len(tokens) // 4)
                stream.append(tokens)
                held += len(tokens) // 4
                if held >= CHUNK_IDS:
                    yield pack(part, chunk, ids, lengths, stream, id_type)
                    ids, lengths, stream, held, chunk = [], [], [], 0, chunk + 1
        if ids:
            yield pack(part, chunk, ids, lengths, stream, id_type)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{path}/chunks")
    _chunk_index(docs.sparkSession, path).write.parquet(f"{path}/index")


def _chunk_index(spark: SparkSession, path: str) -> DataFrame:
    chunks = spark.read.parquet(f"{path}/chunks").select(
        "part", "chunk", "n_ids", F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (chunks.withColumn("earlier", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).join(parts, "part")
            .select("part", "chunk", (F.col("offset") + F.col("earlier")).alias("start"), "n_ids", "first_doc", "last_doc"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document; ``ids`` are little-endian unsigned 32-bit integers."""
    chunks = spark.read.parquet(f"{path}/chunks")
    starts = spark.read.parquet(f"{path}/index").select("part", "chunk", "start")
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, n_ids, planes, start = (batch.column(i)[row] for i in range(5))
                n, frames = n_ids.as_py(), planes.as_py()
                blocks = -(-n // BLOCK_IDS)
                per = len(frames) // blocks
                ids = np.concatenate([from_planes(frames[b * per:(b + 1) * per], min(BLOCK_IDS, n - b * BLOCK_IDS))
                                      for b in range(blocks)])
                sizes = np.array(lengths.as_py())
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(ends - sizes + start.as_py()), pa.array(sizes),
                     pa.array([ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (chunks.join(starts, ["part", "chunk"]).select("doc_ids", "lengths", "n_ids", "planes", "start")
            .mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids binary"))
