"""The operators with production parameters, over a folder of Parquet tables.

Each job takes the session and the folder, and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.decontamination import benchmark_matches
from starwright.llm.metric_tree import top_matches
from starwright.llm.mixing import mixed
from starwright.llm.personal_data import personal_spans, span_digest
from starwright.llm.quality import judged
from starwright.llm.repeated_lines import repeated_run_lines
from starwright.llm.sharding import sharded_documents
from starwright.llm.shingle_join import similar_components
from starwright.llm.token_alignment import token_alignment
from starwright.llm.token_files import read_tokens, write_tokens
from starwright.llm.toxicity import toxicity_scores
from starwright.sources.locations import fresh_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return judged(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there, equal texts kept together."""
    return sharded_documents(_documents(spark, folder), shards=24)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and similarity."""
    return benchmark_matches(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    return mixed(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest id."""
    return similar_components(_documents(spark, folder))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write them as plane files and describe what reading these returns."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = fresh_folder(spark, "token-ids")
    write_tokens(_documents(spark, folder), path, vocabulary, plain_words=True)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return toxicity_scores(_documents(spark, folder), labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return span_digest(personal_spans(_documents(spark, folder)))


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary align in every document."""
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return token_alignment(_documents(spark, folder), *files)


def best_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_matches(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document belong to later copies of runs of 50 words or more."""
    return repeated_run_lines(_documents(spark, folder))
