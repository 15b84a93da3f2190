"""From raw documents to training shards, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; what it returns is written as Parquet
and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.llm.decontamination import without_benchmark
from starwright.llm.mixing import mixture
from starwright.llm.quality import passing
from starwright.llm.sharding import sharded_documents
from starwright.llm.shingle_join import without_near_copies
from starwright.sources.locations import fresh_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return passing(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of weighted sources takes them."""
    return mixture(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return sharded_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
