"""Keep intermediate tables in the shared folder, so that lost executors cost no more than a reread."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starwright.sources.locations import fresh_folder


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
