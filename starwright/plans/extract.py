"""Copy the tables of a source schema into a staging area that the load reads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources.jdbc import read_jdbc_parts
from starwright.sources.sinks import FolderWarehouse
from starwright.sources.tables import DATABASE_NAMES, SOURCE_SCHEMAS

# Names in the source schema and what the load calls these tables.
SOURCE_NAMES = {DATABASE_NAMES.get(name, name): name for name in SOURCE_SCHEMAS if name not in ("task_edge", "payment")}

Split = tuple[str, int, int, int]  # column, lowest and highest value, number of parts


def range_conditions(column: str, low: int, high: int, parts: int) -> list[str]:
    """SQL conditions of which every row meets exactly one, whatever its value; NULL belongs to the first."""
    edges = sorted({low + (high - low) * i // parts for i in range(1, parts)})
    if not edges:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges[:-1], edges[1:])]
    return [f"{column} < {edges[0]} OR {column} IS NULL", *between, f"{column} >= {edges[-1]}"]


def catalog_reader(spark: SparkSession, schema: str) -> Callable[[str, Split | None], DataFrame]:
    """Reads tables of a schema in Spark's catalog, in parts if asked to."""
    def read(table: str, split: Split | None) -> DataFrame:
        rows = spark.table(f"`{schema}`.`{table}`")
        return rows if split is None else reduce(DataFrame.union, [rows.where(c) for c in range_conditions(*split)])
    return read


def database_reader(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str] | None = None,
                    ) -> Callable[[str, Split | None], DataFrame]:
    """Reads tables of a database schema over JDBC, each part through a connection of its own."""
    def read(table: str, split: Split | None) -> DataFrame:
        return read_jdbc_parts(spark, url, f"{schema}.{table}", ["1 = 1"] if split is None else range_conditions(*split), properties)
    return read


def extract_schema(spark: SparkSession, schema: str, read: Callable[[str, Split | None], DataFrame], staging: FolderWarehouse,
                   names: Mapping[str, str] = SOURCE_NAMES, splits: Mapping[str, Split] | None = None) -> DataFrame:
    """Copy every table in ``names`` (source name to staged name) whole, with all columns, replacing the staged one.

    ``splits`` names the tables to read in parallel parts, by source name; parts change no result. Returns
    ``(source_name, table_name, row_count, key_count)`` of the staged tables; ``key_count`` is the number of
    distinct values in the first column.
    """
    counts = []
    for source, staged in names.items():
        staging.write(read(source, (splits or {}).get(source)), staged, "replace")
        rows = staging.read(staged)
        counts.append(rows.agg(F.lit(f"{schema}.{source}".lower()).alias("source_name"), F.lit(staged.lower()).alias("table_name"),
                               F.count("*").alias("row_count"), F.count_distinct(rows.columns[0]).alias("key_count")))
    return reduce(DataFrame.union, counts)


SOURCE_SCHEMA_EXTRACT_SQL = "\nUNION ALL ".join(
    f"SELECT 'public.{source}' AS source_name, '{name}' AS table_name, count(*) AS row_count, "
    f"count(DISTINCT {next(iter(SOURCE_SCHEMAS[name]))}) AS key_count FROM {name}" for source, name in SOURCE_NAMES.items())
