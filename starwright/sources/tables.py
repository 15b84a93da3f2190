"""Source tables of the rental database, with their declared column types.

A source can be a folder of Parquet files (one ``<table>.parquet`` per table),
tables of the Spark catalog, or a relational database over JDBC. Every reader
returns the same :class:`SourceTables`, whose columns carry the declared types
below, so the builders never depend on what a particular source inferred.
Extra columns are kept; builders select what they need and Catalyst prunes the
rest from the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the source tables (Spark DDL types).
SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    "renter": {
        "customer_id": "bigint", "store_id": "bigint", "first_name": "string",
        "last_name": "string", "email": "string", "address_id": "bigint",
        "activebool": "boolean", "create_date": "date", "last_update": "timestamp_ntz",
        "active": "int",
    },
    "staff": {
        "staff_id": "bigint", "first_name": "string", "last_name": "string",
        "address_id": "bigint", "email": "string", "store_id": "bigint",
        "active": "boolean", "username": "string", "last_update": "timestamp_ntz",
    },
    "film": {
        "film_id": "bigint", "title": "string", "description": "string",
        "release_year": "int", "language_id": "bigint", "original_language_id": "bigint",
        "rental_duration": "int", "rental_rate": "decimal(4,2)", "length": "int",
        "replacement_cost": "decimal(5,2)", "rating": "string",
        "last_update": "timestamp_ntz", "special_features": "array<string>",
    },
    "film_language": {"language_id": "bigint", "name": "string", "last_update": "timestamp_ntz"},
    "store": {
        "store_id": "bigint", "manager_staff_id": "bigint", "address_id": "bigint",
        "last_update": "timestamp_ntz",
    },
    "address": {
        "address_id": "bigint", "address": "string", "address2": "string",
        "district": "string", "city_id": "bigint", "postal_code": "string",
        "phone": "string", "last_update": "timestamp_ntz",
    },
    "city": {"city_id": "bigint", "city": "string", "country_id": "bigint", "last_update": "timestamp_ntz"},
    "country": {"country_id": "bigint", "country": "string", "last_update": "timestamp_ntz"},
    "inventory": {
        "inventory_id": "bigint", "film_id": "bigint", "store_id": "bigint",
        "last_update": "timestamp_ntz",
    },
    "rental": {
        "rental_id": "bigint", "rental_date": "timestamp_ntz", "inventory_id": "bigint",
        "customer_id": "bigint", "return_date": "timestamp_ntz", "staff_id": "bigint",
        "last_update": "timestamp_ntz",
    },
    "payment": {
        "payment_id": "bigint", "customer_id": "bigint", "staff_id": "bigint", "rental_id": "bigint",
        "amount": "decimal(5,2)", "payment_date": "timestamp_ntz",
    },
    "task_edge": {
        "dag_id": "bigint", "src_task": "bigint", "dst_task": "bigint",
        "recorded_at": "timestamp_ntz",
    },
}

@dataclass(frozen=True)
class SourceTables:
    """The ten rental source tables (and optionally the task-edge table)."""

    renter: DataFrame
    staff: DataFrame
    film: DataFrame
    film_language: DataFrame
    store: DataFrame
    address: DataFrame
    city: DataFrame
    country: DataFrame
    inventory: DataFrame
    rental: DataFrame
    task_edge: DataFrame | None = None

    def replace(self, **tables: DataFrame) -> "SourceTables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(tables)
        return SourceTables(**values)


def with_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns that are present to their declared type.

    Columns a source lacks are left out (a contract check reports them); extra
    columns pass through unchanged. Casts that already match are no-ops.
    """
    declared = SOURCE_SCHEMAS.get(table, {})
    exprs = []
    for c in df.columns:
        t = declared.get(c.lower())
        if t is None or df.schema[c].dataType.simpleString() == t:
            exprs.append(F.col(f"`{c}`"))
        else:
            exprs.append(F.col(f"`{c}`").cast(t).alias(c))
    return df.select(*exprs)


def read_parquet_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with declared column types."""
    return with_declared_types(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table)


def read_parquet_sources(spark: SparkSession, folder: str, with_edges: bool = False) -> SourceTables:
    """Read the ten source tables from a folder of Parquet files."""
    names = [f.name for f in fields(SourceTables) if f.name != "task_edge"]
    tables = {n: read_parquet_table(spark, folder, n) for n in names}
    if with_edges:
        tables["task_edge"] = read_parquet_table(spark, folder, "task_edge")
    return SourceTables(**tables)


# Names of two source tables in the rental database itself.
DATABASE_NAMES = {"renter": "customer", "film_language": "language"}


def read_catalog_sources(spark: SparkSession, database: str | None = None,
                         with_edges: bool = False, table_names: dict[str, str] | None = None) -> SourceTables:
    """Read the source tables from the Spark catalog (``database.table``).

    ``table_names`` maps source tables to their names there, where these differ.
    """
    prefix = f"{database}." if database else ""
    names = [f.name for f in fields(SourceTables) if f.name != "task_edge" or with_edges]
    return SourceTables(**{n: with_declared_types(spark.table(prefix + (table_names or {}).get(n, n)), n) for n in names})


def read_jdbc_sources(spark: SparkSession, url: str, schema: str | None = None,
                      properties: dict[str, str] | None = None,
                      partitioning: dict[str, tuple[str, int, int, int]] | None = None,
                      with_edges: bool = False, table_names: dict[str, str] | None = None) -> SourceTables:
    """Read the source tables over JDBC, each once, with declared types.

    ``partitioning`` maps a table to ``(column, lower, upper, num_partitions)`` so
    that a large table such as rental is fetched by parallel range queries
    instead of through one connection. ``table_names`` maps source tables to their
    names in the database, where these differ.
    """
    from starwright.sources.jdbc import read_jdbc_table

    names = [f.name for f in fields(SourceTables) if f.name != "task_edge" or with_edges]
    out = {}
    for n in names:
        name = (table_names or {}).get(n, n)
        qualified = f"{schema}.{name}" if schema else name
        out[n] = with_declared_types(
            read_jdbc_table(spark, url, qualified, properties, (partitioning or {}).get(n)), n)
    return SourceTables(**out)
