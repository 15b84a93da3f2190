"""Reading the rental source tables and writing warehouse tables."""

from starwright.sources.tables import (
    SOURCE_SCHEMAS,
    SourceTables,
    read_catalog_sources,
    read_jdbc_sources,
    read_parquet_sources,
    read_parquet_table,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "SourceTables",
    "read_catalog_sources",
    "read_jdbc_sources",
    "read_parquet_sources",
    "read_parquet_table",
]
