"""Command line: run the full warehouse load (or finish a stopped one).

    python -m starwright load --sources /data/extract --warehouse /data/warehouse
    python -m starwright load --jdbc --source-schema public --warehouse /data/warehouse
    python -m starwright load --jdbc --config database.ini --section postgresql --warehouse ...
    python -m starwright load ... --restart
    python -m starwright load --sources /data/extract --catalog rental_dw --bucket-fact-by-store 256

``--database-names`` reads the tables ``customer`` and ``language`` of the rental database for
``renter`` and ``film_language``; ``--table NAME=OTHER`` renames any table. With
``--partition rental=rental_id,1,3000000,32`` a table is read over 32 connections.

With ``--jdbc`` the connection comes from the environment variables ``host``,
``port``, ``user``, ``password``, ``db`` and ``dbtype``, or from a section of an
INI file. The report (rows written per table) is printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def table_name(text: str) -> tuple[str, str]:
    """``source table=its name in the database``."""
    table, name = text.split("=")
    return table, name


def table_partition(text: str) -> tuple[str, tuple[str, int, int, int]]:
    """``table=column,lowest value,highest value,connections``."""
    table, parts = text.split("=")
    column, lower, upper, connections = parts.split(",")
    return table, (column, int(lower), int(upper), int(connections))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starwright")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="replace the six warehouse tables from the sources")
    src = load.add_mutually_exclusive_group(required=True)
    src.add_argument("--sources", help="folder holding <table>.parquet for every source table")
    src.add_argument("--jdbc", action="store_true", help="read the sources from a database")
    load.add_argument("--config", help="INI file with the connection settings")
    load.add_argument("--section", default="postgresql", help="section of the INI file")
    load.add_argument("--source-schema", default="public", help="database schema of the sources")
    load.add_argument("--database-names", action="store_true",
                      help="read renter and film_language from the tables customer and language")
    load.add_argument("--table", type=table_name, action="append", default=[], metavar="TABLE=NAME",
                      help="a source table's name in the database")
    load.add_argument("--partition", type=table_partition, action="append", default=[],
                      metavar="TABLE=COLUMN,LOW,HIGH,N", help="read a table by N parallel range queries")
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument("--warehouse", help="folder of the warehouse tables")
    target.add_argument("--catalog", help="catalog database to hold the warehouse tables")
    load.add_argument("--bucket-fact-by-store", type=int, metavar="BUCKETS",
                      help="store the fact in this many buckets of sk_store (catalog only)")
    load.add_argument("--restart", action="store_true", help="finish a stopped load instead of a full refresh")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    from starwright.plans.warehouse import load_star_schema, restart_star_schema
    from starwright.sources.jdbc import connection_settings
    from starwright.sources.sinks import CatalogWarehouse, FolderWarehouse
    from starwright.sources.tables import DATABASE_NAMES, read_jdbc_sources, read_parquet_sources

    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("starwright-load").getOrCreate()
    if args.jdbc:
        settings = connection_settings(config_path=args.config, section=args.section) if args.config \
            else connection_settings()
        url = settings.pop("url")
        sources = read_jdbc_sources(spark, url, args.source_schema, settings, dict(args.partition),
                                    table_names=(DATABASE_NAMES if args.database_names else {}) | dict(args.table))
    else:
        sources = read_parquet_sources(spark, args.sources)
    if args.catalog:
        warehouse = CatalogWarehouse(spark, args.catalog)
    else:
        warehouse = FolderWarehouse(spark, args.warehouse)
    bucket_by = ("sk_store", args.bucket_fact_by_store) if args.bucket_fact_by_store else None
    run = restart_star_schema if args.restart else load_star_schema
    for row in run(spark, sources, warehouse, fact_bucket_by=bucket_by).collect():
        print(f"{row['table_name']}\t{row['row_count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
