"""Relational databases over JDBC: connection settings, reads and batched writes.

Spark's JDBC source opens its own connections on the executors, so no client
object is kept here: a connection is just a URL plus options.
"""

from __future__ import annotations

import configparser
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Environment variables a load reads its connection from: host, port, user,
# password, database name and database type (the JDBC sub-protocol).
CONNECTION_ENV_VARS = ("host", "port", "user", "password", "db", "dbtype")


def connection_settings(env: Mapping[str, str] | None = None, config_path: str | None = None,
                        section: str | None = None) -> dict[str, str]:
    """JDBC URL and credentials from a config-file section or environment variables.

    A section of an INI file wins when given (keys ``host``, ``port``, ``user``,
    ``password`` and ``database`` or ``db``, optional ``dbtype`` and ``url``);
    otherwise the six environment variables are read. Returns ``url``, ``user``
    and ``password`` entries ready to pass as JDBC options.
    """
    if config_path is not None:
        parser = configparser.ConfigParser()
        if not parser.read(config_path):
            raise FileNotFoundError(config_path)
        if section not in parser:
            raise KeyError(f"section {section!r} not found in {config_path}")
        values = dict(parser[section])
        if "database" in values and "db" not in values:
            values["db"] = values["database"]
    else:
        source = os.environ if env is None else env
        missing = [k for k in CONNECTION_ENV_VARS if k not in source]
        if missing:
            raise KeyError(f"connection settings missing: {', '.join(missing)}")
        values = {k: source[k] for k in CONNECTION_ENV_VARS}
    if values.get("url"):
        url = values["url"]
    else:
        dbtype = values.get("dbtype", "postgresql")
        sub = "postgresql" if dbtype.startswith("postgres") else dbtype
        url = f"jdbc:{sub}://{values['host']}:{values['port']}/{values['db']}"
    out = {"url": url}
    if values.get("user") is not None:
        out["user"] = values["user"]
    if values.get("password") is not None:
        out["password"] = values["password"]
    return out


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    partition: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read a whole table; with ``partition`` as parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("preferTimestampNTZ", "true")
    if partition is not None:
        column, lower, upper, n = partition
        reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(n)))
    return reader.load()


def read_jdbc_parts(spark: SparkSession, url: str, table: str, conditions: list[str],
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table as one parallel query per condition; every row should meet exactly one."""
    return spark.read.jdbc(url, table, predicates=conditions, properties={**(properties or {}), "preferTimestampNTZ": "true"})


def read_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: Mapping[str, str] | None = None,
                    partition: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Send a SQL text to the database unchanged and return its result rows.

    With ``partition`` = ``(column, lower, upper, num_partitions)`` the text is
    wrapped as a derived table and fetched by parallel range queries on one of
    its numeric columns (the text itself is still sent as written).
    """
    reader = spark.read.format("jdbc").option("url", url)
    if partition is None:
        reader = reader.option("query", sql)
    else:
        column, lower, upper, n = partition
        reader = (reader.option("dbtable", f"({sql}) source_query")
                  .option("partitionColumn", column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(n)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.option("preferTimestampNTZ", "true").load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                     properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
                     num_partitions: int | None = None) -> None:
    """Bulk-insert a DataFrame into ``table`` (schema-qualified) in batches.

    Every task writes its partition through its own connection in
    ``batch_size``-row batches; ``num_partitions`` caps the number of
    simultaneous connections. No index column is written.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
