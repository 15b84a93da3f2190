"""Load the warehouse with its declared rules enforced; rows that break one are set aside, whole and with the reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.plans.facts import fact_rental, star_sql
from starwright.plans.quality import WAREHOUSE_CONTRACTS
from starwright.plans.star import WAREHOUSE_TABLES, build_dimensions
from starwright.sources.sinks import FolderWarehouse
from starwright.sources.tables import SourceTables

SET_ASIDE = "rejected_"  # begins the names of tables with rows set aside


def broken_rules(table: str) -> Column:
    """The declared rules that a row breaks, sorted: ``email max_length``, ``name not_null``. Lengths count characters."""
    rules = []
    for column, _, limit in WAREHOUSE_CONTRACTS[table]:
        rules.append(F.when(F.col(column).isNull(), F.lit(f"{column} not_null")))
        if limit is not None:
            rules.append(F.when(F.char_length(column) > limit, F.lit(f"{column} max_length")))
    return F.array_sort(F.array_compact(F.array(*rules)))


def load_enforced(src: SourceTables, warehouse: FolderWarehouse) -> DataFrame:
    """Replace the six tables with the rows that keep all rules, and return the others.

    Each table's rows are first written to ``checked_<table>`` with the rules they break, so that one and the same evaluation
    decides where a row goes; the fact is built from all dimension rows there. Rows set aside are stored
    in ``rejected_<table>``. Returns ``(table_name, key_value, broken)``, one row for each of them, repeats included.
    """
    tables = build_dimensions(src)
    found = []
    for name in WAREHOUSE_TABLES:
        if name == "fact_rental":
            known = {t: warehouse.read(f"checked_{t}").drop("broken") for t in tables}
            rows = fact_rental(src.rental, src.inventory, known["dim_date"], known["dim_film"], known["dim_staff"], known["dim_store"])
        else:
            rows = tables[name]
        warehouse.write(rows.withColumn("broken", broken_rules(name)), f"checked_{name}", "replace")
        checked = warehouse.read(f"checked_{name}")
        warehouse.write(checked.where("size(broken) = 0").drop("broken"), name, "replace")
        warehouse.write(checked.where("size(broken) > 0"), SET_ASIDE + name, "replace")
        found.append(warehouse.read(SET_ASIDE + name).select(
            F.lit(name).alias("table_name"), F.col(checked.columns[0]).cast("bigint").alias("key_value"), "broken"))
    return reduce(DataFrame.union, found)


def _rejected_sql(table: str) -> str:
    rules = []
    for column, _, limit in WAREHOUSE_CONTRACTS[table]:
        rules.append(f"CASE WHEN {column} IS NULL THEN '{column} not_null' END")
        if limit is not None:
            rules.append(f"CASE WHEN length({column}) > {limit} THEN '{column} max_length' END")
    key = WAREHOUSE_CONTRACTS[table][0][0]
    return (f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, "
            f"list_sort(list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL)) AS broken FROM {table}")


WAREHOUSE_ENFORCED_LOAD_SQL = star_sql("SELECT * FROM (" + "\nUNION ALL ".join(_rejected_sql(t) for t in WAREHOUSE_TABLES)
                                       + ") x WHERE len(broken) > 0")
