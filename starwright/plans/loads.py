"""Incremental and partial loads of the warehouse.

* :func:`append_fact` adds the fact of newly arrived rentals to an existing
  fact table without rewriting earlier rows.
* :func:`refresh_fact_days` keeps the fact stored by ``sk_date`` and rebuilds
  only the days that new rental rows touch (dynamic partition overwrite).
* :class:`CurrentStateTable` keeps one current row per key (rentals,
  customers); batches of changed rows are stored beside it and folded in from
  time to time.
* :func:`export_fact_by_month` writes the fact as files laid out by year and
  month of the rental day.
* :func:`run_source_query` sends a SQL text to the source unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import latest_version
from starwright.plans.facts import FACT_COLUMNS, fact_rental, star_sql
from starwright.plans.rentals import RENTAL_COLUMNS
from starwright.plans.star import build_dimensions
from starwright.sources.sinks import FolderWarehouse, write_folder
from starwright.sources.tables import SourceTables


def fact_for(src: SourceTables, rental: DataFrame) -> DataFrame:
    """The rental fact of ``rental`` with dimensions built from all of ``src``."""
    d = build_dimensions(src)
    return fact_rental(rental, src.inventory, d["dim_date"], d["dim_film"], d["dim_staff"], d["dim_store"])


def append_fact(src: SourceTables, new_rental: DataFrame, warehouse: FolderWarehouse,
                name: str = "fact_rental") -> DataFrame:
    """Append the fact of ``new_rental`` to table ``name`` (created if absent).

    Earlier rows are never rewritten, so a key present in both parts appears
    twice, each with its own count. Returns the table's final rows.
    """
    warehouse.write(fact_for(src, new_rental), name, "append")
    return warehouse.read(name).select(*FACT_COLUMNS)


def refresh_fact_days(spark: SparkSession, src: SourceTables, new_rental: DataFrame,
                      warehouse: FolderWarehouse, name: str = "fact_rental") -> DataFrame:
    """Rebuild the fact for every day a new rental row falls on, and only those days.

    The table is stored partitioned by ``sk_date``. The touched days (bounded
    by the calendar) select the rental rows of those days from the full
    extract, their fact is rebuilt and written with dynamic partition
    overwrite, so untouched days keep their files. Returns the table's rows.
    """
    day = F.col("rental_date").cast("timestamp_ntz").cast("date")
    touched = new_rental.select(day.alias("d")).where(F.col("d").isNotNull()).distinct()
    rows = src.rental.join(F.broadcast(touched), day == touched["d"], "left_semi")
    fresh = clustered_by_day(fact_for(src, rows))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sk_date").parquet(warehouse.path(name)))
    return warehouse.spark.read.parquet(warehouse.path(name)).select(*FACT_COLUMNS)


def clustered_by_day(fact: DataFrame) -> DataFrame:
    """Range-partition fact rows by (day, customer) before a write partitioned by day.

    Each task then holds a contiguous run of days and writes a file to only a
    few day folders, instead of every task writing a small file to every day;
    a day too large for one task still spreads over several by customer.
    """
    return fact.repartitionByRange("sk_date", "sk_customer")


def write_fact_by_day(fact: DataFrame, warehouse: FolderWarehouse, name: str = "fact_rental") -> None:
    """(Re)write the whole fact table partitioned by ``sk_date``."""
    clustered_by_day(fact).write.mode("overwrite").partitionBy("sk_date").parquet(warehouse.path(name))


class CurrentStateTable:
    """A current-state table: one row per key, the version with the greatest version column.

    The table is a folder of numbered parts: ``state-<n>`` holds the whole table as of part
    ``n``, ``changes-<n>`` one batch merged since. Every part is written beside the others and counts
    once it is complete, so a merge that stops half way changes nothing and can be repeated. A
    merge writes only its batch; after ``fold_after`` batches they are folded into a new state. Reading takes
    the newest state and the latest version of each key in later changes.

    One writer at a time. It removes parts that are out of use and that it wrote itself, one fold
    later than it could, for readers that still use them. Parts of earlier writers stay.
    """

    def __init__(self, warehouse: FolderWarehouse, name: str, key: str, version: str, schema: str,
                 fold_after: int = 8):
        self.warehouse, self.name, self.key, self.version = warehouse, name, key, version
        self.schema, self.fold_after = schema, fold_after
        self.columns = [part.strip().split(" ")[0] for part in schema.split(",")]
        self._written: list[str] = []

    def _parts(self) -> list[str]:
        """Names of all parts in the order of their numbers, complete or not."""
        return sorted(self.warehouse.tables_in(self.name), key=lambda part: int(part.split("-")[1]))

    def _in_use(self) -> list[str]:
        """The newest complete state and the complete changes after it."""
        parts = [p for p in self._parts() if self.warehouse.is_complete(f"{self.name}/{p}")]
        states = [i for i, p in enumerate(parts) if p.startswith("state-")]
        return parts[states[-1]:] if states else parts

    def _add(self, kind: str, rows: DataFrame) -> None:
        parts = self._parts()
        part = f"{kind}-{int(parts[-1].split('-')[1]) + 1 if parts else 0}"
        self.warehouse.write(rows.select(*self.columns), f"{self.name}/{part}", "fail")
        self._written.append(part)

    def write(self, current: DataFrame) -> None:
        """Replace the whole table with ``current`` (already one row per key)."""
        used = set(self._in_use())
        self._add("state", current)
        used |= set(self._in_use())
        for part in [p for p in self._written if p not in used]:
            self.warehouse.remove(f"{self.name}/{part}")
            self._written.remove(part)

    def read(self) -> DataFrame:
        """The table's rows (empty when nothing was stored yet)."""
        parts, spark = self._in_use(), self.warehouse.spark
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*[self.warehouse.path(f"{self.name}/{p}") for p in parts])
        return rows if parts[-1].startswith("state-") else latest_version(rows, self.key, self.version)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of changed rows by key and return the table's final rows.

        For every key in ``batch`` its latest batch row replaces the stored row
        when that is older by the version column and is inserted when the key
        is new; other rows stay. Applying the same batch again changes nothing,
        and an older version arriving late never replaces a newer one.
        """
        self._add("changes", latest_version(batch.select(*self.columns), self.key, self.version))
        if len(self._in_use()) > self.fold_after:
            self.write(self.read())
        return self.read()


RENTAL_TABLE_SCHEMA = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
                       "customer_id bigint, return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz")
CUSTOMER_TABLE_SCHEMA = ("customer_id bigint, store_id bigint, first_name string, last_name string, "
                         "email string, address_id bigint, active int, last_update timestamp_ntz")


def current_rentals_table(warehouse: FolderWarehouse, name: str) -> CurrentStateTable:
    """The current-state rental table ``name``, keyed by rental_id and versioned by last_update."""
    return CurrentStateTable(warehouse, name, "rental_id", "last_update", RENTAL_TABLE_SCHEMA)


def current_customers_table(warehouse: FolderWarehouse, name: str) -> CurrentStateTable:
    """The current-state customer table ``name``, keyed by customer_id and versioned by last_update."""
    return CurrentStateTable(warehouse, name, "customer_id", "last_update", CUSTOMER_TABLE_SCHEMA)


def write_current_rentals(current: DataFrame, warehouse: FolderWarehouse, name: str) -> None:
    """Replace the current-state rental table ``name``."""
    current_rentals_table(warehouse, name).write(current)


def read_current_rentals(warehouse: FolderWarehouse, name: str) -> DataFrame:
    """The current-state rental table (empty when nothing was stored yet)."""
    return current_rentals_table(warehouse, name).read()


def upsert_current_rentals(warehouse: FolderWarehouse, name: str, batch: DataFrame) -> DataFrame:
    """Merge changed rental rows into the current-state table by rental_id (see
    :meth:`CurrentStateTable.upsert`); returns the table's final rows."""
    return current_rentals_table(warehouse, name).upsert(batch)


def export_fact_by_month(fact: DataFrame, folder: str) -> DataFrame:
    """Write the fact as Parquet files under ``folder/year=Y/month=M``, replacing the folder.

    Returns the folder read back: the six fact columns plus ``year`` and ``month``.
    """
    out = clustered_by_day(fact).withColumns({"year": F.floor(F.col("sk_date") / 10000).cast("int"),
                                               "month": (F.floor(F.col("sk_date") / 100) % 100).cast("int")})
    write_folder(out, folder, "replace", partition_by=["year", "month"])
    back = fact.sparkSession.read.schema(
        "sk_customer bigint, sk_date int, sk_store bigint, sk_film bigint, sk_staff bigint, "
        "count_rentals bigint, year int, month int").parquet(folder)
    return back.select(*FACT_COLUMNS, "year", "month")


def run_source_query(spark: SparkSession, tables: dict[str, str], sql: str) -> DataFrame:
    """Run ``sql`` unchanged over Parquet source tables (name → path) and return its rows.

    The views live in a separate session that shares the cluster, so they never
    replace the caller's views, and SQL timestamp literals are read as
    wall-clock (``TIMESTAMP_NTZ``) values there, comparing with the stored
    wall-clock times without any time-zone shift.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    for name, path in tables.items():
        session.read.parquet(path).createOrReplaceTempView(name)
    return session.sql(sql)


# The folder export read back, stated in SQL over the source tables.
FACT_RENTAL_FOLDER_EXPORT_SQL = star_sql("""
SELECT *, CAST(sk_date // 10000 AS INT) AS year, CAST((sk_date // 100) % 100 AS INT) AS month
FROM fact_rental
""")
