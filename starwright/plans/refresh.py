"""Bring a loaded warehouse up to date from the source rows that changed since.

Sources only gain rows: a changed customer or rental arrives as a further row. Dimensions
therefore only gain rows too, and what they gain follows from the changed rows alone. The fact changes on the
days of new rentals, and on every day on which somebody rented a copy, or through a staff member, whose links to films or
stores have changed. Only those days are built again, from all sources, and replaced.

The fact is refreshed before the new dimension rows are stored. A refresh that stops half way can therefore be repeated:
as long as a dimension lacks rows, the days that depend on them are found again, and building a day
twice gives the same rows. A refresh without new changes alters nothing.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import rental_day
from starwright.operators import join_null_safe
from starwright.plans import dimensions as dims
from starwright.plans.facts import FACT_COLUMNS, fact_rental
from starwright.plans.loads import clustered_by_day, fact_for, write_fact_by_day
from starwright.plans.star import WAREHOUSE_TABLES, build_dimensions
from starwright.sources.sinks import FolderWarehouse
from starwright.sources.tables import SourceTables

REFRESH_SCHEMA = "table_name string, row_count bigint, added_rows bigint, removed_rows bigint"


def rows_since(src: SourceTables, moment: Column) -> tuple[SourceTables, SourceTables]:
    """The source rows with ``last_update`` before ``moment``, and all others."""
    before, after = {}, {}
    for name in [f.name for f in fields(SourceTables) if f.name != "task_edge"]:
        table = getattr(src, name)
        earlier = F.coalesce(F.col("last_update") < moment, F.lit(False))
        before[name], after[name] = table.where(earlier), table.where(~earlier)
    return SourceTables(**before), SourceTables(**after)


def load_by_day(src: SourceTables, warehouse: FolderWarehouse) -> None:
    """Load all six tables, replacing them, with the fact stored by day as a refresh needs it."""
    for name, rows in build_dimensions(src).items():
        warehouse.write(rows, name, "replace")
    write_fact_by_day(fact_for(src, src.rental), warehouse)


def _missing(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that ``stored`` lacks, repeats counted; only stored rows with the same key are looked at."""
    key = fresh.columns[0]
    same = join_null_safe(stored.select(*fresh.columns), fresh.select(key).distinct(), key, how="left_semi")
    return fresh.exceptAll(same).checkpoint()


def _new_stores(src: SourceTables, changes: SourceTables) -> DataFrame:
    """All rows of the stores that a changed store, staff, address, city or country row may concern."""
    def concerned(rows: DataFrame, key: str, changed: DataFrame, own_key: str | None = None) -> DataFrame:
        ids = changed.select(F.col(own_key or key).alias(key)).distinct()
        return join_null_safe(rows, ids, key, how="left_semi")

    cities = concerned(src.city, "country_id", changes.country).select("city_id").union(changes.city.select("city_id"))
    places = concerned(src.address, "city_id", cities).select("address_id").union(changes.address.select("address_id"))
    ids = (concerned(src.store, "address_id", places).select("store_id")
           .union(concerned(src.store, "manager_staff_id", changes.staff, "staff_id").select("store_id"))
           .union(changes.store.select("store_id"))).distinct()
    stores = join_null_safe(src.store, ids, "store_id", how="left_semi")
    return dims.dim_store(stores, src.staff, src.address, src.city, src.country)


def concerned_rows(src: SourceTables, changes: SourceTables) -> dict[str, DataFrame]:
    """The dimension rows that the changed rows lead to, stored or not. ``src`` holds all rows, the changed ones included.

    They are kept, as several steps use them: the sources are read for them once.
    """
    fresh = {
        "dim_customer": dims.dim_customer(changes.renter),
        "dim_staff": dims.dim_staff(changes.staff),
        "dim_film": dims.dim_film(changes.film, src.film_language).union(dims.dim_film(src.film, changes.film_language)).distinct(),
        "dim_date": dims.dim_date(changes.rental),
        "dim_store": _new_stores(src, changes),
    }
    return {name: rows.checkpoint() for name, rows in fresh.items()}


def touched_days(src: SourceTables, changes: SourceTables, new_days: DataFrame, gains: dict[str, DataFrame],
                 dim_staff: DataFrame) -> DataFrame:
    """``(day)``: days on which the fact may change. ``new_days`` has the ``date`` of every changed rental."""
    films = gains["dim_film"].select(F.col("sk_film").alias("film_id")).distinct()
    copies = (join_null_safe(src.inventory, films, "film_id", how="left_semi").select("inventory_id")
              .union(changes.inventory.select("inventory_id")).distinct())
    managers = join_null_safe(dim_staff, gains["dim_store"].select("name").distinct(), "name", how="left_semi")
    staff = managers.select("sk_staff").union(gains["dim_staff"].select("sk_staff")).distinct()
    rentals = src.rental.select(rental_day("rental_date").alias("day"), "inventory_id", "staff_id")
    rentals = join_null_safe(rentals, copies.withColumn("copy_changed", F.lit(True)), "inventory_id", how="left")
    rentals = join_null_safe(rentals, staff.withColumn("staff_changed", F.lit(True)), "staff_id", "sk_staff", how="left")
    return rentals.where("copy_changed OR staff_changed").select("day").union(new_days.select("date")).distinct()


def changed_rows(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows only ``after`` and only ``before`` has; a row held more often counts for the difference."""
    signed = after.withColumn("_n", F.lit(1)).union(before.select(*after.columns).withColumn("_n", F.lit(-1)))
    more = signed.groupBy(*after.columns).agg(F.sum("_n").alias("_n"))
    row = more.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


def refresh_star_schema(spark: SparkSession, src: SourceTables, changes: SourceTables, warehouse: FolderWarehouse) -> DataFrame:
    """Carry ``changes`` into the six tables of ``warehouse`` and report what changed.

    ``src`` holds all source rows, those in ``changes`` included. The fact must be stored by day (:func:`load_by_day`). Returns
    ``(table_name, row_count, added_rows, removed_rows)``; a fact row with a new count is one removed and one added.
    """
    concerned = concerned_rows(src, changes)
    gains = {name: _missing(rows, warehouse.read(name)) for name, rows in concerned.items()}
    now = {name: warehouse.read(name).select(*rows.columns).union(rows) for name, rows in gains.items()}
    days = F.broadcast(touched_days(src, changes, concerned["dim_date"], gains, now["dim_staff"]).checkpoint())  # bounded by the calendar

    rentals = src.rental.join(days, rental_day("rental_date").eqNullSafe(F.col("day")), "left_semi")
    fresh = fact_rental(rentals, src.inventory, now["dim_date"], now["dim_film"], now["dim_staff"], now["dim_store"]).checkpoint()
    stored = warehouse.read("fact_rental").select(*FACT_COLUMNS)
    keys = days.select((F.year("day") * 10000 + F.month("day") * 100 + F.dayofmonth("day")).alias("sk_date"))
    added, removed = changed_rows(stored.join(F.broadcast(keys), "sk_date", "left_semi"), fresh)
    if added or removed:
        (clustered_by_day(fresh).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sk_date").parquet(warehouse.path("fact_rental")))

    report = {"fact_rental": (added, removed)}
    for name, rows in gains.items():
        report[name] = rows.count(), 0
        if report[name][0]:
            warehouse.write(rows, name, "append")
    return spark.createDataFrame([(name, warehouse.read(name).count(), *report[name]) for name in WAREHOUSE_TABLES], REFRESH_SCHEMA)
