"""Refreshing a loaded warehouse, on hand-worked rows."""

from collections import Counter

from pyspark.sql import functions as F

from starwright.plans.refresh import concerned_rows, load_by_day, refresh_star_schema, touched_days
from starwright.plans.star import WAREHOUSE_TABLES, build_star
from starwright.sources.sinks import FolderWarehouse
from tests.fixture_rows import SCHEMAS, fixture_sources, ts

# Made-up rows that arrive after the first load.
CHANGES = {
    "film_language": [(9, "Latin")],  # the language that film 3 lacked: its old rental counts from now on
    "staff": [(3, "Max", "Roy", "sam@example.com")],  # now shares a manager's name
    "store": [(40, 3, 100)],
    "country": [(2, "Borea")],  # a repeated row: stores there stand twice
    "renter": [(1, "Ann", "Lee", "new@example.com"), (2, "Bo", None, "bo@example.com")],
    "rental": [(1, ts("2024-02-29 00:00:00"), 1, 1, 1), (14, ts("2025-02-01 10:00:00"), 2, 4, 1)],
}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_refreshed_tables_equal_a_full_load(spark, scratch_dir):
    before = fixture_sources(spark)
    changes = before.replace(**{n: spark.createDataFrame(CHANGES.get(n, []), s) for n, s in SCHEMAS.items()})
    after = before.replace(**{n: getattr(before, n).union(getattr(changes, n)) for n in SCHEMAS})
    warehouse = FolderWarehouse(spark, scratch_dir + "/wh")
    load_by_day(before, warehouse)
    first = {t: rows(warehouse.read(t)) for t in WAREHOUSE_TABLES}
    report = {r.table_name: tuple(r)[1:] for r in refresh_star_schema(spark, after, changes, warehouse).collect()}
    full = build_star(after)
    for table in WAREHOUSE_TABLES:
        stored = warehouse.read(table).select(*full.table(table).columns)
        assert rows(stored) == rows(full.table(table)), table
        old = rows(build_star(before).table(table))
        gained, lost = rows(stored) - old, old - rows(stored)
        assert report[table] == (stored.count(), sum(gained.values()), sum(lost.values())), table
    # Film 3 was rented on the last day of 2024, long before its language arrived.
    assert {r.sk_date for r in warehouse.read("fact_rental").where("sk_film = 3").collect()} == {20241231}
    assert report["dim_customer"] == (5, 1, 0) and sum(first["dim_store"].values()) == 5

    again = {r.table_name: tuple(r)[1:] for r in refresh_star_schema(spark, after, changes, warehouse).collect()}
    assert again == {t: (n, 0, 0) for t, (n, *_) in report.items()}


def test_touched_days_read_the_rentals_once(spark, scratch_dir):
    before = fixture_sources(spark)
    changes = before.replace(**{n: spark.createDataFrame(CHANGES.get(n, []), s) for n, s in SCHEMAS.items()})
    # Made-up rentals without a copy or a staff member, the last through a changed one.
    odd = [(20, ts("2023-05-01 10:00:00"), None, 1, None), (21, ts("2023-05-02 10:00:00"), None, 1, 3), (22, ts("2023-05-02 11:00:00"), 1, 1, 3)]
    before.rental.union(changes.rental).union(spark.createDataFrame(odd, SCHEMAS["rental"])).write.parquet(scratch_dir + "/rental")
    after = before.replace(**{n: getattr(before, n).union(getattr(changes, n)) for n in SCHEMAS})
    after = after.replace(rental=spark.read.parquet(scratch_dir + "/rental"))
    concerned = concerned_rows(after, changes)
    none = {name: rows.limit(0) for name, rows in concerned.items()}
    days = touched_days(after, changes, concerned["dim_date"], none | {"dim_staff": concerned["dim_staff"]}, concerned["dim_staff"])
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rental_date:") == 1, plan
    through_staff = after.rental.where("staff_id = 3").select(F.to_date("rental_date"))
    assert rows(days) == rows(through_staff.union(changes.rental.select(F.to_date("rental_date"))).distinct())


def test_a_stopped_refresh_can_be_repeated(spark, scratch_dir, monkeypatch):
    before = fixture_sources(spark)
    changes = before.replace(**{n: spark.createDataFrame(CHANGES.get(n, []), s) for n, s in SCHEMAS.items()})
    after = before.replace(**{n: getattr(before, n).union(getattr(changes, n)) for n in SCHEMAS})
    for stop in ("dim_film",):
        warehouse = FolderWarehouse(spark, f"{scratch_dir}/{stop}")
        load_by_day(before, warehouse)
        write = warehouse.write

        def stopping(df, name, *args, **kwargs):
            if name == stop:
                raise RuntimeError("stopped")
            write(df, name, *args, **kwargs)
        warehouse.write = stopping
        try:
            refresh_star_schema(spark, after, changes, warehouse)
            raise AssertionError("was not stopped")
        except RuntimeError:
            pass
        warehouse.write = write
        refresh_star_schema(spark, after, changes, warehouse)
        full = build_star(after)
        for table in WAREHOUSE_TABLES:
            assert rows(warehouse.read(table).select(*full.table(table).columns)) == rows(full.table(table)), (stop, table)
