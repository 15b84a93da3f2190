"""Warehouse writes: modes, restart after a stop, appends, per-day refresh, upserts, exports."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.plans import loads
from starwright.plans import warehouse as wh
from starwright.plans.rentals import rental_current
from starwright.plans.star import WAREHOUSE_TABLES, build_star
from starwright.sources.sinks import FolderWarehouse, TableExistsError
from tests.conftest import data_dir
from starwright.sources.tables import read_parquet_sources


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def src(spark):
    return read_parquet_sources(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def star(src):
    return build_star(src)


def test_write_modes(spark, scratch_dir):
    w = FolderWarehouse(spark, scratch_dir)
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    b = spark.createDataFrame([(3, "c")], "k bigint, v string")
    w.write(a, "t", "replace")
    w.write(b, "t", "append")
    assert rows(w.read("t")) == Counter([(1, "a"), (2, "b"), (3, "c")])
    with pytest.raises(TableExistsError):
        w.write(b, "t", "fail")
    assert rows(w.read("t")) == Counter([(1, "a"), (2, "b"), (3, "c")])
    w.write(b, "t", "replace")
    assert rows(w.read("t")) == Counter([(3, "c")])
    w.write(a, "new", "append")
    assert rows(w.read("new")) == rows(a)


def test_restart_finishes_a_stopped_load(spark, src, star, scratch_dir):
    w = FolderWarehouse(spark, scratch_dir)
    tag = wh.source_tag(spark, src)
    w.write(star.dim_customer, "dim_customer", "replace", tag=tag)
    w.write(star.dim_film.unionAll(star.dim_film), "dim_film", "replace", tag="older")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        star.fact_rental.limit(5).write.mode("overwrite").parquet(w.path("fact_rental"))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert not w.is_complete("fact_rental")
    report = rows(wh.restart_star_schema(spark, src, w))
    expected = Counter((t, star.table(t).count()) for t in WAREHOUSE_TABLES)
    assert report == expected
    for t in WAREHOUSE_TABLES:
        assert rows(w.read(t)) == rows(star.table(t)), t
    # A second restart keeps every table as it is.
    stamps = {t: w.load_tag(t) for t in WAREHOUSE_TABLES}
    assert rows(wh.restart_star_schema(spark, src, w)) == expected
    assert {t: w.load_tag(t) for t in WAREHOUSE_TABLES} == stamps


def test_create_if_absent_leaves_existing_tables(spark, src, star, scratch_dir):
    w = FolderWarehouse(spark, scratch_dir)
    w.write(star.dim_date.limit(3), "dim_date", "replace")
    out = {r["table_name"]: (r["created"], r["row_count"]) for r in wh.create_if_absent(spark, src, w).collect()}
    assert out["dim_date"] == (False, 3)
    for t in WAREHOUSE_TABLES:
        if t != "dim_date":
            assert out[t] == (True, star.table(t).count()), t


CUT = "TIMESTAMP_NTZ '2024-07-01 00:00:00'"


def test_append_keeps_earlier_rows(spark, src, star, scratch_dir):
    w = FolderWarehouse(spark, scratch_dir)
    before = src.rental.where(F.col("last_update") < F.expr(CUT))
    after = src.rental.where(F.col("last_update") >= F.expr(CUT))
    w.write(loads.fact_for(src, before), "fact_rental", "replace")
    first = rows(w.read("fact_rental"))
    out = rows(loads.append_fact(src, after, w))
    assert out == first + rows(loads.fact_for(src, after))
    total = sum(r["count_rentals"] for r in star.fact_rental.collect())
    assert sum(k[-1] * n for k, n in out.items()) == total


def test_refreshing_touched_days_equals_a_full_rebuild(spark, src, star, scratch_dir):
    w = FolderWarehouse(spark, scratch_dir)
    before = src.rental.where(F.col("last_update") < F.expr(CUT))
    after = src.rental.where(F.col("last_update") >= F.expr(CUT))
    loads.write_fact_by_day(loads.fact_for(src, before), w)
    assert rows(loads.refresh_fact_days(spark, src, after, w)) == rows(star.fact_rental)


def test_upsert_is_a_merge_and_idempotent(spark, src, scratch_dir):
    w = FolderWarehouse(spark, scratch_dir)
    before = src.rental.where(F.col("last_update") < F.expr(CUT))
    after = src.rental.where(F.col("last_update") >= F.expr(CUT))
    loads.write_current_rentals(rental_current(before), w, "cur")
    once = rows(loads.upsert_current_rentals(w, "cur", after))
    assert once == rows(rental_current(src.rental))
    assert rows(loads.upsert_current_rentals(w, "cur", after)) == once
    # An older version arriving late never replaces a newer one.
    assert rows(loads.upsert_current_rentals(w, "cur", before)) == once


def test_upserts_survive_a_stop_and_keep_storage_bounded(spark, scratch_dir):
    w = FolderWarehouse(spark, scratch_dir)
    table = loads.CurrentStateTable(w, "t", "k", "v", "k bigint, v bigint, x string", fold_after=3)

    def batch(turn):  # every batch changes keys 0 to 4 and brings a new one
        return spark.createDataFrame([(k, turn, f"{k}/{turn}") for k in [*range(5), 100 + turn]], table.schema)

    for turn in range(10):
        # A merge that stopped while it wrote leaves a folder without its marker.
        batch(99).write.parquet(w.path(f"t/changes-{1000 * turn + 500}"))
        fs, marker = w._fs_path(w.path(f"t/changes-{1000 * turn + 500}/_SUCCESS"))
        fs.delete(marker, False)
        got = {r.k: r.v for r in table.upsert(batch(turn)).collect()}
        assert got == {k: turn for k in range(5)} | {100 + t: t for t in range(turn + 1)}
    finished = [p for p in w.tables_in("t") if w.is_complete(f"t/{p}")]
    assert len(finished) <= 2 * (table.fold_after + 1)
    # Another writer goes on with the same rows.
    again = loads.CurrentStateTable(w, "t", "k", "v", table.schema, fold_after=3)
    assert rows(again.upsert(batch(0))) == rows(table.read())


def test_create_if_absent_goes_on_past_an_unfinished_table(spark, src, star, scratch_dir):
    w = FolderWarehouse(spark, scratch_dir)
    fs, folder = w._fs_path(w.path("dim_staff"))
    fs.mkdirs(folder)
    out = {r["table_name"]: (r["created"], r["row_count"]) for r in wh.create_if_absent(spark, src, w).collect()}
    assert out == {t: (False, None) if t == "dim_staff" else (True, star.table(t).count()) for t in WAREHOUSE_TABLES}


def test_sources_under_their_database_names(spark, src):
    from starwright.sources.tables import DATABASE_NAMES, read_catalog_sources

    for name in ["renter", "staff", "film", "film_language", "store", "address", "city", "country",
                 "inventory", "rental"]:
        getattr(src, name).createOrReplaceTempView(DATABASE_NAMES.get(name, name))
    spark.catalog.dropTempView("renter")
    read = read_catalog_sources(spark, table_names=DATABASE_NAMES)
    assert rows(read.renter) == rows(src.renter) and rows(read.film_language) == rows(src.film_language)


def test_folder_export_replaces_all_months(spark, star, scratch_dir):
    target = scratch_dir + "/by_month"
    old = spark.createDataFrame([(1, 19990101, 1, 1, 1, 5)],
                                "sk_customer bigint, sk_date int, sk_store bigint, sk_film bigint, "
                                "sk_staff bigint, count_rentals bigint")
    loads.export_fact_by_month(old, target)
    back = loads.export_fact_by_month(star.fact_rental, target)
    assert back.where("year = 1999").count() == 0
    assert back.count() == star.fact_rental.count()
    assert rows(back.drop("year", "month")) == rows(star.fact_rental)
    assert back.where(F.col("year") * 100 + F.col("month") != F.floor(F.col("sk_date") / 100)).count() == 0


def test_source_query_runs_text_unchanged(spark, scratch_dir):
    from starwright.plans.loads import run_source_query

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        path = data_dir("sf0.001") + "/rental.parquet"
        sql = ("SELECT rental_id FROM rental WHERE rental_date >= TIMESTAMP '2023-03-12 02:00:00' "
               "AND rental_date < TIMESTAMP '2023-03-12 03:00:00'")
        got = sorted(r[0] for r in run_source_query(spark, {"rental": path}, sql).collect())
        rental = spark.read.parquet(path)
        lo = F.expr("TIMESTAMP_NTZ '2023-03-12 02:00:00'")
        hi = F.expr("TIMESTAMP_NTZ '2023-03-12 03:00:00'")
        want = sorted(r[0] for r in rental.where((F.col("rental_date") >= lo) & (F.col("rental_date") < hi))
                      .select("rental_id").collect())
        assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_catalog_sources_and_catalog_warehouse(spark, src, star):
    from starwright.sources.sinks import CatalogWarehouse
    from starwright.sources.tables import read_catalog_sources

    for name in ["renter", "staff", "film", "film_language", "store", "address", "city", "country",
                 "inventory", "rental"]:
        getattr(src, name).createOrReplaceTempView(name)
    catalog_src = read_catalog_sources(spark)
    w = CatalogWarehouse(spark, "warehouse_test")
    report = rows(wh.load_star_schema(spark, catalog_src, w))
    assert report == Counter((t, star.table(t).count()) for t in WAREHOUSE_TABLES)
    assert rows(w.read("fact_rental")) == rows(star.fact_rental)
    tags = {t: w.load_tag(t) for t in WAREHOUSE_TABLES}
    assert rows(wh.restart_star_schema(spark, catalog_src, w)) == report
    assert {t: w.load_tag(t) for t in WAREHOUSE_TABLES} == tags
    with pytest.raises(TableExistsError):
        w.write(star.dim_date, "dim_date", "fail")
