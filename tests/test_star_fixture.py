"""The six builders on a hand-made database holding every edge case of the load."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starwright.plans.star import WAREHOUSE_TABLES, build_star
from starwright.plans.warehouse import load_star_schema
from starwright.sources.sinks import FolderWarehouse
from tests.fixture_rows import EXPECTED, RENTAL, fixture_sources, ts


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table", WAREHOUSE_TABLES)
def test_builder_matches_hand_worked_rows(spark, table):
    star = build_star(fixture_sources(spark))
    assert rows(star.table(table)) == Counter(EXPECTED[table])


def test_output_schemas(spark):
    star = build_star(fixture_sources(spark))
    assert star.fact_rental.schema.simpleString() == (
        "struct<sk_customer:bigint,sk_date:int,sk_store:bigint,sk_film:bigint,sk_staff:bigint,"
        "count_rentals:bigint>")
    assert star.dim_date.schema.simpleString() == (
        "struct<sk_date:int,date:date,quarter:int,year:int,month:int,day:int>")
    assert star.dim_film.columns == ["sk_film", "rating_code", "film_duration", "rental_duration", "name",
                                     "release_year", "title"]


def test_null_rental_date_fails_the_date_dimension(spark):
    src = fixture_sources(spark, rental_rows=RENTAL + [(13, None, 1, 1, 1)])
    with pytest.raises(PySparkException):
        build_star(src).dim_date.collect()


def test_language_label_may_arrive_as_language(spark):
    src = fixture_sources(spark)
    renamed = src.replace(film_language=src.film_language.withColumnRenamed("name", "language"))
    assert rows(build_star(renamed).dim_film) == Counter(EXPECTED["dim_film"])


def test_extra_source_columns_change_nothing(spark):
    src = fixture_sources(spark)
    stamp = F.lit(ts("2024-05-05 05:05:05")).cast("timestamp_ntz")
    wider = src.replace(**{
        name: getattr(src, name).withColumn("last_update", stamp)
        for name in ["renter", "staff", "film", "film_language", "store", "address", "city", "country",
                     "inventory", "rental"]})
    wider = wider.replace(staff=wider.staff.withColumn("store_id", F.lit(1)),
                          inventory=wider.inventory.withColumn("store_id", F.lit(1)))
    star = build_star(wider)
    for table in WAREHOUSE_TABLES:
        assert rows(star.table(table)) == Counter(EXPECTED[table]), table


def test_session_time_zone_changes_nothing(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["Pacific/Apia", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            star = build_star(fixture_sources(spark))
            assert rows(star.dim_date) == Counter(EXPECTED["dim_date"]), zone
            assert rows(star.fact_rental) == Counter(EXPECTED["fact_rental"]), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_two_loads_in_replace_mode_leave_the_same_warehouse(spark, scratch_dir):
    src = fixture_sources(spark)
    warehouse = FolderWarehouse(spark, scratch_dir + "/wh")
    first = rows(load_star_schema(spark, src, warehouse))
    tables = {t: rows(warehouse.read(t)) for t in WAREHOUSE_TABLES}
    second = rows(load_star_schema(spark, src, warehouse))
    assert first == second
    assert {t: rows(warehouse.read(t)) for t in WAREHOUSE_TABLES} == tables
    assert tables["fact_rental"] == Counter(EXPECTED["fact_rental"])
    assert dict(first) and {name for name, _ in first} == set(WAREHOUSE_TABLES)


def test_fact_is_the_same_when_bridges_are_shuffled_not_broadcast(spark):
    from starwright.plans.facts import fact_rental
    from starwright.plans.star import build_dimensions

    src = fixture_sources(spark)
    d = build_dimensions(src)
    shuffled = fact_rental(src.rental, src.inventory, d["dim_date"], d["dim_film"], d["dim_staff"],
                           d["dim_store"], broadcast_rows=0)
    assert rows(shuffled) == Counter(EXPECTED["fact_rental"])
