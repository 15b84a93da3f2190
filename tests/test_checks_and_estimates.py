"""Contract checks on planted violations, and estimates against exact answers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.plans import quality, rentals, reports
from starwright.plans.star import build_star
from starwright.sources.tables import read_parquet_sources
from tests.conftest import data_dir


def test_warehouse_contract_reports_planted_violations(spark):
    # Made-up warehouse rows with one violation of each kind.
    star = {
        "dim_customer": spark.createDataFrame([(1, "A B", "a@example.com"), (2, None, "x" * 101)],
                                              "sk_customer bigint, name string, email string"),
        "dim_staff": spark.createDataFrame([(3_000_000_000, "C D", "c@example.com")],
                                           "sk_staff bigint, name string, email string"),
        "dim_film": spark.createDataFrame([(1, "PG", 90, 3, "Aurelic" + " " * 13, 2006, "T")],
                                          "sk_film bigint, rating_code string, film_duration int, "
                                          "rental_duration int, name string, release_year int, title string"),
        "dim_date": spark.createDataFrame([(20240101, None, 1, 2024, 1, 1)],
                                          "sk_date int, date date, quarter int, year int, month int, day int"),
        "dim_store": spark.createDataFrame([(1, "E F", "1 Main St", "Alton", "North district long", "Aland")],
                                           "sk_store bigint, name string, address string, city string, "
                                           "state string, country string"),
        "fact_rental": spark.createDataFrame([(1, 20240101, 1, 1, 1)],
                                             "sk_customer bigint, sk_date int, sk_store bigint, sk_film bigint, "
                                             "sk_staff bigint"),
    }
    got = {tuple(r)[:3]: r[3] for r in quality.warehouse_contract_check(star).collect()}
    assert got == {
        ("dim_customer", "name", "not_null"): 1,
        ("dim_customer", "email", "max_length"): 1,
        ("dim_staff", "sk_staff", "type"): 1,
        ("dim_date", "date", "not_null"): 1,
        ("fact_rental", "count_rentals", "missing"): 1,
    }


def test_source_contract_reports_missing_null_and_repeated(spark):
    src = read_parquet_sources(spark, data_dir("sf0.001"))
    tables = {n: getattr(src, n) for n in quality.SOURCE_REQUIRED_COLUMNS}
    tables["country"] = spark.createDataFrame([(1, "A"), (1, "A"), (None, "B")], "country_id bigint, country string")
    tables["city"] = tables["city"].drop("country_id")
    got = {tuple(r)[:3]: r[3] for r in quality.source_contract_check(tables).collect()}
    assert got[("country", "country_id", "repeated")] == 1
    assert got[("country", "country_id", "null")] == 1
    assert got[("city", "country_id", "missing")] == src.city.count()


@pytest.fixture(scope="module")
def src(spark):
    return read_parquet_sources(spark, data_dir("sf0.01"))


def test_approx_distinct_counts_within_five_percent(spark, src):
    est = {(r[0], r[1]): r[2] for r in rentals.approx_monthly_active_customers(src.rental).collect()}
    d = F.col("rental_date").cast("date")
    exact = {(r[0], r[1]): r[2] for r in src.rental.where(F.col("customer_id").isNotNull())
             .groupBy(F.year(d), F.month(d)).agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    fact = build_star(src).fact_rental
    est = {r[0]: r[1] for r in reports.approx_distinct_customers_by_store(fact).collect()}
    exact = {r[0]: r[1] for r in fact.groupBy("sk_store").agg(F.count_distinct("sk_customer")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters_meet_their_bounds(spark, src):
    credits = {r[0]: r[1] for r in rentals.film_rental_credits(src.rental, src.inventory).collect()}
    n = sum(credits.values())
    got = {r[0]: r[1] for r in rentals.approx_top_films(src.rental, src.inventory).collect()}
    for film, c in credits.items():
        if c >= 0.005 * n:
            assert film in got
        if c < 0.004 * n:
            assert film not in got
    assert all(abs(got[f] - credits[f]) <= 0.001 * n for f in got)


def test_quantiles_within_rank_error(spark, src):
    values = {}
    for r in rentals.returned_hours_by_rating(src.rental, src.inventory, src.film).collect():
        values.setdefault(r["rating"], []).append(r["hours"])
    got = {r[0]: r[1:] for r in rentals.approx_rental_hours_quantiles(src.rental, src.inventory, src.film).collect()}
    assert got.keys() == values.keys()
    for rating, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip([0.5, 0.9, 0.99], got[rating]):
            lo, hi = max(1, int(q * n - 0.01 * n)), min(n, int(q * n + 0.01 * n) + 1)
            assert v in vs[lo - 1:hi], (rating, q)


def test_store_rank_breaks_no_ties(spark):
    # Made-up fact rows: stores 1 and 2 tie, store 3 is ahead; store 4 is in another country.
    fact = spark.createDataFrame([(1, 20240101, s, 1, 1, c) for s, c in [(1, 5), (2, 5), (3, 9), (4, 1)]],
                                 "sk_customer bigint, sk_date int, sk_store bigint, sk_film bigint, "
                                 "sk_staff bigint, count_rentals bigint")
    stores = spark.createDataFrame([(1, "X"), (2, "X"), (3, "X"), (3, "X"), (4, None)],
                                   "sk_store bigint, country string")
    got = Counter(tuple(r) for r in reports.store_rank_in_country(fact, stores).collect())
    assert got == Counter([("X", 3, 9, 1), ("X", 1, 5, 2), ("X", 2, 5, 2), (None, 4, 1, 1)])


def test_generic_contract_counts_values_that_do_not_fit(spark):
    # Made-up rows: one text value that is no integer, one over-long code.
    df = spark.createDataFrame([("12", "AB"), ("x1", "ABC"), (None, "A")], "qty string, code string")
    got = {tuple(r)[1:3]: r[3] for r in quality.column_contract_check(
        df, "t", [("qty", "int", None), ("code", "text", 2), ("absent", "int", None)]).collect()}
    assert got == {("qty", "not_null"): 1, ("qty", "type"): 1, ("code", "max_length"): 1, ("absent", "missing"): 3}


def test_rank_within_groups_matches_a_window_rank(spark):
    from pyspark.sql import Window

    from starwright.operators.ranking import rank_within_groups

    # Made-up values with many ties, a dominant group, a NULL group and NULL values.
    rows = [("big", i, (i * 7919) % 53) for i in range(3000)] + [("small", i, i % 3) for i in range(10)] \
        + [(None, 1, 5), (None, 2, 5), ("big", 9000, None)]
    df = spark.createDataFrame(rows, "g string, id bigint, v bigint")
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    got = rank_within_groups(df, ["g"], "v", buckets=16)
    assert Counter(tuple(r) for r in got.select("g", "id", "v", "rank").collect()) == \
        Counter(tuple(r) for r in want.select("g", "id", "v", "rank").collect())
