"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import io
from contextlib import redirect_stdout

import pytest

from starwright.plans import folder_jobs
from starwright.plans.star import build_star
from starwright.sources.tables import read_parquet_sources
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def star(spark):
    return build_star(read_parquet_sources(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("table", ["dim_customer", "dim_staff", "dim_film", "dim_date", "dim_store", "fact_rental"])
def test_builders_plan_without_python_or_cartesian_products(star, table):
    text = plan_text(star.table(table))
    for word in FORBIDDEN:
        assert word not in text, (table, word)


def test_fact_reads_only_the_rental_columns_it_uses(star):
    text = plan_text(star.fact_rental)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<rental_id")]
    assert schemas, text
    for line in schemas:
        assert "return_date" not in line and "last_update" not in line


@pytest.mark.parametrize("job", ["rentals_by_store_month_job", "top_films_by_store_job", "store_rank_in_country_job",
                                 "rental_orphans_job", "overdue_rentals_job", "fact_rental_reconciliation_job"])
def test_reports_plan_without_python_or_cartesian_products(spark, job):
    text = plan_text(getattr(folder_jobs, job)(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, (job, word)


def test_source_query_filter_reaches_the_scan(spark):
    text = plan_text(folder_jobs.rental_source_query_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(rental_date), GreaterThanOrEqual(rental_date" in text


def test_reports_over_a_store_bucketed_fact_skip_the_shuffle(spark, star):
    from starwright.plans.reports import rentals_by_store_month, top_films_by_store
    from starwright.sources.sinks import CatalogWarehouse

    w = CatalogWarehouse(spark, "bucketed_test")
    w.write(star.fact_rental, "fact_rental", "replace", bucket_by=("sk_store", 8))
    fact = w.read("fact_rental")
    for report in (rentals_by_store_month(fact), top_films_by_store(fact)):
        assert "Exchange" not in plan_text(report)
    assert sorted(map(tuple, rentals_by_store_month(fact).collect())) == \
        sorted(map(tuple, rentals_by_store_month(star.fact_rental).collect()))
