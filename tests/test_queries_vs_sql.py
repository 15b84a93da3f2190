"""Every batch job against the same result stated in SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from starwright.plans import dimensions as dims
from starwright.plans import (documents, enforced, facts, folder_jobs, history, loads, payments, quality, rentals, reports, stock,
                              task_graphs, warehouse)
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "dim_customer": (folder_jobs.dim_customer_job, dims.DIM_CUSTOMER_SQL),
    "dim_staff": (folder_jobs.dim_staff_job, dims.DIM_STAFF_SQL),
    "dim_film": (folder_jobs.dim_film_job, dims.DIM_FILM_SQL),
    "dim_date": (folder_jobs.dim_date_job, dims.DIM_DATE_SQL),
    "dim_store": (folder_jobs.dim_store_job, dims.DIM_STORE_SQL),
    "fact_rental": (folder_jobs.fact_rental_job, facts.FACT_RENTAL_SQL),
    "rentals_by_store_month": (folder_jobs.rentals_by_store_month_job, reports.RENTALS_BY_STORE_MONTH_SQL),
    "rentals_by_country_year": (folder_jobs.rentals_by_country_year_job, reports.RENTALS_BY_COUNTRY_YEAR_SQL),
    "rentals_by_rating_language": (folder_jobs.rentals_by_rating_language_job,
                                   reports.RENTALS_BY_RATING_LANGUAGE_SQL),
    "top_films_by_store": (folder_jobs.top_films_by_store_job, reports.TOP_FILMS_BY_STORE_SQL),
    "customer_rental_summary": (folder_jobs.customer_rental_summary_job, reports.CUSTOMER_RENTAL_SUMMARY_SQL),
    "staff_quarter_totals": (folder_jobs.staff_quarter_totals_job, reports.STAFF_QUARTER_TOTALS_SQL),
    "store_daily_running_total": (folder_jobs.store_daily_running_total_job,
                                  reports.STORE_DAILY_RUNNING_TOTAL_SQL),
    "rentals_rollup_geo": (folder_jobs.rentals_rollup_geo_job, reports.RENTALS_ROLLUP_GEO_SQL),
    "rentals_cube_year_rating": (folder_jobs.rentals_cube_year_rating_job, reports.RENTALS_CUBE_YEAR_RATING_SQL),
    "monthly_active_customers": (folder_jobs.monthly_active_customers_job, reports.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "store_rank_in_country": (folder_jobs.store_rank_in_country_job, reports.STORE_RANK_IN_COUNTRY_SQL),
    "repeat_customers_by_store": (folder_jobs.repeat_customers_by_store_job,
                                  reports.REPEAT_CUSTOMERS_BY_STORE_SQL),
    "weekday_rental_profile": (folder_jobs.weekday_rental_profile_job, reports.WEEKDAY_RENTAL_PROFILE_SQL),
    "rentals_yoy_growth": (folder_jobs.rentals_yoy_growth_job, reports.RENTALS_YOY_GROWTH_SQL),
    "rental_current": (folder_jobs.rental_current_job, rentals.RENTAL_CURRENT_SQL),
    "customer_current": (folder_jobs.customer_current_job, rentals.CUSTOMER_CURRENT_SQL),
    "customers_without_rentals": (folder_jobs.customers_without_rentals_job,
                                  rentals.CUSTOMERS_WITHOUT_RENTALS_SQL),
    "films_never_rented": (folder_jobs.films_never_rented_job, rentals.FILMS_NEVER_RENTED_SQL),
    "overdue_rentals": (folder_jobs.overdue_rentals_job, rentals.OVERDUE_RENTALS_SQL),
    "rental_hours_by_rating": (folder_jobs.rental_hours_by_rating_job, rentals.RENTAL_HOURS_BY_RATING_SQL),
    "inventory_utilization": (folder_jobs.inventory_utilization_job, rentals.INVENTORY_UTILIZATION_SQL),
    "rental_orphans": (folder_jobs.rental_orphans_job, rentals.RENTAL_ORPHANS_SQL),
    "calendar_gaps": (folder_jobs.calendar_gaps_job, rentals.CALENDAR_GAPS_SQL),
    "rental_source_query": (folder_jobs.rental_source_query_job, rentals.FIRST_QUARTER_2023_RENTALS_SQL),
    "source_contract_check": (folder_jobs.source_contract_check_job, quality.SOURCE_CONTRACT_CHECK_SQL),
    "warehouse_contract_check": (folder_jobs.warehouse_contract_check_job, quality.WAREHOUSE_CONTRACT_CHECK_SQL),
    "dimension_drop_report": (folder_jobs.dimension_drop_report_job, quality.DIMENSION_DROP_REPORT_SQL),
    "dimension_key_repeats": (folder_jobs.dimension_key_repeats_job, quality.DIMENSION_KEY_REPEATS_SQL),
    "staff_store_matches": (folder_jobs.staff_store_matches_job, quality.STAFF_STORE_MATCHES_SQL),
    "fact_rental_reconciliation": (folder_jobs.fact_rental_reconciliation_job,
                                   quality.FACT_RENTAL_RECONCILIATION_SQL),
    "graph_summary": (folder_jobs.graph_summary_job, task_graphs.GRAPH_SUMMARY_SQL),
    "graph_is_acyclic": (folder_jobs.graph_is_acyclic_job, task_graphs.GRAPH_IS_ACYCLIC_SQL),
    "graph_is_weakly_connected": (folder_jobs.graph_is_weakly_connected_job,
                                  task_graphs.GRAPH_IS_WEAKLY_CONNECTED_SQL),
    "task_components": (folder_jobs.task_components_job, task_graphs.TASK_COMPONENTS_SQL),
    "dag_checks": (folder_jobs.dag_checks_job, task_graphs.DAG_CHECKS_SQL),
    "dag_cycle_tasks": (folder_jobs.dag_cycle_tasks_job, task_graphs.DAG_CYCLE_TASKS_SQL),
    "task_downstream_counts": (folder_jobs.task_downstream_counts_job, task_graphs.TASK_DOWNSTREAM_COUNTS_SQL),
    "task_levels": (folder_jobs.task_levels_job, task_graphs.TASK_LEVELS_SQL),
    "dag_critical_path": (folder_jobs.dag_critical_path_job, task_graphs.DAG_CRITICAL_PATH_SQL),
    "star_schema_load": (folder_jobs.star_schema_load_job, warehouse.STAR_SCHEMA_LOAD_SQL),
    "staff_rental_share": (folder_jobs.staff_rental_share_job, reports.STAFF_RENTAL_SHARE_SQL),
    "late_rental_arrivals": (folder_jobs.late_rental_arrivals_job, rentals.LATE_RENTAL_ARRIVALS_SQL),
    "customer_cohort_retention": (folder_jobs.customer_cohort_retention_job,
                                  reports.CUSTOMER_COHORT_RETENTION_SQL),
    "customer_documents": (folder_jobs.customer_documents_job, documents.CUSTOMER_DOCUMENTS_SQL),
    "film_stockouts": (folder_jobs.film_stockouts_job, stock.FILM_STOCKOUTS_SQL),
    "films_rented_together": (folder_jobs.films_rented_together_job, stock.FILMS_RENTED_TOGETHER_SQL),
    "fact_payment": (folder_jobs.fact_payment_job, payments.FACT_PAYMENT_SQL),
    "store_revenue_monthly": (folder_jobs.store_revenue_monthly_job, payments.STORE_REVENUE_MONTHLY_SQL),
    "underpaid_rentals": (folder_jobs.underpaid_rentals_job, payments.UNDERPAID_RENTALS_SQL),
    "dim_customer_history": (folder_jobs.dim_customer_history_job, history.DIM_CUSTOMER_HISTORY_SQL),
    "warehouse_enforced_load": (folder_jobs.warehouse_enforced_load_job, enforced.WAREHOUSE_ENFORCED_LOAD_SQL),
    "fact_rental_folder_export": (folder_jobs.fact_rental_folder_export_job, loads.FACT_RENTAL_FOLDER_EXPORT_SQL),
}

# "odd" holds the tables with extra NULLs, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql_statement(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    assert_same_rows(job(spark, folder), folder, sql)
