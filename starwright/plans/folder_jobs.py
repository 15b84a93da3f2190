"""Ready-to-run jobs over a folder of Parquet source tables.

Each job takes a Spark session and the folder that holds the source tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs whose purpose is to write warehouse tables write them under
``warehouse`` (default: a fresh folder under the session's checkpoint folder)
and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import quality, rentals, reports, task_graphs
from starwright.plans import dimensions as dims
from starwright.plans.documents import customer_documents
from starwright.plans.enforced import load_enforced
from starwright.plans.forecast import rental_demand_forecast
from starwright.plans.history import dim_customer_history
from starwright.plans.loads import current_customers_table, export_fact_by_month, run_source_query
from starwright.plans.payments import fact_payment, store_revenue_monthly, underpaid_rentals
from starwright.plans.profile import source_profile
from starwright.plans.rentals import FIRST_QUARTER_2023_RENTALS_SQL
from starwright.plans.star import build_dimensions, build_star
from starwright.plans.stock import film_stockouts, films_rented_together
from starwright.plans.warehouse import load_star_schema
from starwright.sources.locations import fresh_folder
from starwright.sources.sinks import FolderWarehouse
from starwright.sources.tables import read_parquet_sources, read_parquet_table


def _sources(spark: SparkSession, folder: str):
    return read_parquet_sources(spark, folder)


def _warehouse(spark: SparkSession, warehouse: str | None) -> FolderWarehouse:
    return FolderWarehouse(spark, warehouse or fresh_folder(spark, "warehouse"))


def _written(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None) -> DataFrame:
    wh = _warehouse(spark, warehouse)
    wh.write(df, name, "replace")
    return wh.read(name)


# ---- dimensions and fact, written in replace mode ----

def dim_customer_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build the customer dimension and write it to the warehouse (replace)."""
    return _written(spark, dims.dim_customer(read_parquet_table(spark, folder, "renter")),
                    "dim_customer", warehouse)


def dim_staff_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build the staff dimension and write it to the warehouse (replace)."""
    return _written(spark, dims.dim_staff(read_parquet_table(spark, folder, "staff")),
                    "dim_staff", warehouse)


def dim_film_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build the film dimension and write it to the warehouse (replace)."""
    df = dims.dim_film(read_parquet_table(spark, folder, "film"),
                       read_parquet_table(spark, folder, "film_language"))
    return _written(spark, df, "dim_film", warehouse)


def dim_date_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build the date dimension and write it to the warehouse (replace)."""
    return _written(spark, dims.dim_date(read_parquet_table(spark, folder, "rental")),
                    "dim_date", warehouse)


def dim_store_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build the store dimension and write it to the warehouse (replace)."""
    s = _sources(spark, folder)
    return _written(spark, dims.dim_store(s.store, s.staff, s.address, s.city, s.country),
                    "dim_store", warehouse)


def fact_rental_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build the rental fact and write it to the warehouse (replace)."""
    return _written(spark, build_star(_sources(spark, folder)).fact_rental, "fact_rental", warehouse)


def fact_rental_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The rental fact as a lazily planned DataFrame (nothing written)."""
    return build_star(_sources(spark, folder)).fact_rental


# ---- reports over the star schema ----

def _star(spark, folder):
    return build_star(_sources(spark, folder))


def rentals_by_store_month_job(spark, folder):
    """Monthly rental totals per store (a total may be 0)."""
    return reports.rentals_by_store_month(_star(spark, folder).fact_rental)


def rentals_by_country_year_job(spark, folder):
    """Yearly rental totals per store country; a store's repeated rows count once."""
    s = _star(spark, folder)
    return reports.rentals_by_country_year(s.fact_rental, s.dim_store)


def rentals_by_rating_language_job(spark, folder):
    """Rental totals per film rating and language label (padding removed)."""
    s = _star(spark, folder)
    return reports.rentals_by_rating_language(s.fact_rental, s.dim_film)


def top_films_by_store_job(spark, folder):
    """The ten most rented films of each store, all films tied at the cut kept."""
    return reports.top_films_by_store(_star(spark, folder).fact_rental)


def customer_rental_summary_job(spark, folder):
    """Per customer: total rentals, rental days, first and last rental day."""
    return reports.customer_rental_summary(_star(spark, folder).fact_rental)


def staff_quarter_totals_job(spark, folder):
    """Quarterly rental totals per staff member."""
    return reports.staff_quarter_totals(_star(spark, folder).fact_rental)


def store_daily_running_total_job(spark, folder):
    """Daily rentals per store with the store's running total to date."""
    return reports.store_daily_running_total(_star(spark, folder).fact_rental)


def rentals_rollup_geo_job(spark, folder):
    """Rental totals rolled up store, city, country, grand total (tagged by level)."""
    s = _star(spark, folder)
    return reports.rentals_rollup_geo(s.fact_rental, s.dim_store)


def rentals_cube_year_rating_job(spark, folder):
    """Rental totals for every year and rating with subtotals and a grand total."""
    s = _star(spark, folder)
    return reports.rentals_cube_year_rating(s.fact_rental, s.dim_film)


def monthly_active_customers_job(spark, folder):
    """Distinct customers with fact rows per month."""
    return reports.monthly_active_customers(_star(spark, folder).fact_rental)


def store_rank_in_country_job(spark, folder):
    """Stores ranked within their country by total rentals, ties sharing a rank."""
    s = _star(spark, folder)
    return reports.store_rank_in_country(s.fact_rental, s.dim_store)


def repeat_customers_by_store_job(spark, folder):
    """Per store: customers, and customers who came back on another day."""
    return reports.repeat_customers_by_store(_star(spark, folder).fact_rental)


def weekday_rental_profile_job(spark, folder):
    """Rental totals per store and ISO day of week."""
    return reports.weekday_rental_profile(_star(spark, folder).fact_rental)


def rentals_yoy_growth_job(spark, folder):
    """Yearly rentals per store next to the previous year, with the growth rate."""
    return reports.rentals_yoy_growth(_star(spark, folder).fact_rental)


def staff_rental_share_job(spark, folder):
    """Per store and staff member: rentals and their share of the store's rentals."""
    return reports.staff_rental_share(_star(spark, folder).fact_rental)


def customer_cohort_retention_job(spark, folder):
    """Customers by month of first rental, and how many rent again N months later."""
    return reports.customer_cohort_retention(_star(spark, folder).fact_rental)


def approx_distinct_customers_by_store_job(spark, folder):
    """Estimated distinct customers per store (about 1% error)."""
    return reports.approx_distinct_customers_by_store(_star(spark, folder).fact_rental)


# ---- reports over the sources ----

def rental_current_job(spark, folder):
    """The rental extract reduced to one current row per rental."""
    return rentals.rental_current(read_parquet_table(spark, folder, "rental"))


def customer_current_job(spark, folder, warehouse: str | None = None):
    """Upsert the customer extract into a current customer table, one row per customer."""
    table = current_customers_table(_warehouse(spark, warehouse), "customer_current")
    renter = read_parquet_table(spark, folder, "renter")
    table.write(renter.limit(0))
    return table.upsert(renter)


def customers_without_rentals_job(spark, folder):
    """Customers that no rental row refers to."""
    s = _sources(spark, folder)
    return rentals.customers_without_rentals(s.renter, s.rental)


def films_never_rented_job(spark, folder):
    """Films with no rental of any copy (films without copies included)."""
    s = _sources(spark, folder)
    return rentals.films_never_rented(s.film, s.inventory, s.rental)


def overdue_rentals_job(spark, folder):
    """Returned rentals that came back after their film's rental duration, hours late."""
    s = _sources(spark, folder)
    return rentals.overdue_rentals(s.rental, s.inventory, s.film)


def rental_hours_by_rating_job(spark, folder):
    """Per film rating: returned rentals and their mean hours out."""
    s = _sources(spark, folder)
    return rentals.rental_hours_by_rating(s.rental, s.inventory, s.film)


def approx_rental_hours_quantiles_job(spark, folder):
    """Per film rating: approximate median, 90th and 99th percentile of hours out."""
    s = _sources(spark, folder)
    return rentals.approx_rental_hours_quantiles(s.rental, s.inventory, s.film)


def inventory_utilization_job(spark, folder):
    """Per store: copies stocked, current rentals of them, rentals per copy."""
    s = _sources(spark, folder)
    return rentals.inventory_utilization(s.inventory, s.rental)


def rental_orphans_job(spark, folder):
    """Rental references to copies, customers or staff that do not exist."""
    s = _sources(spark, folder)
    return rentals.rental_orphans(s.rental, s.inventory, s.renter, s.staff)


def calendar_gaps_job(spark, folder):
    """Days inside the rental period on which nobody rented."""
    return rentals.calendar_gaps(read_parquet_table(spark, folder, "rental"))


def late_rental_arrivals_job(spark, folder):
    """Per rental day: rows, rows that arrived more than a day late, largest delay."""
    return rentals.late_rental_arrivals(read_parquet_table(spark, folder, "rental"))


def approx_monthly_active_customers_job(spark, folder):
    """Estimated distinct renting customers per month (about 1% error)."""
    return rentals.approx_monthly_active_customers(read_parquet_table(spark, folder, "rental"))


def approx_top_films_job(spark, folder):
    """Films taking at least half a percent of all rentals, with their counts."""
    s = _sources(spark, folder)
    return rentals.approx_top_films(s.rental, s.inventory)


# ---- quality checks ----

def source_contract_check_job(spark, folder):
    """Required source columns present, NULLs in them, repeated ids."""
    s = _sources(spark, folder)
    return quality.source_contract_check({n: getattr(s, n) for n in quality.SOURCE_REQUIRED_COLUMNS})


def warehouse_contract_check_job(spark, folder):
    """Warehouse tables against declared columns, NOT NULL, integer range, text lengths."""
    s = _star(spark, folder)
    return quality.warehouse_contract_check({n: s.table(n) for n in quality.WAREHOUSE_CONTRACTS})


def dimension_drop_report_job(spark, folder):
    """Film and store source rows the dimensions drop, by the first missing link."""
    s = _sources(spark, folder)
    return quality.dimension_drop_report(s.film, s.film_language, s.store, s.staff, s.address,
                                         s.city, s.country)


def dimension_key_repeats_job(spark, folder):
    """Dimension keys still carried by several rows (they multiply fact counts)."""
    return quality.dimension_key_repeats(build_dimensions(_sources(spark, folder)))


def staff_store_matches_job(spark, folder):
    """For each staff row, the store rows and stores its full name matches."""
    d = build_dimensions(_sources(spark, folder))
    return quality.staff_store_matches(d["dim_staff"], d["dim_store"])


def fact_rental_reconciliation_job(spark, folder):
    """Every rental row: counted in the fact, or the first reason it was dropped."""
    s = _sources(spark, folder)
    d = build_dimensions(s)
    return quality.fact_rental_reconciliation(s.rental, s.inventory, d["dim_film"], d["dim_staff"],
                                              d["dim_store"])


# ---- task graphs ----

def _edges(spark, folder):
    return read_parquet_table(spark, folder, "task_edge")


def graph_summary_job(spark, folder):
    """Nodes, distinct edges and emptiness of the graph of all task edges."""
    return task_graphs.graph_summary(_edges(spark, folder))


def graph_is_acyclic_job(spark, folder):
    """Whether the graph of all task edges has no directed cycle."""
    return task_graphs.graph_is_acyclic(_edges(spark, folder))


def graph_is_weakly_connected_job(spark, folder):
    """Weak components of the graph of all task edges, and whether there is one."""
    return task_graphs.graph_is_weakly_connected(_edges(spark, folder))


def task_components_job(spark, folder):
    """Every task with the smallest task of its weak component."""
    return task_graphs.task_components(_edges(spark, folder))


def dag_checks_job(spark, folder):
    """Per task graph: sizes and the acyclic, connected and not-empty checks."""
    return task_graphs.dag_checks(_edges(spark, folder))


def task_levels_job(spark, folder):
    """Run level of every task of the acyclic task graphs."""
    return task_graphs.task_levels(_edges(spark, folder))


def dag_cycle_tasks_job(spark, folder):
    """Tasks lying on a directed cycle of their task graph."""
    return task_graphs.dag_cycle_tasks(_edges(spark, folder))


def task_downstream_counts_job(spark, folder):
    """For every task, how many tasks depend on it directly or indirectly."""
    return task_graphs.task_downstream_counts(_edges(spark, folder))


def dag_critical_path_job(spark, folder):
    """Longest dependency chain of each acyclic task graph, and its waves."""
    return task_graphs.dag_critical_path(_edges(spark, folder))


# ---- loads ----

def star_schema_load_job(spark, folder, warehouse: str | None = None):
    """Full refresh of the six warehouse tables; returns rows written per table."""
    return load_star_schema(spark, _sources(spark, folder), _warehouse(spark, warehouse))


def fact_rental_folder_export_job(spark, folder, target: str | None = None):
    """Write the fact laid out by year and month and read the folder back."""
    return export_fact_by_month(build_star(_sources(spark, folder)).fact_rental,
                                target or fresh_folder(spark, "fact-by-month"))


def rental_source_query_job(spark, folder):
    """The rentals of the first quarter of 2023, by sending a SQL text to the source."""
    return run_source_query(spark, {"rental": f"{folder.rstrip('/')}/rental.parquet"},
                            FIRST_QUARTER_2023_RENTALS_SQL)


# ---- stock and recommendations ----

def film_stockouts_job(spark, folder):
    """Per store and film: how often and how long every copy was rented out at once."""
    return film_stockouts(read_parquet_table(spark, folder, "inventory"), read_parquet_table(spark, folder, "rental"))


def films_rented_together_job(spark, folder):
    """For each film, the ten other films that most of its customers have rented too."""
    return films_rented_together(*[read_parquet_table(spark, folder, t) for t in ("rental", "inventory", "film")])


# ---- money ----

def _payment_fact(spark, folder, star):
    src = _sources(spark, folder)
    return fact_payment(read_parquet_table(spark, folder, "payment"), src.rental, src.inventory, star.dim_film, star.dim_staff, star.dim_store)


def fact_payment_job(spark, folder, warehouse: str | None = None):
    """Build the payment fact and write it to the warehouse (replace)."""
    return _written(spark, _payment_fact(spark, folder, _star(spark, folder)), "fact_payment", warehouse)


def store_revenue_monthly_job(spark, folder):
    """Rentals, money taken and revenue per rental of each store and month."""
    star = _star(spark, folder)
    return store_revenue_monthly(star.fact_rental, _payment_fact(spark, folder, star))


def underpaid_rentals_job(spark, folder):
    """Rentals whose payments do not cover the rental rate, with what is still owed."""
    return underpaid_rentals(*[read_parquet_table(spark, folder, t) for t in ("rental", "inventory", "film", "payment")])


# ---- history and enforced rules ----

def dim_customer_history_job(spark, folder, warehouse: str | None = None):
    """Build the customer dimension with history and write it to the warehouse (replace)."""
    return _written(spark, dim_customer_history(read_parquet_table(spark, folder, "renter")), "dim_customer_history", warehouse)


def warehouse_enforced_load_job(spark, folder, warehouse: str | None = None):
    """Load all tables with their declared rules enforced; returns the rows set aside."""
    return load_enforced(_sources(spark, folder), _warehouse(spark, warehouse))


def customer_documents_job(spark, folder, warehouse: str | None = None):
    """Write one nested document per customer, replacing earlier ones."""
    docs = customer_documents(_sources(spark, folder), read_parquet_table(spark, folder, "payment"))
    return _written(spark, docs, "customer_documents", warehouse)


# ---- before a load ----

PROFILED_TABLES = ("renter", "staff", "film", "film_language", "store", "address", "city", "country", "inventory", "rental", "payment")


def source_profile_job(spark, folder):
    """Profile every column of the source tables, as they are stored."""
    return source_profile({t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in PROFILED_TABLES})


# ---- planning ----

def rental_demand_forecast_job(spark, folder):
    """Each store's expected weekly rentals for the last quarter of 2024."""
    return rental_demand_forecast(_star(spark, folder).fact_rental)
