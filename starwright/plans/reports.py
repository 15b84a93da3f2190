"""Reports over the rental star schema.

Every report reads the fact (and where needed a dimension) and aggregates
before it joins: the fact is first reduced to the grain the report needs
(per store, per film, per day ...), so joins and windows see far fewer rows
than the fact holds. Calendar parts are derived from ``sk_date`` arithmetic
(``yyyyMMdd``), which equals the date dimension's parts for every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.ranking import rank_within_groups
from starwright.plans.facts import star_sql


def _year(c="sk_date"):
    return F.floor(F.col(c) / 10000).cast("int")


def _month(c="sk_date"):
    return (F.floor(F.col(c) / 100) % 100).cast("int")


def _day_of(c="sk_date"):
    return F.make_date(_year(c), _month(c), (F.col(c) % 100).cast("int"))


def rentals_by_store_month(fact: DataFrame) -> DataFrame:
    """Monthly rental totals per store (a total may be 0)."""
    return (fact.groupBy("sk_store", _year().alias("year"), _month().alias("month"))
            .agg(F.sum("count_rentals").cast("bigint").alias("rentals")))


def rentals_by_country_year(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Yearly totals per store country; a store's repeated rows do not double it."""
    per_store = fact.groupBy("sk_store", _year().alias("year")).agg(F.sum("count_rentals").alias("r"))
    countries = dim_store.select("sk_store", "country").distinct()
    joined = per_store.join(countries, "sk_store")
    return (joined.groupBy("country", "year").agg(F.sum("r").cast("bigint").alias("rentals")))


def rentals_by_rating_language(fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Totals per film rating and language label (trailing blanks of the label removed)."""
    per_film = fact.groupBy("sk_film").agg(F.sum("count_rentals").alias("r"))
    pairs = dim_film.select("sk_film", "rating_code", F.rtrim("name").alias("language")).distinct()
    joined = per_film.join(pairs, "sk_film")
    return joined.groupBy("rating_code", "language").agg(F.sum("r").cast("bigint").alias("rentals"))


def top_films_by_store(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each store, all films tied at the cut kept.

    ``rank() <= k`` lets Spark apply a per-partition group limit before the
    window's shuffle, so only candidate rows travel.
    """
    per = fact.groupBy("sk_store", "sk_film").agg(F.sum("count_rentals").cast("bigint").alias("rentals"))
    w = Window.partitionBy("sk_store").orderBy(F.col("rentals").desc())
    ranked = per.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def customer_rental_summary(fact: DataFrame) -> DataFrame:
    """Per customer: total rentals, rental days, first and last rental day."""
    return (fact.groupBy("sk_customer")
            .agg(F.sum("count_rentals").cast("bigint").alias("rentals"),
                 F.count_distinct("sk_date").cast("bigint").alias("rental_days"),
                 F.min("sk_date").alias("a"), F.max("sk_date").alias("b"))
            .select("sk_customer", "rentals", "rental_days",
                    _day_of("a").alias("first_date"), _day_of("b").alias("last_date")))


def staff_quarter_totals(fact: DataFrame) -> DataFrame:
    """Quarterly rental totals per staff member."""
    quarter = (F.floor((_month() - 1) / 3) + 1).cast("int")
    return (fact.groupBy("sk_staff", _year().alias("year"), quarter.alias("quarter"))
            .agg(F.sum("count_rentals").cast("bigint").alias("rentals")))


def store_daily_running_total(fact: DataFrame) -> DataFrame:
    """Daily rentals per store with the store's running total to date.

    The window's partitions are one store's days: bounded by the calendar, not
    by the rental volume.
    """
    per_day = fact.groupBy("sk_store", "sk_date").agg(F.sum("count_rentals").cast("bigint").alias("day_rentals"))
    w = Window.partitionBy("sk_store").orderBy("sk_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("sk_store", _day_of().alias("date"), "day_rentals",
                          F.sum("day_rentals").over(w).cast("bigint").alias("running_rentals"))


def rentals_rollup_geo(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Totals rolled up store → city → country → grand total, tagged by ``level``."""
    per_store = fact.groupBy("sk_store").agg(F.sum("count_rentals").alias("r"))
    places = dim_store.select("sk_store", "country", "city").distinct()
    joined = per_store.join(places, "sk_store")
    g = (joined.rollup("country", "city", "sk_store")
         .agg(F.sum("r").cast("bigint").alias("rentals"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0)).cast("int")
    return g.select(level.alias("level"), "country", "city", "sk_store", "rentals")


def rentals_cube_year_rating(fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Totals for every (year, rating) with subtotals; ``totaled`` tells which part is totaled."""
    per = fact.groupBy(_year().alias("year"), "sk_film").agg(F.sum("count_rentals").alias("r"))
    ratings = dim_film.select("sk_film", "rating_code").distinct()
    joined = per.join(ratings, "sk_film")
    g = (joined.cube("year", "rating_code")
         .agg(F.sum("r").cast("bigint").alias("rentals"), F.grouping_id().cast("int").alias("totaled")))
    return g.select("year", "rating_code", "totaled", "rentals")


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Distinct customers with fact rows per month."""
    return (fact.groupBy(_year().alias("year"), _month().alias("month"))
            .agg(F.count_distinct("sk_customer").cast("bigint").alias("customers")))


def store_rank_in_country(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Rank stores within each country by total rentals (ties share a rank).

    rank = 1 + number of stores of the country with strictly larger totals,
    computed with :func:`~starwright.operators.ranking.rank_within_groups`, so
    a country holding most of the stores is never ranked inside one task.
    """
    totals = fact.groupBy("sk_store").agg(F.sum("count_rentals").cast("bigint").alias("rentals"))
    # One row per (store, country): checkpointed so the ranking's passes read it
    # back instead of recomputing the fact each time.
    members = totals.join(dim_store.select("sk_store", "country").distinct(), "sk_store").checkpoint(eager=True)
    return rank_within_groups(members, ["country"], "rentals").select("country", "sk_store", "rentals", "rank")


def repeat_customers_by_store(fact: DataFrame) -> DataFrame:
    """Per store: distinct customers, and those with rentals on two or more days."""
    per = fact.groupBy("sk_store", "sk_customer").agg(F.count_distinct("sk_date").alias("days"))
    return per.groupBy("sk_store").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("days") >= 2).cast("bigint").alias("repeat_customers"))


def weekday_rental_profile(fact: DataFrame) -> DataFrame:
    """Rental totals per store and ISO day of week (1 Monday .. 7 Sunday)."""
    per_day = fact.groupBy("sk_store", "sk_date").agg(F.sum("count_rentals").alias("r"))
    weekday = (F.weekday(_day_of()) + 1).cast("int")
    return per_day.groupBy("sk_store", weekday.alias("weekday")) \
        .agg(F.sum("r").cast("bigint").alias("rentals"))


def rentals_yoy_growth(fact: DataFrame) -> DataFrame:
    """Yearly totals per store next to the store's previous-year total."""
    yearly = fact.groupBy("sk_store", _year().alias("year")) \
        .agg(F.sum("count_rentals").cast("bigint").alias("rentals"))
    prev = yearly.select("sk_store", (F.col("year") + 1).alias("year"),
                         F.col("rentals").alias("prev_rentals"))
    out = yearly.join(prev, ["sk_store", "year"], "left")
    growth = F.when(F.col("prev_rentals").isNull() | (F.col("prev_rentals") == 0), F.lit(None)) \
        .otherwise(F.col("rentals") / F.col("prev_rentals") - 1)
    return out.select("sk_store", "year", "rentals", "prev_rentals", growth.cast("double").alias("growth"))


def approx_distinct_customers_by_store(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per store (HyperLogLog++, ~1% relative error)."""
    return fact.groupBy("sk_store").agg(
        F.approx_count_distinct("sk_customer", rsd).cast("bigint").alias("customers_est"))


# ---- The same reports stated in SQL over the source tables ----

RENTALS_BY_STORE_MONTH_SQL = star_sql("""
SELECT f.sk_store, d.year, d.month, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2, 3
""")

RENTALS_BY_COUNTRY_YEAR_SQL = star_sql("""
SELECT s.country, d.year, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date
JOIN (SELECT DISTINCT sk_store, country FROM dim_store) s ON f.sk_store = s.sk_store
GROUP BY 1, 2
""")

RENTALS_BY_RATING_LANGUAGE_SQL = star_sql("""
SELECT p.rating_code, p.language, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
FROM fact_rental f
JOIN (SELECT DISTINCT sk_film, rating_code, rtrim(name) AS language FROM dim_film) p ON f.sk_film = p.sk_film
GROUP BY 1, 2
""")

TOP_FILMS_BY_STORE_SQL = star_sql("""
SELECT * FROM (
  SELECT sk_store, sk_film, rentals,
         CAST(rank() OVER (PARTITION BY sk_store ORDER BY rentals DESC) AS INT) AS rank
  FROM (SELECT sk_store, sk_film, CAST(sum(count_rentals) AS BIGINT) AS rentals
        FROM fact_rental GROUP BY 1, 2) t
) ranked WHERE rank <= 10
""")

CUSTOMER_RENTAL_SUMMARY_SQL = star_sql("""
SELECT f.sk_customer, CAST(sum(f.count_rentals) AS BIGINT) AS rentals,
       CAST(count(DISTINCT f.sk_date) AS BIGINT) AS rental_days,
       min(d.date) AS first_date, max(d.date) AS last_date
FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1
""")

STAFF_QUARTER_TOTALS_SQL = star_sql("""
SELECT f.sk_staff, d.year, d.quarter, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2, 3
""")

STORE_DAILY_RUNNING_TOTAL_SQL = star_sql("""
SELECT sk_store, date, day_rentals,
       CAST(sum(day_rentals) OVER (PARTITION BY sk_store ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_rentals
FROM (SELECT f.sk_store, d.date, CAST(sum(f.count_rentals) AS BIGINT) AS day_rentals
      FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2) t
""")

RENTALS_ROLLUP_GEO_SQL = star_sql("""
SELECT CAST(3 - grouping(country) - grouping(city) - grouping(sk_store) AS INT) AS level,
       country, city, sk_store, CAST(sum(r) AS BIGINT) AS rentals
FROM (SELECT p.country, p.city, f.sk_store, f.count_rentals AS r
      FROM fact_rental f JOIN (SELECT DISTINCT sk_store, country, city FROM dim_store) p
      ON f.sk_store = p.sk_store) t
GROUP BY ROLLUP (country, city, sk_store)
""")

RENTALS_CUBE_YEAR_RATING_SQL = star_sql("""
SELECT year, rating_code, CAST(grouping(year) * 2 + grouping(rating_code) AS INT) AS totaled,
       CAST(sum(r) AS BIGINT) AS rentals
FROM (SELECT d.year, p.rating_code, f.count_rentals AS r
      FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date
      JOIN (SELECT DISTINCT sk_film, rating_code FROM dim_film) p ON f.sk_film = p.sk_film) t
GROUP BY CUBE (year, rating_code)
""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = star_sql("""
SELECT d.year, d.month, CAST(count(DISTINCT f.sk_customer) AS BIGINT) AS customers
FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2
""")

STORE_RANK_IN_COUNTRY_SQL = star_sql("""
SELECT country, sk_store, rentals,
       CAST(rank() OVER (PARTITION BY country ORDER BY rentals DESC) AS INT) AS rank
FROM (SELECT s.country, t.sk_store, t.rentals
      FROM (SELECT sk_store, CAST(sum(count_rentals) AS BIGINT) AS rentals FROM fact_rental GROUP BY 1) t
      JOIN (SELECT DISTINCT sk_store, country FROM dim_store) s ON t.sk_store = s.sk_store) x
""")

REPEAT_CUSTOMERS_BY_STORE_SQL = star_sql("""
SELECT sk_store, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE days >= 2) AS BIGINT) AS repeat_customers
FROM (SELECT sk_store, sk_customer, count(DISTINCT sk_date) AS days FROM fact_rental GROUP BY 1, 2) t
GROUP BY 1
""")

WEEKDAY_RENTAL_PROFILE_SQL = star_sql("""
SELECT f.sk_store, CAST(isodow(d.date) AS INT) AS weekday, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2
""")

RENTALS_YOY_GROWTH_SQL = star_sql("""
, yearly AS (
  SELECT f.sk_store, d.year, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
  FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2
)
SELECT a.sk_store, a.year, a.rentals, b.rentals AS prev_rentals,
       CASE WHEN b.rentals IS NULL OR b.rentals = 0 THEN NULL
            ELSE CAST(a.rentals AS DOUBLE) / b.rentals - 1 END AS growth
FROM yearly a LEFT JOIN yearly b ON a.sk_store = b.sk_store AND b.year = a.year - 1
""")


def staff_rental_share(fact: DataFrame) -> DataFrame:
    """Per store and staff member: rentals and their share of the store's rentals.

    Exposes accounts (such as a self-service kiosk) that carry a large part of
    a store's rentals. Store totals are a grouped sum joined back, so a store
    credited through very many staff members needs no single-task window.
    """
    per = fact.groupBy("sk_store", "sk_staff").agg(F.sum("count_rentals").cast("bigint").alias("rentals"))
    totals = fact.groupBy("sk_store").agg(F.sum("count_rentals").alias("total"))
    share = F.when(F.col("total") == 0, F.lit(None)).otherwise(F.col("rentals") / F.col("total"))
    return per.join(totals, "sk_store").select("sk_store", "sk_staff", "rentals", share.cast("double").alias("share"))


STAFF_RENTAL_SHARE_SQL = star_sql("""
SELECT sk_store, sk_staff, rentals,
       CASE WHEN sum(rentals) OVER (PARTITION BY sk_store) = 0 THEN NULL
            ELSE CAST(rentals AS DOUBLE) / sum(rentals) OVER (PARTITION BY sk_store) END AS share
FROM (SELECT sk_store, sk_staff, CAST(sum(count_rentals) AS BIGINT) AS rentals FROM fact_rental GROUP BY 1, 2) t
""")


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohorts: customers by month of first rental, active again N months later.

    A customer's cohort is the month of their first fact row; ``customers``
    counts the cohort's customers with fact rows ``months_since`` months after
    it (0 is the cohort month itself).
    """
    month_no = (_year() * 12 + _month() - 1).alias("m")
    active = fact.select("sk_customer", month_no).distinct()
    first = active.groupBy("sk_customer").agg(F.min("m").alias("c"))
    joined = active.join(first, "sk_customer")
    return (joined.groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
            .select(F.floor(F.col("c") / 12).cast("int").alias("cohort_year"),
                    ((F.col("c") % 12) + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"), "customers"))


CUSTOMER_COHORT_RETENTION_SQL = star_sql("""
, active AS (
  SELECT DISTINCT f.sk_customer, d.year * 12 + d.month - 1 AS m
  FROM fact_rental f JOIN dim_date d ON f.sk_date = d.sk_date
), first AS (SELECT sk_customer, min(m) AS c FROM active GROUP BY 1)
SELECT CAST(first.c // 12 AS INT) AS cohort_year, CAST(first.c % 12 + 1 AS INT) AS cohort_month,
       CAST(active.m - first.c AS INT) AS months_since, CAST(count(*) AS BIGINT) AS customers
FROM active JOIN first ON active.sk_customer = first.sk_customer
GROUP BY 1, 2, 3
""")
