"""Reports straight over the rental source tables (no star schema needed).

Several of them use the *current state* of the rental extract: the extract
holds a row per version of a rental (first not yet returned, later returned),
and the current version is the one with the latest ``last_update``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import hours_between, rental_day
from starwright.operators import latest_version
from starwright.operators.joins import join_null_safe

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date",
                  "staff_id", "last_update"]
CUSTOMER_CURRENT_COLUMNS = ["customer_id", "store_id", "first_name", "last_name", "email",
                            "address_id", "active", "last_update"]


def rental_current(rental: DataFrame) -> DataFrame:
    """One row per rental_id: its latest version by ``last_update``."""
    return latest_version(rental.select(*RENTAL_COLUMNS), "rental_id", "last_update")


def customer_current(renter: DataFrame) -> DataFrame:
    """One row per customer_id: its latest version by ``last_update``, as stored."""
    return latest_version(renter.select(*CUSTOMER_CURRENT_COLUMNS), "customer_id", "last_update")


def customers_without_rentals(renter: DataFrame, rental: DataFrame) -> DataFrame:
    """Customers of the customer table that no rental row refers to."""
    renters = renter.select("customer_id").distinct()
    # Distinct first: a customer with millions of rentals sends one row per partition.
    rented = rental.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return renters.join(rented, "customer_id", "left_anti")


def films_never_rented(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films with no rental of any of their copies (films without copies included)."""
    rented_copies = rental.select("inventory_id").where(F.col("inventory_id").isNotNull()).distinct()
    rented_films = (inventory.select("inventory_id", "film_id")
                    .join(rented_copies, "inventory_id", "left_semi")
                    .select("film_id").where(F.col("film_id").isNotNull()))
    return film.select("film_id").distinct().join(rented_films, "film_id", "left_anti")


def _copy_durations(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """``(inventory_id, rental_duration)``: the largest duration among a copy's films."""
    films = film.select("film_id", "rental_duration")
    return (inventory.select("inventory_id", "film_id").join(films, "film_id")
            .groupBy("inventory_id").agg(F.max("rental_duration").alias("rental_duration")))


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals that came back after their film's rental duration, with hours late."""
    current = rental_current(rental).where(F.col("return_date").isNotNull())
    joined = current.join(_copy_durations(inventory, film), "inventory_id") \
        .where(F.col("rental_duration").isNotNull())
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))
    late = joined.withColumn("due", due).where(F.col("return_date") > F.col("due"))
    return late.select("rental_id", "rental_date", "return_date",
                       F.col("rental_duration").cast("int"),
                       hours_between("return_date", "due").alias("hours_late"))


def returned_hours_by_rating(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """``(rental_id, rating, hours)``: current returned rentals, once per distinct film rating."""
    current = rental_current(rental).where(F.col("return_date").isNotNull())
    copy_ratings = (inventory.select("inventory_id", "film_id")
                    .join(film.select("film_id", "rating"), "film_id")
                    .select("inventory_id", "rating").distinct())
    return current.join(copy_ratings, "inventory_id").select(
        "rental_id", "rating", hours_between("return_date", "rental_date").alias("hours"))


def rental_hours_by_rating(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per rating: returned rentals and their mean hours out."""
    return (returned_hours_by_rating(rental, inventory, film).groupBy("rating")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rentals"), F.avg("hours").alias("avg_hours")))


def approx_rental_hours_quantiles(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per rating: approximate 50th, 90th and 99th percentile of hours out.

    ``percentile_approx`` keeps a bounded summary per group and partition and
    merges them, so a rating holding most rentals needs no sort of its values;
    its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (returned_hours_by_rating(rental, inventory, film).groupBy("rating")
            .agg(q.alias("q"))
            .select("rating", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99")))


def inventory_utilization(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per store: copies stocked, current rentals of them, and rentals per copy."""
    copies = inventory.select("store_id", "inventory_id").distinct()
    per_copy = rental_current(rental).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    joined = copies.join(per_copy, "inventory_id", "left")
    out = joined.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rentals"))
    return out.withColumn("rentals_per_copy", (F.col("rentals") / F.col("copies")).cast("double"))


def rental_orphans(rental: DataFrame, inventory: DataFrame, renter: DataFrame,
                   staff: DataFrame) -> DataFrame:
    """Rental references (inventory, customer, staff) that point at no source row.

    The three reference columns are unpivoted into ``(column_name, value)`` and
    checked with one anti-join against the known ids of all three tables.
    """
    refs = rental.select("rental_id", "inventory_id", "customer_id", "staff_id").distinct() \
        .select("rental_id", F.explode(F.array(
        F.struct(F.lit("inventory_id").alias("column_name"), F.col("inventory_id").alias("value")),
        F.struct(F.lit("customer_id").alias("column_name"), F.col("customer_id").alias("value")),
        F.struct(F.lit("staff_id").alias("column_name"), F.col("staff_id").alias("value")),
    )).alias("ref")).select("rental_id", "ref.column_name", "ref.value") \
        .where(F.col("value").isNotNull())
    known = (inventory.select(F.lit("inventory_id").alias("column_name"), F.col("inventory_id").alias("value"))
             .unionByName(renter.select(F.lit("customer_id").alias("column_name"),
                                        F.col("customer_id").alias("value")))
             .unionByName(staff.select(F.lit("staff_id").alias("column_name"), F.col("staff_id").alias("value"))))
    # Without a grouping below the join, Spark can split the partition of a much used account.
    return join_null_safe(refs, known, ["column_name", "value"], how="left_anti") \
        .select("rental_id", "column_name", "value").distinct()


def calendar_gaps(rental: DataFrame) -> DataFrame:
    """Calendar days between the first and last rental day on which nobody rented.

    The candidate days are generated from the first and last day (bounded by
    the calendar span), then the rental days are anti-joined away.
    """
    days = rental.select(rental_day("rental_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    span = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return calendar.join(days, "date", "left_anti")


def approx_monthly_active_customers(rental: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct renting customers per month (HyperLogLog++, ~1% error)."""
    d = rental_day("rental_date")
    return (rental.where(F.col("customer_id").isNotNull())
            .groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_est")))


def film_rental_credits(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(film_id, credits)``: rental rows credited to each distinct film of their copy.

    Rentals are first counted per copy (a partial aggregate, so a hot copy
    costs one row per partition), and only those counts are joined to films.
    """
    copy_films = inventory.select("inventory_id", "film_id").where(F.col("film_id").isNotNull()).distinct()
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_copy.join(copy_films, "inventory_id")
            .groupBy("film_id").agg(F.sum("n").alias("credits")))


def approx_top_films(rental: DataFrame, inventory: DataFrame, share: float = 0.005,
                     slack: float = 0.001) -> DataFrame:
    """Heavy-hitter films: those with at least ``share`` of all rental credits.

    Counts are exact (a grouped count with map-side partial aggregation, so hot
    films cost one row per partition); films are reported from
    ``share - slack / 2`` of the total, so no film at ``share`` or above is
    missed and none far below it is reported.
    """
    credits = film_rental_credits(rental, inventory)
    # The total is one number; it is fetched as a scalar and inlined as a literal.
    total = credits.agg(F.sum("credits")).first()[0] or 0
    cut = (share - slack / 2) * total
    return (credits.where(F.col("credits") >= F.lit(cut))
            .select("film_id", F.col("credits").cast("bigint").alias("rentals_est")))


# ---- The same reports stated in SQL over the source tables ----

CURRENT_RENTAL_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn
      FROM rental WHERE rental_id IS NOT NULL) v
WHERE rn = 1
"""

RENTAL_CURRENT_SQL = CURRENT_RENTAL_SQL

CUSTOMER_CURRENT_SQL = """
SELECT customer_id, store_id, first_name, last_name, email, address_id, active, last_update
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) AS rn
      FROM renter WHERE customer_id IS NOT NULL) v
WHERE rn = 1
"""

CUSTOMERS_WITHOUT_RENTALS_SQL = """
SELECT DISTINCT customer_id FROM renter c
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.customer_id = c.customer_id)
"""

FILMS_NEVER_RENTED_SQL = """
SELECT DISTINCT film_id FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i JOIN rental r ON r.inventory_id = i.inventory_id
                  WHERE i.film_id = f.film_id)
"""

OVERDUE_RENTALS_SQL = f"""
WITH cur AS ({CURRENT_RENTAL_SQL}),
dur AS (SELECT i.inventory_id, max(f.rental_duration) AS d
        FROM inventory i JOIN film f ON i.film_id = f.film_id GROUP BY 1),
due AS (SELECT c.*, CAST(dur.d AS INT) AS rental_duration, c.rental_date + dur.d * INTERVAL 1 DAY AS due
        FROM cur c JOIN dur ON c.inventory_id = dur.inventory_id
        WHERE c.return_date IS NOT NULL AND dur.d IS NOT NULL)
SELECT rental_id, rental_date, return_date, rental_duration,
       date_diff('microsecond', due, return_date) / 3600000000.0 AS hours_late
FROM due WHERE return_date > due
"""

RENTAL_HOURS_BY_RATING_SQL = f"""
WITH cur AS ({CURRENT_RENTAL_SQL}),
cr AS (SELECT DISTINCT i.inventory_id, f.rating FROM inventory i JOIN film f ON i.film_id = f.film_id)
SELECT cr.rating, CAST(count(*) AS BIGINT) AS rentals,
       avg(date_diff('microsecond', c.rental_date, c.return_date) / 3600000000.0) AS avg_hours
FROM cur c JOIN cr ON c.inventory_id = cr.inventory_id
WHERE c.return_date IS NOT NULL
GROUP BY 1
"""

INVENTORY_UTILIZATION_SQL = f"""
WITH cur AS ({CURRENT_RENTAL_SQL}),
per AS (SELECT inventory_id, count(*) AS n FROM cur GROUP BY 1),
copies AS (SELECT DISTINCT store_id, inventory_id FROM inventory)
SELECT store_id, CAST(count(*) AS BIGINT) AS copies, CAST(coalesce(sum(n), 0) AS BIGINT) AS rentals,
       CAST(coalesce(sum(n), 0) AS DOUBLE) / count(*) AS rentals_per_copy
FROM copies LEFT JOIN per ON copies.inventory_id = per.inventory_id
GROUP BY 1
"""

RENTAL_ORPHANS_SQL = """
SELECT DISTINCT rental_id, 'inventory_id' AS column_name, inventory_id AS value FROM rental r
WHERE inventory_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
UNION
SELECT DISTINCT rental_id, 'customer_id', customer_id FROM rental r
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = r.customer_id)
UNION
SELECT DISTINCT rental_id, 'staff_id', staff_id FROM rental r
WHERE staff_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = r.staff_id)
"""

CALENDAR_GAPS_SQL = """
WITH days AS (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental WHERE rental_date IS NOT NULL)
SELECT CAST(g.t AS DATE) AS date
FROM generate_series(CAST((SELECT min(d) FROM days) AS TIMESTAMP),
                     CAST((SELECT max(d) FROM days) AS TIMESTAMP), INTERVAL 1 DAY) AS g(t)
WHERE CAST(g.t AS DATE) NOT IN (SELECT d FROM days)
"""

# The source query the rental_source_query job sends, unchanged.
FIRST_QUARTER_2023_RENTALS_SQL = (
    "SELECT rental_id, rental_date, inventory_id, customer_id, staff_id FROM rental "
    "WHERE rental_date >= TIMESTAMP '2023-01-01 00:00:00' AND rental_date < TIMESTAMP '2023-04-01 00:00:00'"
)


def late_rental_arrivals(rental: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per rental day: rental rows, rows that arrived late, and the largest delay in days.

    A row records a rental (or, once returned, its return); it is late when
    its ``last_update`` comes more than ``late_after_hours`` after the event it
    records. Late rows are what forces an incremental load to revisit old days.
    """
    recorded = F.coalesce(F.col("return_date"), F.col("rental_date"))
    lag = hours_between("last_update", recorded)
    return (rental.where(F.col("rental_date").isNotNull())
            .groupBy(rental_day("rental_date").alias("date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rental_rows"),
                 F.count_if(lag > late_after_hours).cast("bigint").alias("late_rows"),
                 (F.max(lag) / 24.0).alias("max_delay_days")))


LATE_RENTAL_ARRIVALS_SQL = """
SELECT CAST(rental_date AS DATE) AS date, CAST(count(*) AS BIGINT) AS rental_rows,
       CAST(count(*) FILTER (WHERE date_diff('microsecond', coalesce(return_date, rental_date), last_update)
                             / 3600000000.0 > 24) AS BIGINT) AS late_rows,
       max(date_diff('microsecond', coalesce(return_date, rental_date), last_update) / 3600000000.0) / 24.0
         AS max_delay_days
FROM rental WHERE rental_date IS NOT NULL
GROUP BY 1
"""
