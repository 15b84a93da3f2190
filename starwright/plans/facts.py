"""The rental fact: rentals counted per customer, day, store, film and staff member.

How a rental reaches its store: the staff member who handled it is looked up in
the staff dimension, and every store whose manager has *exactly the same full
name* is credited (NULL names match NULL names). A rental handled by a
non-manager is therefore dropped unless they share a manager's name, and a
manager of two stores has each rental counted for both. This is the defined
behaviour of the warehouse, not an accident, and it is kept as such.

Plan. Instead of joining every rental to four dimensions and counting the
combinations afterwards, the small sides are first folded into two *bridges*
whose rows carry a multiplicity:

* film bridge ``(inventory_id, sk_film, film_pairs)``: how many
  (inventory row, film-dimension row) pairs link a copy to a film key;
* store bridge ``(sk_staff, sk_store, store_pairs)``: how many
  (staff-dimension row, store-dimension row) pairs link a staff key to a store
  key through the name.

``count_rentals`` of a group is then ``sum(film_pairs * store_pairs * day_rows)``
over its rentals with a non-NULL ``rental_id``, which equals the number of
joined combinations without ever producing them. A bridge is broadcast only
when its measured size is small: adaptive execution measures it after its
aggregation and switches the join to a broadcast (or, on request, a bounded
row count proves it small first). Otherwise Spark shuffle-joins it and
adaptive execution splits hot keys (a kiosk account handling a tenth of all
rentals, a blockbuster copy). The final aggregate runs a partial aggregation
on each partition before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import rental_day
from starwright.operators import broadcast_if_bounded, join_null_safe

FACT_KEYS = ["sk_customer", "sk_date", "sk_store", "sk_film", "sk_staff"]
FACT_COLUMNS = FACT_KEYS + ["count_rentals"]

def film_bridge(inventory: DataFrame, dim_film: DataFrame) -> DataFrame:
    """``(inventory_id, sk_film, film_pairs)``: copy-to-film links with multiplicity."""
    copies = inventory.select("inventory_id", "film_id")
    films = dim_film.groupBy("sk_film").agg(F.count(F.lit(1)).alias("film_rows"))
    linked = join_null_safe(copies, films, "film_id", "sk_film")
    return (linked.groupBy("inventory_id", "sk_film")
            .agg(F.sum("film_rows").alias("film_pairs")))


def store_bridge(dim_staff: DataFrame, dim_store: DataFrame) -> DataFrame:
    """``(sk_staff, sk_store, store_pairs)``: staff-to-store links through the full name."""
    staff_names = dim_staff.groupBy("sk_staff", "name").agg(F.count(F.lit(1)).alias("staff_rows"))
    store_names = dim_store.groupBy("sk_store", "name").agg(F.count(F.lit(1)).alias("store_rows"))
    linked = join_null_safe(staff_names, store_names, "name")
    return (linked.groupBy("sk_staff", "sk_store")
            .agg(F.sum(F.col("staff_rows") * F.col("store_rows")).alias("store_pairs")))


def day_bridge(dim_date: DataFrame) -> DataFrame:
    """``(date, sk_date, day_rows)`` of the date dimension (one row per day)."""
    return dim_date.groupBy("date", "sk_date").agg(F.count(F.lit(1)).alias("day_rows"))


class FactBridges:
    """The three lookup sides of the fact, built once and reusable across batches."""

    def __init__(self, inventory: DataFrame, dim_date: DataFrame, dim_film: DataFrame,
                 dim_staff: DataFrame, dim_store: DataFrame, broadcast_rows: int | None = None):
        # The date dimension holds one row per calendar day: bounded by the
        # calendar, never by the data volume, so it is always broadcast.
        self.days = F.broadcast(day_bridge(dim_date))
        self.films = film_bridge(inventory, dim_film)
        self.stores = store_bridge(dim_staff, dim_store)
        if broadcast_rows is not None:
            self.films = broadcast_if_bounded(self.films, broadcast_rows)
            self.stores = broadcast_if_bounded(self.stores, broadcast_rows)

    def materialized(self) -> "FactBridges":
        """Copy with each bridge checkpointed (for reuse by many micro-batches)."""
        out = object.__new__(FactBridges)
        out.days = F.broadcast(self.days.checkpoint(eager=True))
        out.films = broadcast_if_bounded(self.films.checkpoint(eager=True))
        out.stores = broadcast_if_bounded(self.stores.checkpoint(eager=True))
        return out

    def resolve(self, rental: DataFrame) -> DataFrame:
        """Rentals joined to their day, film and store keys, with a combination weight.

        Returns ``sk_customer, sk_date, sk_store, sk_film, sk_staff, rental_id,
        weight`` where ``weight`` is the number of dimension-row combinations
        the rental stands for. Rentals lacking any link are dropped.
        """
        r = rental.select(
            F.col("rental_id"), F.col("customer_id").cast("bigint").alias("sk_customer"),
            rental_day("rental_date").alias("day"), F.col("inventory_id"), F.col("staff_id"))
        r = join_null_safe(r, self.days, "day", "date")
        r = join_null_safe(r, self.films, "inventory_id")
        r = join_null_safe(r, self.stores, "staff_id", "sk_staff")
        return r.select(
            *[F.col(k) for k in FACT_KEYS], F.col("rental_id"),
            (F.col("day_rows") * F.col("film_pairs") * F.col("store_pairs")).alias("weight"))

    def fact(self, rental: DataFrame) -> DataFrame:
        """The fact rows of ``rental`` (see :func:`fact_rental`)."""
        counted = (self.resolve(rental).dropna(subset=FACT_KEYS)
                   .groupBy(*FACT_KEYS)
                   .agg(F.sum(F.when(F.col("rental_id").isNotNull(), F.col("weight"))
                              .otherwise(F.lit(0))).cast("bigint").alias("count_rentals")))
        return counted.select(
            F.col("sk_customer").cast("bigint"), F.col("sk_date").cast("int"),
            F.col("sk_store").cast("bigint"), F.col("sk_film").cast("bigint"),
            F.col("sk_staff").cast("bigint"), F.col("count_rentals"))


def fact_rental(rental: DataFrame, inventory: DataFrame, dim_date: DataFrame,
                dim_film: DataFrame, dim_staff: DataFrame, dim_store: DataFrame,
                broadcast_rows: int | None = None) -> DataFrame:
    """Rentals counted per (customer, day, store, film, staff member).

    ``count_rentals`` counts joined combinations whose ``rental_id`` is not
    NULL: repeated rental rows count again and a group of NULL-id rentals has
    count 0. Groups with a NULL key are dropped. Customers are never checked
    against the customer table, so unknown customer ids are kept.
    """
    return FactBridges(inventory, dim_date, dim_film, dim_staff, dim_store, broadcast_rows).fact(rental)


# The star schema as SQL common table expressions over the source tables
# (valid in DuckDB and Spark SQL); the reports' equivalent SQL starts from these.
STAR_SQL_CTES = """
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS sk_date, d AS date,
         CAST(quarter(d) AS INT) AS quarter, CAST(year(d) AS INT) AS year,
         CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
  FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental) x
), dim_customer AS (
  SELECT DISTINCT CAST(customer_id AS BIGINT) AS sk_customer, first_name || ' ' || last_name AS name, email
  FROM renter
), dim_film AS (
  SELECT DISTINCT CAST(f.film_id AS BIGINT) AS sk_film, f.rating AS rating_code,
         CAST(f.length AS INT) AS film_duration, CAST(f.rental_duration AS INT) AS rental_duration,
         l.name, CAST(f.release_year AS INT) AS release_year, f.title
  FROM film f JOIN film_language l ON f.language_id IS NOT DISTINCT FROM l.language_id
), dim_staff AS (
  SELECT DISTINCT CAST(staff_id AS BIGINT) AS sk_staff, first_name || ' ' || last_name AS name, email
  FROM staff
), dim_store AS (
  SELECT CAST(s.store_id AS BIGINT) AS sk_store, m.first_name || ' ' || m.last_name AS name,
         a.address, c.city, a.district AS state, k.country
  FROM store s
  JOIN staff m   ON s.manager_staff_id IS NOT DISTINCT FROM m.staff_id
  JOIN address a ON s.address_id IS NOT DISTINCT FROM a.address_id
  JOIN city c    ON a.city_id IS NOT DISTINCT FROM c.city_id
  JOIN country k ON c.country_id IS NOT DISTINCT FROM k.country_id
), fact_rental AS (
  SELECT CAST(r.customer_id AS BIGINT) AS sk_customer, d.sk_date, t.sk_store, f.sk_film, s.sk_staff,
         CAST(count(r.rental_id) AS BIGINT) AS count_rentals
  FROM rental r
  JOIN dim_date d  ON CAST(r.rental_date AS DATE) IS NOT DISTINCT FROM d.date
  JOIN inventory i ON r.inventory_id IS NOT DISTINCT FROM i.inventory_id
  JOIN dim_film f  ON i.film_id IS NOT DISTINCT FROM f.sk_film
  JOIN dim_staff s ON r.staff_id IS NOT DISTINCT FROM s.sk_staff
  JOIN dim_store t ON s.name IS NOT DISTINCT FROM t.name
  WHERE r.customer_id IS NOT NULL AND d.sk_date IS NOT NULL AND t.sk_store IS NOT NULL
    AND f.sk_film IS NOT NULL AND s.sk_staff IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
"""


def star_sql(select: str) -> str:
    """A SQL query over the star schema's CTEs."""
    return "WITH " + STAR_SQL_CTES + select


# The rental fact stated in SQL over the source tables.
FACT_RENTAL_SQL = star_sql("SELECT * FROM fact_rental")
