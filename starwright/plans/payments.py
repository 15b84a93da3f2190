"""Money: the payment fact beside the rental fact, revenue per store, and rentals not paid in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import date_key, rental_day
from starwright.operators import join_null_safe
from starwright.plans.facts import FACT_KEYS, star_sql
from starwright.plans.rentals import CURRENT_RENTAL_SQL, rental_current

PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Payments with repeated rows left out."""
    return payment.select(*PAYMENT_COLUMNS).distinct()


def fact_payment(payment: DataFrame, rental: DataFrame, inventory: DataFrame, dim_film: DataFrame,
                 dim_staff: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Payments and their amounts per (customer, day, store, film, staff member).

    A payment's film is that of the copy in its rental's current version. As in the rental fact, its stores are those whose
    manager has the full name of the staff member who took the money, NULL names matching NULL names; it counts in
    full at each. Payments without film, store, customer or staff member are left out.
    """
    films = dim_film.select("sk_film").distinct()
    copies = (inventory.select("inventory_id", F.col("film_id").alias("sk_film")).distinct()
              .join(films, "sk_film", "left_semi"))
    rented = rental_current(rental).select("rental_id", "inventory_id").join(copies, "inventory_id").select("rental_id", "sk_film")
    stores = (join_null_safe(dim_staff.select("sk_staff", "name").distinct(), dim_store.select("sk_store", "name").distinct(), "name")
              .select(F.col("sk_staff").alias("staff_id"), "sk_store").where("sk_store is not null").distinct())
    paid = distinct_payments(payment).where("customer_id is not null and staff_id is not null")
    return (paid.join(rented, "rental_id").join(stores, "staff_id")
            .groupBy(F.col("customer_id").alias("sk_customer"), date_key(rental_day("payment_date")).alias("sk_date"),
                     "sk_store", "sk_film", F.col("staff_id").alias("sk_staff"))
            .agg(F.count("*").alias("count_payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"))
            .select(*FACT_KEYS, "count_payments", "amount"))


def store_revenue_monthly(rental_fact: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Rentals, revenue and revenue per rental of each store and month that either fact knows."""
    both = (rental_fact.select("sk_store", "sk_date", F.col("count_rentals").alias("rentals"), F.lit(0).cast("decimal(15,2)").alias("amount"))
            .union(payment_fact.select("sk_store", "sk_date", F.lit(0).cast("bigint"), "amount")))
    year, month = F.floor(F.col("sk_date") / 10000).cast("int"), (F.floor(F.col("sk_date") / 100) % 100).cast("int")
    totals = both.groupBy("sk_store", year.alias("year"), month.alias("month")).agg(
        F.sum("rentals").alias("rentals"), F.sum("amount").cast("decimal(25,2)").alias("revenue"))
    return totals.withColumn("revenue_per_rental", F.col("revenue").cast("double") / F.nullif("rentals", F.lit(0)))


def underpaid_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals whose payments, refunds deducted, do not cover the film's rental rate, and what is still owed.

    Rentals of copies or films that do not exist are left out; anybody may have paid, at any time.
    """
    rates = (inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_rate"), "film_id")
             .groupBy("inventory_id").agg(F.max("rental_rate").alias("rental_rate")))
    paid = (distinct_payments(payment).where("rental_id is not null").groupBy("rental_id")
            .agg(F.sum("amount").cast("decimal(15,2)").alias("paid")))
    nothing = F.lit(0).cast("decimal(15,2)")
    return (rental_current(rental).select("rental_id", "rental_date", "inventory_id", "customer_id").join(rates, "inventory_id")
            .join(paid, "rental_id", "left").withColumn("paid", F.coalesce("paid", nothing)).where("paid < rental_rate")
            .select("rental_id", "rental_date", "customer_id", "rental_rate", "paid",
                    (F.col("rental_rate") - F.col("paid")).cast("decimal(16,2)").alias("owed")))


# ---- The same results stated in SQL over the source tables ----

_PAYMENT_CTE = f"""
fact_payment AS (
  SELECT p.customer_id AS sk_customer, CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100 + day(p.payment_date) AS INT) AS sk_date,
         t.sk_store, i.film_id AS sk_film, p.staff_id AS sk_staff, CAST(count(*) AS BIGINT) AS count_payments,
         CAST(sum(p.amount) AS DECIMAL(15, 2)) AS amount
  FROM (SELECT DISTINCT * FROM payment) p
  JOIN ({CURRENT_RENTAL_SQL}) r ON p.rental_id = r.rental_id
  JOIN (SELECT DISTINCT inventory_id, film_id FROM inventory) i ON r.inventory_id = i.inventory_id
  JOIN (SELECT DISTINCT s.sk_staff, t.sk_store FROM dim_staff s JOIN dim_store t ON s.name IS NOT DISTINCT FROM t.name) t
    ON p.staff_id = t.sk_staff
  WHERE p.customer_id IS NOT NULL AND i.film_id IN (SELECT sk_film FROM dim_film)
  GROUP BY 1, 2, 3, 4, 5)
"""

FACT_PAYMENT_SQL = star_sql("," + _PAYMENT_CTE + "SELECT * FROM fact_payment")

STORE_REVENUE_MONTHLY_SQL = star_sql("," + _PAYMENT_CTE + """,
r AS (SELECT sk_store, sk_date // 100 AS m, sum(count_rentals) AS rentals FROM fact_rental GROUP BY 1, 2),
p AS (SELECT sk_store, sk_date // 100 AS m, sum(amount) AS revenue FROM fact_payment GROUP BY 1, 2)
SELECT sk_store, CAST(m // 100 AS INT) AS year, CAST(m % 100 AS INT) AS month, CAST(coalesce(rentals, 0) AS BIGINT) AS rentals,
       CAST(coalesce(revenue, 0) AS DECIMAL(25, 2)) AS revenue,
       CASE WHEN rentals > 0 THEN CAST(coalesce(revenue, 0) AS DOUBLE) / rentals END AS revenue_per_rental
FROM r FULL JOIN p USING (sk_store, m)
""")

UNDERPAID_RENTALS_SQL = f"""
WITH rates AS (SELECT i.inventory_id, max(f.rental_rate) AS rental_rate FROM inventory i JOIN film f ON i.film_id = f.film_id GROUP BY 1),
money AS (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) p GROUP BY 1)
SELECT r.rental_id, r.rental_date, r.customer_id, t.rental_rate, CAST(coalesce(m.paid, 0) AS DECIMAL(15, 2)) AS paid,
       CAST(t.rental_rate - coalesce(m.paid, 0) AS DECIMAL(16, 2)) AS owed
FROM ({CURRENT_RENTAL_SQL}) r JOIN rates t ON r.inventory_id = t.inventory_id LEFT JOIN money m ON r.rental_id = m.rental_id
WHERE coalesce(m.paid, 0) < t.rental_rate
"""
