"""One nested document per customer, for applications outside the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import full_name
from starwright.plans.payments import distinct_payments
from starwright.plans.rentals import CURRENT_RENTAL_SQL, CUSTOMER_CURRENT_SQL, customer_current, rental_current
from starwright.sources.tables import SourceTables


def _listed(rows: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """``(owner, items)``: each customer's rows as a list of structs, sorted by ``order``."""
    rest = [c for c in columns if c not in order]
    items = F.transform(F.array_sort(F.collect_list(F.struct(*order, *rest))), lambda x: F.struct(*[x[c].alias(c) for c in columns]))
    return rows.where("customer_id is not null").groupBy(F.col("customer_id").alias("owner")).agg(items.alias("items"))


def customer_documents(src: SourceTables, payment: DataFrame) -> DataFrame:
    """Each customer's current name, email and address, with all rentals and payments.

    Address, city and country are NULL from the first missing link on. Rentals come in their current version, by time and id,
    with the film's title where copy and film are known. Customers without rentals or payments have empty lists.
    """
    titles = (src.inventory.select("inventory_id", "film_id").join(src.film.select("film_id", "title"), "film_id")
              .groupBy("inventory_id").agg(F.max("title").alias("title")))
    rentals = _listed(rental_current(src.rental).join(titles, "inventory_id", "left"), ["rental_date", "rental_id"],
                      ["rental_id", "rental_date", "return_date", "title"])
    payments = _listed(distinct_payments(payment), ["payment_date", "payment_id"], ["payment_id", "payment_date", "amount", "rental_id"])

    places = (src.address.select("address_id", "address", "city_id")
              .join(src.city.select("city_id", "city", "country_id"), "city_id", "left")
              .join(src.country.select("country_id", "country"), "country_id", "left").drop("city_id", "country_id"))
    customers = customer_current(src.renter).select("customer_id", full_name("first_name", "last_name").alias("name"), "email", "address_id")

    def items(lists: DataFrame) -> Column:
        return F.coalesce(lists["items"], F.array().cast(lists.schema["items"].dataType))

    return (customers.join(places, "address_id", "left")
            .join(rentals, F.col("customer_id") == rentals["owner"], "left").join(payments, F.col("customer_id") == payments["owner"], "left")
            .select("customer_id", "name", "email", "address", "city", "country", items(rentals).alias("rentals"), items(payments).alias("payments")))


CUSTOMER_DOCUMENTS_SQL = f"""
WITH titles AS (SELECT i.inventory_id, max(f.title) AS title FROM inventory i JOIN film f ON i.film_id = f.film_id GROUP BY 1),
rented AS (
  SELECT r.customer_id, list({{'rental_id': rental_id, 'rental_date': rental_date, 'return_date': return_date, 'title': title}}
                             ORDER BY rental_date, rental_id) AS rentals
  FROM ({CURRENT_RENTAL_SQL}) r LEFT JOIN titles t ON r.inventory_id = t.inventory_id GROUP BY 1),
paid AS (
  SELECT customer_id, list({{'payment_id': payment_id, 'payment_date': payment_date, 'amount': amount, 'rental_id': rental_id}}
                           ORDER BY payment_date, payment_id) AS payments
  FROM (SELECT DISTINCT * FROM payment) p GROUP BY 1)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, c.email, a.address, t.city, k.country,
       coalesce(r.rentals, []) AS rentals, coalesce(p.payments, []) AS payments
FROM ({CUSTOMER_CURRENT_SQL}) c
LEFT JOIN address a ON c.address_id = a.address_id LEFT JOIN city t ON a.city_id = t.city_id
LEFT JOIN country k ON t.country_id = k.country_id
LEFT JOIN rented r ON c.customer_id = r.customer_id LEFT JOIN paid p ON c.customer_id = p.customer_id
"""
