"""The customer dimension with history: every name and email with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions import full_name


def dim_customer_history(renter: DataFrame) -> DataFrame:
    """One row per version of a customer's name and email, as stored.

    A version begins at the customer's first row and wherever name or email differs from the row before, NULLs being
    equal; a value that returns begins a new one. It is valid up to the next version, the last one without end.
    """
    rows = renter.select(F.col("customer_id").alias("sk_customer"), full_name("first_name", "last_name").alias("name"), "email",
                         F.col("last_update").alias("valid_from")).distinct()
    order = Window.partitionBy("sk_customer").orderBy("valid_from")
    before = F.lag(F.struct("name", "email")).over(order)
    versions = (rows.withColumn("before", before)
                .where(F.col("before").isNull() | ~F.col("before.name").eqNullSafe(F.col("name")) | ~F.col("before.email").eqNullSafe(F.col("email"))))
    end = F.lead("valid_from").over(order)
    return versions.select("sk_customer", "name", "email", "valid_from", end.alias("valid_to"), end.isNull().alias("is_current"))


DIM_CUSTOMER_HISTORY_SQL = """
WITH seen AS (SELECT DISTINCT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email, last_update FROM renter),
marked AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w AS begins
  FROM seen WINDOW w AS (PARTITION BY sk_customer ORDER BY last_update)),
versions AS (SELECT *, lead(last_update) OVER (PARTITION BY sk_customer ORDER BY last_update) AS valid_to FROM marked WHERE begins)
SELECT sk_customer, name, email, last_update AS valid_from, valid_to, valid_to IS NULL AS is_current FROM versions
"""
