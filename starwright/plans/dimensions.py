"""The five dimensions of the rental star schema.

Each builder is a pure function from source DataFrames to a dimension
DataFrame; nothing is written here. The rules they keep:

* Full names are ``first_name || ' ' || last_name`` as stored, NULL when either
  part is NULL.
* Customer, staff, film and date dimensions drop whole-row repeats only, so a
  key stored with two emails or two spellings still yields two rows.
* All joins match NULL keys to NULL keys and drop rows without a match.
* The store dimension is not de-duplicated: repeated store, staff, address,
  city or country rows multiply its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import date_parts, full_name, rental_day_or_fail
from starwright.operators import join_null_safe

DIM_CUSTOMER_COLUMNS = ["sk_customer", "name", "email"]
DIM_STAFF_COLUMNS = ["sk_staff", "name", "email"]
DIM_FILM_COLUMNS = ["sk_film", "rating_code", "film_duration", "rental_duration", "name",
                    "release_year", "title"]
DIM_DATE_COLUMNS = ["sk_date", "date", "quarter", "year", "month", "day"]
DIM_STORE_COLUMNS = ["sk_store", "name", "address", "city", "state", "country"]

# The same dimensions stated in SQL over the source tables (DuckDB and Spark SQL).
DIM_CUSTOMER_SQL = """
SELECT DISTINCT CAST(customer_id AS BIGINT) AS sk_customer,
       first_name || ' ' || last_name AS name, email
FROM renter
"""

DIM_STAFF_SQL = """
SELECT DISTINCT CAST(staff_id AS BIGINT) AS sk_staff,
       first_name || ' ' || last_name AS name, email
FROM staff
"""

DIM_FILM_SQL = """
SELECT DISTINCT CAST(f.film_id AS BIGINT) AS sk_film, f.rating AS rating_code,
       CAST(f.length AS INT) AS film_duration, CAST(f.rental_duration AS INT) AS rental_duration,
       l.name, CAST(f.release_year AS INT) AS release_year, f.title
FROM film f JOIN film_language l ON f.language_id IS NOT DISTINCT FROM l.language_id
"""

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS sk_date, d AS date,
       CAST(quarter(d) AS INT) AS quarter, CAST(year(d) AS INT) AS year,
       CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental) days
"""

DIM_STORE_SQL = """
SELECT CAST(s.store_id AS BIGINT) AS sk_store, m.first_name || ' ' || m.last_name AS name,
       a.address, c.city, a.district AS state, k.country
FROM store s
JOIN staff m   ON s.manager_staff_id IS NOT DISTINCT FROM m.staff_id
JOIN address a ON s.address_id IS NOT DISTINCT FROM a.address_id
JOIN city c    ON a.city_id IS NOT DISTINCT FROM c.city_id
JOIN country k ON c.country_id IS NOT DISTINCT FROM k.country_id
"""


def _person_dimension(df: DataFrame, id_column: str, key: str) -> DataFrame:
    return df.select(
        F.col(id_column).cast("bigint").alias(key),
        full_name("first_name", "last_name").alias("name"),
        F.col("email"),
    ).distinct()


def dim_customer(renter: DataFrame) -> DataFrame:
    """Customer key, full name and email for each distinct customer row."""
    return _person_dimension(renter, "customer_id", "sk_customer")


def dim_staff(staff: DataFrame) -> DataFrame:
    """Staff key, full name and email for each distinct staff row."""
    return _person_dimension(staff, "staff_id", "sk_staff")


def language_labels(film_language: DataFrame) -> DataFrame:
    """``(language_id, name)`` of the language table.

    The label column may arrive as ``name`` or as ``language``; it always
    leaves as ``name``. The label keeps its blank padding.
    """
    label = "name" if "name" in film_language.columns else "language"
    return film_language.select(F.col("language_id"), F.col(label).alias("name"))


def dim_film(film: DataFrame, film_language: DataFrame) -> DataFrame:
    """Film attributes with the language label, for films whose language exists.

    The language table is a fixed, tiny lookup (one row per language), so the
    join is planned as a broadcast by Spark's size estimate; it is not forced.
    """
    films = film.select(
        F.col("film_id").cast("bigint").alias("sk_film"),
        F.col("rating").alias("rating_code"),
        F.col("length").cast("int").alias("film_duration"),
        F.col("rental_duration").cast("int"),
        F.col("language_id"),
        F.col("release_year").cast("int"),
        F.col("title"),
    )
    joined = join_null_safe(films, language_labels(film_language), "language_id")
    return joined.select(*DIM_FILM_COLUMNS).distinct()


def dim_date(rental: DataFrame) -> DataFrame:
    """One row per calendar day that has a rental, with key and date parts.

    Days are de-duplicated before the parts are computed. A NULL
    ``rental_date`` fails the job (it cannot be keyed), checked inside the same
    projection rather than by a second scan.
    """
    days = rental.select(rental_day_or_fail("rental_date").alias("d")).distinct()
    parts = date_parts("d")
    return days.select(*[parts[c].alias(c) for c in DIM_DATE_COLUMNS])


def dim_store(store: DataFrame, staff: DataFrame, address: DataFrame, city: DataFrame,
              country: DataFrame) -> DataFrame:
    """Each store with its manager's full name and flattened address.

    ``district`` becomes ``state``. The address chain is joined from the small
    end (country into city into address) so the wide address table is joined
    once, after being pruned to four columns.
    """
    places = join_null_safe(
        city.select("city_id", "city", "country_id"),
        country.select("country_id", "country"), "country_id")
    addresses = join_null_safe(
        address.select("address_id", "address", F.col("district").alias("state"), "city_id"),
        places, "city_id")
    managers = staff.select(F.col("staff_id").alias("manager_staff_id"),
                            full_name("first_name", "last_name").alias("name"))
    stores = store.select(F.col("store_id").cast("bigint").alias("sk_store"),
                          "manager_staff_id", "address_id")
    out = join_null_safe(stores, managers, "manager_staff_id")
    out = join_null_safe(out, addresses, "address_id")
    return out.select(*DIM_STORE_COLUMNS)
