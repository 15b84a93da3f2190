"""A tiny hand-made rental database with one row for every edge case of the load.

All names, emails and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starwright.sources.tables import SourceTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CUSTOMER = [(1, "Ann", "Lee", "ann@example.com"), (1, "Ann", "Lee", "ann@example.com"),
            (2, "Bo", None, "bo@example.com"), (3, "Cy", "Orr", None), (3, "Cy", "Orr", "cy@example.com")]
STAFF = [(1, "Max", "Roy", "max@example.com"), (2, "Eva", "Kim", "eva@example.com"),
         (3, "Sam", "Fox", "sam@example.com"), (4, "Max", "Roy", "max2@example.com"),
         (5, "Ida", None, "ida@example.com"), (6, None, "Poe", "poe@example.com"),
         (7, "Lou", "Day", "lou@example.com"), (7, "Lou", "Day", "lou@example.com")]
FILM = [(1, "Alpha", 2006, 1, 3, 90, "PG"), (2, "Beta", 2007, 2, 5, None, "R"),
        (2, "Beta", 2007, 2, 5, None, "R"), (3, "Gamma", 2008, 9, 7, 120, "G")]
LANGUAGE = [(1, "English"), (2, "French")]
STORE = [(10, 1, 100), (20, 2, 200), (21, 2, 100), (21, 2, 100), (30, 5, 200), (40, 3, 999)]
ADDRESS = [(100, "1 Main St", "North", 1000), (200, "2 High St", "South", 2000)]
CITY = [(1000, "Alton", 1), (2000, "Brill", 2)]
COUNTRY = [(1, "Aland"), (2, "Borea")]
INVENTORY = [(1, 1), (2, 1), (3, 2), (4, 3)]
RENTAL = [
    (1, ts("2024-02-29 00:00:00"), 1, 1, 1), (2, ts("2024-02-29 23:59:59"), 2, 1, 1),
    (3, ts("2024-03-31 02:30:00"), 3, 2, 2), (4, ts("2024-04-01 08:00:00"), 1, 1, 7),
    (5, ts("2024-04-01 09:00:00"), 1, 1, 4), (6, ts("2024-04-01 10:00:00"), 1, 99, 1),
    (7, ts("2024-04-01 11:00:00"), 1, None, 1), (8, ts("2024-12-31 12:00:00"), 4, 1, 1),
    (9, ts("2024-12-31 13:00:00"), 77, 1, 1), (None, ts("2025-01-01 00:00:00"), 1, 3, 1),
    (11, ts("2025-01-01 01:00:00"), 3, 3, 6), (12, ts("2025-01-01 02:00:00"), 1, 3, 3),
]

SCHEMAS = {
    "renter": "customer_id bigint, first_name string, last_name string, email string",
    "staff": "staff_id bigint, first_name string, last_name string, email string",
    "film": "film_id bigint, title string, release_year int, language_id bigint, rental_duration int, "
            "length int, rating string",
    "film_language": "language_id bigint, name string",
    "store": "store_id bigint, manager_staff_id bigint, address_id bigint",
    "address": "address_id bigint, address string, district string, city_id bigint",
    "city": "city_id bigint, city string, country_id bigint",
    "country": "country_id bigint, country string",
    "inventory": "inventory_id bigint, film_id bigint",
    "rental": "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
              "staff_id bigint",
}
ROWS = {"renter": CUSTOMER, "staff": STAFF, "film": FILM, "film_language": LANGUAGE, "store": STORE,
        "address": ADDRESS, "city": CITY, "country": COUNTRY, "inventory": INVENTORY, "rental": RENTAL}


def fixture_sources(spark: SparkSession, rental_rows=None, **overrides) -> SourceTables:
    tables = {}
    for name, schema in SCHEMAS.items():
        rows = rental_rows if (name == "rental" and rental_rows is not None) else ROWS[name]
        tables[name] = spark.createDataFrame(rows, schema)
    tables.update(overrides)
    return SourceTables(**tables)


EXPECTED = {
    "dim_customer": [(1, "Ann Lee", "ann@example.com"), (2, None, "bo@example.com"), (3, "Cy Orr", None),
                     (3, "Cy Orr", "cy@example.com")],
    "dim_staff": [(1, "Max Roy", "max@example.com"), (2, "Eva Kim", "eva@example.com"),
                  (3, "Sam Fox", "sam@example.com"), (4, "Max Roy", "max2@example.com"),
                  (5, None, "ida@example.com"), (6, None, "poe@example.com"), (7, "Lou Day", "lou@example.com")],
    "dim_film": [(1, "PG", 90, 3, "English", 2006, "Alpha"), (2, "R", None, 5, "French", 2007, "Beta")],
    "dim_date": [(20240229, dt.date(2024, 2, 29), 1, 2024, 2, 29), (20240331, dt.date(2024, 3, 31), 1, 2024, 3, 31),
                 (20240401, dt.date(2024, 4, 1), 2, 2024, 4, 1), (20241231, dt.date(2024, 12, 31), 4, 2024, 12, 31),
                 (20250101, dt.date(2025, 1, 1), 1, 2025, 1, 1)],
    "dim_store": [(10, "Max Roy", "1 Main St", "Alton", "North", "Aland"),
                  (20, "Eva Kim", "2 High St", "Brill", "South", "Borea"),
                  (21, "Eva Kim", "1 Main St", "Alton", "North", "Aland"),
                  (21, "Eva Kim", "1 Main St", "Alton", "North", "Aland"),
                  (30, None, "2 High St", "Brill", "South", "Borea")],
    "fact_rental": [(1, 20240229, 10, 1, 1, 2), (1, 20240401, 10, 1, 4, 1), (2, 20240331, 20, 2, 2, 1),
                    (2, 20240331, 21, 2, 2, 2), (3, 20250101, 10, 1, 1, 0), (3, 20250101, 30, 2, 6, 1),
                    (99, 20240401, 10, 1, 1, 1)],
}
