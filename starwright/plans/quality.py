"""Data-quality checks for the load: contracts, dropped rows and fan-out.

Each check is one or a few grouped aggregates; results are small tables of
counts, never lists of offending rows pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators import join_null_safe
from starwright.plans.facts import star_sql

# Columns the load needs from each source table (the first one is the table's id).
SOURCE_REQUIRED_COLUMNS: dict[str, list[str]] = {
    "renter": ["customer_id", "first_name", "last_name", "email"],
    "staff": ["staff_id", "first_name", "last_name", "email"],
    "film": ["film_id", "title", "release_year", "language_id", "rental_duration", "length", "rating"],
    "film_language": ["language_id", "name"],
    "store": ["store_id", "manager_staff_id", "address_id"],
    "address": ["address_id", "address", "district", "city_id"],
    "city": ["city_id", "city", "country_id"],
    "country": ["country_id", "country"],
    "inventory": ["inventory_id", "film_id"],
    "rental": ["rental_id", "rental_date", "inventory_id", "customer_id", "staff_id"],
}

# Declared warehouse columns: (name, type, text length limit). Every column is
# declared NOT NULL; "int" columns are 32-bit integers.
WAREHOUSE_CONTRACTS: dict[str, list[tuple[str, str, int | None]]] = {
    "dim_customer": [("sk_customer", "int", None), ("name", "text", 100), ("email", "text", 100)],
    "dim_staff": [("sk_staff", "int", None), ("name", "text", 100), ("email", "text", 100)],
    "dim_film": [("sk_film", "int", None), ("rating_code", "text", 100), ("film_duration", "int", None),
                 ("rental_duration", "int", None), ("name", "text", 20), ("release_year", "int", None),
                 ("title", "text", 225)],
    "dim_date": [("sk_date", "int", None), ("date", "date", None), ("quarter", "int", None),
                 ("year", "int", None), ("month", "int", None), ("day", "int", None)],
    "dim_store": [("sk_store", "int", None), ("name", "text", 100), ("address", "text", 50),
                  ("city", "text", 50), ("state", "text", 20), ("country", "text", 50)],
    "fact_rental": [("sk_customer", "int", None), ("sk_date", "int", None), ("sk_store", "int", None),
                    ("sk_film", "int", None), ("sk_staff", "int", None), ("count_rentals", "int", None)],
}

CHECK_SCHEMA = "table_name string, column_name string, rule string, violations bigint"

INT_MIN, INT_MAX = -2147483648, 2147483647

# Declared type names and the Spark type a value must fit.
DECLARED_TYPES = {"int": "int", "bigint": "bigint", "text": None, "date": "date", "timestamp": "timestamp_ntz"}


def column_contract_check(df: DataFrame, table: str, declared: list[tuple[str, str, int | None]],
                          null_rule: str = "not_null", unique_column: str | None = None) -> DataFrame:
    """Check ``df`` against declared ``(column, type, text length limit)`` triples.

    Rules, counted in one aggregate over the table:

    * ``missing``: a declared column is absent (violations = row count);
    * ``null_rule`` (default ``not_null``): rows where the column is NULL;
    * ``type``: non-NULL values that do not fit the declared type (for
      ``int``, values outside the 32-bit range);
    * ``max_length``: text longer than its limit, in characters;
    * ``repeated`` (only for ``unique_column``): rows minus distinct non-NULL
      values minus NULL rows.

    Returns ``(table_name, column_name, rule, violations)`` for rules with
    violations above 0. Column names match case-insensitively.
    """
    cols = {c.lower(): c for c in df.columns}
    rules: list[tuple[str, str, F.Column]] = []
    missing = []
    for name, kind, limit in declared:
        if name.lower() not in cols:
            missing.append(name)
            continue
        c = F.col(f"`{cols[name.lower()]}`")
        rules.append((name, null_rule, F.count_if(c.isNull())))
        target = DECLARED_TYPES.get(kind)
        if target is not None and df.schema[cols[name.lower()]].dataType.simpleString() != target:
            rules.append((name, "type", F.count_if(c.isNotNull() & c.try_cast(target).isNull())))
        if limit is not None:
            rules.append((name, "max_length", F.count_if(F.char_length(c.cast("string")) > limit)))
    if unique_column is not None and unique_column.lower() in cols:
        k = F.col(f"`{cols[unique_column.lower()]}`")
        rules.append((unique_column, "repeated", F.count(F.lit(1)) - F.count_distinct(k) - F.count_if(k.isNull())))
    rules += [(name, "missing", F.count(F.lit(1))) for name in missing]
    if not rules:
        return df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    counted = df.agg(*[expr.alias(f"_c{i}") for i, (_, _, expr) in enumerate(rules)])
    stacked = counted.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"_c{i}").cast("bigint").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)])).alias("v"))
    return stacked.select(F.lit(table).alias("table_name"), "v.column_name", "v.rule", "v.violations") \
        .where(F.col("violations") > 0)


def source_contract_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Required columns present, NULLs in them, and repeated ids, per source table.

    ``repeated`` for a table's first required column counts rows minus distinct
    non-NULL values minus NULL rows. The language label may be named ``name``
    or ``language``.
    """
    out = None
    for table, required in SOURCE_REQUIRED_COLUMNS.items():
        df = tables[table]
        if table == "film_language" and "name" not in df.columns and "language" in df.columns:
            df = df.withColumnRenamed("language", "name")
        part = column_contract_check(df, table, [(c, "any", None) for c in required], null_rule="null",
                                     unique_column=required[0])
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_contract_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared columns, NOT NULL, 32-bit integer range and text lengths of the six tables."""
    out = None
    for table, declared in WAREHOUSE_CONTRACTS.items():
        part = column_contract_check(tables[table], table, declared)
        out = part if out is None else out.unionByName(part)
    return out


def dimension_drop_report(film: DataFrame, film_language: DataFrame, store: DataFrame,
                          staff: DataFrame, address: DataFrame, city: DataFrame,
                          country: DataFrame) -> DataFrame:
    """Source rows the film and store dimensions drop, by the first missing link."""
    langs = film_language.select("language_id").distinct().withColumn("_lang", F.lit(True))
    films = join_null_safe(film.select("language_id"), langs, "language_id", how="left")
    film_reason = F.when(F.col("_lang").isNull(), "no_language").otherwise("kept")
    film_counts = films.groupBy(film_reason.alias("reason")).agg(F.count(F.lit(1)).alias("source_rows")) \
        .select(F.lit("film").alias("table_name"), "reason", "source_rows")

    countries = country.select("country_id").distinct().withColumn("_country", F.lit(True))
    cities = join_null_safe(city.select("city_id", "country_id"), countries, "country_id", how="left") \
        .groupBy("city_id").agg(F.max(F.coalesce("_country", F.lit(False))).alias("has_country"))
    addresses = join_null_safe(address.select("address_id", "city_id"), cities, "city_id", how="left") \
        .groupBy("address_id").agg(F.max(F.col("has_country").isNotNull()).alias("has_city"),
                                   F.max(F.coalesce("has_country", F.lit(False))).alias("has_country"))
    managers = staff.select(F.col("staff_id").alias("manager_staff_id")).distinct() \
        .withColumn("_manager", F.lit(True))
    stores = join_null_safe(store.select("manager_staff_id", "address_id"), managers,
                            "manager_staff_id", how="left")
    stores = join_null_safe(stores, addresses, "address_id", how="left")
    store_reason = (F.when(F.col("_manager").isNull(), "no_manager")
                    .when(F.col("has_city").isNull(), "no_address")
                    .when(~F.col("has_city"), "no_city")
                    .when(~F.col("has_country"), "no_country")
                    .otherwise("kept"))
    store_counts = stores.groupBy(store_reason.alias("reason")).agg(F.count(F.lit(1)).alias("source_rows")) \
        .select(F.lit("store").alias("table_name"), "reason", "source_rows")
    return film_counts.unionByName(store_counts).select(
        "table_name", "reason", F.col("source_rows").cast("bigint"))


def dimension_key_repeats(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys carried by more than one row (they multiply fact counts)."""
    out = None
    for table, key in [("dim_customer", "sk_customer"), ("dim_staff", "sk_staff"),
                       ("dim_film", "sk_film"), ("dim_store", "sk_store")]:
        part = (dims[table].groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                .where(F.col("row_count") > 1)
                .select(F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"), "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def staff_store_matches(dim_staff: DataFrame, dim_store: DataFrame) -> DataFrame:
    """For each staff row, how many store rows (and distinct stores) its name matches."""
    staff_names = dim_staff.select("sk_staff", "name").distinct()
    store_names = dim_store.groupBy("name").agg(
        F.count(F.lit(1)).alias("store_rows"), F.count_distinct("sk_store").alias("stores"))
    out = join_null_safe(staff_names, store_names, "name", how="left")
    return out.select("sk_staff", "name",
                      F.coalesce("store_rows", F.lit(0)).cast("bigint").alias("store_rows"),
                      F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores"))


def fact_rental_reconciliation(rental: DataFrame, inventory: DataFrame, dim_film: DataFrame,
                               dim_staff: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Every rental row, counted or dropped by the first reason that applies.

    Each link is first reduced to one status row per key (copy has a film;
    staff member has a store), so the rentals are joined 1:1 and counted once
    each, however many stores they would be credited to.
    """
    film_keys = dim_film.select(F.col("sk_film").alias("film_id")).distinct().withColumn("_f", F.lit(True))
    copies = join_null_safe(inventory.select("inventory_id", "film_id"), film_keys, "film_id", how="left") \
        .groupBy("inventory_id").agg(F.max(F.coalesce("_f", F.lit(False))).alias("has_film"))
    store_names = dim_store.select("name").distinct().withColumn("_s", F.lit(True))
    staff = join_null_safe(dim_staff.select(F.col("sk_staff").alias("staff_id"), "name"), store_names,
                           "name", how="left") \
        .groupBy("staff_id").agg(F.max(F.coalesce("_s", F.lit(False))).alias("has_store"))
    r = rental.select("inventory_id", "staff_id", "customer_id")
    r = join_null_safe(r, copies, "inventory_id", how="left")
    r = join_null_safe(r, staff, "staff_id", how="left")
    reason = (F.when(F.col("has_film").isNull(), "no_inventory")
              .when(~F.col("has_film"), "no_film")
              .when(F.col("has_store").isNull(), "no_staff")
              .when(~F.col("has_store"), "no_store")
              .when(F.col("customer_id").isNull(), "null_customer")
              .otherwise("counted"))
    return r.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).cast("bigint").alias("rental_rows"))


# ---- The same checks stated in SQL over the source tables ----


def _source_contract_sql() -> str:
    parts = []
    for table, required in SOURCE_REQUIRED_COLUMNS.items():
        for c in required:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'null' AS rule, "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {table}")
        first = required[0]
        parts.append(f"SELECT '{table}', '{first}', 'repeated', CAST(count(*) - count(DISTINCT {first}) "
                     f"- count(*) FILTER (WHERE {first} IS NULL) AS BIGINT) FROM {table}")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) t WHERE violations > 0"


def _warehouse_contract_sql() -> str:
    parts = []
    for table, declared in WAREHOUSE_CONTRACTS.items():
        for name, kind, limit in declared:
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, 'not_null' AS rule, "
                         f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS violations FROM {table}")
            if kind == "int":
                parts.append(f"SELECT '{table}', '{name}', 'type', CAST(count(*) FILTER (WHERE "
                             f"CAST({name} AS HUGEINT) NOT BETWEEN {INT_MIN} AND {INT_MAX}) AS BIGINT) "
                             f"FROM {table}")
            if limit is not None:
                parts.append(f"SELECT '{table}', '{name}', 'max_length', CAST(count(*) FILTER (WHERE "
                             f"length({name}) > {limit}) AS BIGINT) FROM {table}")
    return star_sql("SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) t WHERE violations > 0")


SOURCE_CONTRACT_CHECK_SQL = _source_contract_sql()
WAREHOUSE_CONTRACT_CHECK_SQL = _warehouse_contract_sql()

DIMENSION_DROP_REPORT_SQL = """
SELECT 'film' AS table_name,
       CASE WHEN EXISTS (SELECT 1 FROM film_language l WHERE l.language_id IS NOT DISTINCT FROM f.language_id)
            THEN 'kept' ELSE 'no_language' END AS reason,
       CAST(count(*) AS BIGINT) AS source_rows
FROM film f GROUP BY 1, 2
UNION ALL
SELECT 'store',
       CASE WHEN NOT EXISTS (SELECT 1 FROM staff m WHERE m.staff_id IS NOT DISTINCT FROM s.manager_staff_id)
              THEN 'no_manager'
            WHEN NOT EXISTS (SELECT 1 FROM address a WHERE a.address_id IS NOT DISTINCT FROM s.address_id)
              THEN 'no_address'
            WHEN NOT EXISTS (SELECT 1 FROM address a JOIN city c ON a.city_id IS NOT DISTINCT FROM c.city_id
                             WHERE a.address_id IS NOT DISTINCT FROM s.address_id)
              THEN 'no_city'
            WHEN NOT EXISTS (SELECT 1 FROM address a JOIN city c ON a.city_id IS NOT DISTINCT FROM c.city_id
                             JOIN country k ON c.country_id IS NOT DISTINCT FROM k.country_id
                             WHERE a.address_id IS NOT DISTINCT FROM s.address_id)
              THEN 'no_country'
            ELSE 'kept' END,
       CAST(count(*) AS BIGINT)
FROM store s GROUP BY 1, 2
"""

DIMENSION_KEY_REPEATS_SQL = star_sql("""
SELECT 'dim_customer' AS table_name, sk_customer AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM dim_customer GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_staff', sk_staff, count(*) FROM dim_staff GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_film', sk_film, count(*) FROM dim_film GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_store', sk_store, count(*) FROM dim_store GROUP BY 2 HAVING count(*) > 1
""")

STAFF_STORE_MATCHES_SQL = star_sql("""
SELECT s.sk_staff, s.name, CAST(coalesce(m.store_rows, 0) AS BIGINT) AS store_rows,
       CAST(coalesce(m.stores, 0) AS BIGINT) AS stores
FROM (SELECT DISTINCT sk_staff, name FROM dim_staff) s
LEFT JOIN (SELECT name, count(*) AS store_rows, count(DISTINCT sk_store) AS stores
           FROM dim_store GROUP BY name) m ON s.name IS NOT DISTINCT FROM m.name
""")

FACT_RENTAL_RECONCILIATION_SQL = star_sql("""
SELECT CASE
  WHEN NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id IS NOT DISTINCT FROM r.inventory_id)
    THEN 'no_inventory'
  WHEN NOT EXISTS (SELECT 1 FROM inventory i JOIN dim_film f ON i.film_id IS NOT DISTINCT FROM f.sk_film
                   WHERE i.inventory_id IS NOT DISTINCT FROM r.inventory_id)
    THEN 'no_film'
  WHEN NOT EXISTS (SELECT 1 FROM dim_staff s WHERE s.sk_staff IS NOT DISTINCT FROM r.staff_id)
    THEN 'no_staff'
  WHEN NOT EXISTS (SELECT 1 FROM dim_staff s JOIN dim_store t ON s.name IS NOT DISTINCT FROM t.name
                   WHERE s.sk_staff IS NOT DISTINCT FROM r.staff_id)
    THEN 'no_store'
  WHEN r.customer_id IS NULL THEN 'null_customer'
  ELSE 'counted' END AS reason,
  CAST(count(*) AS BIGINT) AS rental_rows
FROM rental r GROUP BY 1
""")
