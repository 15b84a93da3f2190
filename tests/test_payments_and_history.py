"""Payments, revenue, customer history, enforced rules and the source extract on hand-worked rows."""

from collections import Counter
from decimal import Decimal

import pytest

from starwright.plans.documents import customer_documents
from starwright.plans.enforced import load_enforced
from starwright.plans.extract import catalog_reader, extract_schema, range_conditions
from starwright.plans.history import dim_customer_history
from starwright.plans.payments import fact_payment, store_revenue_monthly, underpaid_rentals
from starwright.plans.star import WAREHOUSE_TABLES, build_star
from starwright.sources.sinks import FolderWarehouse
from tests.fixture_rows import fixture_sources, ts

PAYMENT = "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), payment_date timestamp_ntz"
RENTAL = ("rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz, "
          "staff_id long, last_update timestamp_ntz")


def payments(spark, rows):
    return spark.createDataFrame([(i, c, s, r, Decimal(a), ts(d)) for i, c, s, r, a, d in rows], PAYMENT)


def rentals(spark, rows):
    """``(rental, copy, day of January 2024)``, the latest row of a rental being current."""
    return spark.createDataFrame([(r, ts("2024-01-01 10:00:00"), copy, 5, None, 1, ts(f"2024-01-{day:02d} 10:00:00")) for r, copy, day in rows], RENTAL)


def test_payment_fact_and_revenue(spark):
    star = build_star(fixture_sources(spark))
    # Copies 1 and 2 hold film 1, copy 3 holds film 2, and copy 4 a film without language.
    rental = rentals(spark, [(1, 3, 1), (1, 1, 2), (2, 3, 1), (3, 4, 1), (4, 77, 1)])
    payment = payments(spark, [
        (1, 9, 1, 1, "2.99", "2024-01-01 23:59:59"), (1, 9, 1, 1, "2.99", "2024-01-01 23:59:59"),  # stored twice
        (2, 9, 1, 1, "-2.99", "2024-01-01 12:00:00"), (3, 9, 1, 1, "0.00", "2024-01-01 12:00:00"),  # refunded; free
        (4, 9, 4, 1, "1.00", "2025-03-01 00:00:00"),  # staff 4 shares a manager's name
        (5, 9, 2, 2, "4.99", "2024-01-01 12:00:00"),  # staff 2 manages stores 20 and 21
        (6, 9, 6, 1, "5.00", "2024-01-01 12:00:00"),  # no full name, as the manager of store 30
        (7, None, 1, 1, "9.99", "2024-01-01 12:00:00"), (8, 9, None, 1, "9.99", "2024-01-01 12:00:00"),
        (9, 9, 1, None, "9.99", "2024-01-01 12:00:00"), (10, 9, 1, 3, "9.99", "2024-01-01 12:00:00"),
        (11, 9, 1, 4, "9.99", "2024-01-01 12:00:00"), (12, 9, 3, 1, "9.99", "2024-01-01 12:00:00")])  # staff 3 manages no known store
    fact = fact_payment(payment, rental, fixture_sources(spark).inventory, star.dim_film, star.dim_staff, star.dim_store)
    assert sorted(map(tuple, fact.collect())) == [
        (9, 20240101, 10, 1, 1, 3, Decimal("0.00")), (9, 20240101, 20, 2, 2, 1, Decimal("4.99")),
        (9, 20240101, 21, 2, 2, 1, Decimal("4.99")), (9, 20240101, 30, 1, 6, 1, Decimal("5.00")),
        (9, 20250301, 10, 1, 4, 1, Decimal("1.00"))]
    report = {tuple(r)[:3]: tuple(r)[3:] for r in store_revenue_monthly(star.fact_rental, fact).collect()}
    assert report[10, 2025, 3] == (0, Decimal("1.00"), None)  # only payments
    assert report[10, 2024, 2] == (2, Decimal("0.00"), 0.0)  # only rentals
    assert sum(r[0] for r in report.values()) == 8 and sum(r[1] for r in report.values()) == Decimal("15.98")


def test_underpaid_rentals(spark):
    film = spark.createDataFrame([(1, Decimal("2.99")), (1, Decimal("2.99"))], "film_id long, rental_rate decimal(4,2)")
    inventory = spark.createDataFrame([(1, 1), (1, 1), (2, 8)], "inventory_id long, film_id long")
    rental = rentals(spark, [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 2, 1), (4, 1, 2)])
    at = "2024-01-01 10:00:00"
    payment = payments(spark, [(1, 5, 1, 1, "1.49", at), (1, 5, 1, 1, "1.49", at), (2, 6, 1, 1, "1.50", at),  # in two parts
                               (3, 5, 1, 2, "2.99", at), (4, 5, 1, 2, "-2.99", at), (5, 5, 1, 3, "2.98", at)])
    assert {r.rental_id: (r.paid, r.owed) for r in underpaid_rentals(rental, inventory, film, payment).collect()} == {
        2: (Decimal("0.00"), Decimal("2.99")), 3: (Decimal("2.98"), Decimal("0.01")), 4: (Decimal("0.00"), Decimal("2.99"))}


def test_customer_history(spark):
    days = [ts(f"2024-01-{d:02d} 00:00:00") for d in range(1, 8)]
    rows = [(1, "Ann", "Lee", "a@example.com", days[0]), (1, "Ann", "Lee", "b@example.com", days[1]),
            (1, "Ann", "Lee", "b@example.com", days[1]), (1, "Ann", "Lee", "b@example.com", days[2]),  # repeated, then unchanged
            (1, "Ann", "Lee", "a@example.com", days[3]), (1, None, "Lee", "a@example.com", days[4]),  # returns; no name
            (1, "Ann", None, "a@example.com", days[5]), (1, "Ann", None, None, days[6]), (2, "Bo", "Ek", None, days[3])]
    renter = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, last_update timestamp_ntz")
    assert sorted(map(tuple, dim_customer_history(renter).collect()), key=lambda r: (r[0], r[3])) == [
        (1, "Ann Lee", "a@example.com", days[0], days[1], False), (1, "Ann Lee", "b@example.com", days[1], days[3], False),
        (1, "Ann Lee", "a@example.com", days[3], days[4], False), (1, None, "a@example.com", days[4], days[6], False),
        (1, None, None, days[6], None, True), (2, "Bo Ek", None, days[3], None, True)]


def test_every_row_ends_in_one_place(spark, scratch_dir):
    src = fixture_sources(spark)
    long_name = spark.createDataFrame([(9, "é" * 60, "x" * 39, "e@example.com"), (10, "é" * 60, "x" * 40, None)], src.renter.schema)
    src = src.replace(renter=src.renter.union(long_name))
    warehouse, star = FolderWarehouse(spark, scratch_dir + "/wh"), build_star(src)
    aside = [tuple(r) for r in load_enforced(src, warehouse).collect()]
    assert ("dim_customer", 10, ["email not_null", "name max_length"]) in aside  # 101 characters; 100 are allowed
    assert ("dim_store", 30, ["name not_null"]) in aside and not [r for r in aside if r[1] == 9]
    for table in WAREHOUSE_TABLES:
        kept, rejected = (Counter(map(tuple, df.collect())) for df in (warehouse.read(table), warehouse.read("rejected_" + table).drop("broken")))
        assert kept + rejected == Counter(map(tuple, star.table(table).collect())) and not kept & rejected
        assert sum(rejected.values()) == sum(r[0] == table for r in aside)


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_parts_hold_every_row_once(spark, scratch_dir, parts):
    values = [None, None, 5, 5, 5, -100, 100, 0, 10, 9]
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    spark.createDataFrame([(v, i) for i, v in enumerate(values)], "id long, n long").createOrReplaceTempView("rows_to_copy")
    spark.sql("DROP TABLE IF EXISTS shop.things")
    spark.sql("CREATE TABLE shop.things USING parquet AS SELECT * FROM rows_to_copy")
    staging = FolderWarehouse(spark, f"{scratch_dir}/staging")
    report = extract_schema(spark, "Shop", catalog_reader(spark, "shop"), staging, {"things": "Copied"}, {"things": ("id", 0, 10, parts)})
    assert [tuple(r) for r in report.collect()] == [("shop.things", "copied", 10, 6)]
    assert Counter(r.id for r in staging.read("Copied").collect()) == Counter(values)
    assert len(range_conditions("id", 0, 10, parts)) <= parts


def test_customer_documents(spark):
    src = fixture_sources(spark)
    customer = "customer_id long, store_id long, first_name string, last_name string, email string, address_id long, active int, last_update timestamp_ntz"
    old, new = ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00")
    src = src.replace(  # made-up people and places
        renter=spark.createDataFrame([(5, 1, "Ann", "Lee", "old@example.com", 100, 1, old), (5, 1, "Ann", "Lee", "new@example.com", 300, 1, new),
                                      (6, 1, "Bo", None, None, 999, 1, old)], customer),
        address=spark.createDataFrame([(300, "3 Low St", None, 77)], src.address.schema),
        rental=rentals(spark, [(2, 1, 1), (1, 77, 1), (1, 77, 2)]))
    payment = payments(spark, [(2, 5, 1, 1, "1.00", "2024-01-02 00:00:00"), (1, 5, 1, None, "2.00", "2024-01-02 00:00:00"),
                               (1, 5, 1, None, "2.00", "2024-01-02 00:00:00"), (3, None, 1, 1, "9.00", "2024-01-02 00:00:00")])
    docs = {r.customer_id: r for r in customer_documents(src, payment).collect()}
    ann, bo = docs[5], docs[6]
    assert (ann.name, ann.email, ann.address, ann.city, ann.country) == ("Ann Lee", "new@example.com", "3 Low St", None, None)
    assert [(r.rental_id, r.title) for r in ann.rentals] == [(1, None), (2, "Alpha")]
    assert [(p.payment_id, p.amount) for p in ann.payments] == [(1, Decimal("2.00")), (2, Decimal("1.00"))]
    assert len(docs) == 2 and (bo.name, bo.address, bo.rentals, bo.payments) == (None, None, [], [])
