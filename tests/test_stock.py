"""Stock-outs and recommendations on hand-worked rows."""

import re
from collections import Counter

import pytest

from starwright.operators import sweep
from starwright.plans import stock
from starwright.plans.stock import film_stockouts, films_rented_together
from tests.fixture_rows import ts

EVENTS = "store_id long, film_id long, at timestamp_ntz, change int, needed long"
RENTAL = "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz, staff_id long, last_update timestamp_ntz"


def rental_rows(spark, rows):
    """Rentals from ``(copy, customer, begin, end)`` with hours of January 2024."""
    def at(hour):
        return None if hour is None else ts(f"2024-01-{1 + int(hour) // 24:02d} {int(hour) % 24:02d}:{int(hour % 1 * 60):02d}:00")
    return spark.createDataFrame([(i, at(b), copy, customer, at(e), 1, at(e or b)) for i, (copy, customer, b, e) in enumerate(rows)], RENTAL)


def test_stockouts(spark):
    inventory = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (2, 10, 1), (3, 20, 1), (4, 30, 1), (5, 10, 2), (6, 40, 1)],
                                      "inventory_id long, film_id long, store_id long")
    rental = rental_rows(spark, [
        # Film 10 in store 1 has two copies; both are out from 10 to 12, and unbroken from 30 to 60.
        (1, 7, 5, 12), (2, 7, 10, 20), (1, 7, 30, 50), (2, 7, 28, 40), (2, 7, 40, 70), (1, 7, 50, 60),
        # Film 20 has one copy with overlapping rentals: once from 1 to 9, then half an hour.
        (3, 7, 1, 6), (3, 7, 2, 4), (3, 7, 5, 9), (3, 7, 20, 20.5),
        # Film 30 ends as it begins or earlier; film 10 in store 2 is still out at the last change, at 100.
        (4, 7, 8, 8), (4, 7, 9, 7), (5, 7, 90, None), (99, 7, 80, 100)])
    assert sorted(map(tuple, film_stockouts(inventory, rental).collect())) == [
        (1, 10, 2, 2, 32.0), (1, 20, 1, 2, 8.5), (1, 30, 1, 0, 0.0), (1, 40, 1, 0, 0.0), (2, 10, 1, 1, 10.0)]


@pytest.mark.parametrize("basket", [stock.BASKET, 2])
def test_films_rented_together(spark, monkeypatch, basket):
    monkeypatch.setattr(stock, "BASKET", basket)
    # Copy i holds film i. Customer 1 has rented films 1 to 12, customer 2 films 1 and 12, twice; film 13 is unknown.
    inventory = spark.createDataFrame([(i, i) for i in range(1, 14)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(i,) for i in range(1, 13)] + [(1,)], "film_id long")
    rental = rental_rows(spark, [(i, 1, i, i + 1) for i in range(1, 14)] + [(i, 2, i, i + 1) for i in (1, 12, 1, 12)]
                         + [(3, None, 1, 2), (4, None, 1, 2), (5, 3, 1, 2)])
    rows = {(r.film_id, r.rank): (r.other_film_id, r.customers, r.share) for r in films_rented_together(rental, inventory, film).collect()}
    assert len(rows) == 120  # the eleventh other film of each is left out
    assert rows[1, 1] == (12, 2, 1.0) and rows[12, 1] == (1, 2, 1.0)
    assert rows[1, 2] == (2, 1, 0.5) and rows[1, 10] == (10, 1, 0.5) and rows[5, 1] == (1, 1, 0.5)


def shuffles(df):
    """What the rows of each shuffle are dealt by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?|, \d+$", "", by) for by in re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan)]


@pytest.mark.parametrize("counted", [stock.COUNTED, 40])
def test_films_rented_together_counts_pairs_before_any_shuffle(spark, monkeypatch, counted):
    monkeypatch.setattr(stock, "COUNTED", counted)
    # Made up: customer c rents every c-th film, so that film 60 has the most customers and film 59 only one.
    baskets = {c: range(c, 61, c) for c in range(1, 21)}
    films = spark.createDataFrame([(i, i) for i in range(1, 61)], "inventory_id long, film_id long")
    found = films_rented_together(rental_rows(spark, [(f, c, 1, 2) for c, b in baskets.items() for f in b]), films, films)
    assert sorted(shuffles(found)) == ["customer_id, part", "film_id", "group", "group, split"]
    expected = set()
    for film in range(1, 61):
        renters = [set(b) for b in baskets.values() if film in b]
        both = Counter(other for b in renters for other in b - {film})
        best = sorted(both.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected |= {(film, other, n, n / len(renters), rank) for rank, (other, n) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == expected


def test_busy_shelves_are_swept_by_day_with_the_same_result(spark, monkeypatch):
    # Made up: on shelf (1, 1), and on one without store, one more copy is out every seven hours, each for two days.
    rows = [(store, 1, ts(f"2024-01-{1 + h // 24:02d} {h % 24:02d}:00:00"), change, 7)
            for store in (1, None) for begin in range(0, 600, 7) for h, change in ((begin, 1), (begin + 48, -1))]
    rows += [(2, 1, ts("2024-01-01 10:00:00"), 7, 7), (2, 1, ts("2024-01-03 10:00:00"), -7, 7)]
    events = spark.createDataFrame(rows, EVENTS)
    whole = sweep.crossings(events, ["store_id", "film_id"], "needed")
    assert shuffles(whole) == ["store_id, film_id"]  # one shuffle does for the sums and the sweep
    monkeypatch.setattr(sweep, "BUSY", 2)
    by_day = sweep.crossings(events, ["store_id", "film_id"], "needed")
    assert len(shuffles(by_day)) > 1
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, by_day.collect()))
    assert whole.where("store_id = 2").count() == 2 and whole.where("store_id = 1").count() > 2
