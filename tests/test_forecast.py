"""The demand forecast on hand-worked rows, and against what really happened."""

import datetime as dt
from collections import Counter

from starwright.plans.folder_jobs import fact_rental_plan
from starwright.plans.forecast import rental_demand_forecast
from tests.conftest import data_dir

START = dt.date(2024, 10, 1)


def key(week, day=0):
    return int((START + dt.timedelta(days=7 * week + day)).strftime("%Y%m%d"))


def test_level_and_season(spark):
    schema = "sk_store long, sk_date int, count_rentals long"
    young = [(2, key(-2), 6), (2, key(-1, 6), 4), (2, key(0), 1000), (3, key(0), 5)]
    steady = [(1, key(w), 2) for w in range(-26, 0)]

    def forecast(rows):
        out = rental_demand_forecast(spark.createDataFrame(rows, schema)).collect()
        weeks = Counter(r.week_start for r in out)
        assert len(weeks) in (0, 13) and all((w - START).days in range(0, 91, 7) for w in weeks)
        return {r.sk_store: r.rentals_forecast for r in out}

    assert forecast(young + steady) == {1: 2.0, 2: 5.0}
    # A year earlier, the quarter was half as busy again as the half-year before it. Store 4 rents nothing any more.
    past = [(4, key(w), 4) for w in range(-78, -52)] + [(4, key(w), 6) for w in range(-52, -39)]
    assert forecast(young + steady + past) == {1: 3.0, 2: 7.5, 4: 0.0}
    assert forecast(young[2:]) == {}


def test_closer_than_repeating_last_year(spark):
    fact = fact_rental_plan(spark, data_dir("sf0.01")).select("sk_store", "sk_date", "count_rentals").cache()
    actual = Counter()
    for r in fact.collect():
        days = (dt.datetime.strptime(str(r.sk_date), "%Y%m%d").date() - START).days
        actual[r.sk_store, days // 7] += r.count_rentals
    rows = [(r.sk_store, (r.week_start - START).days // 7, r.rentals_forecast) for r in rental_demand_forecast(fact).collect()]
    missed = sum(abs(f - actual[s, w]) for s, w, f in rows)
    assert len(rows) > 100 and missed <= 0.85 * sum(abs(actual[s, w - 52] - actual[s, w]) for s, w, _ in rows)
