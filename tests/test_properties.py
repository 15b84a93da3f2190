"""Properties of the fact on generated clean databases."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starwright.plans.star import build_star
from starwright.sources.tables import SourceTables
from tests.fixture_rows import SCHEMAS


@st.composite
def clean_database(draw):
    """Unique keys that all resolve; each staff member has a distinct name and manages one store.

    Names, emails and places are made up for the test.
    """
    n_staff = draw(st.integers(1, 4))
    n_films = draw(st.integers(1, 4))
    n_copies = draw(st.integers(1, 6))
    copy_film = [draw(st.integers(1, n_films)) for _ in range(n_copies)]
    rentals = draw(st.lists(st.tuples(st.integers(1, n_copies), st.integers(1, 5), st.integers(1, n_staff),
                                      st.integers(0, 30), st.integers(0, 86399)), min_size=1, max_size=25))
    tables = {
        "renter": [(c, f"F{c}", f"L{c}", f"c{c}@example.com") for c in range(1, 6)],
        "staff": [(s, f"Staff{s}", "Made Up", f"s{s}@example.com") for s in range(1, n_staff + 1)],
        "film": [(f, f"Film {f}", 2000 + f, 1, 3, 90, "PG") for f in range(1, n_films + 1)],
        "film_language": [(1, "English")],
        "store": [(100 + s, s, 1) for s in range(1, n_staff + 1)],
        "address": [(1, "1 Made Up Rd", "North", 1)],
        "city": [(1, "Town", 1)],
        "country": [(1, "Land")],
        "inventory": [(i + 1, f) for i, f in enumerate(copy_film)],
        "rental": [(k + 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=d, seconds=sec), inv, cust, staff)
                   for k, (inv, cust, staff, d, sec) in enumerate(rentals)],
    }
    return tables


def sources(spark, tables, partitions=None):
    dfs = {}
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables[name], schema)
        dfs[name] = df.repartition(partitions) if partitions else df
    return SourceTables(**dfs)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(db=clean_database(), partitions=st.integers(1, 5))
def test_clean_database_counts_every_rental_once(spark, db, partitions):
    fact = build_star(sources(spark, db)).fact_rental
    got = Counter(tuple(r) for r in fact.collect())
    assert sum(k[-1] * n for k, n in got.items()) == len(db["rental"])
    again = Counter(tuple(r) for r in build_star(sources(spark, db, partitions)).fact_rental.collect())
    assert again == got
