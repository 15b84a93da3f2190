"""The fact on skewed input: one staff account and one copy carrying a third of all rentals."""

import datetime as dt
import io
from collections import Counter
from contextlib import redirect_stdout

from starwright.plans.facts import fact_rental
from starwright.plans.star import build_dimensions
from starwright.sources.tables import SourceTables
from tests.fixture_rows import SCHEMAS


def skewed_sources(spark, n=3000):
    # Made-up rows: staff 1 handles every third rental and copy 1 is rented
    # every third time; NULL customers and unknown copies are mixed in.
    rentals = []
    for i in range(n):
        staff = 1 if i % 3 == 0 else 2 + i % 7
        copy = 1 if i % 3 == 1 else 2 + i % 40
        customer = None if i % 97 == 0 else 1 + i % 50
        if i % 101 == 0:
            copy = 999
        rentals.append((i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 500), copy, customer, staff))
    tables = {
        "renter": [(c, f"F{c}", f"L{c}", None) for c in range(1, 51)],
        "staff": [(s, "Made", f"Up{s}", None) for s in range(1, 9)],
        "film": [(f, f"Film {f}", 2001, 1, 3, 90, "PG") for f in range(1, 11)],
        "film_language": [(1, "English")],
        "store": [(100 + s, s, 1) for s in range(1, 9)],
        "address": [(1, "1 Made Up Rd", "North", 1)],
        "city": [(1, "Town", 1)],
        "country": [(1, "Land")],
        "inventory": [(c, 1 + c % 10) for c in range(1, 42)],
        "rental": rentals,
    }
    return SourceTables(**{name: spark.createDataFrame(tables[name], SCHEMAS[name]) for name in SCHEMAS}), rentals


def test_shuffled_fact_with_skew_splitting_is_exact(spark):
    src, rentals = skewed_sources(spark)
    d = build_dimensions(src)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = fact_rental(src.rental.repartition(16), src.inventory, d["dim_date"], d["dim_film"],
                           d["dim_staff"], d["dim_store"])
        got = Counter(tuple(r) for r in fact.collect())
        buf = io.StringIO()
        with redirect_stdout(buf):
            fact.explain()
        plan = buf.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Both rental joins ran as sort-merge joins whose hot partitions were split.
    assert plan.count("SortMergeJoin(skew=true)") >= 2
    # Brute force: every staff member manages exactly their own store and every copy has one film.
    want = Counter()
    for rid, ts, copy, customer, staff in rentals:
        if customer is None or copy > 41:
            continue
        key = (customer, int(ts.strftime("%Y%m%d")), 100 + staff, 1 + copy % 10, staff)
        want[key] += 1
    assert sum(got.values()) == len(got)
    assert {k[:5]: k[5] for k in got} == dict(want)
