"""Best matches against brute force, with clusters, ties and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm import metric_tree
from starwright.llm.metric_tree import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, k, asks=lambda i: i % 20 == 0):
    """Scores of all pairs, ranked."""
    usable = {}
    for i, v, *_ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            values = [float(np.float32(x)) for x in v]
            usable[i] = min(usable.get(i, values), values)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in usable.items()}
    found = []
    for q in filter(asks, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def clustered(rng, n, width=12):
    centres = rng.normal(size=(8, width)) * 3
    return [(i, (centres[i % 8] + rng.normal(size=width) * 0.2).tolist(), 0, "x") for i in range(n)]


@pytest.mark.parametrize("page", [512, 16])
def test_results_equal_brute_force(spark, monkeypatch, page):
    monkeypatch.setattr(metric_tree, "PAGE", page)
    monkeypatch.setattr(metric_tree, "PAGES_TOGETHER", 7)
    monkeypatch.setattr(metric_tree, "QUERIES_TOGETHER", 20)
    rng = np.random.default_rng(5)
    rows = clustered(rng, 700)
    rows += [(i, rows[3][1], 0, "x") for i in range(700, 1000)]  # many copies of one vector
    rows += [(1000, None, 0, "x"), (1020, [], 0, "x"), (1040, [1.0], 0, "x"), (1060, [float("nan")] * 12, 0, "x"),
             (1080, [float("inf")] + [0.0] * 11, 0, "x"), (1100, [None] * 12, 0, "x"), (None, [1.0] * 12, 0, "x"),
             (1120, [3e4] * 12, 0, "x"), (1140, [-1e-9] * 13, 0, "x"), (0, [9.0] * 12, 0, "x"), (20, rows[20][1], 0, "x")]
    found = top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20)
    assert sorted(map(tuple, found.collect())) == expected(rows, 20)


def test_few_or_no_rows(spark):
    rows = [(0, [1.0, 2.0], 0, "x"), (1, [0.5, -2.0], 0, "x"), (20, [0.25, 0.25], 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, top_matches(docs, F.col("vec_id") % 20 == 0).collect())) == expected(rows, 20)
    assert top_matches(docs.where("vec_id = 0"), F.lit(True)).count() == 0
    assert top_matches(docs.where("false"), F.lit(True)).count() == 0


def test_clustered_vectors_are_mostly_not_compared():
    """In well separated clusters, bounds spare most pages."""
    rng = np.random.default_rng(6)
    rows = np.array([v for _, v, *_ in clustered(rng, 4_000)])
    rows = np.floor(rows * 64)
    routes = rows[:8]
    apart = metric_tree._distances(rows, routes)
    read = []

    class Pages(dict):
        def __getitem__(self, name):
            column = super().__getitem__(name)
            if name == "vectors":
                read.append(1)
            return column

    import pyarrow as pa
    pages = {c: [] for c in ("route", "near", "far", "longest", "ids", "parents", "vectors")}
    for r in range(8):
        own = np.flatnonzero(apart.argmin(1) == r)
        own = own[np.argsort(apart[own, r])]
        for part in np.array_split(own, 10):
            values = (r, apart[part[0], r], apart[part[-1], r], np.sqrt((rows[part] ** 2).sum(1).max()), part.tobytes(),
                      apart[part, r].tobytes(), rows[part].tobytes())
            for c, v in zip(pages, values):
                pages[c].append(v)
    best = metric_tree.search(Pages({c: pa.chunked_array([v]) for c, v in pages.items()}), np.array([5]), rows[5:6],
                              np.array([np.iinfo(np.int64).min]), routes, 10)
    scores = rows @ rows[5]
    scores[5] = -np.inf
    assert best.score.tolist() == (-np.sort(-scores)[:10]).astype(int).tolist()
    assert len(read) <= 20  # of 80
