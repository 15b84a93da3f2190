"""Exact search for the vectors with the greatest inner product, by an M-tree.

Vectors become whole numbers, ``floor(SCALE * component)``, so that scores are exact. An M-tree
keeps them in pages. A sample of vectors are its routing objects; each vector belongs to the nearest of them and
is stored with its distance from it, its parent distance. A page holds vectors of one routing object in the order of
this distance, and knows the range it covers, the covering radii. By the triangle inequality a vector is at
least ``|d(query, parent) - d(parent, vector)|`` away from a query, and as

    2 * query . vector = |query|^2 + |vector|^2 - d(query, vector)^2,

this bounds its score without computing it. Each query visits pages best bound first and stops where no bound
reaches the score of its worst result so far; within a page, parent distances leave out vectors in the same way.

The pages are dealt into groups of limited size, and so are the queries. Every group of queries searches the
pages of every group as a tree of its own, and the best results are merged. All queries know from the start
what the routing objects alone score. Neither bound is ever loosened for speed, so results are exact for
any data; how many computations are spared depends on how well the vectors cluster.

Vectors that are NULL, or hold NULL or a component that is not finite, take no part, nor do rows without
``vec_id``. Of rows that share a ``vec_id`` one counts, the one with the smallest vector. A shorter vector counts as ending in zeros.
Scores must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import kept

SCALE = 64
PAGE = 512  # vectors
ROUTES = 1_024  # routing objects at most, sampled by hash
PAGES_TOGETHER = 128  # pages of a group, about 64,000 vectors
QUERIES_TOGETHER = 16_384
PAGE_SCHEMA = "part int, route int, near double, far double, longest double, ids binary, parents binary, vectors binary"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` from all of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def build_pages(vectors: DataFrame, routes: np.ndarray) -> DataFrame:
    """Leaf pages of ``vectors (vec_id, embedding)`` below the routing objects ``routes``."""
    shared = vectors.sparkSession.sparkContext.broadcast(routes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), shared.value.shape[1])
            apart = _distances(rows, shared.value)
            route = apart.argmin(1)
            # Taken from the difference itself, which is exact to the last digits also for near vectors.
            parent = np.sqrt(((rows - shared.value[route]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(route.astype(np.int32)), pa.array(parent), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["vec_id", "route", "parent", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pages(table: pa.Table, last: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
            route = table["route"].to_numpy()
            out, begin = [], 0
            while begin < len(route):
                end = min(int(np.searchsorted(route, route[begin], "right")), begin + PAGE)
                if end == len(route) and end < begin + PAGE and not last:
                    break  # more of this page may follow
                rows = table.slice(begin, end - begin).combine_chunks()
                parents, data = rows["parent"].to_numpy(), b"".join(rows["vector"].to_pylist())
                longest = np.sqrt((np.frombuffer(data).reshape(len(parents), -1) ** 2).sum(1).max())
                values = [0, int(route[begin]), parents[0], parents[-1], longest, rows["vec_id"].to_numpy().tobytes(),
                          parents.tobytes(), data]
                kinds = [pa.int32(), pa.int32(), *[pa.float64()] * 3, *[pa.binary()] * 3]
                out.append(pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                                      ["part", "route", "near", "far", "longest", "ids", "parents", "vectors"]))
                begin = end
            return out, table.slice(begin)

        for batch in batches:
            done, rest = pages(pa.Table.from_batches([*held, batch]), last=False)
            yield from done
            held = rest.to_batches()
        if held:
            yield from pages(pa.Table.from_batches(held), last=True)[0]

    assigned = vectors.select("vec_id", "embedding").mapInArrow(assign, "vec_id long, route int, parent double, vector binary")
    ordered = kept(assigned, "routed").repartitionByRange("route", "parent", "vec_id").sortWithinPartitions("route", "parent", "vec_id")
    return ordered.mapInArrow(pack, PAGE_SCHEMA)


class Best:
    """The ``k`` best results of each query: greatest scores, then smallest ids."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor.copy()  # a score that ``k`` vectors are known to reach
        self.query, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.found.append((query, score, ids))

    def settle(self) -> None:
        """Keep the best of everything added and raise the floor to the worst of ``k`` results."""
        query, score, ids = (np.concatenate([x, *parts]) for x, parts in zip((self.query, self.score, self.id), zip(*self.found)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.query, self.score, self.id, self.found = query[keep], score[keep], ids[keep], []
        full = rank[keep] == self.k - 1
        self.floor[self.query[full]] = np.maximum(self.floor[self.query[full]], self.score[full])


def search(pages: pa.Table, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, routes: np.ndarray, k: int) -> Best:
    """The ``k`` best vectors of ``pages`` for each row of ``queries``, best-first."""
    best = Best(floor, k)
    lengths = (queries * queries).sum(1)
    apart = _distances(queries, routes)
    near, far, longest = (pages[c].to_numpy() for c in ("near", "far", "longest"))
    route = pages["route"].to_numpy()
    # Distances carry rounding errors; a bound may only be too high.
    slack = 1e-6 * (1 + apart.max(initial=0) + far.max(initial=0))
    to_route = apart[:, route]
    gap = np.maximum(np.maximum(to_route - far, near - to_route) - slack, 0)
    bound = np.floor((lengths[:, None] + longest ** 2 - gap ** 2) / 2 + slack)
    order = np.argsort(-bound, axis=1, kind="stable")
    # Whole-number products below 2^24 are exact in single precision.
    small = np.sqrt(lengths.max(initial=0)) * longest.max(initial=0) < 1 << 24
    exact = np.float32 if small else np.float64 if np.sqrt(lengths.max(initial=0)) * longest.max(initial=0) < 1 << 53 else np.int64
    rows = queries.astype(exact)
    at, step = 0, 1
    while at < len(near):
        turn = order[:, at:at + step]
        here, column = np.nonzero(np.take_along_axis(bound, turn, 1) >= best.floor[:, None])
        if not len(here):
            break  # bounds only fall from here on
        page = turn[here, column]
        by_page = np.argsort(page, kind="stable")
        edges = np.flatnonzero(np.diff(page[by_page], prepend=-1, append=-1))
        for low, high in zip(edges[:-1], edges[1:]):
            n, asking = page[by_page[low]], here[by_page[low:high]]
            parents = np.frombuffer(pages["parents"][n].as_py())
            # How far from a query a vector may be to reach its floor, and so how far from its parent.
            reach = np.sqrt(np.maximum(lengths[asking] + longest[n] ** 2 - 2 * best.floor[asking], 0)) + slack
            first = np.searchsorted(parents, (to_route[asking, n] - reach).min(), "left")
            last = np.searchsorted(parents, (to_route[asking, n] + reach).max(), "right")
            if first == last:
                continue
            vectors = np.frombuffer(pages["vectors"][n].as_py()).reshape(len(parents), -1)[first:last].astype(exact)
            own = np.frombuffer(pages["ids"][n].as_py(), np.int64)[first:last]
            scores = rows[asking] @ vectors.T
            q, v = np.nonzero(scores >= best.floor[asking, None].astype(exact))
            other = own[v] != ids[asking[q]]
            q, v = q[other], v[other]
            best.add(asking[q], scores[q, v].astype(np.int64), own[v])
        if best.found:
            best.settle()
        at, step = at + step, 2 * step
    return best


def _floors(ids: np.ndarray, queries: np.ndarray, route_ids: np.ndarray, routes: np.ndarray, k: int) -> np.ndarray:
    """A score that at least ``k`` routing objects reach for each query, apart from the query itself."""
    if len(routes) <= k:
        return np.full(len(queries), np.iinfo(np.int64).min)
    scores = queries @ routes.T
    scores[ids[:, None] == route_ids] = -np.inf
    worst = np.partition(scores, len(routes) - k, axis=1)[:, len(routes) - k]
    # Beyond 2^53 a product is not exact; the floor must not be too high.
    return np.floor(worst - np.abs(worst) * 1e-12 * (np.abs(worst) >= 1 << 53)).astype(np.int64)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows for each query of ``vectors (vec_id, embedding)``.

    Equal scores are ranked by smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        F.coalesce("embedding", F.array()), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = kept(vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks"))
                .groupBy("vec_id").agg(F.min(F.struct("embedding", "asks")).alias("row")).select("vec_id", "row.*"), "vectors")
    total, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    sample = (rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(ROUTES, total // PAGE))).select("vec_id", "embedding").toArrow())
    routes, route_ids = _matrix(sample["embedding"].combine_chunks(), width), sample["vec_id"].to_numpy()
    shared = spark.sparkContext.broadcast((route_ids, routes))

    pages = kept(build_pages(rows, routes), "pages")
    count = pages.count()
    page_groups = max(-(-count // PAGES_TOGETHER), min(count, spark.sparkContext.defaultParallelism))
    query_groups = -(-asking // QUERIES_TOGETHER)

    def cell(page_group: Column, query_group: Column) -> list[Column]:
        return [page_group.cast("int").alias("page_group"), query_group.cast("int").alias("query_group")]

    every_page_group = F.explode(F.sequence(F.lit(0), F.lit(page_groups - 1)))
    every_query_group = F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1)))
    dealt_pages = pages.withColumn("q", every_query_group).select(
        *cell(F.pmod(F.xxhash64("ids"), F.lit(page_groups)), F.col("q")), "route", "near", "far", "longest", "ids", "parents", "vectors")
    dealt_queries = rows.where("asks").withColumn("p", every_page_group).select(
        *cell(F.col("p"), F.pmod(F.xxhash64("vec_id"), F.lit(query_groups))), "vec_id", "embedding")

    def search_cell(tree: pa.Table, asked: pa.Table) -> pa.Table:
        ids, routes = shared.value
        names = asked["vec_id"].to_numpy()
        if len(names) and tree.num_rows:
            queries = _matrix(asked["embedding"].combine_chunks(), width)
            best = search(tree, names, queries, _floors(names, queries, ids, routes, k), routes, k)
            columns = [names[best.query], best.id, best.score]
        else:
            columns = [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = (dealt_pages.groupBy("page_group", "query_group").cogroup(dealt_queries.groupBy("page_group", "query_group"))
             .applyInArrow(search_cell, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
