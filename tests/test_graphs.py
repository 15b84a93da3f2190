"""Graph checks on small hand-made edge tables, against brute force and each other."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.operators import graph
from starwright.operators.graph import connected_components, downstream_counts, longest_paths, nodes_on_cycles
from starwright.plans import task_graphs as G

EDGE_SCHEMA = "dag_id bigint, src_task bigint, dst_task bigint"

CASES = {
    # name: (edges, nodes, distinct edges, acyclic, weakly connected, empty)
    "chain": ([(i, i + 1) for i in range(1, 25)], 25, 24, True, True, False),
    "diamond_repeated_edge": ([(1, 2), (1, 2), (1, 3), (2, 4), (3, 4)], 4, 4, True, True, False),
    "converging": ([(1, 3), (2, 3)], 3, 2, True, True, False),
    "cycle_with_tail": ([(1, 2), (2, 3), (3, 1), (3, 4)], 4, 4, False, True, False),
    "self_loop": ([(1, 1)], 1, 1, False, True, False),
    "two_islands": ([(1, 2), (3, 4)], 4, 2, True, False, False),
    "no_rows": ([], 0, 0, True, None, True),
}


def edge_table(spark, edges, dag=1):
    return spark.createDataFrame([(dag, a, b) for a, b in edges], EDGE_SCHEMA)


@pytest.mark.parametrize("case", sorted(CASES))
def test_whole_graph_checks(spark, case):
    edges, n_nodes, n_edges, acyclic, connected, empty = CASES[case]
    te = edge_table(spark, edges)
    assert tuple(G.graph_summary(te).first()) == (n_nodes, n_edges, empty)
    assert G.graph_is_acyclic(te).first()[0] is acyclic
    assert G.graph_is_weakly_connected(te).first()[1] is connected


def brute_force(edges):
    """Reachability, cycles and longest paths by plain Python search."""
    nodes = sorted({x for e in edges for x in e})
    succ = {v: set() for v in nodes}
    for a, b in set(edges):
        succ[a].add(b)
    reach = {}
    for v in nodes:
        seen, todo = set(), list(succ[v])
        while todo:
            w = todo.pop()
            if w not in seen:
                seen.add(w)
                todo.extend(succ[w])
        reach[v] = seen
    on_cycle = {v: v in reach[v] for v in nodes}
    acyclic = not any(on_cycle.values())
    level = {}
    if acyclic:
        def lv(v, memo={}):
            preds = [u for u in nodes if v in succ[u]]
            return max((lv(u) + 1 for u in preds), default=0)
        level = {v: lv(v) for v in nodes}
    down = {v: len(reach[v] - {v}) for v in nodes}
    return nodes, on_cycle, level, down


GRAPHS = [
    [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6), (6, 7)],
    [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (2, 5), (7, 8)],
    [(i, i + 1) for i in range(50)] + [(0, 25), (10, 40)],
    [(1, 2), (2, 3), (3, 4), (4, 2), (5, 1), (4, 6)],
]


@pytest.mark.parametrize("bits", [graph.TASK_BITS, 10])
def test_many_graphs_at_once_match_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(graph, "TASK_BITS", bits)  # at 10, targets are followed in many parts
    rng = random.Random(3)
    graphs = GRAPHS + [[(rng.randrange(n), rng.randrange(n)) for _ in range(n)] for n in (8, 15, 30)]
    edges = spark.createDataFrame([((g, a), (g, b)) for g, pairs in enumerate(graphs) for a, b in sorted(set(pairs))],
                                  "src struct<g:bigint,id:bigint>, dst struct<g:bigint,id:bigint>")
    levels = longest_paths(edges)
    level_of = {tuple(r.node): r.level for r in levels.collect()}
    down_of = {tuple(r.node): r.downstream for r in downstream_counts(edges, levels).collect()}
    cycle_of = {tuple(r.node): tuple(r.cycle) for r in nodes_on_cycles(edges, levels).collect()}
    for g, pairs in enumerate(graphs):
        nodes, on_cycle, level, down = brute_force(pairs)
        assert {v for k, v in cycle_of if k == g} == {v for v in nodes if on_cycle[v]}
        assert {v: down_of[g, v] for v in nodes} == down
        assert any(level_of[g, v] is None for v in nodes) == any(on_cycle.values())
        if level:
            assert {v: level_of[g, v] for v in nodes} == level


@pytest.mark.parametrize("nodes", [graph.TASK_NODES, 6])
def test_small_graphs_are_counted_together(spark, monkeypatch, nodes):
    monkeypatch.setattr(graph, "TASK_NODES", nodes)
    # Made up: 20 chains of four tasks, and as many cycles of two that lead to a third task.
    rows = [(g, 10 * g + a, 10 * g + b) for g in range(20) for a, b in ((0, 1), (1, 2), (2, 3))]
    rows += [(g, 10 * g + a, 10 * g + b) for g in range(20, 40) for a, b in ((0, 1), (1, 0), (1, 2))]
    found = G.task_downstream_counts(spark.createDataFrame(rows, "dag_id long, src_task long, dst_task long"))
    assert re.search(r"CoGroupsInPandas \[bin#", found._jdf.queryExecution().executedPlan().toString())  # not one call per graph
    assert {(r.dag_id, r.task_id): r.downstream for r in found.collect()} == {
        (g, 10 * g + i): n for g in range(40) for i, n in enumerate((3, 2, 1, 0) if g < 20 else (2, 2, 0))}


def test_components_of_a_long_chain_take_few_rounds(spark):
    n = 3000
    df = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(10 * n + 1, 10 * n + 2)], "src bigint, dst bigint")
    comps = Counter(r["component"] for r in connected_components(df).collect())
    assert comps == Counter({0: n + 1, 10 * n + 1: 2})


def test_per_graph_checks_keep_graphs_apart(spark):
    rows = ([(1, a, b) for a, b in [(1, 2), (2, 3)]]
            + [(2, a, b) for a, b in [(1, 2), (2, 1)]]
            + [(3, a, b) for a, b in [(1, 2), (3, 4)]]
            + [(3, None, 9)])
    te = spark.createDataFrame(rows, EDGE_SCHEMA)
    checks = {r["dag_id"]: tuple(r)[1:] for r in G.dag_checks(te).collect()}
    assert checks[1] == (3, 2, True, True, False, True)
    assert checks[2] == (2, 2, False, True, False, False)
    assert checks[3] == (4, 2, True, False, False, False)
    levels = {(r["dag_id"], r["task_id"]): r["level"] for r in G.task_levels(te).collect()}
    assert levels == {(1, 1): 0, (1, 2): 1, (1, 3): 2, (3, 1): 0, (3, 2): 1, (3, 3): 0, (3, 4): 1}
    assert sorted(tuple(r) for r in G.dag_cycle_tasks(te).collect()) == [(2, 1), (2, 2)]
    assert {r["dag_id"]: r["longest_path"] for r in G.dag_critical_path(te).collect()} == {1: 2, 3: 1}
    down = {(r["dag_id"], r["task_id"]): r["downstream"] for r in G.task_downstream_counts(te).collect()}
    assert down[(1, 1)] == 2 and down[(2, 1)] == 1 and down[(3, 3)] == 1


def test_a_long_chain_is_decided_without_going_to_one_task(spark):
    n = 50_000
    levels = longest_paths(spark.range(n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
    assert levels.count() == n + 1 and levels.where("level is null or level != node").isEmpty()


def test_a_long_cycle_is_found_with_its_tails(spark):
    # 0 -> 1 -> ... -> 199 -> 0, with one task before the cycle and two after it.
    edges = [(i, (i + 1) % 200) for i in range(200)] + [(2000, 5), (7, 2001), (2001, 2002)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    found = nodes_on_cycles(df, longest_paths(df))
    assert sorted(r.node for r in found.distinct().collect()) == list(range(200))


def test_whole_table_components_ignore_graph_ids(spark):
    # An edge joins graph 1 to graph 2, so their tasks form one component.
    rows = [(1, 1, 2), (1, 2, 3), (2, 10, 11), (2, 3, 10), (3, 20, 21)]
    te = spark.createDataFrame(rows, EDGE_SCHEMA)
    got = {r["task_id"]: r["component_id"] for r in G.task_components(te).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 1, 11: 1, 20: 20, 21: 20}
    assert tuple(G.graph_is_weakly_connected(te).first()) == (2, False)
