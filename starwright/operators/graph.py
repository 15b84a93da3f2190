"""Directed-graph analysis of edge tables (for example task dependency graphs).

The same Spark joins serve graphs of every size, many small ones as well as a huge one:

1. **Weakly connected components**: every node takes the smallest label among its neighbours
   (*hooking*), then labels are short-cut by pointer jumping (``label := label(label)``) until
   stable. A path of n nodes collapses in about log2(n) rounds instead of n.
2. **Longest paths**: single-predecessor nodes merge into their ancestors until levels are
   known. What keeps no level lies on or after a cycle.
3. **Cycles**: what is left of a graph with cycles is split by reachability labels.
4. **Downstream counts**: cycles shrink to one node each, and a sweep against the edges
   carries bitsets of what is reachable, for a bounded part of all targets at a time.

Rounds are written to the shared folder, so lineage stays short and lost executors recompute
one round only. Nodes may be plain ids or structs (for example ``(dag_id, task_id)``), as long
as they are orderable.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.sources.locations import fresh_folder

# Reachability bitsets that one task holds take about this many bits.
TASK_BITS = 1 << 29
# Small weak components are counted together, about this many nodes in a task.
TASK_NODES = 20_000
HOPS = 3  # steps that pointers are followed between two writes

# What an edge of the level search starts from: a node, all sources, or some cycle.
NODE, SOURCES, CYCLE = 0, 1, 2


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts its lineage, and Spark knows the size of what it reads, so small rounds join without a shuffle.
    """
    path = fresh_folder(df.sparkSession, "graph-round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct nodes (``node``) of an edge table with columns ``src`` and ``dst``."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(node, id)`` of all nodes, and the edges between their ids, which many rounds join faster than structs.

    Ids ascend with the nodes, so that paths along ascending nodes still collapse in few rounds.
    """
    edges = _cut(edges)
    nodes = _cut(graph_nodes(edges).orderBy("node").withColumn("id", F.monotonically_increasing_id()))
    return nodes, _cut(edges.join(nodes.toDF("src", "a"), "src").join(nodes.toDF("dst", "b"), "dst")
                       .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its weak component."""
    und = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
           .union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
           .where(F.col("a") != F.col("b")).distinct())
    und = _cut(und)
    labels = _cut(graph_nodes(edges).select("node", F.col("node").alias("label")))
    while True:
        offers = (und.join(labels.withColumnRenamed("node", "a"), "a")
                  .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("offer")))
        hooked = labels.join(offers, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.col("offer") < F.col("label")).alias("moved"))
        hooked = _cut(hooked)
        if hooked.where(F.col("moved")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
        labels = hooked.select("node", "label")
        while True:
            jumped = (labels.alias("x").join(labels.alias("y"), F.col("x.label") == F.col("y.node"))
                      .select(F.col("x.node").alias("node"), F.col("y.label").alias("label"),
                              (F.col("y.label") != F.col("x.label")).alias("moved")))
            jumped = _cut(jumped)
            labels = jumped.select("node", "label")
            if jumped.where(F.col("moved")).limit(1).count() == 0:
                break


def _struct(kind: int, node) -> Column:
    return F.struct(F.lit(kind).alias("kind"), node.alias("node"))


def _anchored(single: DataFrame) -> DataFrame:
    """``(node, up, dist)`` with ``up`` moved to the nearest ancestor that is no ``node`` itself.

    Pointers are followed ``HOPS`` steps further before they are written, which multiplies their reach in every round. One that
    still moves after as many rounds as a chain of all nodes would need runs in a cycle, and ends at the cycle anchor.
    """
    pointers = _cut(single.select("node", "up", "dist", F.lit(True).alias("moved")))
    for _ in range(pointers.count().bit_length() // 2 + 2):  # each round multiplies the reach by 4 at least
        step = pointers.select(F.col("node").alias("mid"), F.col("up").alias("next"), F.col("dist").alias("more"))
        for _ in range(HOPS):
            pointers = pointers.join(step, F.col("up.node") == F.col("mid"), "left").select(
                "node", F.coalesce("next", "up").alias("up"), (F.col("dist") + F.coalesce("more", F.lit(0))).alias("dist"),
                F.col("mid").isNotNull().alias("moved"))
        pointers = _cut(pointers)
        if pointers.where("moved").isEmpty():
            break
    lost = F.struct(F.lit(CYCLE).alias("kind"), F.lit(None).cast(single.schema["node"].dataType).alias("node"))
    return pointers.select("node", F.when(F.col("moved"), lost).otherwise(F.col("up")).alias("up"), "dist")


def longest_paths(edges: DataFrame) -> DataFrame:
    """``(node, level)``: the longest path that ends at each node, NULL on and after cycles.

    A node with a single predecessor lies one step behind it. Such nodes are merged into the
    nearest ancestor that has several, their outgoing edges become longer edges of that ancestor, and
    of parallel edges the longest stays. This repeats until all nodes hang on the anchor that
    all sources start from. Chains, trees and diamonds of any length vanish in one or two rounds.
    """
    node_type = edges.schema["src"].dataType
    nobody = F.lit(None).cast(node_type)
    sources = edges.select("src").distinct().join(edges.select(F.col("dst").alias("src")), "src", "left_anti")
    work = _cut(edges.select(_struct(NODE, F.col("src")).alias("from"), F.col("dst").alias("node"), F.lit(1).cast("long").alias("dist"))
                .union(sources.select(_struct(SOURCES, nobody), "src", F.lit(0).cast("long"))))
    placed = None
    while True:
        single = work.groupBy("node").agg(F.count("*").alias("n"), F.any_value("from").alias("up"), F.max("dist").alias("dist"))
        single = _cut(single.where("n = 1").drop("n"))
        if single.isEmpty():
            break
        anchored = _anchored(single)
        step = anchored.select(F.col("node").alias("mid"), F.col("up").alias("next"), F.col("dist").alias("more"))

        def moved(rows: DataFrame, column: str) -> DataFrame:
            return rows.join(step, F.col(column)["node"] == F.col("mid"), "left").select(
                F.coalesce("next", column).alias(column), "node", (F.col("dist") + F.coalesce("more", F.lit(0))).alias("dist"))

        placed = _cut(anchored.select("up", "node", "dist") if placed is None
                      else moved(placed, "up").union(anchored.select("up", "node", "dist")))
        left = work.join(anchored.select("node"), "node", "left_anti")
        work = _cut(moved(left, "from").groupBy("from", "node").agg(F.max("dist").alias("dist")))
    nodes = graph_nodes(edges)
    if placed is None:
        return nodes.select("node", F.lit(None).cast("int").alias("level"))
    levels = placed.where(F.col("up.kind") == SOURCES).select("node", F.col("dist").cast("int").alias("level"))
    return _cut(nodes.join(levels, "node", "left"))


def _least_reaching(edges: DataFrame) -> DataFrame:
    """``(node, label)``: of each node and all that reach it, the one with the smallest hash.

    What reaches a node's label reaches the node too, so labels also take over their own
    label's label; in hash order that covers long paths in few rounds.
    """
    labels = _cut(graph_nodes(edges).select("node", F.struct(F.xxhash64("node").alias("hash"), "node").alias("label")))
    while True:
        offers = (edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node"))
                  .agg(F.min("label").alias("offer")))
        known = labels.select(F.col("node").alias("of"), F.col("label").alias("further"))
        hooked = labels.join(offers, "node", "left").withColumn("new", F.least("label", F.coalesce("offer", "label")))
        after = _cut(hooked.join(known, F.col("new.node") == F.col("of")).select(
            "node", F.least("new", "further").alias("new"), "label"))
        labels = after.select("node", F.col("new").alias("label"))
        if after.where("new != label").isEmpty():
            return labels


def _after_cycles(edges: DataFrame, levels: DataFrame) -> DataFrame:
    """The edges between nodes on or after cycles, those without level."""
    inner = levels.where("level is null").select("node")
    return _cut(edges.join(inner.toDF("src"), "src", "left_semi").join(inner.toDF("dst"), "dst", "left_semi")
                .select("src", "dst"))


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def nodes_on_cycles(edges: DataFrame, levels: DataFrame) -> DataFrame:
    """``(node, cycle)`` of the nodes that reach themselves; ``levels`` are :func:`longest_paths`.

    Nodes that reach each other have the same ``cycle``, one of them.

    Nodes on a common cycle are reached by the same nodes and reach the same nodes, so edges
    between nodes that differ in either label lie on no cycle. Where both labels are the same node, all
    nodes with them are on its cycles.
    """
    found, edges = None, _after_cycles(edges, levels)
    if not edges.isEmpty():  # drop what comes after the last cycle, too
        back = _reversed(edges)
        edges = _reversed(_after_cycles(back, longest_paths(back)))
    while not edges.isEmpty():
        labels = _cut(_least_reaching(edges).join(_least_reaching(_reversed(edges)).toDF("node", "ahead"), "node"))
        ends = (edges.join(labels.toDF("src", "a", "b"), "src").join(labels.toDF("dst", "c", "d"), "dst")
                .where("a = c and b = d").select("src", "dst", "a", F.expr("a = b").alias("closed")))
        ends = _cut(ends)
        closed = ends.where("closed").select(F.explode(F.array("src", "dst")).alias("node"), F.col("a.node").alias("cycle")).distinct()
        found = closed if found is None else found.union(closed)
        edges = ends.where("not closed").select("src", "dst")
    return graph_nodes(edges).select("node", F.col("node").alias("cycle")) if found is None else found


def _reached(nodes: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """For each group and part, how many of the part's ``nodes`` it holds or leads to; ``edges`` come from the last level up."""
    marks: dict[tuple[int, int], int] = {}
    bits = nodes.groupby(["component", "part"]).cumcount()
    for key, bit in zip(zip(nodes["part"].tolist(), nodes["grp"].tolist()), bits.tolist()):
        marks[key] = marks.get(key, 0) | 1 << bit
    for part, start, end in zip(edges["part"].tolist(), edges["src"].tolist(), edges["dst"].tolist()):
        marks[part, start] = marks.get((part, start), 0) | marks.get((part, end), 0)
    return pd.DataFrame({"grp": [grp for _, grp in marks], "reached": [bits.bit_count() for bits in marks.values()]})


def downstream_counts(edges: DataFrame, levels: DataFrame) -> DataFrame:
    """``(node, downstream)``: how many other nodes can be reached from each; ``levels`` are :func:`longest_paths`.

    Nodes on a common cycle reach the same nodes and count as one group. Of the targets in a weak component, as many are
    followed at once as keep a task's bitsets within ``TASK_BITS``; the parts are added up. Small components share a task.
    """
    components = connected_components(edges)
    cycles = nodes_on_cycles(edges, levels)
    known = _cut(components.join(cycles, "node", "left").join(levels, "node")
                 .select("node", "component", "level", F.coalesce("cycle", "node").alias("top"))
                 .withColumn("id", F.monotonically_increasing_id()))
    groups = known.groupBy("top").agg(F.min("id").alias("grp"))
    sizes = known.groupBy("component").agg(F.count("*").alias("size"), F.min("id").alias("number"))
    parts = sizes.select("component", "number", F.ceil(F.col("size") * F.col("size") / TASK_BITS).cast("int").alias("parts"))
    member = _cut(known.join(groups, "top").join(parts, "component")
                  .select("node", F.col("number").alias("component"), "parts", "level", "id", "grp"))
    start = member.select(F.col("node").alias("src"), "component", "parts", "level", F.col("grp").alias("a"))
    end = member.select(F.col("node").alias("dst"), F.col("grp").alias("b"))
    between = _cut(edges.join(start, "src").join(end, "dst").where("a != b")
                   .select("component", "parts", "level", F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    # Groups on or after cycles have no level yet. They lead to none that has one.
    late = longest_paths(between.where("level is null").select("src", "dst")).select(F.col("node").alias("src"), F.col("level").alias("later"))

    bins = max(1, (member.agg(F.sum("parts")).first()[0] or 0) // TASK_NODES)  # each node is asked for once, and passed in every part

    def binned(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bin", F.pmod(F.xxhash64("component", "part"), F.lit(bins)))

    asked = binned(member.select("component", "grp", F.pmod(F.hash("id"), F.col("parts")).alias("part")))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    ways = binned(between.join(late, "src", "left").select("component", "src", "dst", "level", "later", every))

    def run(nodes: pd.DataFrame, ways: pd.DataFrame) -> pd.DataFrame:
        return _reached(nodes, ways.fillna(-1).sort_values(["later", "level"], ascending=False))

    reached = (asked.groupBy("bin").cogroup(ways.groupBy("bin"))
               .applyInPandas(run, "grp long, reached long").groupBy("grp").agg(F.sum("reached").alias("reached")))
    return member.join(reached, "grp").select("node", (F.col("reached") - 1).alias("downstream"))
