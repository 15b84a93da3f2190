"""Checks and measures of load task graphs stored as an edge table.

The edge table has one row per dependency ``src_task -> dst_task`` of a graph
``dag_id``. Repeated rows are one edge and rows with a NULL end are ignored.
Whole-table queries ignore ``dag_id``; per-graph queries treat every
``dag_id`` as its own graph. A graph is a valid load plan when it is acyclic,
weakly connected and not empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.graph import connected_components, downstream_counts, longest_paths, nodes_on_cycles, numbered


def task_edges(task_edge: DataFrame, per_graph: bool = False) -> DataFrame:
    """Distinct non-NULL edges as ``([dag_id,] src, dst)``."""
    cols = (["dag_id"] if per_graph else []) + [F.col("src_task").alias("src"), F.col("dst_task").alias("dst")]
    return (task_edge.where(F.col("src_task").isNotNull() & F.col("dst_task").isNotNull())
            .select(*cols).distinct())


def _edges_by_graph(task_edge: DataFrame) -> DataFrame:
    """Edges between nodes ``(dag_id, task_id)``, which keep graphs with equal task ids apart."""
    def node(end: str) -> Column:
        return F.struct("dag_id", F.col(end).alias("task_id")).alias(end)

    return task_edges(task_edge, per_graph=True).select(node("src"), node("dst"))


def graph_summary(task_edge: DataFrame) -> DataFrame:
    """One row: node count, distinct edge count, and whether there is no edge."""
    e = task_edges(task_edge)
    counted = e.select(F.struct("src", "dst").alias("edge"), F.explode(F.array("src", "dst")).alias("node")) \
        .agg(F.count_distinct("node").cast("bigint").alias("n_nodes"),
             F.count_distinct("edge").cast("bigint").alias("n_edges"))
    return counted.select("n_nodes", "n_edges", (F.col("n_edges") == 0).alias("is_empty"))


def task_components(task_edge: DataFrame) -> DataFrame:
    """Every task with the smallest task id of its weakly connected component.

    The graph id is ignored: an edge between two graphs merges them.
    """
    return connected_components(task_edges(task_edge)).select(F.col("node").alias("task_id"), F.col("component").alias("component_id"))


def graph_is_weakly_connected(task_edge: DataFrame) -> DataFrame:
    """Number of weak components of all edges, and whether it is exactly one."""
    n = task_components(task_edge).agg(F.count_distinct("component_id").cast("bigint").alias("n_components"))
    return n.select("n_components", F.when(F.col("n_components") == 0, F.lit(None).cast("boolean"))
                    .otherwise(F.col("n_components") == 1).alias("is_weakly_connected"))


def graph_is_acyclic(task_edge: DataFrame) -> DataFrame:
    """One row: false when some task reaches itself along the edges, so that a task lacks a level."""
    return longest_paths(task_edges(task_edge)).agg(F.coalesce(F.every(F.col("level").isNotNull()), F.lit(True)).alias("is_acyclic"))


def dag_checks(task_edge: DataFrame) -> DataFrame:
    """Per graph: sizes and the three checks a load asserts (acyclic, connected, not empty)."""
    edges = _edges_by_graph(task_edge)
    per_nodes = (longest_paths(edges).join(connected_components(edges), "node").groupBy("node.dag_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_nodes"),
        F.every(F.col("level").isNotNull()).alias("is_acyclic"),
        (F.count_distinct("component") == 1).alias("is_weakly_connected")))
    per_edges = task_edges(task_edge, per_graph=True).groupBy("dag_id") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_edges"))
    graphs = task_edge.select("dag_id").distinct()
    out = graphs.join(per_nodes, "dag_id", "left").join(per_edges, "dag_id", "left").select(
        "dag_id",
        F.coalesce("n_nodes", F.lit(0)).cast("bigint").alias("n_nodes"),
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce("is_acyclic", F.lit(True)).alias("is_acyclic"),
        F.col("is_weakly_connected"),
        F.coalesce(F.col("n_edges") == 0, F.lit(True)).alias("is_empty"))
    return out.withColumn("passes", F.coalesce(
        F.col("is_acyclic") & F.col("is_weakly_connected") & ~F.col("is_empty"), F.lit(False)))


def task_levels(task_edge: DataFrame) -> DataFrame:
    """Run level of every task of the acyclic graphs: the longest path leading to it."""
    levels = longest_paths(_edges_by_graph(task_edge)).select("node.dag_id", "node.task_id", "level")
    cyclic = levels.where("level is null").select("dag_id").distinct()
    return levels.join(cyclic, "dag_id", "left_anti")


def dag_critical_path(task_edge: DataFrame) -> DataFrame:
    """Longest dependency chain of each acyclic graph, and the waves it takes."""
    return task_levels(task_edge).groupBy("dag_id").agg(F.max("level").cast("int").alias("longest_path")) \
        .withColumn("waves", (F.col("longest_path") + 1).cast("int"))


def dag_cycle_tasks(task_edge: DataFrame) -> DataFrame:
    """Tasks that lie on a directed cycle of their graph."""
    edges = _edges_by_graph(task_edge)
    return nodes_on_cycles(edges, longest_paths(edges)).select("node.dag_id", "node.task_id")


def task_downstream_counts(task_edge: DataFrame) -> DataFrame:
    """For every task, how many other tasks depend on it directly or indirectly."""
    nodes, edges = numbered(_edges_by_graph(task_edge))
    counts = downstream_counts(edges, longest_paths(edges)).withColumnRenamed("node", "id")
    return nodes.join(counts, "id").select("node.dag_id", "node.task_id", "downstream")


# ---- The same checks stated in SQL over the edge table (recursive reachability; small inputs only) ----

_EDGES = ("SELECT DISTINCT src_task AS src, dst_task AS dst FROM task_edge "
          "WHERE src_task IS NOT NULL AND dst_task IS NOT NULL")
_DAG_EDGES = ("SELECT DISTINCT dag_id, src_task AS src, dst_task AS dst FROM task_edge "
              "WHERE src_task IS NOT NULL AND dst_task IS NOT NULL")

GRAPH_SUMMARY_SQL = f"""
WITH e AS ({_EDGES}), n AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT CAST((SELECT count(*) FROM n) AS BIGINT) AS n_nodes, CAST((SELECT count(*) FROM e) AS BIGINT) AS n_edges,
       (SELECT count(*) FROM e) = 0 AS is_empty
"""

_UNDIRECTED_REACH = f"""
WITH RECURSIVE e AS ({_EDGES}),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e
      UNION SELECT src, src FROM e UNION SELECT dst, dst FROM e),
r(a, b) AS (SELECT a, b FROM u UNION SELECT r.a, u.b FROM r JOIN u ON r.b = u.a)
"""

TASK_COMPONENTS_SQL = _UNDIRECTED_REACH + "SELECT a AS task_id, min(b) AS component_id FROM r GROUP BY a"

GRAPH_IS_WEAKLY_CONNECTED_SQL = _UNDIRECTED_REACH + """
, c AS (SELECT a, min(b) AS comp FROM r GROUP BY a)
SELECT CAST(count(DISTINCT comp) AS BIGINT) AS n_components,
       CASE WHEN count(DISTINCT comp) = 0 THEN NULL ELSE count(DISTINCT comp) = 1 END AS is_weakly_connected
FROM c
"""

GRAPH_IS_ACYCLIC_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
r(a, b) AS (SELECT src, dst FROM e UNION SELECT r.a, e.dst FROM r JOIN e ON r.b = e.src)
SELECT NOT EXISTS (SELECT 1 FROM r WHERE a = b) AS is_acyclic
"""

_DAG_REACH = f"""
WITH RECURSIVE e AS ({_DAG_EDGES}),
r(dag_id, a, b) AS (SELECT dag_id, src, dst FROM e
                    UNION SELECT r.dag_id, r.a, e.dst FROM r JOIN e ON r.dag_id = e.dag_id AND r.b = e.src),
n AS (SELECT dag_id, src AS task_id FROM e UNION SELECT dag_id, dst FROM e)
"""

DAG_CYCLE_TASKS_SQL = _DAG_REACH + "SELECT DISTINCT dag_id, a AS task_id FROM r WHERE a = b"

TASK_DOWNSTREAM_COUNTS_SQL = _DAG_REACH + """
SELECT n.dag_id, n.task_id, CAST(count(DISTINCT r.b) FILTER (WHERE r.b <> n.task_id) AS BIGINT) AS downstream
FROM n LEFT JOIN r ON r.dag_id = n.dag_id AND r.a = n.task_id
GROUP BY 1, 2
"""

DAG_CHECKS_SQL = f"""
WITH RECURSIVE e AS ({_DAG_EDGES}),
r(dag_id, a, b) AS (SELECT dag_id, src, dst FROM e
                    UNION SELECT r.dag_id, r.a, e.dst FROM r JOIN e ON r.dag_id = e.dag_id AND r.b = e.src),
u AS (SELECT dag_id, src AS a, dst AS b FROM e UNION SELECT dag_id, dst, src FROM e
      UNION SELECT dag_id, src, src FROM e UNION SELECT dag_id, dst, dst FROM e),
w(dag_id, a, b) AS (SELECT dag_id, a, b FROM u
                    UNION SELECT w.dag_id, w.a, u.b FROM w JOIN u ON w.dag_id = u.dag_id AND w.b = u.a),
comp AS (SELECT dag_id, a, min(b) AS c FROM w GROUP BY 1, 2),
g AS (SELECT dag_id,
             CAST(count(*) AS BIGINT) AS n_nodes, count(DISTINCT c) = 1 AS is_weakly_connected
      FROM comp GROUP BY 1),
ne AS (SELECT dag_id, CAST(count(*) AS BIGINT) AS n_edges FROM e GROUP BY 1),
cyc AS (SELECT DISTINCT dag_id FROM r WHERE a = b)
SELECT g.dag_id, g.n_nodes, ne.n_edges, cyc.dag_id IS NULL AS is_acyclic, g.is_weakly_connected,
       ne.n_edges = 0 AS is_empty,
       (cyc.dag_id IS NULL) AND g.is_weakly_connected AND ne.n_edges > 0 AS passes
FROM g JOIN ne ON g.dag_id = ne.dag_id LEFT JOIN cyc ON g.dag_id = cyc.dag_id
"""

_ACYCLIC_LEVELS = f"""
WITH RECURSIVE e AS ({_DAG_EDGES}),
r(dag_id, a, b) AS (SELECT dag_id, src, dst FROM e
                    UNION SELECT r.dag_id, r.a, e.dst FROM r JOIN e ON r.dag_id = e.dag_id AND r.b = e.src),
ae AS (SELECT * FROM e WHERE dag_id NOT IN (SELECT dag_id FROM r WHERE a = b)),
src AS (SELECT DISTINCT dag_id, src AS task FROM ae x
        WHERE NOT EXISTS (SELECT 1 FROM ae y WHERE y.dag_id = x.dag_id AND y.dst = x.src)),
p(dag_id, task, len) AS (SELECT dag_id, task, 0 FROM src
                         UNION SELECT p.dag_id, ae.dst, p.len + 1 FROM p JOIN ae
                               ON p.dag_id = ae.dag_id AND p.task = ae.src),
lv AS (SELECT dag_id, task AS task_id, CAST(max(len) AS INT) AS level FROM p GROUP BY 1, 2)
"""

TASK_LEVELS_SQL = _ACYCLIC_LEVELS + "SELECT dag_id, task_id, level FROM lv"

DAG_CRITICAL_PATH_SQL = _ACYCLIC_LEVELS + """
SELECT dag_id, CAST(max(level) AS INT) AS longest_path, CAST(max(level) + 1 AS INT) AS waves
FROM lv GROUP BY 1
"""
