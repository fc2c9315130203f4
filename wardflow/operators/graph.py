"""Connected components and shortest paths, with no limit on the length of a chain."""

from collections import defaultdict, deque
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.sources.scratch import materialize, materialize_and_count

MAX_EDGES_PER_TASK = 100_000

_MAX_UNMERGED_PARTS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """For each ``node`` of the undirected edges ``(a, b)`` that is not the smallest of its component, that ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Passes grow with the logarithm of a chain's length, edges never multiply, and
    the neighbours of a node are never gathered in one place.
    """
    edges = materialize(
        edges.where("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    moved = True
    while moved:
        both_ways = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        large_star = (
            _with_smallest_neighbour(both_ways)
            .where("neighbour > node")
            .selectExpr(
                "neighbour AS node",
                "least(node, smallest) AS neighbour",
                "smallest < node AS moved",
            )
        )
        small_star = _with_smallest_neighbour(large_star).selectExpr(
            "if(neighbour = smallest, node, neighbour) AS node",
            "smallest AS root",
            "moved OR neighbour != smallest AS moved",
        )
        distinct = small_star.groupBy("node", "root").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, moved = materialize_and_count(distinct, "moved")
    return edges.drop("moved")


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return lookup_join(
        edges, edges.groupBy("node").agg(F.min("neighbour").alias("smallest")), ["node"]
    )


def compute_bfs_depths(
    edges: DataFrame, starts: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """The ``depth`` of each ``(graph, node)`` that the edges ``(graph, node, target)`` lead to from ``starts``.

    The edges are stored once and counted. A large graph is searched by joins, in which only the last level
    looks up its edges. A small one is searched by one task, which spares a deep site a job per level.
    """
    edges = materialize(edges)
    large = LookupTable(
        edges.groupBy("graph")
        .count()
        .where(F.col("count") > max_edges_per_task)
        .select("graph")
    )
    # An edge from nowhere marks a start.
    marked = edges.unionByName(
        starts.withColumnRenamed("node", "target"), allowMissingColumns=True
    )
    found = _bfs_in_tasks(large.join(marked, "left_anti"))
    return (
        found
        if large.is_empty
        else found.unionByName(_bfs_by_joins(edges, large.join(starts, "left_semi")))
    )


def _bfs_by_joins(edges: DataFrame, starts: DataFrame) -> DataFrame:
    key = ["graph", "node"]
    level = LookupTable(starts.select(key).distinct())
    reached = starts.selectExpr(*key, "0 AS depth").limit(0)
    for depth in count():
        if level.is_empty:
            return reached
        reached = reached.unionByName(level.table.withColumn("depth", F.lit(depth)))
        if (depth + 1) % _MAX_UNMERGED_PARTS == 0:
            reached = materialize(reached)
        onward = (
            level.join(edges, "left_semi")
            .selectExpr("graph", "target AS node")
            .distinct()
        )
        level = LookupTable(onward.join(reached, key, "left_anti"))


def _bfs_in_tasks(rows: DataFrame) -> DataFrame:
    def search(graph: pa.Table) -> pa.Table:
        leaving = defaultdict(list)
        for row, (node, target) in enumerate(
            zip(graph["node"].to_pylist(), graph["target"].to_pylist())
        ):
            leaving[node].append((row, target))
        first_row = {}
        depth = []
        queue = deque([(None, 0)])
        while queue:
            node, next_depth = queue.popleft()
            for row, target in leaving[node]:
                if target not in first_row:
                    first_row[target] = row
                    depth.append(next_depth)
                    queue.append((target, next_depth + 1))
        reached = graph.take(pa.array(first_row.values(), pa.int64()))
        return pa.table(
            {
                "graph": reached["graph"],
                "node": reached["target"],
                "depth": pa.array(depth, pa.int32()),
            }
        )

    schema = rows.selectExpr("graph", "target AS node", "int(NULL) AS depth").schema
    return rows.groupBy("graph").applyInArrow(search, schema)
