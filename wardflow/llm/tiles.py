"""Partition hash buckets into tiles: bounded work units that together cover all node pairs sharing a bucket.

Pairs are never materialized. Nodes that share many buckets get the same *pivot* (the ``home`` column), so a node is
shuffled once for all those buckets. Each pivot group has one or two subgroups, called *sides*; a side is resolved
(``settled``) if its internal links are already known. Sides are split into *chunks*, and a *tile* pairs two chunks, or
one chunk with itself, for a kernel to compare in memory.

A ``node`` is a 64-bit hash, and its ``weight`` is the fraction of a chunk's capacity that it uses.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join


def assign_pivots(buckets_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``weight`` and pivot (``home``), given rows ``(bucket, members, node, weight)``.

    The pivot is the most central node in a node's largest buckets. Among near duplicates, it has the fewest edits.
    """
    node_window = Window.partitionBy("node")
    large_buckets_df = buckets_df.withColumns(
        {
            "centrality": F.sum("members").over(node_window),
            "largest": F.max("members").over(node_window),
        }
    ).where("2 * members >= largest")
    leaders_df = large_buckets_df.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("leader")
    )
    candidates_df = lookup_join(large_buckets_df, leaders_df, ["bucket"])
    return candidates_df.groupBy("node").agg(
        F.max("weight").alias("weight"), F.max("leader")["node"].alias("home")
    )


def assign_chunks(nodes_df: DataFrame, group_column: str) -> DataFrame:
    """Add each group's chunk count (``chunks``) and each node's chunk index (``chunk``)."""
    chunk_counts_df = nodes_df.groupBy(group_column).agg(
        F.ceil(F.sum("weight")).alias("chunks")
    )
    return lookup_join(nodes_df, chunk_counts_df, [group_column]).withColumn(
        "chunk", F.pmod("node", "chunks")
    )


def plan_tiles(buckets_df: DataFrame, sides_df: DataFrame) -> DataFrame:
    """Return the ``tile`` and ``half`` of each node replica, given ``sides_df`` rows ``(node, weight, side, settled)``.

    Two nodes that share a bucket and aren't in the same resolved side are compared in exactly one tile. A node is only
    replicated to sides it shares a bucket with, and if a side has few nodes there, only to those nodes' chunks.
    """
    members_df = lookup_join(
        buckets_df.select("bucket", "node"), assign_chunks(sides_df, "side"), ["node"]
    )
    bucket_sides_df = members_df.groupBy(
        "bucket", F.col("side").alias("other"), F.col("chunks").alias("other_chunks")
    ).agg(
        F.expr("count(*) AS count"),
        F.expr("if(count(*) < max(chunks), collect_set(chunk), NULL) AS only_chunks"),
    )
    chunk_key = F.xxhash64("side", "chunk")
    other_chunk_key = F.xxhash64("other", "other_chunk")
    return (
        lookup_join(members_df, bucket_sides_df, ["bucket"])
        .where("side != other OR (NOT settled AND count > 1)")
        .select("node", "side", "chunk", "other", "other_chunks", "only_chunks")
        .distinct()
        .withColumn(
            "other_chunk",
            F.explode(F.expr("coalesce(only_chunks, sequence(0L, other_chunks - 1))")),
        )
        .select(
            "node",
            F.xxhash64(
                F.least(chunk_key, other_chunk_key),
                F.greatest(chunk_key, other_chunk_key),
            ).alias("tile"),
            F.when(chunk_key < other_chunk_key, -1)
            .when(chunk_key > other_chunk_key, 1)
            .otherwise(0)
            .alias("half"),
        )
        .distinct()
    )


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices to compare. If a chunk is paired with itself, both contain all rows."""
    half = tile["half"].to_numpy()
    return np.flatnonzero(half <= 0), np.flatnonzero(half >= 0)
