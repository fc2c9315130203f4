"""Shared deduplication steps: collapsing exact duplicates, and building equivalence classes from similarity edges.

Each distinct content value has a key, ``name``, made of its smallest id and its digest. Edges connect these keys, so
the smallest key in a class identifies the row to keep, and null or duplicate ids never merge different content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.graph import connected_components

CONTENT_KEY_TYPE = "struct<id: bigint, digest: binary>"

# Sorts rows with a null id last.
_NULL_ID_SENTINEL = 2**63 - 1


def content_digest(content: Column) -> Column:
    """Return a 16-byte digest of a value. An 8-byte digest would have collisions at ten billion distinct values."""
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), content)), 16, "0")
                for seed in (1, 2)
            )
        )
    )


def deduplicate_by_digest(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``digest``: key ``name``, short hash ``node``, count ``copies`` and ``passthrough_cols``."""
    grouped_df = df.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in passthrough_cols)
    )
    return grouped_df.select(
        content_key().alias("name"),
        F.xxhash64("digest").alias("node"),
        "copies",
        *passthrough_cols
    )


def find_class_representatives(
    distinct_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Map each ``digest`` with duplicates to its class representative, ``keeper``. Edges join ``name`` and ``root``."""
    components_df = connected_components(
        edges_df.selectExpr("name AS a", "root AS b")
    ).selectExpr("node.digest", "root")
    exact_duplicates_df = distinct_df.where("copies > 1").selectExpr(
        "name.digest", "name AS root"
    )
    return (
        components_df.unionByName(exact_duplicates_df)
        .groupBy("digest")
        .agg(F.min("root").alias("keeper"))
    )


def content_key() -> Column:
    return F.struct(F.coalesce("id", F.lit(_NULL_ID_SENTINEL)).alias("id"), "digest")


def class_id() -> Column:
    """Return the smallest id in a row's class. Requires a prior join to ``find_class_representatives``."""
    return F.when(F.col("keeper").isNull(), F.col("id")).otherwise(
        F.nullif(F.col("keeper.id"), F.lit(_NULL_ID_SENTINEL))
    )


def is_representative() -> Column:
    return F.coalesce(F.col("keeper") == content_key(), F.lit(True))
