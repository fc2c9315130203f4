"""Near-duplicate detection for embeddings: p-stable LSH finds candidates, and exact cosine similarity verifies them.

Exact duplicates are collapsed first. Within its buckets, each vector is represented by a 32-byte sketch that filters
out random collisions, so full vectors are shuffled only if they have a likely match (see ``tiles``). Vectors within
half the threshold angle of their pivot (``home``) form a core, in which all pairs match by the triangle inequality.
Those edges are counted without pairwise comparison, so a tight cluster is processed in linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_bytes,
    find_connected_components,
    mix64,
)
from wardflow.llm.batches import map_groups
from wardflow.llm.columns import pack_rows, unpack_rows
from wardflow.llm.duplicates import (
    CONTENT_KEY_TYPE,
    class_id,
    find_class_representatives,
    content_digest,
    deduplicate_by_digest,
    is_representative,
)
from wardflow.llm.stable_hashing import (
    SKETCH_WORDS,
    StableHashes,
    to_scaled_matrix,
    find_sketch_components,
)
from wardflow.llm.tiles import assign_pivots, split_tile, plan_tiles
from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.partitioning import spread
from wardflow.sources.scratch import materialize, materialize_and_count

_VECTORS_PER_PRODUCT = 2048
# Safety margin so that rounding errors never put the similarity of two core members below the threshold.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Matches rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``, in double precision.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, and closer pairs
    with higher probability. Hash tables are sized for about ``bucket_size`` random collisions per bucket, given
    ``unrelated_cosine``, the typical similarity of unrelated vectors. Buckets with more than ``crowded_bucket`` vectors
    are not truncated: they skip the sketch filter, which runs in a single task, and all their vectors go to the tiled
    comparison, in chunks of about ``chunk_vectors``.

    Vectors that are null, empty or zero, or have a null or non-finite component, never match. Neither do vectors of
    different lengths. Identical vectors, including duplicate rows, match each other. A null ``vec_id`` sorts last, so a
    connected component has a null id only if all its rows do. Empty input produces empty output.
    """

    threshold: float = 0.9
    recall: float = 0.999
    unrelated_cosine: float = 0.0
    bucket_size: int = 256
    crowded_bucket: int = 50_000
    chunk_vectors: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (
            -1 <= self.unrelated_cosine < self.threshold < 1 and 0 < self.recall < 1
        ):
            raise ValueError(
                "threshold must lie between unrelated_cosine and 1, and recall between 0 and 1."
            )

    def mark(self, embeddings_df: DataFrame) -> DataFrame:
        """Add ``n_links`` (matches with other rows), ``component_id`` (smallest id in the component) and ``kept``."""
        vector = F.col("embedding")
        digest = F.when(_is_valid_vector(vector), content_digest(vector))
        packed_df = pack_rows(
            embeddings_df,
            id=F.col("vec_id").cast("bigint"),
            vector=vector,
            digest=digest,
        )
        distinct_df, num_vectors = materialize_and_count(
            deduplicate_by_digest(packed_df.where("digest IS NOT NULL"), "vector")
        )
        edges_df = materialize(
            self._links(distinct_df, self._shared_buckets(distinct_df, num_vectors))
        )

        exact_matches_df = distinct_df.where("copies > 1").selectExpr(
            "name", "copies - 1 AS links"
        )
        all_matches_df = edges_df.select("name", "links").unionByName(exact_matches_df)
        match_counts_df = all_matches_df.groupBy("name.digest").agg(
            F.sum("links").alias("links")
        )
        match_lookup = LookupTable(
            match_counts_df.join(
                find_class_representatives(distinct_df, edges_df), "digest", "left"
            ),
            ["digest"],
        )
        n_links = F.coalesce("links", F.lit(0))
        return unpack_rows(
            match_lookup.join(packed_df, "left"),
            n_links=n_links,
            component_id=class_id(),
            kept=is_representative(),
        )

    def _shared_buckets(self, distinct_df: DataFrame, num_vectors: int) -> DataFrame:
        hasher = StableHashes(
            self.threshold,
            self.recall,
            num_vectors,
            self.unrelated_cosine,
            self.bucket_size,
            self.seed,
        )
        hashed_df = spread(distinct_df.select("node", "vector")).select(
            "node", _hash_vectors(hasher).alias("hashed")
        )
        memberships_df = hashed_df.select(
            "node", "hashed.sketch", F.explode_outer("hashed.buckets").alias("bucket")
        )
        bucket_sizes_df = memberships_df.groupBy("bucket").agg(
            F.count("*").alias("members")
        )
        oversized_buckets = LookupTable(
            bucket_sizes_df.where(F.col("members") > self.crowded_bucket), ["bucket"]
        )
        candidates_df = _find_candidate_groups(
            oversized_buckets.join(memberships_df, "left_anti"), hasher.sketch_radius
        )
        if not oversized_buckets.is_empty:
            candidates_df = candidates_df.unionByName(
                oversized_buckets.join(memberships_df).drop("sketch")
            )
        return materialize(candidates_df).withColumn(
            "weight", F.lit(1 / self.chunk_vectors)
        )

    def _links(self, distinct_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Return edges from a ``name`` to a connected ``root``, each with a partial match count in ``links``."""
        pivots_df = distinct_df.selectExpr(
            "node AS home", "name AS root", "vector AS home_vector"
        )
        in_core = (
            _cosine_similarity("vector", "home_vector")
            >= math.cos(math.acos(self.threshold) / 2) + _CORE_MARGIN
        )
        assignments_df = materialize(
            lookup_join(
                assign_pivots(candidates_df).join(distinct_df, "node"),
                pivots_df,
                ["home"],
            )
            .select(
                "node",
                "name",
                "root",
                "weight",
                "copies",
                "home",
                in_core.alias("settled"),
            )
            .withColumn("side", F.xxhash64("home", "settled"))
        )
        cores_df = assignments_df.where("settled")
        cores_with_size_df = lookup_join(
            cores_df,
            cores_df.groupBy("side").agg(F.sum("copies").alias("rows")),
            ["side"],
        )
        tiles_df = lookup_join(
            plan_tiles(
                candidates_df,
                assignments_df.select("node", "weight", "side", "settled"),
            ),
            distinct_df,
            ["node"],
        )
        core_edges_df = cores_with_size_df.selectExpr(
            "name", "root", "rows - copies AS links"
        )
        return _compare(tiles_df, self.threshold).unionByName(core_edges_df)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda component: F.coalesce(F.abs(component) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda component: component != 0)


def _hash_vectors(hasher: StableHashes) -> Column:
    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_PRODUCT):
                buckets, sketches = hasher.hash(
                    batch[start : start + _VECTORS_PER_PRODUCT]
                )
                row_offsets = np.arange(len(buckets) + 1)
                fields = to_list_array(
                    buckets.ravel(), row_offsets * hasher.tables
                ), to_binary_array(sketches, row_offsets * 8 * SKETCH_WORDS)
                yield pa.StructArray.from_arrays(fields, ["buckets", "sketch"])

    return F.arrow_udf(hash_batches, "buckets array<bigint>, sketch binary")("vector")


def _find_candidate_groups(memberships_df: DataFrame, radius: int) -> DataFrame:
    """Split each bucket into connected components of sketches within Hamming distance ``radius``."""

    def split_bucket(bucket: pa.RecordBatch) -> pa.RecordBatch:
        labels = find_sketch_components(unpack_bytes(bucket["sketch"])[0], radius)
        nodes = bucket["node"].to_numpy()
        group_ids = mix64(
            (nodes[labels] ^ bucket["bucket"].to_numpy()).view(np.uint64)
        ).view(np.int64)
        group_sizes = np.bincount(labels)[labels]
        return pa.record_batch(
            {"bucket": group_ids, "node": nodes, "members": group_sizes}
        ).filter(group_sizes > 1)

    return map_groups(
        memberships_df,
        "bucket",
        split_bucket,
        "bucket bigint, node bigint, members bigint",
    )


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        (a, a_norms), (b, b_norms) = to_scaled_matrix(left), to_scaled_matrix(right)
        return pa.array(np.einsum("ij,ij->i", a, b) / (a_norms * b_norms))

    return F.arrow_udf(cosine, "double")(left_col, right_col)


def _compare(tiles_df: DataFrame, threshold: float) -> DataFrame:
    def compare_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        (matrix, norms), (left, right) = to_scaled_matrix(tile["vector"]), split_tile(
            tile
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        match_counts = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
        edges = pa.record_batch(
            {
                "name": tile["name"],
                "root": tile["name"].take(find_connected_components(adjacency)),
                "links": match_counts,
            }
        )
        return edges.filter(match_counts > 0)

    return map_groups(
        tiles_df,
        "tile",
        compare_tile,
        f"name {CONTENT_KEY_TYPE}, root {CONTENT_KEY_TYPE}, links bigint",
    )
