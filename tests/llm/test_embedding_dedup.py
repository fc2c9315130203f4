import math

import numpy as np
import pyarrow as pa

from tests.llm import corpus
from tests.llm.corpus import collect_rows
from wardflow.llm.embedding_dedup import EmbeddingDeduplicator
from wardflow.llm.queries import link_similar_embeddings
from wardflow.llm.stable_hashing import StableHashes


def embeddings(spark, vectors, ids=None):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids or range(len(vectors)), "embedding": list(vectors)}, schema
        )
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_dedup_result(vectors: np.ndarray) -> list[tuple[int, int]]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    return list(
        zip(
            adjacency.sum(axis=1) - 1,
            corpus.reference_component_ids(len(vectors), np.argwhere(adjacency)),
        )
    )


def result(marked_df) -> list[tuple[int, int]]:
    return [
        (row["n_links"], row["component_id"])
        for row in collect_rows(marked_df.orderBy("vec_id"))
    ]


def test_sample_embeddings_match_brute_force(spark, small_data):
    rows = sorted(
        corpus.read_table_rows(small_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert result(link_similar_embeddings(spark, small_data)) == reference_dedup_result(
        np.array([r["embedding"] for r in rows])
    )


def test_finds_clusters_chains_and_duplicates_when_buckets_exceed_chunk_size(spark):
    randn = np.random.default_rng(1).standard_normal
    clusters = [
        randn(32) + noise * randn((size, 32))
        for size, noise in ((200, 0.05), (120, 0.3), (3, 0.2), (2, 0.1))
    ]
    angles = np.arange(9)[:, None] * 0.4
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack([randn((300, 32)), *clusters, chain, 5 * chain[:1]])
    vectors = np.vstack([vectors, vectors[::7]])
    deduplicator = EmbeddingDeduplicator(
        recall=0.999999, bucket_size=8, crowded_bucket=100, chunk_vectors=40
    )
    assert result(
        deduplicator.mark(embeddings(spark, vectors))
    ) == reference_dedup_result(vectors)


def test_lsh_meets_target_recall_at_similarity_threshold():
    randn = np.random.default_rng(2).standard_normal
    base, orthogonal = l2_normalize(randn((10_000, 64))), randn((10_000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    hashes = StableHashes(0.9, 0.99, 10**6, 0.0, 256, 0)
    similar = 0.9 * base + math.sqrt(1 - 0.9**2) * orthogonal
    (a, a_bits), (b, b_bits), (c, _) = (
        hashes.hash(pa.array(list(vectors))) for vectors in (base, similar, orthogonal)
    )
    assert (a == b).any(axis=1).mean() >= 0.985
    assert (a == c).mean() <= 2 * 256 / 10**6
    assert np.bitwise_count(a_bits ^ b_bits).sum(axis=1).max() <= hashes.sketch_radius


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]] * 2
    at_threshold = [[1.0, 0, 0, 0], [9.0, 3, 3, 1], [9.0, -3, -3, -1.000001]]
    extreme = [[1e300, 2e300], [1e-300, 2e-300], [1.0, 2.0, 0.0]]
    df = embeddings(
        spark,
        [*invalid, *at_threshold, *extreme, *[[-1.0]] * 3],
        [*range(18), 30, 30, None],
    )
    marked_rows = collect_rows(
        EmbeddingDeduplicator()
        .mark(corpus.with_conflicting_columns(df))
        .orderBy("vec_id")
    )
    assert [
        (row["n_links"], row["component_id"], row["kept"]) for row in marked_rows
    ] == [
        (2, 30, False),
        *((0, i, True) for i in range(12)),
        *[(1, 12, True), (1, 12, False), (0, 14, True)],
        *[(1, 15, True), (1, 15, False), (0, 17, True)],
        *[(2, 30, True)] * 2,
    ]
    corpus.assert_conflicting_columns_preserved(marked_rows)


def test_handles_empty_input(spark):
    assert result(EmbeddingDeduplicator().mark(embeddings(spark, []))) == []
