"""Test every query against tables of edge-case rows and against empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, collect_rows
from wardflow.llm import queries

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(0, 30_000),
    prose(1, 50),
    prose(1, 50),
    prose(2, 50),
    prose(3, 50),
    None,
]
IDS = pa.array([*range(len(TEXTS) - 5), 50, 50, 50, None, None], pa.int64())


def make_cyclic_array(data_type: pa.DataType, *values) -> pa.Array:
    return pa.array([values[i % len(values)] for i in range(len(IDS))], data_type)


NAMES = make_cyclic_array(pa.string(), None, "", "a")
TABLES = {
    "documents": pa.table(
        {"doc_id": IDS, "text": TEXTS, "lang": NAMES, "source": NAMES}
    ),
    "labels": pa.table(
        {"doc_id": IDS, "toxic": make_cyclic_array(pa.int32(), 0, 1, None)}
    ),
    "pages": pa.table({"page_id": IDS, "url": NAMES, "html": TEXTS}),
    "embeddings": pa.table(
        {
            "vec_id": IDS,
            "embedding": make_cyclic_array(
                pa.list_(pa.float32()), None, [], [0, 0], [1, None], [1, 2], [2, 4], [1]
            ),
        }
    ),
}
# Column names that collide with columns generated by the queries.
CONFLICTING_COLUMNS = "size shard slot key score kept start ids taken target epoch n_words n_chars class_id".split()

QUERIES = [
    queries.shard_documents,
    queries.score_documents_by_ngrams,
    queries.link_similar_embeddings,
    queries.extract_page_texts,
    queries.encode_documents,
    queries.find_near_duplicate_documents,
    queries.store_token_ids,
    queries.assess_document_quality,
    queries.score_document_toxicity,
    queries.mix_document_sources,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    edge_case_dir = tmp_path_factory.mktemp("odd_corpus")
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, table in TABLES.items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, NAMES)
        pq.write_table(table, edge_case_dir / f"{name}.parquet")
        pq.write_table(table[:0], empty_dir / f"{name}.parquet")
    return [str(edge_case_dir), str(empty_dir)]


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(spark, folders, request, ahead, query):
    rows, empty_result = ahead(
        request,
        lambda query: [collect_rows(query(spark, folder)) for folder in folders],
    )
    assert sorted((next(iter(row.values())) for row in rows), key=str) == sorted(
        IDS.to_pylist(), key=str
    )
    assert empty_result == []
