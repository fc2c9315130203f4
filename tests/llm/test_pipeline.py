from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    collect_rows,
)
from tests.support import NO_BROADCAST_CONF

CLEAN_TEXTS = [prose(n, 100) for n in range(90)]
TOXIC_TEXTS = [f"{prose(100 + n, 100)} nincompoop" for n in range(30)]
LOW_QUALITY_TEXTS = [
    prose(200, 100).upper(),
    prose(201, 100).replace(" ", "### "),
    "buy now " * 50,
    "too short",
    None,
]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], CLEAN_TEXTS[0], replace_words(CLEAN_TEXTS[1], 50)]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS + TOXIC_TEXTS + LOW_QUALITY_TEXTS + DUPLICATE_TEXTS
    docs = make_documents_df(
        spark, texts, source=["a"] * 30 + ["b"] * 30 + ["c"] * (len(texts) - 60)
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": range(40, 110), "toxic": [0] * 50 + [1] * 20}),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "settings",
    [{}, NO_BROADCAST_CONF],
    ids=["small tables", "as if no table were small"],
)
def test_encodes_only_clean_documents_in_target_source_proportions(
    spark, data_dir, request, ahead, settings
):
    def run_pipeline(settings: dict[str, str]) -> list[dict]:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return collect_rows(corpus_pipeline.run(session, data_dir))

    rows = ahead(request, run_pipeline)
    assert Counter(row["doc_id"] // 30 for row in rows) == {0: 15, 1: 30, 2: 45}
    assert {row["doc_id"] for row in rows} >= set(range(30, 90))
    assert all(
        row["decoded_sha256"] == sha256(CLEAN_TEXTS[row["doc_id"]].encode()).hexdigest()
        for row in rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, request, ahead, name
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 50_000), CLEAN_TEXTS[5], CLEAN_TEXTS[5]]
    nulls = [None] * len(texts)
    docs = make_documents_df(
        spark, texts, doc_id=[None, *range(9), 9, 9], lang=nulls, source=nulls
    )
    docs = corpus.with_conflicting_columns(docs)

    def run_stage(name: str) -> list[list[dict]]:
        return [
            collect_rows(STAGES[name](spark, df, data_dir))
            for df in (docs, docs.limit(0))
        ]

    rows, empty_result = ahead(request, run_stage)
    rows_with_words = [
        row for row in rows if name == "sentencepiece" or corpus.words_of(row["text"])
    ]
    expected = {
        "quality_rules": 3,
        "toxicity": 9,
        "near_duplicates": 8,
        "source_mixing": 9,
        "sentencepiece": 12,
    }
    assert (len(rows_with_words), empty_result) == (expected[name], [])
    if name != "sentencepiece":
        assert list(rows[0]) == docs.columns
        corpus.assert_conflicting_columns_preserved(rows)
