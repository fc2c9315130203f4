import math
from collections import Counter

import duckdb
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_rows,
    words_of,
)
from wardflow.llm.language_model import StupidBackoff
from wardflow.llm.queries import score_documents_by_ngrams
from wardflow.sql_specs import build_spec_query


def reference_score(
    text: str | None, training_texts: list[str | None], order: int
) -> float:
    counts = Counter()
    for words in map(words_of, training_texts):
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    counts[()] = max(
        sum(len(words_of(training_text)) for training_text in training_texts), 1
    )

    def score(ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / counts[()]
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def test_sample_scores_match_reference_sql(spark, small_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
        expected = sorted(conn.sql(build_spec_query("backoff_scores")).fetchall())
    actual = sorted(score_documents_by_ngrams(spark, small_data).collect())
    assert actual == [
        (i, n, pytest.approx(score), matches, pytest.approx(p))
        for i, n, score, matches, p in expected
    ]


def test_score_with_separate_training_corpus_matches_manual_calculation(spark):
    training_df = make_documents_df(spark, ["a b c", "a b d c b"])
    [row] = collect_rows(
        StupidBackoff(waves=1).score(
            make_documents_df(spark, ["a b c b x"]), training_df
        )
    )
    assert row["log10_score"] == pytest.approx(
        math.log10(2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 8))
    )
    assert row["matches"] == [1, 1, 2, 1]
    assert row["perplexity"] == pytest.approx(10 ** (-row["log10_score"] / 5))


def test_handles_edge_case_rows_across_blocks_and_partitions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 50, ["a", "b"]) for n in range(12)),
        prose(20, 8000, ["a", "b", "c"]),
        "a b",
        "a b",
    ]
    docs = corpus.with_conflicting_columns(
        make_documents_df(
            spark, texts, doc_id=[None, *range(1, len(texts) - 2), 99, 99]
        )
    )
    rows = collect_rows(
        StupidBackoff(order=4, block_bytes=300, partition_ngrams=500, waves=2)
        .score(docs)
        .orderBy("doc_id")
    )
    expected = [
        reference_score(text, texts[:i] + texts[i + 1 :], 4)
        for i, text in enumerate(texts)
    ]
    assert [row["log10_score"] for row in rows] == pytest.approx(expected)
    assert rows[0] == {
        "doc_id": None,
        "n_words": 0,
        "log10_score": 0,
        "matches": [0] * 5,
        "perplexity": None,
    }


def test_handles_empty_input_and_empty_training_corpus(spark):
    model = StupidBackoff(waves=1)
    empty_df = make_documents_df(spark, [])
    assert collect_rows(model.score(empty_df)) == []
    assert collect_rows(model.score(make_documents_df(spark, ["a b"]), empty_df))[0][
        "matches"
    ] == [2, 0, 0, 0]
