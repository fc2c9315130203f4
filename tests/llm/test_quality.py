from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_rows,
    words_of,
)
from wardflow.llm.mcd import McdEstimator, chi_square_quantile
from wardflow.llm.quality import QualityRules
from wardflow.llm.queries import assess_document_quality


def reference_text_statistics(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated,
        "base_failed": len(words) < 20 or 100 * num_repeated > 30 * len(words),
    }


def test_sample_documents_match_reference_statistics_and_quality_labels(
    spark, small_data
):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(assess_document_quality(spark, small_data))
    }
    docs = corpus.read_table_rows(small_data, "documents")
    assert len(results_by_id) == len(docs)
    assert all(
        reference_text_statistics(row["text"]).items()
        <= results_by_id[row["doc_id"]].items()
        for row in docs
    )
    for label in corpus.read_table_rows(small_data, "labels"):
        row = results_by_id[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_mcd_subset_minimizes_covariance_determinant():
    samples = (
        np.random.default_rng(3).standard_normal((13, 2))
        * np.repeat([1, 6], [9, 4])[:, None]
    )
    mcd = McdEstimator(np.full(2, 0.01), 0.6)
    expected = min(
        combinations(range(13), 8),
        key=lambda subset: mcd.log_determinant(samples[list(subset)]),
    )
    assert tuple(mcd.tightest_subset(samples)) == expected


def test_pooled_block_inliers_recover_distribution_with_one_third_outliers():
    rng = np.random.default_rng(4)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    samples = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 4000),
            rng.normal([4, -4], 0.5, (2000, 2)),
        ]
    )
    mcd = McdEstimator(np.full(2, 0.01), 0.6)
    inliers = np.vstack(
        [mcd.inliers(block) for block in np.split(rng.permutation(samples), 6)]
    )
    centre, whitening = mcd.whitening(
        len(inliers), inliers.sum(axis=0), inliers.T @ inliers
    )
    assert centre == pytest.approx([0, 0], abs=0.05)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.15)
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.0128, abs=1e-4)


def test_outlier_detection_is_per_source_and_robust_to_duplicates(spark):
    def make_short_word_text(seed: int) -> str:
        return prose(seed, 200)

    def make_long_word_text(seed: int) -> str:
        return prose(seed, 200, ["barton", "dovish", "kilter", "lumber"])

    groups = {
        ("en", "plain", True): map(make_short_word_text, range(300)),
        ("en", "plain", False): [
            make_long_word_text(0),
            make_short_word_text(0).upper(),
            *[make_short_word_text(1).replace(" ", " | ")] * 500,
        ],
        ("en", "legal", True): map(make_long_word_text, range(60)),
        ("en", "legal", False): [make_short_word_text(0)],
        ("en", None, True): [make_short_word_text(0)],
        ("en", None, False): map(make_long_word_text, range(3)),
        (None, "plain", True): [make_short_word_text(0)],
        (None, "plain", False): [make_short_word_text(0).upper()],
    }
    lang, source, expected, texts = zip(
        *((*key, text) for key, group_texts in groups.items() for text in group_texts)
    )
    assessed_df = QualityRules(block_size=100).assess(
        make_documents_df(spark, texts, lang=lang, source=source)
    )
    assert (
        tuple(row["kept"] for row in collect_rows(assessed_df.orderBy("doc_id")))
        == expected
    )


def test_handles_edge_case_rows(spark):
    repeated_phrase = prose(1, 15)
    at_limit, over_limit = (
        f"{repeated_phrase} {prose(2, gap_length)} {repeated_phrase}"
        for gap_length in (70, 69)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 9,
        prose(3, 19),
        over_limit,
        prose(3, 20),
        prose(4, 200_000),
        at_limit,
        at_limit,
    ]
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[None, *range(1, 14), 14, 14])
    )
    rows = collect_rows(QualityRules().assess(docs).orderBy("doc_id"))
    assert all(
        reference_text_statistics(text).items() <= row.items()
        for text, row in zip(texts, rows, strict=True)
    )
    assert [(row["kept"], row["distance"]) for row in rows] == [(False, None)] * 12 + [
        (True, None)
    ] * 4
    filtered_rows = collect_rows(QualityRules().filter(docs).orderBy("doc_id"))
    assert [row["text"] for row in filtered_rows] == texts[12:]
    corpus.assert_conflicting_columns_preserved(rows + filtered_rows)


def test_handles_empty_input(spark):
    assert collect_rows(QualityRules().assess(make_documents_df(spark, []))) == []
