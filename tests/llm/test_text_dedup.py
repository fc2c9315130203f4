import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    collect_rows,
    words_of,
)
from wardflow.llm import text_dedup
from wardflow.llm.bagminhash import build_shingle_bags, compute_signatures
from wardflow.llm.queries import find_near_duplicate_documents
from wardflow.llm.text_dedup import TextDeduplicator
from wardflow.llm.tiles import plan_tiles


def reference_class_ids(texts: list[str | None]) -> list[int]:
    bags = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)))
        for w in map(words_of, texts)
    ]
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for i, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(i)
    for shingle, postings in inverted_index.items():
        overlaps.update(
            {
                (a, b): min(bags[a][shingle], bags[b][shingle])
                for a, b in combinations(postings, 2)
            }
        )
    sizes = [bag.total() for bag in bags]
    edges = (
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap)
    )
    return corpus.reference_component_ids(len(texts), edges)


def collect_class_ids(deduplicator: TextDeduplicator, docs) -> list[int]:
    return [
        row["class_id"]
        for row in collect_rows(deduplicator.mark(docs).orderBy("doc_id"))
    ]


@pytest.mark.parametrize(
    "first, second",
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 7, "b": 1}, {"a": 5, "b": 4, "c": 2}),
        ({"a": 1000, "b": 90}, {"a": 613, "b": 200}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(first, second):
    first, second = Counter(first), Counter(second)
    first_sig, second_sig = compute_signatures(
        build_shingle_bags(
            pa.array([" ".join(bag.elements()) for bag in (first, second)]), 1
        ),
        20_000,
    )
    assert np.mean(first_sig == second_sig) == pytest.approx(
        (first & second).total() / (first | second).total(), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "one", "la " * 5000, prose(1, 40) * 3, prose(2, 40_000)]
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 125),
        unbatched_signatures,
    )


def test_sample_documents_match_brute_force(spark, small_data):
    docs = sorted(
        corpus.read_table_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        docs[i]["doc_id"] for i in reference_class_ids([row["text"] for row in docs])
    ]
    actual = collect_rows(
        find_near_duplicate_documents(spark, small_data).orderBy("doc_id")
    )
    assert actual == [
        {"doc_id": d["doc_id"], "class_id": c, "kept": c == d["doc_id"]}
        for d, c in zip(docs, expected)
    ]


def test_handles_dense_clusters_chains_and_threshold_pairs_when_buckets_exceed_chunk_size(
    spark,
):
    rng = random.Random(0)
    base = prose(1, 150)
    chain = prose(2, 200)
    borderline = prose(3, 49)
    phrase = prose(4, 10) + " "
    texts = [
        replace_words(
            base, *rng.sample(range(150), rng.randint(1, 5)), mark=rng.choice("xy")
        )
        for _ in range(150)
    ]
    texts += [replace_words(chain, *range(0, 18 * step, 6)) for step in range(11)]
    texts += [
        borderline,
        replace_words(borderline, 20),
        replace_words(borderline, 30, 48),
        phrase * 3,
        phrase * 9,
    ]
    actual = collect_class_ids(
        TextDeduplicator(chunk_texts=12), make_documents_df(spark, texts)
    )
    assert actual == reference_class_ids(texts)
    assert actual[150:] == [150] * 11 + [161, 161, 163, 164, 165]


def test_avoids_cross_chunk_comparisons_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    tile_plans = []
    monkeypatch.setattr(
        text_dedup,
        "plan_tiles",
        lambda *args: tile_plans.append(plan_tiles(*args)) or tile_plans[0],
    )
    base, passage = prose(1, 200), prose(2, 100)
    texts = [f"{base} {n}" for n in range(300)] + [
        f"{passage} {prose(10 + n, 30)}" for n in range(300)
    ]
    assert collect_class_ids(
        TextDeduplicator(chunk_texts=10), make_documents_df(spark, texts)
    ) == [0] * 300 + list(range(300, 600))
    assert tile_plans[0].count() < 100


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two\nwords",
        long_text,
        replace_words(long_text, 7),
        "twice",
        "twice",
        "one",
        "no id",
        "no id",
    ]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=[*range(12), 50, 50, None, None, None],
        lang=[None] * len(texts),
    )
    docs = corpus.with_conflicting_columns(docs)
    marked_rows = collect_rows(TextDeduplicator().mark(docs))
    duplicates = Counter(
        (row["doc_id"], row["class_id"]) for row in marked_rows if not row["kept"]
    )
    assert duplicates == Counter([(1, 0), (2, 0), (9, 4), (11, 10), (None, 3)])
    deduplicated_rows = collect_rows(TextDeduplicator().filter(docs))
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [0, 3, 4, 5, 6, 7, 8, 10, 50, None]
    )
    assert list(deduplicated_rows[0]) == docs.columns
    corpus.assert_conflicting_columns_preserved(marked_rows + deduplicated_rows)


def test_handles_empty_input(spark):
    assert collect_class_ids(TextDeduplicator(), make_documents_df(spark, [])) == []
