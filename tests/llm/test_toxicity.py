import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, collect_rows
from wardflow.llm.queries import score_document_toxicity, build_toxicity_model
from wardflow.llm.subword_model import Training
from wardflow.llm.toxicity import toxicity_score, train_toxicity_model

TEXTS = [prose(n, 80) + [" nincompoop", " income", "", ""][n % 4] for n in range(200)]
LABELS = [int(n % 4 == 0) for n in range(200)]


def make_labels_df(spark, doc_ids, labels):
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "toxic": pa.array(labels, pa.int32()),
            }
        )
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = {
        row["doc_id"]: row
        for row in collect_rows(score_document_toxicity(spark, data_dir))
    }
    assert all(
        r["held_out"] == is_held_out(i) and r["predicted"] == (r["score"] >= 0.5)
        for i, r in predictions.items()
    )
    held_out = [
        row
        for row in corpus.read_table_rows(data_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]]["predicted"]) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    labels = corpus.read_table_rows(small_data, "labels")
    flipped = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    np.testing.assert_equal(
        vars(build_toxicity_model(spark, str(tmp_path))),
        vars(build_toxicity_model(spark, small_data)),
    )


def test_subword_embeddings_generalize_to_unseen_misspellings():
    model = Training().fit(pa.array(TEXTS), np.array(LABELS))
    suffixes = ["NINCOMPOOP!", "nincompooop", "nnincompoops", "income", ""]
    scores = model.score(
        pa.array([f"{prose(999, 40)} {suffix}" for suffix in suffixes])
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False, False]
    assert (
        model.embeddings.any() and (np.abs(model.weights) != 0.5).any()
    ), "both layers have moved"


def test_edge_case_rows(spark):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, TEXTS[0]]
    docs_df = corpus.with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[*range(len(texts) - 2), None, 0])
    )
    labels_df = make_labels_df(
        spark,
        [*range(200), 0, 1, 2, 200, 201, None, 777],
        [*LABELS, 0, None, 5, 0, 0, 1, 1],
    )
    model = train_toxicity_model(
        docs_df.withColumn("toxic", docs_df.text),
        corpus.with_conflicting_columns(labels_df),
    )
    text_with_toxic_suffix = prose(5, 1000) * 800 + " nincompoop" * 20_000
    scored = (
        make_documents_df(spark, [*EDGE_CASE_TEXTS, text_with_toxic_suffix])
        .select(toxicity_score("text", model))
        .collect()
    )
    assert [round(score) for score, in scored] == [0] * len(EDGE_CASE_TEXTS) + [1]


def test_oversized_examples_do_not_exhaust_class_byte_budget(spark):
    oversized_texts = [prose(n, 80) * 400 for n in range(200)]
    docs_df = make_documents_df(spark, TEXTS + oversized_texts)
    labels_df = make_labels_df(spark, range(400), LABELS + [1] * 200)
    model = train_toxicity_model(
        docs_df, labels_df, bytes_per_class=150_000, bytes_per_document=10_000
    )
    assert (model.score(pa.array(TEXTS)) >= 0.5).tolist() == LABELS


def test_model_trained_without_toxic_examples_flags_nothing(spark):
    docs_df = make_documents_df(spark, TEXTS)
    labels_df = make_labels_df(spark, range(200), LABELS)
    for model in (
        train_toxicity_model(make_documents_df(spark, []), labels_df),
        train_toxicity_model(docs_df, labels_df.where("toxic = 0")),
        train_toxicity_model(docs_df, labels_df, bytes_per_class=10),
    ):
        assert model.score(pa.array(TEXTS)).max() < 0.5
    assert (
        collect_rows(make_documents_df(spark, []).select(toxicity_score("text", model)))
        == []
    )
