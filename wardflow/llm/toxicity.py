"""Toxicity scoring with a subword model trained on a bounded sample of labelled documents."""

import pickle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    MAX_BATCH_BYTES,
    map_texts,
    release_memory,
    sanitize_text,
)
from wardflow.llm.subword_model import SubwordModel, Training

TOXICITY_THRESHOLD = 0.5

# Larger batches have a higher share of repeated words, whose n-grams are hashed only once.
_MAX_BATCH_BYTES = 4 * MAX_BATCH_BYTES


def is_held_out(id_column: str, num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold used to measure accuracy. False for a null id."""
    return F.coalesce(
        F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds == 0,
        F.lit(False),
    )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    documents_per_class: int = 4000,
    bytes_per_class: int = 12 * 2**20,
    bytes_per_document: int = 2**20,
    training: Training = Training(),
) -> SubwordModel:
    """Train a model to predict ``toxic`` in ``labels_df`` from ``text`` in ``docs_df``, joined on ``doc_id``.

    Each class contributes at most ``documents_per_class`` full texts, totalling at most ``bytes_per_class``, so the
    classes are balanced given enough labels. Documents are sampled by id hash and the model is fitted in a single task.
    Texts over ``bytes_per_document`` would dominate their class, so they are excluded from training, but they are
    still scored in full.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. A document with duplicate
    labels is toxic if any of them is, and texts that share an id are deduplicated to the first in sort order. With no
    toxic examples, the model flags nothing.
    """
    valid_labels_df = labels_df.where(F.col("toxic").cast("int").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int")
    )
    valid_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs_df.select("doc_id"), "doc_id", "semi")
    )
    sample_order = (F.xxhash64("doc_id"), "doc_id")
    non_toxic_df, toxic_df = (
        valid_labels_df.where(F.col("toxic") == label)
        .orderBy(*sample_order)
        .limit(documents_per_class)
        for label in (0, 1)
    )
    sample_df = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(non_toxic_df.union(toxic_df)), "doc_id")
        .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= bytes_per_document)
        .groupBy("doc_id", "toxic")
        .agg(F.min(sanitize_text("text")).alias("text"))
        .withColumn(
            "bytes",
            F.sum(F.octet_length("text")).over(
                Window.partitionBy("toxic").orderBy(*sample_order)
            ),
        )
        .where(F.col("bytes") <= bytes_per_class)
    )

    def fit(examples: pa.Table) -> pa.Table:
        sort_indices = examples["doc_id"].to_numpy().argsort()
        model = training.fit(
            examples["text"].take(sort_indices).combine_chunks(),
            examples["toxic"].to_numpy()[sort_indices],
        )
        release_memory()
        return pa.table({"arrays": [pickle.dumps(vars(model))]})

    model_rows = sample_df.groupBy().applyInArrow(fit, "arrays binary").collect()
    if not model_rows:
        return training.fit(
            pa.array([], pa.string()), pa.array([], pa.int32()).to_numpy()
        )
    return SubwordModel(**pickle.loads(model_rows[0].arrays))


def toxicity_score(text: Column | str, model: SubwordModel) -> Column:
    """Return the probability that the full text is toxic. A null or empty text gets the model's baseline score."""
    return map_texts(
        lambda texts: pa.array(model.score(texts)), text, "double", _MAX_BATCH_BYTES
    )
