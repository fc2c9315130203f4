"""Queries that run each operator on its full table with production settings, called as ``query(spark, data_dir)``."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.arrays import unpack_lists
from wardflow.llm.columns import word_count
from wardflow.llm.embedding_dedup import EmbeddingDeduplicator
from wardflow.llm.language_model import StupidBackoff
from wardflow.llm.main_text import extract_main_text
from wardflow.llm.mixing import Mixture, cyclic_weights
from wardflow.llm.pieces import PieceTokenizer
from wardflow.llm.quality import QualityRules
from wardflow.llm.sharding import assign_shards, text_key, text_size
from wardflow.llm.subword_model import SubwordModel
from wardflow.llm.tables import read_corpus_table, resolve_tokenizer_path
from wardflow.llm.text_dedup import TextDeduplicator
from wardflow.llm.token_store import TokenStore
from wardflow.llm.toxicity import (
    TOXICITY_THRESHOLD,
    is_held_out,
    toxicity_score,
    train_toxicity_model,
)
from wardflow.operators.joins import lookup_join
from wardflow.operators.partitioning import spread
from wardflow.sources.scratch import materialize, create_scratch_folder

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, and include a checksum of each text."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    records_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text_key().alias("key"),
        text_size().alias("size"),
        checksum.alias("text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(records_df), SHARDS, key=F.col("key"), size=F.col("size")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def score_documents_by_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Stupid Backoff score from the trigram counts of all other documents."""
    return StupidBackoff().score(
        spread(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    )


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.9."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return EmbeddingDeduplicator().mark(embeddings_df).drop("embedding")


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the representative of each cluster."""
    docs_df = spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return TextDeduplicator().mark(docs_df).drop("text")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = spread(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    texts_df = pages_df.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and decoded text."""
    docs_df = spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encode_and_decode(docs_df, tokenizer_dir).drop("ids")


def encode_and_decode(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's SentencePiece ``ids``, with digests for verifying the ids and the decoded text."""
    tokenizer = PieceTokenizer(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = docs_df.select(
        "doc_id", tokenizer.round_trip("text").alias("both")
    ).select("doc_id", "both.*")
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets, token counts and checksums."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    store = TokenStore.write(
        docs_df, create_scratch_folder(spark, "tokens"), tokenizer_path, END_ID
    )

    def compute_token_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, offsets = unpack_lists(batch)
            checksums = [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ]
            yield pa.StructArray.from_arrays(
                [offsets[1:] - offsets[:-1], checksums], ["n_tokens", "ids_crc32"]
            )

    token_stats = F.arrow_udf(compute_token_stats, "n_tokens bigint, ids_crc32 bigint")(
        "ids"
    )
    return (
        store.read()
        .withColumn("described", token_stats)
        .select("doc_id", "start", "described.*")
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics, then apply the base rules and the per-source outlier check."""
    docs_df = spread(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return (
        QualityRules()
        .assess(docs_df)
        .select("doc_id", *count_columns, "base_failed", "kept", "distance")
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs_df = spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    score = toxicity_score("text", build_toxicity_model(spark, data_dir))
    scored_df = docs_df.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out("doc_id")
    )
    return train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and count the words sampled from each row, including repeats."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixture = Mixture(
        sizes_df,
        cyclic_weights(SOURCE_WEIGHTS),
        size=F.col("size"),
        identity=["doc_id"],
        shards=SHARDS,
    )
    # Rows with the same id and source are sampled together in every epoch up to their last, so max(epoch) + 1 times.
    draws_df = (
        mixture.draw()
        .groupBy("doc_id", "source")
        .agg((F.max("epoch") + 1).alias("times"), F.min("shard").alias("first_shard"))
    )
    return mixture.sources.join(
        lookup_join(sizes_df, draws_df, ["doc_id", "source"], "left")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(times, 0) AS taken",
        "source",
        "first_shard",
    )
