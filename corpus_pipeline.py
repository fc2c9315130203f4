"""Convert raw documents to token IDs: filter, deduplicate, mix sources, and tokenize.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage has the signature ``stage(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the input tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.mixing import Mixture, cyclic_weights
from wardflow.llm.quality import QualityRules
from wardflow.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    encode_and_decode,
    build_toxicity_model,
)
from wardflow.llm.tables import read_corpus_table
from wardflow.llm.text_dedup import TextDeduplicator
from wardflow.llm.toxicity import TOXICITY_THRESHOLD, toxicity_score
from wardflow.operators.partitioning import spread
from wardflow.session import start_session
from wardflow.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    round_trip_parquet,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return QualityRules().filter(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return docs.where(
        toxicity_score("text", build_toxicity_model(spark, sf_dir)) < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return TextDeduplicator().filter(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words and return the documents in training order."""
    return Mixture(docs, cyclic_weights(SOURCE_WEIGHTS), shards=SHARDS).draw(
        with_places=False
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document in the mixture as SentencePiece token IDs."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = spread(read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = round_trip_parquet(stage(spark, docs, sf_dir), spark, stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
