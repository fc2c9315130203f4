"""Access to tokenizer files and corpus tables. Each table is stored at ``<data_dir>/<name>.parquet``.

* ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``
* ``labels``: ``doc_id`` and the ``toxic`` flag, for a subset of the documents
* ``embeddings``: ``vec_id`` and the ``embedding`` array
* ``pages``: ``page_id``, ``url`` and ``html``
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardflow.errors import MissingInputError


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``. Executors never open it."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return Path(tokenizer_dir, filename)
