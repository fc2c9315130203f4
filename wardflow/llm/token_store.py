"""Token id storage, compressed per document to allow random access.

Short documents compress poorly on their own, so all documents share one zstandard dictionary. Directory layout::

    dictionary.zstd     trained on the serialized token ids of a sample of documents
    part-*.ids          the magic bytes, the dictionary's SHA-256, then one zstandard frame per document
    index/              Parquet: each document's doc_id, frame location (file, offset, length) and token count
    manifest.json       the dictionary's SHA-256, the token id dtype, and the token count of each part

A frame holds a document's token ids as little-endian unsigned integers. Documents are sorted by ``doc_id`` across
parts. The manifest is written last, so a store without one is incomplete. Each task attempt writes a uniquely named
file and only files listed in the index are read, so orphaned files from a lost executor are ignored.
"""

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm.arrays import (
    append_to_each,
    to_binary_array,
    to_list_array,
    unpack_bytes,
    lengths_to_offsets,
    run_offsets,
    unpack_lists,
)
from wardflow.llm.batches import (
    MAX_BATCH_BYTES,
    slice_by_size,
    rebatch_texts,
    sanitize_text,
)
from wardflow.llm.columns import array_literal, find_range_index, deterministic_uniform
from wardflow.llm.word_encoder import WordEncoder, supports_per_word_encoding
from wardflow.operators.partitioning import spread
from wardflow.sources.filesystem import Location

_MAGIC = b"WFIDS\x00\x00\x01"
_INDEX_SCHEMA = "doc_id bigint, part int, file string, offset bigint, length bigint, tokens_before bigint, tokens bigint"

_MAX_BATCH_BYTES = 4 * MAX_BATCH_BYTES
# Minimum number of documents needed to train a dictionary.
_MIN_SAMPLES = 16


class TokenStore:
    """A fully written token store in ``folder``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder).uri
        self.manifest = json.loads(
            Location(spark, f"{self._folder}/manifest.json").read_text()
        )
        fs, root = _resolve_filesystem(self._folder)
        with fs.open_input_file(f"{root}/dictionary.zstd") as stream:
            self._dictionary = stream.read()
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"The dictionary in {folder} is not the one that the store was written with."
            )

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        folder: str,
        tokenizer_path: str | Path,
        end_id: int,
        *,
        parts: int | None = None,
        sample_documents: int = 1000,
        short_document_bytes: int = 2**14,
        dictionary_bytes: int = 2**16,
        level: int = 3,
    ) -> "TokenStore":
        """Tokenize the full ``text`` of each ``doc_id``, append ``end_id``, and write the ids to an empty ``folder``.

        The dictionary is trained on a uniform sample of at most ``sample_documents`` full texts. Only texts of up to
        ``short_document_bytes`` are sampled, since those benefit from it; if there are none, the dictionary is empty.
        Only compressed frames are shuffled, into ``parts`` ranges of ``doc_id`` (default: the session's shuffle
        partition count).

        A null or empty text yields only ``end_id``. Every row is stored, including duplicates; null ``doc_id`` values
        sort first, and ties are ordered deterministically. Other columns are ignored. Empty input gives an empty store.
        """
        spark = docs_df.sparkSession
        location = Location(spark, folder)
        if location.names():
            raise FileExistsError(f"{folder} is not empty.")
        docs_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        id_type = (
            "<u2"
            if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
            < 2**16
            else "<u4"
        )
        serialize = _make_serializer(tokenizer_json, end_id, id_type)

        row_count, range_bounds = _id_quantiles(
            docs_df, parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        sample = _sample_texts(
            docs_df, row_count, sample_documents, short_document_bytes
        )
        dictionary = _train_dictionary(serialize([sample]), dictionary_bytes, level)
        fs, root = _resolve_filesystem(location.uri)
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/dictionary.zstd", compression=None
        ) as stream:
            stream.write(dictionary)

        (
            spread(docs_df)
            .select(
                "doc_id",
                _compress_to_frame(serialize, dictionary, level).alias("frame"),
            )
            .withColumn(
                "part", find_range_index(F.col("doc_id"), range_bounds, "bigint")
            )
            .repartitionById(len(range_bounds) + 1, "part")
            .sortWithinPartitions("doc_id", "frame")
            .mapInArrow(
                _make_part_writer(
                    location.uri, _make_header(dictionary), np.dtype(id_type).itemsize
                ),
                _INDEX_SCHEMA,
            )
            .write.parquet(f"{location.uri}/index")
        )
        tokens_by_part = dict(
            _read_index(spark, location.uri).groupBy("part").sum("tokens").collect()
        )
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
            "id_type": id_type,
            "end_id": end_id,
            "part_tokens": [
                tokens_by_part.get(part, 0) for part in range(len(range_bounds) + 1)
            ],
        }
        (location / "manifest.json").create_text(json.dumps(manifest))
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return each document's frame location and ``start``, the token count of all preceding documents."""
        part_starts = array_literal(
            lengths_to_offsets(self.manifest["part_tokens"]).tolist(), "bigint"
        )
        start = F.get(part_starts, "part") + F.col("tokens_before")
        return _read_index(self._spark, self._folder).withColumn("start", start)

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the documents whose index rows match ``condition``.

        Only the matching frames are fetched, and adjacent frames are coalesced into a single read.
        """
        read_ids_udf = F.arrow_udf(
            _make_frame_reader(
                self._folder, self._dictionary, self.manifest["id_type"]
            ),
            "array<int>",
        )
        # The index is far smaller than the frames, so its input splits would give too little parallelism.
        matched_df = (
            self.index()
            .where(condition)
            .repartitionById(len(self.manifest["part_tokens"]), "part")
        )
        sorted_df = matched_df.sortWithinPartitions("offset")
        return sorted_df.select(
            "doc_id",
            "start",
            read_ids_udf(F.struct("file", "offset", "length")).alias("ids"),
        )


_Serializer = Callable[[Iterable[pa.Array]], Iterator[pa.Array]]


def _make_serializer(tokenizer_json: str, end_id: int, id_type: str) -> _Serializer:
    by_word = supports_per_word_encoding(tokenizer_json)

    def serialize(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        # Spark gives each task one core, but tokenizers would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for texts in rebatch_texts(
            batches, _MAX_BATCH_BYTES if by_word else MAX_BATCH_BYTES
        ):
            encoder = encoder or WordEncoder(tokenizer_json, by_word)
            ids, offsets = unpack_lists(append_to_each(encoder.encode(texts), end_id))
            packed_ids = ids.astype(id_type)
            yield to_binary_array(
                packed_ids.view(np.uint8), offsets * packed_ids.itemsize
            ).cast(pa.binary())

    return serialize


def _id_quantiles(docs_df: DataFrame, parts: int) -> tuple[int, list[int]]:
    probabilities = array_literal([part / parts for part in range(parts)], "double")
    row_count, quantiles = docs_df.agg(
        F.count("*"), F.percentile_approx("doc_id", probabilities, 20 * parts)
    ).first()
    return row_count, sorted(set(quantiles or []))[1:]


def _sample_texts(
    docs_df: DataFrame, row_count: int, sample_size: int, max_bytes: int
) -> pa.Array:
    """Sample at most ``sample_size`` texts of up to ``max_bytes``. Longer texts gain little from a dictionary."""
    sampled_df = docs_df.withColumn("draw", deterministic_uniform("doc_id")).where(
        F.col("draw") * row_count < 2 * sample_size
    )
    short_df = sampled_df.where(F.octet_length("text") <= max_bytes).select(
        "draw", sanitize_text("text").alias("text")
    )
    return pa.array(
        [row.text for row in short_df.orderBy("draw", "text").take(sample_size)],
        pa.string(),
    )


def _train_dictionary(
    batches: Iterator[pa.Array], dictionary_bytes: int, level: int
) -> bytes:
    """Train a zstandard dictionary, or use the samples as a raw-content dictionary if there is too little data."""
    samples = [sample for batch in batches for sample in batch.to_pylist()]
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) <= dictionary_bytes:
        return b"".join(samples)[:dictionary_bytes]
    return zstandard.train_dictionary(dictionary_bytes, samples, level=level).as_bytes()


def _compress_to_frame(serialize: _Serializer, dictionary: bytes, level: int) -> Column:
    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )
        for documents in serialize(batches):
            yield pa.array(
                map(compressor.compress, documents.to_numpy(zero_copy_only=False)),
                pa.binary(),
            )

    return F.arrow_udf(compress, "binary")(sanitize_text("text"))


def _make_part_writer(folder: str, header: bytes, bytes_per_id: int) -> Callable:
    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = _resolve_filesystem(folder)
        file_name = f"part-{first_batch['part'][0].as_py():06d}-{uuid.uuid4().hex}.ids"
        tokens_written = 0
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            stream.write(header)
            for batch in chain([first_batch], batches):
                data, offsets = unpack_bytes(batch["frame"])
                token_counts = (
                    np.array(
                        [
                            zstandard.frame_content_size(data[a:b])
                            for a, b in pairwise(offsets)
                        ]
                    )
                    // bytes_per_id
                )
                index_entries = {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": stream.tell() + offsets[:-1],
                    "length": np.diff(offsets),
                    "tokens_before": tokens_written
                    + lengths_to_offsets(token_counts)[:-1],
                    "tokens": token_counts,
                }
                stream.write(data)
                tokens_written += token_counts.sum()
                yield pa.record_batch(index_entries)

    return write_part


def _make_frame_reader(folder: str, dictionary: bytes, id_type: str) -> Callable:
    header = _make_header(dictionary)

    def read_frames(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = _resolve_filesystem(folder)
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for frame_locations in batches:
            for file_name, start, lengths in _coalesce_read_ranges(frame_locations):
                with fs.open_input_file(f"{root}/{file_name}") as stream:
                    if stream.read(len(header)) != header:
                        raise ValueError(
                            f"{file_name} was not written with the dictionary of {folder}."
                        )
                    data = memoryview(stream.read_at(lengths.sum(), start))
                documents = [
                    decompress(data[a:b])
                    for a, b in pairwise(lengths_to_offsets(lengths))
                ]
                ids = np.frombuffer(b"".join(documents), id_type)
                yield to_list_array(
                    ids.astype(np.int32),
                    lengths_to_offsets(list(map(len, documents))) // ids.itemsize,
                )

    return read_frames


def _coalesce_read_ranges(
    frame_locations: pa.StructArray,
) -> Iterator[tuple[str, int, np.ndarray]]:
    """Group contiguous frames into size-bounded reads, yielding ``(file name, start offset, frame lengths)``."""
    file_names = frame_locations.field("file").dictionary_encode()
    offsets = frame_locations.field("offset").to_numpy()
    lengths = frame_locations.field("length").to_numpy()
    for start, end in pairwise(
        run_offsets(
            file_names.indices.to_numpy(), offsets - lengths_to_offsets(lengths)[:-1]
        )
    ):
        for row_slice in slice_by_size(lengths[start:end], _MAX_BATCH_BYTES):
            yield file_names[start].as_py(), offsets[start:end][row_slice][0], lengths[
                start:end
            ][row_slice]


def _make_header(dictionary: bytes) -> bytes:
    return _MAGIC + hashlib.sha256(dictionary).digest()


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe=":/@"))
