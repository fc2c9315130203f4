"""Landing zone I/O for each feed's raw CSV files, stored as published.

Executors write, list and read files through PyArrow. Spark's file source is unsuitable because it skips empty files
and names starting with ``_`` or a dot, and fails on names containing a colon. Publishers produce all of these.
"""

import sys
import uuid
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardflow.errors import MissingInputError
from wardflow.sources.filesystem import Location
from wardflow.sources.scratch import materialize_and_aggregate

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files are staged here and then moved, so even a killed task cannot leave a partial file in a feed's folder.
_STAGING_DIR = ".incoming"
# Invalid file names are replaced by their hash, and the original is saved in a sidecar file with this suffix.
_MAX_NAME_BYTES = 255
_HASHED = "sha256-"
_NAME_RECORD = ".name"

_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 16 * 2**20
_LISTING_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "file_name": pa.string(),
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_us": pa.int64(),
    }
)


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.csv`` files into a DataFrame with the schema of the ``landed_files`` table.

    Raises ``MissingInputError`` if there are none, so that a wrong path cannot empty downstream tables.
    """
    files_df, file_count = read_listed_files(list_csv_folder(spark, folder), folder)
    if not file_count:
        raise MissingInputError(f"There are no CSV files in {folder}.")
    return files_df.select("file_id", "feed_id", "file_name", "landed_at", "csv_text")


def list_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List CSV files with ``list_landed``, treating ``folder`` as both the landing root and a single feed."""
    feed_id = F.xxhash64(F.lit(Location(spark, folder).uri))
    feed_df = spark.range(1, numPartitions=1).select(
        feed_id.alias("feed_id"), F.lit("").alias("directory")
    )
    return list_landed(feed_df, folder)


def list_landed(directories_df: DataFrame, root: str) -> DataFrame:
    """List the ``*.csv`` files in the ``directory`` of each ``feed_id`` under ``root``, without reading them.

    Each row has the published ``file_name``, the ``path`` relative to the root, ``size_bytes`` and ``landed_at``.
    ``file_id`` is a hash of the file's location, so it is stable unless the file moves.
    """
    root_uri = Location(directories_df.sparkSession, root).uri

    def list_feed_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _open(root_uri)
        for feed in (row for batch in batches for row in batch.to_pylist()):
            files = [
                {"feed_id": feed["feed_id"], **file}
                for file in _list_csv_files(filesystem, feed["directory"])
            ]
            yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)

    listing_df = directories_df.mapInArrow(
        list_feed_files, from_arrow_schema(_LISTING_SCHEMA)
    )
    derived_columns = {
        "file_id": F.xxhash64(F.lit(root_uri), "path"),
        "landed_at": F.timestamp_micros("modified_us"),
    }
    return listing_df.withColumns(derived_columns).drop("modified_us")


def read_listed_files(listing_df: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Return ``list_landed`` rows with ``csv_text`` added, and the file count. Files are spread evenly across tasks."""
    spark = listing_df.sparkSession
    root_uri = Location(spark, root).uri
    listing_df, file_count, total_bytes = materialize_and_aggregate(
        listing_df, F.count("*"), F.sum("size_bytes")
    )
    template_df = listing_df.withColumn("csv_text", F.lit(None).cast("binary"))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _open(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(_read_bytes(filesystem, path))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "csv_text", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_partitions = min(
        file_count,
        max(
            spark.sparkContext.defaultParallelism, (total_bytes or 0) // _BYTES_PER_TASK
        ),
    )
    files_df = (
        listing_df.repartition(num_partitions).mapInArrow(
            read_files, template_df.schema
        )
        if file_count
        else template_df.limit(0)
    )
    return (
        files_df.withColumn("csv_text", F.expr("make_valid_utf8(string(csv_text))")),
        file_count,
    )


def escape_directory_name(folder_column: str) -> Column:
    """Escape a feed's folder name to prevent path traversal outside the landing root."""
    return _safe_file_name(
        F.expr(
            f"regexp_replace(replace(replace({folder_column}, '%', '%25'), '/', '%2F'), '^[.]', '%2E')"
        )
    )


def land_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each non-null ``csv_text`` to ``<root>/<directory>/<file_name>`` when the result is evaluated.

    The result replaces ``csv_text`` with ``landed_at``, which is null if nothing was written. Writes are
    atomic and idempotent, so tasks are safe to retry.
    """
    root_uri = Location(files_df.sparkSession, root).uri
    input_columns = ["directory", "stored_name", "file_name", "csv_text"]
    output_schema = (
        files_df.drop("csv_text")
        .withColumn("landed_at", F.lit(None).cast("bigint"))
        .schema
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = _open(root_uri)
        filesystem.create_dir(_STAGING_DIR)
        for batch in batches:
            timestamps = [
                _land_file(filesystem, *row)
                for row in zip(*(batch[name].to_pylist() for name in input_columns))
            ]
            metadata_batch = batch.drop_columns(["csv_text", "stored_name"])
            yield metadata_batch.append_column(
                "landed_at", pa.array(timestamps, pa.int64())
            )

    content = F.col("csv_text").cast("binary")
    stored_name = _safe_file_name(F.col("file_name"))
    prepared_df = files_df.withColumns(
        {"csv_text": content, "stored_name": stored_name}
    )
    return prepared_df.mapInArrow(write_files, output_schema).withColumn(
        "landed_at", F.timestamp_micros("landed_at")
    )


def _safe_file_name(name: Column) -> Column:
    is_valid = (
        F.octet_length(name).between(1, _MAX_NAME_BYTES)
        & ~name.contains("\0")
        & ~name.startswith(_HASHED)
    )
    hashed_name = F.concat(
        F.lit(_HASHED), F.sha2(name, 256), F.regexp_extract(name, r"(?i)\.csv\z", 0)
    )
    return F.when(is_valid, name).otherwise(hashed_name)


def _open(uri: str) -> fs.FileSystem:
    filesystem, base_path = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://"), safe=":/@")
    )
    return fs.SubTreeFileSystem(base_path, filesystem)


def _list_csv_files(filesystem: fs.FileSystem, directory: str) -> Iterator[dict]:
    entries = filesystem.get_file_info(fs.FileSelector(directory, allow_not_found=True))
    paths = {entry.path for entry in entries}
    for entry in entries:
        if entry.is_file and entry.path.endswith(".csv"):
            is_hashed = (
                entry.base_name.startswith(_HASHED)
                and entry.path + _NAME_RECORD in paths
            )
            file_name = (
                _read_bytes(filesystem, entry.path + _NAME_RECORD).decode()
                if is_hashed
                else entry.base_name
            )
            modified_us = entry.mtime_ns // 1000
            yield {
                "file_name": file_name,
                "path": entry.path,
                "size_bytes": entry.size,
                "modified_us": modified_us,
            }


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _land_file(
    filesystem: fs.FileSystem,
    directory: str,
    stored_name: str,
    file_name: str,
    content: bytes | None,
) -> int | None:
    if content is None:
        return None
    path = f"{directory}/{stored_name}"
    filesystem.create_dir(directory)
    if stored_name != file_name:
        _write(filesystem, path + _NAME_RECORD, file_name.encode())
    _write(filesystem, path, content)
    return filesystem.get_file_info(path).mtime_ns // 1000


def _write(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    temp_path = f"{_STAGING_DIR}/{uuid.uuid4().hex}.part"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
