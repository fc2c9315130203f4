"""Detect duplicate and outdated files, which the download misses because it only compares file names.

Files are compared by content hash, so their text is read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import csv_text
from wardflow.functions.urls import last_segment
from wardflow.operators.joins import lookup_join
from wardflow.operators.versions import get_latest_records
from wardflow.plans.acquire.coverage import with_file_month
from wardflow.plans.ingest.records import is_csv_file
from wardflow.sources.scratch import materialize
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse


def _content_hash() -> Column:
    return F.sha2(csv_text.normalize_text(F.expr("coalesce(csv_text, '')")), 256).alias(
        "digest"
    )


def copied_files(files: DataFrame) -> DataFrame:
    """Return monthly files that duplicate the content of an earlier file in their feed, each with its original."""
    content_key = ["feed_id", "digest"]
    monthly_files = with_file_month(files).where("period_date IS NOT NULL")
    digests = materialize(
        monthly_files.select(
            "file_id",
            "feed_id",
            "file_name",
            "period_date",
            "landed_at",
            _content_hash(),
        )
    )
    originals = (
        digests.groupBy(*content_key)
        .agg(
            F.expr("min(struct(landed_at, file_id, file_name)) AS original"),
            F.count("*").alias("files"),
        )
        .where("files > 1")
    )
    return (
        lookup_join(digests, originals, content_key)
        .where("file_id != original.file_id")
        .selectExpr(
            "file_id",
            "feed_id",
            "file_name",
            "period_date",
            "original.file_id AS original_file_id",
            "original.file_name AS original_file_name",
        )
    )


def outdated_files(files: DataFrame, captures: DataFrame) -> DataFrame:
    """Return landed files whose content differs from the latest successful response for that feed and file name."""
    key_cols = ["feed_id", "file_name"]
    order_cols = ["fetched_at", "capture_id"]
    size_bytes = F.expr("bigint(coalesce(octet_length(csv_text), 0))")
    responses = captures.where("http_status = 200").select(
        "feed_id",
        last_segment("url").alias("file_name"),
        *order_cols,
        F.col("url").alias("csv_url"),
        size_bytes.alias("published_bytes"),
        _content_hash().alias("published_digest"),
    )
    landed_files = files.where(is_csv_file()).select(
        "file_id",
        *key_cols,
        "landed_at",
        size_bytes.alias("landed_bytes"),
        _content_hash(),
    )
    return (
        landed_files.join(get_latest_records(responses, key_cols, order_cols), key_cols)
        .where("digest IS DISTINCT FROM published_digest")
        .select(
            "file_id",
            *key_cols,
            "csv_url",
            "landed_at",
            "fetched_at",
            "landed_bytes",
            "published_bytes",
        )
    )


def find_copied_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find landed files duplicated under another name, which double-count their month.

    Returns one row per duplicate. The comparison ignores byte order marks and line endings.
    """
    return copied_files(read_table(spark, data_dir, "landed_files"))


def find_outdated_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find landed files that differ from the published version.

    The download skips file names that have already landed, so a file that was truncated or revised in place is
    never refreshed. Returns one row per outdated file, with the sizes and timestamps of both versions.
    """
    return outdated_files(
        read_table(spark, data_dir, "landed_files"),
        read_table(spark, data_dir, "site_files"),
    )
