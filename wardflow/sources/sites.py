"""Sources for publisher websites, either fetched over HTTP or replayed from recorded captures.

Both take a DataFrame of ``feed_id`` and ``url`` and return captures with the columns of ``site_pages`` or
``site_files``. At most one capture is returned per file.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.versions import get_latest_records
from wardflow.sources.http_client import HttpClient
from wardflow.sources.scratch import materialize
from wardflow.sources.tables import read_table

_URL_KEY_COLUMNS = ["feed_id", "url"]


class SiteSource(Protocol):
    def pages(self, urls_df: DataFrame) -> DataFrame: ...

    def files(self, urls_df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class RecordedSiteSource:
    """Replays captures from the ``site_pages`` and ``site_files`` tables."""

    spark: SparkSession
    data_dir: str

    def pages(self, urls_df: DataFrame) -> DataFrame:
        return lookup_join(
            read_table(self.spark, self.data_dir, "site_pages"),
            urls_df,
            _URL_KEY_COLUMNS,
            "left_semi",
        )

    def files(self, urls_df: DataFrame) -> DataFrame:
        """Return the latest successful capture of each file, selected without scanning response bodies."""
        captures_df = read_table(self.spark, self.data_dir, "site_files").where(
            "http_status = 200"
        )
        order_columns = ["fetched_at", "capture_id"]
        candidates_df = lookup_join(
            captures_df.select(*_URL_KEY_COLUMNS, *order_columns),
            urls_df,
            _URL_KEY_COLUMNS,
            "left_semi",
        )
        return LookupTable(
            get_latest_records(candidates_df, _URL_KEY_COLUMNS, order_columns).select(
                "capture_id"
            )
        ).join(captures_df, "left_semi")


@dataclass(frozen=True)
class LiveSiteSource:
    """Fetches URLs on executors, with at most ``connections_per_host`` concurrent requests per host cluster-wide."""

    client: HttpClient = HttpClient()
    connections_per_host: int = 4

    def pages(self, urls_df: DataFrame) -> DataFrame:
        return (
            self._capture(urls_df)
            .withColumn("html", F.expr("make_valid_utf8(string(body))"))
            .drop("body")
        )

    def files(self, urls_df: DataFrame) -> DataFrame:
        # The cast preserves the raw bytes, so files land as published regardless of encoding.
        return (
            self._capture(urls_df)
            .withColumn("csv_text", F.col("body").cast("string"))
            .drop("body")
        )

    def _capture(self, urls_df: DataFrame) -> DataFrame:
        http_get = self.client.get

        def fetch_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, url in enumerate(batch["url"].to_pylist()):
                    status, body = http_get(url)
                    response_batch = batch.slice(row_index, 1).append_column(
                        "http_status", pa.array([status], pa.int32())
                    )
                    yield response_batch.append_column(
                        "body", pa.array([body], pa.binary())
                    )

        connection_bucket = F.pmod(F.xxhash64("url"), F.lit(self.connections_per_host))
        requests_df = urls_df.select(*_URL_KEY_COLUMNS).dropna().distinct()
        responses_df = requests_df.repartition(
            F.substring_index("url", "/", 3), connection_bucket
        ).mapInArrow(
            fetch_urls, "feed_id bigint, url string, http_status int, body binary"
        )
        # Materialize so that downstream actions don't repeat the HTTP requests.
        return materialize(
            responses_df.withColumns(
                {"capture_id": F.xxhash64(*_URL_KEY_COLUMNS), "fetched_at": F.now()}
            )
        )
