"""Schemas and readers for the input tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.errors import MissingInputError
from wardflow.schema import RAW_MEASURES, TEXT_HEADERS
from wardflow.sources.filesystem import Location

_CAPTURE_SCHEMA = "capture_id bigint, feed_id bigint, url string, fetched_at timestamp, http_status int"

SCHEMAS = {
    "ae_returns": ", ".join(
        ["row_id bigint, feed_id bigint, release_id bigint, landed_at timestamp"]
        + [f"{name} string" for name in TEXT_HEADERS]
        + [f"{name} bigint" for name in RAW_MEASURES]
    ),
    "feeds": "feed_id bigint, folder string, index_url string, from_year int, to_year int, all_years boolean",
    "landed_files": "file_id bigint, feed_id bigint, file_name string, landed_at timestamp, csv_text string",
    "site_pages": f"{_CAPTURE_SCHEMA}, html string",
    "site_files": f"{_CAPTURE_SCHEMA}, csv_text string",
    "dashboard_states": (
        "state_id bigint, regions array<string>, trusts array<string>, "
        "from_date date, until_date date, picked_month date, picked_in string"
    ),
}

# Cap the micro-batch size. Raise maxFileAge because by default Spark skips files over a week older than the newest.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{_require_data_dir(data_dir, name)}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS)
    path = f"{_require_data_dir(data_dir, name)}/{name}.parquet"
    # The streaming file source only accepts a single file through a glob pattern.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if Location(spark, path).is_file() else path
    )


def _require_data_dir(data_dir: str | None, name: str) -> str:
    if data_dir is None:
        raise MissingInputError(
            f"This job needs a data folder that holds the table {name}."
        )
    return data_dir
