"""Detect schema drift in a publisher's CSV headers."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.ordering import with_previous_row
from wardflow.plans.acquire.coverage import with_file_month
from wardflow.plans.ingest.load import read_landed_files
from wardflow.plans.ingest.records import with_header
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse


def header_changes(files: DataFrame) -> DataFrame:
    """Return files whose header differs from the feed's previous file, with the added and removed column names.

    Files are compared in month order. Both lists are empty if columns were only reordered or duplicated.
    """
    sort_columns = ["period_date", "landed_at", "file_id"]
    dated_files = with_file_month(files).where("period_date IS NOT NULL")
    headers = materialize(
        with_header(dated_files)
        .where("header IS NOT NULL")
        .select("feed_id", *sort_columns, "header")
    )
    return (
        with_previous_row(headers, ["feed_id"], sort_columns, "file_id", "header")
        .where("header != previous.header")
        .selectExpr(
            "file_id",
            "feed_id",
            "period_date",
            "previous.file_id AS previous_file_id",
            "sort_array(array_except(header, previous.header)) AS added",
            "sort_array(array_except(previous.header, header)) AS removed",
        )
    )


def detect_header_drift(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    csv_folder: str | None = None
) -> DataFrame:
    """Report each change in a feed's CSV header.

    The load ignores unknown columns, so a renamed column would silently become null. Returns one row
    per file whose header differs from that of the previous file.
    """
    return header_changes(read_landed_files(spark, data_dir, csv_folder))
