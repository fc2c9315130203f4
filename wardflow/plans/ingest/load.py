"""Load the raw table and report each file's load status."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.partitioning import spread
from wardflow.plans.ingest.records import (
    REJECT_REASONS,
    is_csv_file,
    is_record,
    validate_lines,
    parse_records,
)
from wardflow.reporting import log
from wardflow.schema import RAW_HEADERS
from wardflow.sources.landing import read_csv_folder
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse

RECORDS = "loaded_records"
RAW = "ae_data"
REJECTED_RECORDS = "quarantined_records"


def load_files(files: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the raw and quarantine tables with the records in ``files`` and return the loaded row count.

    Both are views of one table, so the files are parsed once and the two always reflect the same load.
    """
    observation = Observation()
    count_exprs = F.expr("count_if(reason IS NULL) AS loaded"), F.expr(
        "count(reason) AS rejected"
    )
    warehouse.replace(RECORDS, parse_records(files).observe(observation, *count_exprs))
    raw_columns = ", ".join(
        ["file_id", "line_no", "feed_id", "landed_at", *RAW_HEADERS]
    )
    warehouse.define_view(
        RAW, f"SELECT {raw_columns} FROM {{{RECORDS}}} WHERE reason IS NULL"
    )
    warehouse.define_view(REJECTED_RECORDS, build_quarantine_query(RECORDS))
    log.info(
        "Loaded %(loaded)d rows into the raw table and quarantined %(rejected)d.",
        observation.get,
    )
    return observation.get["loaded"]


def build_quarantine_query(records_table: str) -> str:
    """Build a query that selects the rejected rows from a table of parsed records."""
    columns = "feed_id, file_id, file_name, line_no, reason, line"
    return f"SELECT {columns} FROM {{{records_table}}} WHERE reason IS NOT NULL"


def to_returns_schema(records: DataFrame) -> DataFrame:
    """Map loaded records to the ``ae_returns`` schema, using the file as release ID and file and line as row ID."""
    return records.selectExpr(
        "struct(file_id, line_no) AS row_id",
        "feed_id",
        "file_id AS release_id",
        "landed_at",
        *RAW_HEADERS,
    )


def file_load_counts(files: DataFrame) -> DataFrame:
    """Return each file's accepted record count, rejected counts by reason, and overall ``status``."""
    lines = validate_lines(
        files.withColumn(
            "csv_text", F.when(is_csv_file(), F.col("csv_text")).otherwise("")
        )
    )
    classified_lines = lines.withColumn(
        "verdict", F.when(is_record(), F.coalesce("reason", F.lit("loaded")))
    )
    counts = classified_lines.groupBy("file_id", "feed_id", "file_name").agg(
        *(
            F.expr(f"count_if(verdict = '{outcome}') AS {outcome}")
            for outcome in ("loaded", *REJECT_REASONS)
        )
    )
    loaded_count = F.col("loaded")
    rejected_count = F.expr(" + ".join(REJECT_REASONS))
    status = (
        F.when(~is_csv_file(), "skipped")
        .when(loaded_count + rejected_count == 0, "empty")
        .when(loaded_count == 0, "rejected")
        .when(rejected_count > 0, "partial")
        .otherwise("complete")
    )
    return counts.withColumn("status", status)


def read_landed_files(
    spark: SparkSession, data_dir: str | None, csv_folder: str | None = None
) -> DataFrame:
    """Read the files to parse from ``csv_folder`` if given, otherwise from the ``landed_files`` table."""
    return (
        read_csv_folder(spark, csv_folder)
        if csv_folder
        else spread(read_table(spark, data_dir, "landed_files"))
    )


def load_raw_table(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    csv_folder: str | None = None,
) -> DataFrame:
    """Rebuild the raw table from the landed CSV files, regardless of their column layouts.

    Returns one untrimmed row per accepted line, including total rows and duplicates. Overwrites
    ``ae_data``; lines with a bad header, bad fields or a bad number go to ``quarantined_records`` instead.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    load_files(read_landed_files(spark, data_dir, csv_folder), warehouse)
    return warehouse.read(RAW).drop("landed_at")


def report_file_loads(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    csv_folder: str | None = None,
) -> DataFrame:
    """Dry-run a load to identify files that need attention.

    Returns one row per landed file, with accepted and rejected line counts and a status of ``complete``, ``partial``,
    ``rejected``, ``empty`` or ``skipped`` (based on the file name).
    """
    return file_load_counts(read_landed_files(spark, data_dir, csv_folder))
