"""Audit landed files for missing and duplicate months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import csv_text
from wardflow.functions.expressions import with_pushdown_barrier, let
from wardflow.functions.periods import fiscal_year, is_period_label, parse_period_label
from wardflow.plans.acquire.links import selected_years
from wardflow.plans.ingest.records import is_csv_file
from wardflow.reporting import report_findings
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize
from wardflow.sources.sites import RecordedSiteSource
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse

COVERAGE = "month_coverage"
COVERAGE_WARNINGS = "month_coverage_warnings"
FILES_WITHOUT_PERIOD = "files_without_period"


def extract_file_month(text: Column) -> Column:
    """Parse the month from the first field of the first data row, or return null. File names are unreliable."""
    label = F.substring_index(csv_text.get_line(text, 2), ",", 1)
    return let(
        label,
        lambda label: F.when(
            is_period_label(label, allow_suffix=False), parse_period_label(label)
        ),
    )


def with_file_month(files: DataFrame) -> DataFrame:
    """Filter to CSV files and add each file's month as ``period_date``."""
    return files.where(is_csv_file()).withColumn(
        "period_date", with_pushdown_barrier(extract_file_month(F.col("csv_text")))
    )


def month_coverage(years: DataFrame, file_months: DataFrame) -> DataFrame:
    """Count files per feed and month of the selected fiscal years, and flag missing or duplicate months."""
    expected_months = years.selectExpr(
        "feed_id", "fiscal_year", "explode(sequence(0, 11)) AS months"
    ).selectExpr(
        "feed_id",
        "fiscal_year",
        "add_months(make_date(fiscal_year, 4, 1), months) AS period_date",
    )
    return (
        expected_months.join(file_months, ["feed_id", "period_date"], "left")
        .groupBy("feed_id", "fiscal_year", "period_date")
        .agg(
            F.count("file_name").alias("file_count"),
            F.sort_array(F.collect_list("file_name")).alias("file_names"),
        )
        .withColumn(
            "status",
            F.expr(
                "CASE file_count WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'duplicate' END"
            ),
        )
    )


def audit_coverage(
    years: DataFrame, file_months: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the coverage table and warn about missing months, duplicate months and files without a period."""

    def check_months() -> None:
        coverage_issues = warehouse.store(
            COVERAGE, month_coverage(years, file_months)
        ).where("status != 'ok'")
        report_findings(
            warehouse,
            COVERAGE_WARNINGS,
            coverage_issues,
            "Feed {feed_id} has {file_count} files for {period_date:%B %Y}.",
        )

    def check_files() -> None:
        undated_files = file_months.where("period_date IS NULL").drop("period_date")
        report_findings(
            warehouse,
            FILES_WITHOUT_PERIOD,
            undated_files,
            "Feed {feed_id}: {file_name} has no readable period.",
        )

    run_concurrently(warehouse.spark, check_months, check_files)
    return warehouse.read(COVERAGE)


def index_file_months(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Identify the reporting month of each landed CSV file.

    Publishers follow no naming convention, so the month is parsed from the file's second line. Returns one row
    per file; month and fiscal year are null if that line doesn't start with a period label.
    """
    files = with_file_month(read_table(spark, data_dir, "landed_files"))
    return files.select(
        "file_id",
        "feed_id",
        "file_name",
        "period_date",
        fiscal_year().alias("fiscal_year"),
    )


def audit_month_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Warn about months for which a feed has no landed file, or more than one.

    A missing file causes a dip in the charts, and a duplicate double-counts its month. Returns twelve rows per
    feed and selected fiscal year. Writes ``month_coverage``, ``month_coverage_warnings`` and
    ``files_without_period``.
    """
    years = selected_years(
        read_table(spark, data_dir, "feeds"), RecordedSiteSource(spark, data_dir)
    )
    files = with_file_month(read_table(spark, data_dir, "landed_files")).select(
        "feed_id", "file_name", "period_date"
    )
    return audit_coverage(
        years, materialize(files), warehouse or Warehouse.scratch(spark)
    )
