"""Incrementally download linked CSV files into the landing zone."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join
from wardflow.operators.partitioning import spread
from wardflow.operators.versions import get_latest_records
from wardflow.plans.acquire.coverage import audit_coverage, extract_file_month
from wardflow.plans.acquire.file_index import (
    FILE_INDEX,
    INDEX_COLUMNS,
    file_months,
    index_files,
)
from wardflow.plans.acquire.links import csv_links, extract_page_links, selected_years
from wardflow.reporting import report_findings
from wardflow.session import run_concurrently
from wardflow.sources.landing import (
    escape_directory_name,
    land_files,
    list_landed,
    read_listed_files,
)
from wardflow.sources.scratch import materialize
from wardflow.sources.sites import LiveSiteSource, RecordedSiteSource, SiteSource
from wardflow.sources.tables import SCHEMAS, read_table
from wardflow.sources.warehouse import Warehouse

DOWNLOADS = "downloads"
DOWNLOAD_COUNTS = "download_counts"
FEEDS_WITHOUT_YEARS = "feeds_without_years"

DEFAULT_FOLDER = "ae_data"

_FILE_KEY = ["feed_id", "file_name"]


def apply_run_arguments(
    feeds: DataFrame,
    from_year: int | None,
    to_year: int | None,
    all_years: bool,
    folder: str | None,
) -> DataFrame:
    """Filter the feeds by ``folder`` and override their year settings, where those arguments are provided."""
    if folder is not None:
        feeds = feeds.where(F.col("folder") == folder)
    if from_year or to_year or all_years:
        year_overrides = {
            "from_year": F.lit(from_year).cast("int"),
            "to_year": F.lit(to_year).cast("int"),
        }
        feeds = feeds.withColumns({**year_overrides, "all_years": F.lit(all_years)})
    return feeds


def find_new_files(
    years: DataFrame, sites: SiteSource, landed_files: DataFrame
) -> DataFrame:
    """Return files linked from the selected years' pages, excluding file names that have already landed.

    Links are deduplicated by feed and file name, keeping the last link from the earliest year.
    """
    pages = extract_page_links(
        sites.pages(years.selectExpr("feed_id", "page_url AS url"))
    )
    links = lookup_join(csv_links(pages), years, ["feed_id", "page_url"])
    candidates = links.selectExpr(
        *_FILE_KEY, "fiscal_year", "csv_url", "-fiscal_year AS earliness", "link_no"
    )
    deduplicated = get_latest_records(
        candidates, _FILE_KEY, ["earliness", "link_no"]
    ).drop("earliness", "link_no")
    return deduplicated.join(landed_files, _FILE_KEY, "left_anti")


def write_landing_files(
    new_files: DataFrame, sites: SiteSource, directories: DataFrame, landing_root: str
) -> DataFrame:
    """Write successfully fetched files to their feeds' folders and return the outcome of every requested file."""
    captures = sites.files(new_files.selectExpr("feed_id", "csv_url AS url"))
    responses = captures.where("http_status = 200").selectExpr(
        "feed_id", "url AS csv_url", "fetched_at", "coalesce(csv_text, '') AS csv_text"
    )
    files = lookup_join(new_files, directories, ["feed_id"]).join(
        responses, ["feed_id", "csv_url"], "left"
    )
    files_with_metadata = files.withColumns(
        {
            "size_bytes": F.octet_length("csv_text").cast("bigint"),
            "sha256": F.sha2("csv_text", 256),
            "period_date": extract_file_month(F.col("csv_text")),
        }
    )
    return land_files(files_with_metadata, landing_root).selectExpr(
        *_FILE_KEY,
        "fiscal_year",
        "csv_url",
        "if(landed_at IS NULL, 'failed', 'downloaded') AS outcome",
        "size_bytes",
        "sha256",
        "period_date",
        "landed_at",
        "fetched_at",
    )


def count_downloads(years: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count successful and failed downloads per feed and selected fiscal year."""
    group_cols = ["feed_id", "fiscal_year"]
    outcomes = downloads.select(*group_cols, "outcome").unionByName(
        years.select(*group_cols), allowMissingColumns=True
    )
    return outcomes.groupBy(*group_cols).agg(
        F.expr("count_if(outcome = 'downloaded') AS new_files"),
        F.expr("count_if(outcome = 'failed') AS failed_files"),
    )


def download(
    feeds: DataFrame,
    sites: SiteSource,
    warehouse: Warehouse,
    landing_root: str | None,
    listed_files: DataFrame | None = None,
) -> DataFrame:
    """Download new files, report counts, audit the selected years and return each file's outcome.

    Files already in their feed's folder under ``landing_root`` (by default ``landing`` in the warehouse)
    or in ``listed_files`` are skipped, so an interrupted run resumes where it left off.
    """
    spark = warehouse.spark
    directories, landing_root = _get_feed_directories(feeds), _resolve_landing_root(
        warehouse, landing_root
    )
    years, file_index = run_concurrently(
        spark,
        lambda: materialize(selected_years(feeds, sites)),
        lambda: index_files(directories, landing_root, listed_files, warehouse),
    )
    new_files = materialize(find_new_files(years, sites, file_index))
    downloads = warehouse.store(
        DOWNLOADS, write_landing_files(new_files, sites, directories, landing_root)
    )

    file_index = file_index.unionByName(
        downloads.where("outcome = 'downloaded'").select(INDEX_COLUMNS)
    )
    summary_message = "Feed {feed_id}, fiscal year {fiscal_year}: {new_files} new files, {failed_files} failed."
    feeds_without_years = feeds.select("feed_id", "index_url").join(
        years, "feed_id", "left_anti"
    )
    no_years_message = "Feed {feed_id} has no years to fetch: {index_url} gave no year links, or the range is empty."
    run_concurrently(
        spark,
        lambda: report_findings(
            warehouse, FEEDS_WITHOUT_YEARS, feeds_without_years, no_years_message
        ),
        lambda: report_findings(
            warehouse,
            DOWNLOAD_COUNTS,
            count_downloads(years, downloads),
            summary_message,
            logging.INFO,
        ),
        lambda: audit_coverage(
            years,
            file_months(lookup_join(file_index, directories, ["feed_id"], "left_semi")),
            warehouse,
        ),
        lambda: warehouse.replace(FILE_INDEX, file_index),
    )
    return downloads.drop("period_date", "landed_at", "fetched_at")


def landed_files(
    feeds: DataFrame,
    warehouse: Warehouse,
    landing_root: str | None,
    listed_files: DataFrame,
) -> DataFrame:
    """Union ``listed_files`` with files in the feeds' folders whose names are not listed. Call after ``download``."""
    landing_root = _resolve_landing_root(warehouse, landing_root)
    unlisted_files = list_landed(_get_feed_directories(feeds), landing_root).join(
        listed_files.select(_FILE_KEY), _FILE_KEY, "left_anti"
    )
    indexed_files = unlisted_files.join(
        warehouse.read(FILE_INDEX), [*_FILE_KEY, "landed_at"], "left"
    )
    files, _ = read_listed_files(
        indexed_files.withColumn("landed_at", F.coalesce("fetched_at", "landed_at")),
        landing_root,
    )
    return spread(listed_files).unionByName(files.select(listed_files.columns))


def _get_feed_directories(feeds: DataFrame) -> DataFrame:
    return feeds.select("feed_id", escape_directory_name("folder").alias("directory"))


def _resolve_landing_root(warehouse: Warehouse, landing_root: str | None) -> str:
    return landing_root or f"{warehouse.root}/landing"


def download_new_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    from_year: int | None = None,
    to_year: int | None = None,
    all_years: bool = False,
    folder: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Update the landing folders from recorded site captures and audit month coverage.

    Returns one row per feed and linked file name not already in its folder or in ``landed_files``. A file that
    cannot be fetched is marked ``failed`` and doesn't block the others. Writes the files, ``downloads``,
    ``download_counts`` and the audit tables.
    """
    feeds = apply_run_arguments(
        read_table(spark, data_dir, "feeds"), from_year, to_year, all_years, folder
    )
    listed_files = read_table(spark, data_dir, "landed_files")
    return download(
        feeds,
        RecordedSiteSource(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        landing_root,
        listed_files,
    )


def download_from_sites(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    index_url: str | None = None,
    from_year: int | None = None,
    to_year: int | None = None,
    all_years: bool = False,
    folder: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Download over HTTP from ``index_url`` if provided, otherwise from the sites in the ``feeds`` table."""
    if index_url is None:
        feeds = read_table(spark, data_dir, "feeds")
    else:
        feeds = spark.createDataFrame(
            [(0, folder or DEFAULT_FOLDER, index_url, None, None, False)],
            SCHEMAS["feeds"],
        )
    feeds = apply_run_arguments(feeds, from_year, to_year, all_years, folder)
    return download(
        feeds, LiveSiteSource(), warehouse or Warehouse.scratch(spark), landing_root
    )
