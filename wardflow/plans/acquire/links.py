"""Extract fiscal-year page links from each feed's index page, and CSV links from those pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.expressions import with_pushdown_barrier
from wardflow.functions.html_links import decode_entities, hrefs
from wardflow.functions.periods import fiscal_year_label
from wardflow.functions.urls import last_segment, resolve_url
from wardflow.operators.partitioning import spread
from wardflow.operators.versions import get_latest_records
from wardflow.sources.sites import RecordedSiteSource, SiteSource
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse

# The URL pattern for fiscal-year pages, and the first fiscal year that has CSV files.
YEAR_PAGE_LINK_PATTERN = r"ae-attendances-and-emergency-admissions-([0-9]{4})-[0-9]{2}"
FIRST_CSV_YEAR = 2018

CSV_LINK_PATTERN = r"(?i)\.csv\z"


def get_latest_responses(captures: DataFrame, *payload_cols: str) -> DataFrame:
    """Return ``payload_cols`` from the latest successful capture per feed and URL."""
    key_cols = ["feed_id", "url"]
    order_cols = ["fetched_at", "capture_id"]
    return get_latest_records(
        captures.where("http_status = 200").select(
            *key_cols, *order_cols, *payload_cols
        ),
        key_cols,
        order_cols,
    ).drop(*order_cols)


def extract_page_links(captures: DataFrame) -> DataFrame:
    """Return one row per page (``feed_id``, ``url``) with its decoded ``hrefs``."""
    # Extract links before the shuffle, since they are much smaller than the full HTML.
    pages = get_latest_responses(
        captures.withColumn("hrefs", hrefs(F.expr("coalesce(html, '')"))), "hrefs"
    )
    return pages.withColumn(
        "hrefs", with_pushdown_barrier(F.transform("hrefs", decode_entities))
    )


def get_index_urls(feeds: DataFrame) -> DataFrame:
    return feeds.selectExpr("feed_id", "index_url AS url")


def year_pages(index_pages: DataFrame) -> DataFrame:
    """Extract fiscal-year page URLs from each index page, keeping the last link for each year."""
    links = (
        index_pages.selectExpr(
            "feed_id", "url", "posexplode(hrefs) AS (position, href)"
        )
        .withColumn(
            "fiscal_year",
            F.regexp_extract("href", YEAR_PAGE_LINK_PATTERN, 1).try_cast("int"),
        )
        .where("fiscal_year IS NOT NULL")
    )
    last_links = get_latest_records(
        links, ["feed_id", "url", "fiscal_year"], ["position"]
    )
    return last_links.select(
        "feed_id",
        "fiscal_year",
        resolve_url(F.col("url"), F.col("href")).alias("page_url"),
    )


def selected_years(feeds: DataFrame, sites: SiteSource) -> DataFrame:
    """Return the fiscal years selected by each feed's run arguments, with page URLs where available.

    Defaults to the latest linked year. ``from_year`` alone selects just that year, and ``all_years``
    overrides both. A reversed range selects no years.
    """
    # Years have four digits, which bounds the size of the map.
    linked_years = (
        year_pages(extract_page_links(sites.pages(get_index_urls(feeds))))
        .groupBy("feed_id")
        .agg(
            F.max("fiscal_year").alias("latest"),
            F.map_from_entries(
                F.collect_list(F.struct("fiscal_year", "page_url"))
            ).alias("pages"),
        )
    )
    first_year_sql = (
        f"if(all_years, {FIRST_CSV_YEAR}, coalesce(nullif(from_year, 0), latest))"
    )
    last_year_sql = (
        f"if(all_years, latest, coalesce(nullif(to_year, 0), {first_year_sql}))"
    )
    return (
        feeds.join(linked_years, "feed_id")
        .selectExpr(
            "feed_id",
            "pages",
            f"greatest({first_year_sql}, 1000) AS first",
            f"least({last_year_sql}, 9998) AS last",
        )
        .selectExpr(
            "feed_id",
            "pages",
            "explode(if(first <= last, sequence(first, last), NULL)) AS fiscal_year",
        )
        .select(
            "feed_id",
            "fiscal_year",
            fiscal_year_label().alias("label"),
            F.expr("pages[fiscal_year] AS page_url"),
        )
    )


def csv_links(pages: DataFrame) -> DataFrame:
    """Return the absolute URL and file name of each link ending in ``.csv``, numbered in document order."""
    exploded_hrefs = F.posexplode(
        F.filter("hrefs", lambda href: href.rlike(CSV_LINK_PATTERN))
    )
    links = pages.select(
        "feed_id",
        F.col("url").alias("page_url"),
        exploded_hrefs.alias("position", "href"),
    )
    csv_url = with_pushdown_barrier(resolve_url(F.col("page_url"), F.col("href")))
    resolved_links = links.select(
        "feed_id",
        "page_url",
        F.expr("position + 1 AS link_no"),
        csv_url.alias("csv_url"),
    )
    return resolved_links.withColumn("file_name", last_segment("csv_url"))


def find_year_pages(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the fiscal-year pages linked from each feed's index page.

    This is the first step of the download. Returns one row per feed and year, from the index page's latest
    successful capture.
    """
    feeds = read_table(spark, data_dir, "feeds")
    return year_pages(
        extract_page_links(
            RecordedSiteSource(spark, data_dir).pages(get_index_urls(feeds))
        )
    )


def select_fiscal_years(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the fiscal years a download would cover, without running it.

    Returns one row per feed and year. ``page_url`` is null if a requested year has no page.
    """
    return selected_years(
        read_table(spark, data_dir, "feeds"), RecordedSiteSource(spark, data_dir)
    )


def find_csv_links(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the CSV files that the captured pages link to.

    Returns one row per link, including duplicates, from each page's latest successful capture.
    """
    return csv_links(
        extract_page_links(spread(read_table(spark, data_dir, "site_pages")))
    )
