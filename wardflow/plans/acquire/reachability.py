"""How much of a publisher's site the two-level download never sees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.expressions import with_pushdown_barrier
from wardflow.functions.urls import resolve_url, strip_fragment
from wardflow.operators.graph import compute_bfs_depths
from wardflow.operators.joins import lookup_join
from wardflow.operators.partitioning import spread
from wardflow.plans.acquire.links import (
    CSV_LINK_PATTERN,
    get_index_urls,
    extract_page_links,
    year_pages,
)
from wardflow.sources.scratch import materialize
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse


def page_depths(feeds: DataFrame, captures: DataFrame) -> DataFrame:
    """Each page that links lead to from its feed's index page: in how few links, and how many CSV links it has."""
    pages = materialize(extract_page_links(captures))
    index_pages = pages.join(get_index_urls(feeds), ["feed_id", "url"], "left_semi")

    target = with_pushdown_barrier(
        strip_fragment(resolve_url(F.col("node"), F.col("href")))
    )
    links = pages.selectExpr(
        "feed_id AS graph", "url AS node", "explode(array_distinct(hrefs)) AS href"
    )
    targets = pages.selectExpr("feed_id AS graph", "url AS target")
    edges = lookup_join(
        links.select("graph", "node", target.alias("target")),
        targets,
        targets.columns,
        "left_semi",
    )
    reached = compute_bfs_depths(
        edges, index_pages.selectExpr("feed_id AS graph", "url AS node")
    )

    key = ["feed_id", "page_url"]
    csv_links = F.size(
        F.filter("hrefs", lambda href: href.rlike(CSV_LINK_PATTERN))
    ).cast("bigint")
    counts = pages.select(
        "feed_id", F.col("url").alias("page_url"), csv_links.alias("csv_links")
    )
    years = (
        year_pages(index_pages)
        .groupBy(*key)
        .agg(F.min("fiscal_year").alias("fiscal_year"))
    )
    return (
        reached.toDF(*key, "depth")
        .join(counts, key)
        .join(years, key, "left")
        .selectExpr(
            *key, "depth", "csv_links", "fiscal_year IS NOT NULL AS is_year_page"
        )
    )


def site_link_depth(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Crawl each feed's captured site, to see which CSV files lie beyond the download's reach.

    Gives one row per page that the index page leads to. A page that has CSV links and is no year page is one
    that the download never opens.
    """
    return page_depths(
        read_table(spark, data_dir, "feeds"),
        spread(read_table(spark, data_dir, "site_pages")),
    )
