"""Feed freshness checks.

The dashboard uses a single latest month for all feeds. When a feed lags, its providers drop out of
the flow charts and lose their region without failing any data test.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.periods import month_number
from wardflow.plans.model.marts import latest_month
from wardflow.plans.model.staging import read_cleaned, filter_dated_rows
from wardflow.sources.scratch import materialize
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse

STALE_MONTHS = 3
# A month is partial if its provider count is below this percentage of the feed's previous reported month.
COMPLETE_PERCENT = 80


def feed_freshness(cleaned: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute the latest month, lag and status of each feed that is registered or has dated returns."""
    feed_window = Window.partitionBy("feed_id").orderBy(F.desc("period_date"))
    latest_per_feed = materialize(
        filter_dated_rows(cleaned)
        .groupBy("feed_id", "period_date")
        .agg(F.count_distinct("org_code").alias("providers"))
        .withColumn("providers_before", F.lead("providers").over(feed_window))
        .withColumn("age", F.row_number().over(feed_window))
        .where("age = 1")
    )
    status = f"""
        CASE WHEN period_date IS NULL THEN 'no_returns'
             WHEN months_behind >= {STALE_MONTHS} THEN 'stale'
             WHEN months_behind > 0 THEN 'late'
             WHEN 100 * providers < {COMPLETE_PERCENT} * providers_before THEN 'partial'
             ELSE 'current' END AS status"""
    return (
        latest_per_feed.withColumn("latest_month", latest_month(latest_per_feed))
        .withColumn("months_behind", month_number("latest_month") - month_number())
        .join(feeds, "feed_id", "full")
        .selectExpr(
            "feed_id",
            "folder",
            "period_date AS last_period",
            "months_behind",
            "providers",
            "providers_before",
            status,
        )
    )


def check_feed_freshness(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify each feed's latest month as ``current``, ``partial``, ``late`` or ``stale``.

    Lag is measured against the latest month across all feeds rather than the current date, so runs are reproducible.
    """
    return feed_freshness(
        read_cleaned(spark, data_dir, warehouse), read_table(spark, data_dir, "feeds")
    )
