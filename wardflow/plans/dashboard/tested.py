"""Publish the dashboard from each feed's latest build that passed its data tests."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.dashboard.datasets import (
    ADMISSION_FLOW,
    ADMISSIONS_DATASET,
    ATTENDANCE_FLOW,
    MartLayout,
    build_dataset_queries,
)
from wardflow.plans.model.feed_marts import FEED_BUILDS, build_feeds, per_feed
from wardflow.plans.model.staging import read_raw
from wardflow.sources.warehouse import Warehouse

FIRST_BUILD_CUTOFF = datetime(2018, 9, 1, tzinfo=timezone.utc)

# The first predicate prunes months that are not the latest for any feed, so their files are never read.
_PER_FEED_LAYOUT = MartLayout(
    per_feed(""),
    ("feed_id",),
    f"""array_contains((SELECT collect_set(latest_month) FROM {{{FEED_BUILDS}}}), period_date)
        AND (feed_id, period_date) IN (SELECT feed_id, latest_month FROM {{{FEED_BUILDS}}})""",
)


def publish_tested_datasets(warehouse: Warehouse) -> None:
    """Define the dashboard datasets as views of the tested marts. Each feed has its own dimension and latest month."""
    for name, query in build_dataset_queries(_PER_FEED_LAYOUT).items():
        warehouse.define_view(name, query)


def summarize_published_datasets(
    build_summary: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the status and currently published metrics of each feed in ``build_summary``."""
    admissions = (
        warehouse.read(ADMISSIONS_DATASET)
        .groupBy("feed_id")
        .agg(
            F.expr("count(*) AS admissions_rows"),
            F.expr("count(DISTINCT org) AS trusts"),
            F.expr("sum(total_emergency_admissions) AS admissions"),
        )
    )
    attendance_flow = (
        warehouse.read(ATTENDANCE_FLOW)
        .groupBy("feed_id")
        .agg(
            F.expr("max(period_date) AS flow_month"),
            F.expr("sum(value) FILTER (WHERE target = 'Over 4 hrs') AS over_4hrs"),
        )
    )
    not_admitted = warehouse.read(ADMISSION_FLOW).where("target = 'Not admitted'")
    feeds = build_summary.select("feed_id", "status")
    for feed_metrics in (
        warehouse.read(FEED_BUILDS),
        admissions,
        attendance_flow,
        not_admitted.groupBy("feed_id").agg(F.sum("value").alias("not_admitted")),
    ):
        feeds = feeds.join(feed_metrics, "feed_id", "left")
    return feeds.selectExpr(
        "feed_id",
        "CASE WHEN status = 'published' THEN 'current' WHEN slot IS NULL THEN 'withheld' ELSE 'kept' END AS status",
        *(
            f"if(slot IS NULL, NULL, coalesce({name}, 0)) AS {name}"
            for name in ("admissions_rows", "trusts")
        ),
        "admissions",
        "flow_month",
        "over_4hrs",
        "not_admitted",
    )


def publish_tested_dashboard(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Test and build every feed, then point the dashboard's datasets and charts at the marts that passed.

    An empty target is bootstrapped from rows landed before ``cutoff``, so a feed whose later rows fail has a build
    to fall back on. Returns each feed's published metrics and status: ``current``, ``kept`` from an earlier build, or
    ``withheld``. Failed tests are recorded in the ``blocked_feeds`` table.
    """
    raw = read_raw(spark, data_dir, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(FEED_BUILDS):
        build_feeds(raw.where(F.col("landed_at") < cutoff), warehouse)
    build_summary = build_feeds(raw, warehouse)
    publish_tested_datasets(warehouse)
    return summarize_published_datasets(build_summary, warehouse)
