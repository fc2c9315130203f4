"""Per-feed marts, published only if the feed's data tests pass.

All feeds are built in one set of jobs, and are read through shared views, named ``feed_<table>``, with a ``feed_id``
column. Each run writes its passing feeds to a separate table slot, then updates ``feed_builds`` to point to it. This
leaves a blocked feed's files untouched and switches each feed's three marts atomically.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.errors import DataTestError
from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.partitioning import cluster_by_month
from wardflow.operators.versions import upsert
from wardflow.plans.model.marts import (
    DIM_ORG,
    FACT_BUILDERS,
    MARTS,
    dim_org,
    summarize_providers,
)
from wardflow.plans.model.staging import STAGED, publish_staging, read_raw
from wardflow.plans.quality.data_tests import TEST_RESULTS, staging_test_results
from wardflow.reporting import report_findings
from wardflow.schema import ATTENDANCE_KINDS, ATTENDANCE_KINDS, UNASSIGNED
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize
from wardflow.sources.slots import find_first_free_slot, get_used_slots
from wardflow.sources.warehouse import Warehouse

BLOCKED_FEEDS = "blocked_feeds"
FEED_BUILDS = "feed_builds"
SELECTIONS = ("staging", "marts", "both")

_FEED_KEY = ["feed_id"]
_PREFIX = "feed_"


def per_feed(table: str) -> str:
    return _PREFIX + table


def build_feeds(
    raw_df: DataFrame, warehouse: Warehouse, select: str = "both"
) -> DataFrame:
    """Stage and test the feeds in ``raw_df``, publish marts for those that pass, and return a per-feed summary."""
    if select not in SELECTIONS:
        raise ValueError(f"The selection must be one of {SELECTIONS}, not {select!r}.")
    if select != "marts":
        publish_staging(raw_df, warehouse, _FEED_KEY, _PREFIX)
    staged_df = warehouse.read(per_feed(STAGED))
    results_df, providers_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            per_feed(TEST_RESULTS), staging_test_results(staged_df, _FEED_KEY)
        ),
        lambda: materialize(
            summarize_providers(staged_df, _FEED_KEY, returns=F.count("*"))
        ),
    )
    failed_tests_df = results_df.where("NOT passed")
    message_template = "Feed {feed_id} is blocked: {test_name} fails {failures} times."
    feed_lookup, _ = run_concurrently(
        warehouse.spark,
        lambda: LookupTable(
            _summarize_feed_tests(raw_df, providers_df, failed_tests_df), _FEED_KEY
        ),
        lambda: report_findings(
            warehouse, BLOCKED_FEEDS, failed_tests_df, message_template
        ),
    )
    success_status = "tested" if select == "staging" else "published"
    summary = feed_lookup.table.withColumn(
        "status", F.expr(f"if(failed_tests = 0, '{success_status}', 'blocked')")
    )
    if select == "staging":
        return summary
    passing_dfs = (
        df.where("failed_tests = 0")
        for df in (feed_lookup.join(staged_df), feed_lookup.join(providers_df), summary)
    )
    return summary.join(_publish_marts(*passing_dfs, warehouse), _FEED_KEY, "left")


def _summarize_feed_tests(
    raw_df: DataFrame, providers_df: DataFrame, failed_tests_df: DataFrame
) -> DataFrame:
    count_dfs = (
        raw_df.selectExpr(
            "feed_id", "1L AS raw_rows", "0L AS staged_rows", "0L AS failed_tests"
        ),
        providers_df.selectExpr("feed_id", "0L", "returns", "0L"),
        failed_tests_df.selectExpr("feed_id", "0L", "0L", "1L"),
    )
    agg_exprs = (
        "sum(raw_rows) AS raw_rows",
        "sum(staged_rows) AS staged_rows",
        "int(sum(failed_tests)) AS failed_tests",
    )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("feed_id")
        .agg(*map(F.expr, agg_exprs))
    )


def _publish_marts(
    staged_df: DataFrame,
    providers_df: DataFrame,
    feeds_df: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Write marts for ``feeds_df`` to a free slot, point the feeds to it, and return per-feed row counts."""
    used_slots = get_used_slots(warehouse, FEED_BUILDS)
    slot = find_first_free_slot(used_slots)
    dimension_df = dim_org(
        providers_df,
        "period_date",
        F.expr("if(attendances > 0, returns, 0) AS fact_rows"),
        scope=_FEED_KEY,
    )
    active_df = cluster_by_month(
        staged_df.where("has_ae_attendance_data"), len(ATTENDANCE_KINDS)
    )
    counts_df = (
        lookup_join(feeds_df.select(_FEED_KEY), dimension_df, _FEED_KEY, "left")
        .groupBy(_FEED_KEY)
        .agg(
            F.expr("count(org_code) AS dim_rows"),
            F.expr("coalesce(sum(fact_rows), 0) AS admissions_rows"),
            F.expr(
                f"coalesce(sum(fact_rows), 0) * {len(ATTENDANCE_KINDS)} AS attendances_rows"
            ),
            F.count_if(F.col("current_parent_org") == UNASSIGNED).alias(
                "unassigned_orgs"
            ),
            F.expr("max(period_date) FILTER (WHERE fact_rows > 0) AS latest_month"),
        )
    )
    write_stats_df, *_ = run_concurrently(
        warehouse.spark,
        partial(materialize, counts_df),
        partial(
            warehouse.replace,
            f"{per_feed(DIM_ORG)}_{slot}",
            dimension_df.drop("period_date", "fact_rows"),
        ),
        *(
            partial(
                warehouse.replace,
                f"{per_feed(name)}_{slot}",
                build_fact(active_df, "feed_id"),
                by_month=True,
            )
            for name, build_fact in FACT_BUILDERS.items()
        ),
    )
    builds_df = write_stats_df.select(
        "feed_id", F.lit(slot).alias("slot"), "latest_month"
    )
    if used_slots:
        # The views must include the new slot before any feed points to it.
        _define_mart_views(warehouse, used_slots | {slot})
        builds_df = upsert(warehouse.read(FEED_BUILDS), builds_df, _FEED_KEY)
    warehouse.replace(FEED_BUILDS, builds_df)
    _define_mart_views(
        warehouse,
        ({slot} | get_used_slots(warehouse, FEED_BUILDS)) if used_slots else {slot},
    )
    return write_stats_df.drop("latest_month")


def _define_mart_views(warehouse: Warehouse, slots: set[int]) -> None:
    builds_ref = f"{{{FEED_BUILDS}}}"
    for mart in map(per_feed, MARTS):
        slot_queries = (
            f"SELECT * FROM {{{mart}_{slot}}} WHERE feed_id IN (SELECT feed_id FROM {builds_ref} WHERE slot = {slot})"
            for slot in sorted(slots)
        )
        warehouse.define_view(mart, " UNION ALL ".join(slot_queries))


def build_tested_marts(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    select: str = "both",
) -> DataFrame:
    """Stage, test and build each feed, publishing its marts only if all its tests pass.

    ``select`` is ``staging``, ``marts`` (built from the existing staging table) or ``both``. The tests always run.
    With ``staging``, a passing feed has the status ``tested`` and no mart counts.
    """
    return build_feeds(
        read_raw(spark, data_dir, warehouse),
        warehouse or Warehouse.scratch(spark),
        select,
    )


def require_unblocked(summary: DataFrame) -> None:
    """Raise ``DataTestError`` if any feed's ``status`` shows that failing data tests blocked it in this run."""
    if blocked_count := summary.where(
        "status IN ('blocked', 'kept', 'withheld')"
    ).count():
        raise DataTestError(
            f"Blocked feeds: {blocked_count}. The table {BLOCKED_FEEDS} says why."
        )
