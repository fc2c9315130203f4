"""Reconciliation checks: raw rows vs. fact tables, published totals vs. provider sums, and inflow vs. outflow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import sum_measures, total
from wardflow.operators.versions import get_latest_records
from wardflow.plans.dashboard.datasets import read_flow_sums
from wardflow.plans.dashboard.flows import BALANCED_EDGES, PUBLISHED_EDGES, Edges
from wardflow.plans.model.staging import (
    coalesce_legacy_measures,
    flag_activity,
    has_invalid_period,
    is_total_row,
    read_raw,
)
from wardflow.schema import ATTENDANCES, MEASURES
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse


def reconcile_row_counts(raw_df: DataFrame) -> DataFrame:
    """Aggregate raw row counts and attendances by feed and outcome (charted, or the reason for exclusion)."""
    outcome = (
        F.when(F.col("org_code").isNull(), "no_org_code")
        .when(is_total_row(), "total_row")
        .when(has_invalid_period(), "bad_period")
        .when(F.col("period_label").isNull(), "undated")
        .otherwise("charted")
    )
    # Pre-aggregate by provider so the raw table is scanned once and never joined.
    counts_df = materialize(
        coalesce_legacy_measures(raw_df)
        .groupBy("feed_id", "org_code", outcome.alias("fate"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(total(ATTENDANCES)).alias("attendances"),
        )
    )
    is_staged = "fate IN ('undated', 'charted')"
    activity_df = (
        counts_df.where(is_staged).groupBy("org_code").agg(*sum_measures("attendances"))
    )
    return (
        flag_activity(counts_df, activity_df)
        .withColumn(
            "fate",
            F.expr(f"if({is_staged} AND NOT has_ae_attendance_data, 'inactive', fate)"),
        )
        .groupBy("feed_id", "fate")
        .agg(*sum_measures("row_count", "attendances"))
    )


def total_row_differences(raw_df: DataFrame) -> DataFrame:
    """Return each release and measure whose published total differs from the sum of its provider rows."""
    coalesced_df = coalesce_legacy_measures(raw_df)
    columns = ["release_id", "row_id", *MEASURES]
    reported_df = get_latest_records(
        coalesced_df.where(is_total_row()).select(*columns), ["release_id"], ["row_id"]
    )
    providers_df = (
        coalesced_df.where(~is_total_row()).select(*columns).dropDuplicates(["row_id"])
    )
    computed_df = providers_df.groupBy("release_id").agg(
        *(F.expr(f"sum({m}) AS computed_{m}") for m in MEASURES)
    )
    stack_args = ", ".join(f"'{m}', {m}, coalesce(computed_{m}, 0)" for m in MEASURES)
    return (
        reported_df.join(computed_df, "release_id", "left")
        .selectExpr(
            "release_id",
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, reported, computed)",
        )
        .where("reported != computed")
        .withColumn("difference", F.expr("reported - computed"))
    )


def flow_imbalances(flow_sums_df: DataFrame) -> DataFrame:
    """Return the intermediate admission flow nodes where inflow differs from outflow, by variant and provider."""

    def build_flow_sum_sql(edges: Edges, node: str, endpoint: int) -> str:
        return " + ".join(
            f"coalesce({value}, 0)"
            for edge, value in edges.items()
            if edge[endpoint] == node
        )

    sources, targets = map(set, zip(*BALANCED_EDGES))
    stack_rows = [
        f"'{variant}', '{node}', {build_flow_sum_sql(edges, node, endpoint=1)}, {build_flow_sum_sql(edges, node, endpoint=0)}"
        for variant, edges in (
            ("published", PUBLISHED_EDGES),
            ("balanced", BALANCED_EDGES),
        )
        for node in sorted(sources & targets)
    ]
    return (
        flow_sums_df.selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (variant, node, inflow, outflow)",
        )
        .where("inflow != outflow")
        .select("variant", "org", "current_parent_org", "node", "inflow", "outflow")
    )


def trace_raw_rows(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the raw table with the dashboard.

    Returns row counts and attendances per feed and ``fate``. Every raw row has exactly one outcome:
    ``no_org_code``, ``total_row``, ``bad_period``, ``inactive``, ``undated`` or ``charted``.
    """
    return reconcile_row_counts(read_raw(spark, data_dir, warehouse))


def reconcile_total_rows(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate published files against their own total rows.

    Returns one row per release and measure whose total differs from the provider sum, which suggests missing,
    duplicated or mistyped rows. Rows from retried loads are deduplicated before summing.
    """
    return total_row_differences(read_raw(spark, data_dir, warehouse))


def check_flow_balance(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that patient inflow equals outflow at each intermediate node of the admission flow.

    Returns one row per variant, provider and node with an imbalance. In the balanced variant, only null
    measures can cause one.
    """
    return flow_imbalances(read_flow_sums(spark, data_dir, warehouse))
