"""Streaming regional aggregates that account for revised returns.

A revision must retract the values it replaces, which may belong to another region. Each job therefore
maintains a table of current returns and re-aggregates the part affected by each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import sum_measures
from wardflow.operators.partitioning import (
    cluster_by_month,
    month_partition_filter,
    count_rows_by_month,
)
from wardflow.operators.versions import get_latest_records, upsert
from wardflow.plans.dashboard.flows import ATTENDANCE_EDGES, build_edge_generator_sql
from wardflow.plans.model.marts import LAST_ROW_ORDER, latest_month
from wardflow.plans.model.monthly import figure
from wardflow.plans.model.staging import clean, filter_dated_rows
from wardflow.schema import ATTENDANCES, OVER_4HRS, RETURN_KEY, VERSION_ORDER
from wardflow.sources.manifest import Batch
from wardflow.sources.tables import stream_table
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.runner import run_stream

COUNTED_RETURNS = "live_counted_returns"
REGIONAL_TOTALS = "live_regional_totals"
LATEST_RETURNS = "live_latest_returns"
LATEST_FLOW = "live_attendance_flow"

_ADMISSION_MEASURES = ("admissions", "waited_4_12hrs", "waited_12plus_hrs")
_FLOW_MEASURES = (*ATTENDANCES, *OVER_4HRS)


def update_totals(rows: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Merge ``rows`` into the counted returns and recompute the totals for the affected months.

    Other month partitions of the counted returns are neither read nor rewritten.
    """
    months = count_rows_by_month(rows)
    existing_df = warehouse.read(COUNTED_RETURNS, or_empty=rows).where(
        month_partition_filter(months)
    )
    latest_df = get_latest_records(
        existing_df.unionByName(rows), RETURN_KEY, VERSION_ORDER
    )
    warehouse.replace_months(
        COUNTED_RETURNS, cluster_by_month(latest_df), months, batch=batch
    )

    recomputed_df = (
        warehouse.read(COUNTED_RETURNS)
        .where(month_partition_filter(months))
        .groupBy("period_date", "parent_org")
        .agg(F.count("*").alias("providers"), *sum_measures(*_ADMISSION_MEASURES))
    )
    unchanged_df = warehouse.read(REGIONAL_TOTALS, or_empty=recomputed_df).where(
        ~month_partition_filter(months)
    )
    warehouse.replace(
        REGIONAL_TOTALS, unchanged_df.unionByName(recomputed_df), batch=batch
    )


def update_flow(last_rows: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Upsert providers' latest returns, filter to the latest month, and atomically overwrite the flow edges."""
    returns_df = upsert(
        warehouse.read(LATEST_RETURNS, or_empty=last_rows), last_rows, ["org_code"]
    )
    warehouse.replace(
        LATEST_RETURNS,
        returns_df.where(F.col("period_date") == latest_month(returns_df)),
        batch=batch,
    )
    edges_df = (
        warehouse.read(LATEST_RETURNS)
        .groupBy("period_date", "parent_org")
        .agg(*sum_measures(*_FLOW_MEASURES))
        .fillna(0, _FLOW_MEASURES)
        .selectExpr(
            "period_date",
            "parent_org",
            build_edge_generator_sql(value=ATTENDANCE_EDGES),
        )
    )
    warehouse.replace(LATEST_FLOW, edges_df, batch=batch)


def stream_revised_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Incrementally update ``live_regional_totals`` with admissions and waits by month and reported region.

    Only the latest version of each return is counted, even if versions arrive out of order.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    cleaned_df = filter_dated_rows(clean(stream_table(spark, data_dir, "ae_returns")))
    returns_df = cleaned_df.select(
        *RETURN_KEY, *VERSION_ORDER, "parent_org", *map(figure, _ADMISSION_MEASURES)
    )
    run_stream(returns_df, warehouse, REGIONAL_TOTALS, update_totals, every)
    return warehouse.read(REGIONAL_TOTALS)


def stream_latest_flow(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Incrementally update ``live_attendance_flow`` for the latest month, with twelve edges per reported region.

    The table rolls over when the first return of a new month arrives, and never contains more than one month.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    cleaned_df = filter_dated_rows(clean(stream_table(spark, data_dir, "ae_returns")))
    returns_df = cleaned_df.select(
        "org_code", *LAST_ROW_ORDER, "parent_org", *_FLOW_MEASURES
    )
    run_stream(
        get_latest_records(returns_df, ["org_code"], LAST_ROW_ORDER),
        warehouse,
        LATEST_FLOW,
        update_flow,
        every,
    )
    return warehouse.read(LATEST_FLOW)
