"""Full warehouse refresh, from landed files to the dashboard datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import sum_measures
from wardflow.operators.joins import lookup_join
from wardflow.plans.acquire.download import download_new_files, landed_files
from wardflow.plans.dashboard.datasets import publish_datasets
from wardflow.plans.dashboard.flows import total_admissions
from wardflow.plans.ingest.load import (
    RAW,
    RECORDS,
    to_returns_schema,
    read_landed_files,
    load_files,
)
from wardflow.plans.model.marts import (
    DIM_ORG,
    FACT_ADMISSIONS,
    FACT_ATTENDANCES,
    publish_marts,
)
from wardflow.plans.model.staging import publish_staging, read_staged
from wardflow.plans.quality.data_tests import record_test_results
from wardflow.schema import RETURN_KEY
from wardflow.session import run_concurrently
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate the stored facts by month and current region, for reconciliation with published figures."""
    admissions = warehouse.read(FACT_ADMISSIONS).selectExpr(
        *RETURN_KEY, "1L AS fact_rows", "total_emergency_admissions AS admissions"
    )
    attendances = warehouse.read(FACT_ATTENDANCES).selectExpr(
        *RETURN_KEY, "attendances", "attendances_over_4hrs AS over_4hrs"
    )
    aggregates = sum_measures("fact_rows", "admissions", "attendances", "over_4hrs")
    # Union the facts, since a join would duplicate each admissions row for every attendances row.
    returns = (
        admissions.unionByName(attendances, allowMissingColumns=True)
        .groupBy(*RETURN_KEY)
        .agg(*aggregates)
    )
    with_region = lookup_join(returns, warehouse.read(DIM_ORG), ["org_code"])
    return with_region.groupBy("period_date", "current_parent_org").agg(
        F.count("*").alias("providers"), *aggregates
    )


def run_full_refresh(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild every table from ``files``, from the raw table through to the datasets, and return the staged rows."""
    load_files(files, warehouse)
    staged = publish_staging(to_returns_schema(warehouse.read(RAW)), warehouse)
    run_concurrently(
        warehouse.spark,
        *(
            partial(step, staged, warehouse)
            for step in (record_test_results, publish_marts)
        ),
    )
    publish_datasets(warehouse)
    return staged


def summarize_monthly_additions(
    staged: DataFrame, new_releases: DataFrame
) -> DataFrame:
    """Summarize each feed and month: file and row counts, additions from ``new_releases``, and fact table totals."""
    per_file = (
        staged.select("*", total_admissions())
        .groupBy("feed_id", "period_date", "release_id")
        .agg(
            F.expr("count(*) AS staged_rows"),
            F.expr("count_if(has_ae_attendance_data) AS fact_rows"),
            F.expr(
                "sum(total_emergency_admissions) FILTER (WHERE has_ae_attendance_data) AS admissions"
            ),
        )
    )
    return (
        per_file.join(
            new_releases.withColumn("is_new", F.lit(True)), "release_id", "left"
        )
        .groupBy("feed_id", "period_date")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("count(is_new) AS new_files"),
            *sum_measures("staged_rows"),
            F.expr("sum(if(is_new, staged_rows, 0)) AS new_rows"),
            *sum_measures("fact_rows", "admissions"),
        )
    )


def build_marts(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the dimension and both fact tables, and publish the dashboard datasets.

    Returns the control totals of the written facts, per month and current region.
    """
    staged = read_staged(spark, data_dir, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_marts(staged, warehouse)
    publish_datasets(warehouse)
    return compute_control_totals(warehouse)


def refresh_warehouse_from_files(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    csv_folder: str | None = None
) -> DataFrame:
    """Refresh the raw table, staging, marts and datasets from the landed CSV files, and return control totals.

    Data test failures are recorded but don't stop the run. Every stage fully overwrites its tables, so
    an interrupted run is safe to retry.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_full_refresh(read_landed_files(spark, data_dir, csv_folder), warehouse)
    return compute_control_totals(warehouse)


def update_warehouse_from_sites(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    landing_root: str | None = None
) -> DataFrame:
    """Run the monthly update: download new files, then refresh the warehouse from all landed files.

    Returns one row per feed and month, showing what this run's downloads added. Failed downloads are reported but
    are not fatal. Files are loaded from the landing zone, so a retry after any stage still loads each exactly once.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    downloads = download_new_files(
        spark, data_dir, warehouse, landing_root=landing_root
    )
    feeds, listed_files = (
        read_table(spark, data_dir, name) for name in ("feeds", "landed_files")
    )
    staged = run_full_refresh(
        landed_files(feeds, warehouse, landing_root, listed_files), warehouse
    )
    loaded_files = (
        warehouse.read(RECORDS)
        .selectExpr("feed_id", "file_name", "file_id AS release_id")
        .distinct()
    )
    new_files = loaded_files.join(
        downloads.where("outcome = 'downloaded'"), ["feed_id", "file_name"], "left_semi"
    )
    return summarize_monthly_additions(staged, new_files.select("release_id"))
