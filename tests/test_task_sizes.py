"""Tests that larger inputs increase task count rather than task size, without changing the results."""

from collections import Counter

import pytest

from tests.support import (
    make_file,
    make_return,
    add_rows,
    assert_same_rows,
    get_executed_plan,
    run_spec,
    make_monthly_csv,
    to_sorted_rows,
    settings,
)
from wardflow import Warehouse
from wardflow.operators.partitioning import (
    TASK_ROW_LIMIT_KEY,
    find_hot_buckets,
    compute_month_sizes,
    count_rows_by_month,
    reduce_by_month,
)
from wardflow.operators.versions import get_latest_records
from wardflow.plans.learning import forecast
from wardflow.plans.model.feed_marts import build_tested_marts, per_feed
from wardflow.plans.model.incremental import refresh_marts_incrementally
from wardflow.plans.model.marts import FACT_ATTENDANCES
from wardflow.plans.model.refresh import refresh_warehouse_from_files
from wardflow.plans.model.revisions import replace_revised_months, upsert_landed_files
from wardflow.schema import RETURN_KEY
from wardflow.sources.scratch import materialize


@pytest.fixture
def shuffles(monkeypatch) -> list[int]:
    """Record the number of shuffles in the plan of each month-partitioned write."""
    counts, original_write = [], Warehouse._write

    def spy_write(warehouse, table, rows, by_month, *args, **kwargs):
        if by_month:
            counts.append(get_executed_plan(rows.select("*")).count(" Exchange "))
        original_write(warehouse, table, rows, by_month, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "_write", spy_write)
    return counts


def _max_rows_per_file(df) -> int:
    return max(Counter(to_sorted_rows(df.selectExpr("input_file_name()"))).values())


def test_forecast_fitting_limits_providers_per_task(spark, monkeypatch):
    monthly_df = spark.range(200 * 48).selectExpr(
        "string(id div 48) AS org_code",
        "add_months(DATE '2020-04-01', int(id % 48)) AS period_date",
        "100L + pmod(hash(id), 30) AS admissions",
    )
    expected = forecast.admission_forecasts(monthly_df).toArrow()
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(forecast, "materialize", spy_materialize)
    with settings(spark, {TASK_ROW_LIMIT_KEY: "3000"}):
        assert_same_rows(forecast.admission_forecasts(monthly_df), expected)
    fitted_pdf = (
        materialized_dfs[-1]
        .selectExpr("input_file_name() AS task", "org_code")
        .toPandas()
    )
    assert fitted_pdf.groupby("task").org_code.nunique().max() < 20


def test_refresh_from_files_splits_large_month(spark, tmp_path, warehouse):
    returns = [make_return(f"P{i}", 0) for i in range(300)]
    data_dir = add_rows(
        tmp_path / "data", landed_files=[make_file(make_monthly_csv(*returns))]
    )
    with settings(spark, {TASK_ROW_LIMIT_KEY: "500"}):
        totals_df = refresh_warehouse_from_files(spark, data_dir, warehouse)
    assert_same_rows(totals_df, run_spec(data_dir, "warehouse_control_totals"))
    assert _max_rows_per_file(warehouse.read(FACT_ATTENDANCES)) < 700


def test_build_tested_marts_splits_large_month(spark, tmp_path, warehouse):
    data_dir = add_rows(
        tmp_path / "data", ae_returns=[make_return(f"P{i}", 0) for i in range(300)]
    )
    with settings(spark, {TASK_ROW_LIMIT_KEY: "500"}):
        build_tested_marts(spark, data_dir, warehouse)
    fact_df = warehouse.read(per_feed(FACT_ATTENDANCES) + "_0")
    assert fact_df.count() == 1800
    assert _max_rows_per_file(fact_df) < 700


def test_hot_key_is_preaggregated_before_repartitioning_by_month(spark):
    df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id) AS org_code",
        "if(id % 5 = 0, NULL, DATE '2020-04-01') AS period_date",
        "id",
    )
    input_dfs = []

    def deduplicate(versions_df, key):
        input_dfs.append(versions_df)
        return get_latest_records(versions_df, key, ["id"])

    with settings(spark, {TASK_ROW_LIMIT_KEY: "300"}):
        assert_same_rows(
            reduce_by_month(df, RETURN_KEY, deduplicate),
            get_latest_records(df, RETURN_KEY, ["id"]),
        )
    assert (
        max(
            Counter(
                to_sorted_rows(input_dfs[-1].selectExpr("spark_partition_id()"))
            ).values()
        )
        <= 300
    )


def test_hot_key_is_detected_when_only_large_months_are_searched(spark):
    df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 0, id) AS org_code",
        "CASE WHEN id < 100 THEN DATE '2020-05-01' WHEN id % 5 > 0 THEN DATE '2020-04-01' END AS period_date",
    )
    with settings(spark, {TASK_ROW_LIMIT_KEY: "300"}):
        sizes = compute_month_sizes(df, RETURN_KEY)
        assert sizes.rows == count_rows_by_month(df) and len(sizes.hot) == 2
        assert sorted(find_hot_buckets(df, RETURN_KEY, sizes.rows)) == sorted(sizes.hot)
