"""Tests for query plan properties that determine scalability but do not show up in results on small datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    make_return,
    add_rows,
    get_executed_plan,
    to_sorted_rows,
    settings,
)
from wardflow.operators.joins import lookup_join
from wardflow.plans.dashboard.datasets import (
    ADMISSION_FLOW,
    ATTENDANCE_FLOW,
    BALANCED_ADMISSION_FLOW,
    compute_latest_flow_sums,
)
from wardflow.plans.dashboard.tested import publish_tested_dashboard
from wardflow.plans.model.file_rows import clean_records
from wardflow.plans.model.monthly import provider_months
from wardflow.plans.model.refresh import build_marts
from wardflow.plans.model.staging import clean, stage
from wardflow.plans.quality.data_tests import find_duplicate_returns
from wardflow.sources.tables import read_table

# The JVM interprets methods whose bytecode exceeds this size instead of JIT-compiling them.
_MAX_COMPILED_BYTES = 8000

_LARGE_DATA_CONF = NO_BROADCAST_CONF | {
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.shuffle.partitions": "32",
}


def test_scan_prunes_unused_columns(spark, odd_data):
    assert "struct<period_label:string,org_code:string>" in get_executed_plan(
        find_duplicate_returns(spark, odd_data)
    )


def test_file_parsing_avoids_shuffles_and_python_udfs_and_fits_jit_limit(
    spark, odd_data, capsys
):
    clean_records(read_table(spark, odd_data, "landed_files")).explain("codegen")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < _MAX_COMPILED_BYTES
    )


def test_returns_are_partially_aggregated_before_any_shuffle_or_window(spark, odd_data):
    plan = get_executed_plan(
        provider_months(clean(read_table(spark, odd_data, "ae_returns")))
    )
    operators = re.findall(r"FileScan|partial_max|Exchange|Window", plan)
    assert operators[::-1] == [
        "FileScan",
        "partial_max",
        "Exchange",
        "Exchange",
        "Window",
    ]


def test_duplicate_rows_are_spread_across_tasks_when_broadcast_is_disabled(
    spark, tmp_path
):
    duplicates = [make_return("HOT", 0)] * 500
    for part in range(8):
        unique_returns = [
            make_return(f"P{part}-{i}", 0, attendances=i % 5) for i in range(500)
        ]
        data_dir = add_rows(tmp_path, ae_returns=duplicates + unique_returns)
    with settings(spark, _LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        staged_df = stage(read_table(spark, data_dir, "ae_returns"))
        rows_per_task = Counter(
            to_sorted_rows(
                staged_df.select(F.spark_partition_id(), "has_ae_attendance_data")
            )
        )
    assert rows_per_task.total() == 8000
    assert max(rows_per_task.values()) < 1600


def test_aqe_splits_skewed_partition_in_lookup_join_with_own_aggregate(spark):
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    small_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, _LARGE_DATA_CONF | small_thresholds):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize("publish", [build_marts, publish_tested_dashboard])
def test_flows_prune_fact_table_partitions_by_month(
    spark, tmp_path, warehouse, publish
):
    publish(
        spark,
        add_rows(
            tmp_path / "data", ae_returns=[make_return("A", 0), make_return("A", 12)]
        ),
        warehouse,
    )
    for flow in (ATTENDANCE_FLOW, ADMISSION_FLOW, BALANCED_ADMISSION_FLOW):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            scans = re.findall(
                r"FileScan.*fact_ae_.*", get_executed_plan(warehouse.read(flow))
            )
        assert scans and all(
            re.search(r"PartitionFilters: \[[^]]*(Subquery|2021-04-01)", scan)
            for scan in scans
        )


def test_flows_push_down_latest_year_filter_to_raw_table(spark, tmp_path):
    data_dir = add_rows(
        tmp_path / "data", ae_returns=[make_return("A", 0), make_return("A", 12)]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_executed_plan(
            compute_latest_flow_sums(clean(read_table(spark, data_dir, "ae_returns")))
        )
    assert "StringContains(period_label,-2021)" in plan
