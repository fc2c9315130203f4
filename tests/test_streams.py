"""Tests for streaming output between micro-batches. The restart tests cover final results and recovery after a stop."""

import os
from pathlib import Path

from tests.support import (
    make_return,
    add_rows,
    month,
    make_monthly_csv,
    to_sorted_rows,
    settings,
)
from wardflow.schema import MEASURES
from wardflow.sources.tables import read_table
from wardflow.streaming import live_marts, runner
from wardflow.streaming.live_marts import (
    HELD_ADMISSIONS,
    PROVIDER_CHANGES,
    stream_dim_org,
    stream_fact_admissions,
)
from wardflow.streaming.loading import LIVE_QUARANTINE, stream_load_files
from wardflow.streaming.monitoring import (
    build_duplicate_alerts,
    stream_duplicate_alerts,
)
from wardflow.streaming.totals import stream_revised_totals


def test_history_is_buffered_until_provider_reports_attendances(
    spark, tmp_path, warehouse
):
    def run_batch(*rows):
        fact_df = stream_fact_admissions(
            spark, add_rows(tmp_path / "data", ae_returns=list(rows)), warehouse
        )
        return to_sorted_rows(fact_df, "period_date")

    inactive_return = make_return("A", 0, attendances=0)
    assert run_batch(inactive_return, inactive_return) == []
    assert run_batch(make_return("A", 1), inactive_return) == [(month(0),), (month(1),)]
    assert warehouse.read(HELD_ADMISSIONS).isEmpty()


def test_revision_retracts_totals_from_previous_region(spark, tmp_path, warehouse):
    def run_batch(*rows):
        totals_df = stream_revised_totals(
            spark, add_rows(tmp_path / "data", ae_returns=list(rows)), warehouse
        )
        return to_sorted_rows(totals_df, "parent_org", "admissions")

    assert run_batch(make_return("A", 0, admissions=1)) == [("NORTH ", 1)]
    assert run_batch(
        make_return("A", 0, admissions=2, landed="2030-01-01", parent_org=None)
    ) == [(None, 2)]


def test_alerts_shuffle_fewer_bytes_than_bigint_measures(spark, tmp_path):
    returns = [make_return(f"P{i}", 0) for i in range(100)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        alerts_df = build_duplicate_alerts(
            read_table(spark, add_rows(tmp_path, ae_returns=returns), "ae_returns")
        )
        alerts_df.collect()
    node = alerts_df._jdf.queryExecution().executedPlan()
    shuffle_sizes = []
    while not node.children().isEmpty():
        if node.nodeName() == "Exchange":
            shuffle_sizes.append(node.metrics().apply("dataSize").value())
        node = node.children().head()
    (min_max_bytes, version_bytes), bigint_bytes = shuffle_sizes, 8 * len(
        MEASURES
    ) * len(returns)
    assert version_bytes < bigint_bytes and min_max_bytes < 2 * bigint_bytes


def test_file_stream_handles_schema_drift_and_old_modification_times(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "landing"
    folder.mkdir()
    assert stream_load_files(spark, None, warehouse, csv_folder=str(folder)).isEmpty()
    (folder / "may.csv").write_text(
        make_monthly_csv(make_return("A", 1, attendances=5))
    )
    stream_load_files(spark, None, warehouse, csv_folder=str(folder))

    legacy_csv = (
        "Org Code,Period,Number of A&E attendances Type 1\nA,X-APRIL-2020,7\nA,soon,1\n"
    )
    (folder / "_april:1.csv").write_text(legacy_csv)
    os.utime(folder / "_april:1.csv", (1e9, 1e9))
    for _ in range(2):
        summary_df = stream_load_files(spark, None, warehouse, csv_folder=str(folder))
        assert to_sorted_rows(summary_df, "period_date", "files", "attendances") == [
            (month(0), 1, 7),
            (month(1), 1, 5),
        ]
    assert to_sorted_rows(warehouse.read(LIVE_QUARANTINE), "line_no", "reason") == [
        (3, "bad_period")
    ]


def test_long_running_stream_deletes_superseded_versions(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "RETAINED_BATCHES", 1)
    monkeypatch.setattr(live_marts, "FOLD_EVERY", 1)
    monkeypatch.setattr(
        "wardflow.sources.tables.STREAM_OPTIONS", {"maxFilesPerTrigger": 1}
    )
    for period in range(4):
        data_dir = add_rows(
            tmp_path / "data", ae_returns=[make_return(f"P{period}", period)]
        )
    dim_org_df = stream_dim_org(spark, data_dir, warehouse)
    assert to_sorted_rows(dim_org_df, "current_parent_org") == [
        ("NORTH ",),
        *[("No current assignment",)] * 3,
    ]
    assert len(warehouse.unused_folders(PROVIDER_CHANGES)) == 1


def test_batch_cleans_up_scratch_folders_and_writes_only_its_own_providers(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "wardflow.sources.tables.STREAM_OPTIONS", {"maxFilesPerTrigger": 1}
    )
    for period in range(3):
        data_dir = add_rows(
            tmp_path / "data", ae_returns=[make_return(f"P{period}", period)]
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert stream_fact_admissions(spark, data_dir, warehouse).count() == 3
    assert stream_dim_org(spark, data_dir, warehouse).count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before
    for table in (PROVIDER_CHANGES, live_marts.ACTIVE_PROVIDERS):
        assert spark.read.parquet(f"{warehouse.folder}/{table}").count() == 3
