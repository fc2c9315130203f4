"""Tests for jobs that update stored tables across repeated runs as new input lands."""

from tests.support import (
    make_file,
    make_return,
    add_rows,
    month,
    make_monthly_csv,
    to_sorted_rows,
)
from wardflow.plans.model.feed_marts import BLOCKED_FEEDS, build_tested_marts, per_feed
from wardflow.plans.model.incremental import refresh_marts_incrementally
from wardflow.plans.model.marts import (
    DIM_ORG,
    FACT_ADMISSIONS,
    build_dim_org,
    build_fact_admissions,
)
from wardflow.plans.model.refresh import build_marts
from wardflow.plans.model.revisions import (
    CURRENT_RELEASES,
    MERGE_QUARANTINE,
    replace_revised_months,
    upsert_landed_files,
)
from wardflow.plans.model.targets import compare_dev_prod


def test_blocked_feed_retains_previous_marts(spark, tmp_path, warehouse):
    data_dir = add_rows(
        tmp_path / "data",
        ae_returns=[make_return("A", 0), make_return("B", 0, feed_id=2)],
    )
    build_tested_marts(spark, data_dir, warehouse, select="staging")
    assert not warehouse.exists(per_feed(DIM_ORG))
    build_tested_marts(spark, data_dir, warehouse, select="marts")
    previous_files = set(warehouse.read(per_feed(FACT_ADMISSIONS) + "_0").inputFiles())

    add_rows(
        tmp_path / "data",
        ae_returns=[make_return("A", 1), *[make_return("B", 1, feed_id=2)] * 2],
    )
    summary_df = build_tested_marts(spark, data_dir, warehouse)
    assert to_sorted_rows(summary_df, "feed_id", "status", "admissions_rows") == [
        (1, "published", 2),
        (2, "blocked", None),
    ]
    assert to_sorted_rows(warehouse.read(BLOCKED_FEEDS), "feed_id", "test_name") == [
        (2, "unique_period_org")
    ]
    fact_df = warehouse.read(per_feed(FACT_ADMISSIONS))
    assert to_sorted_rows(fact_df, "org_code", "period_date") == [
        ("A", month(0)),
        ("A", month(1)),
        ("B", month(0)),
    ]
    assert previous_files < set(fact_df.inputFiles())
    assert to_sorted_rows(
        warehouse.read(per_feed(FACT_ADMISSIONS) + "_1"), "feed_id"
    ) == [(1,), (1,)]


def test_upsert_is_idempotent_and_ignores_stale_files(spark, tmp_path, warehouse):
    def make_landed_files(landed_date: str, admissions: int) -> list[dict]:
        returns = [
            make_return("A", period, admissions=admissions) for period in (0, 1, None)
        ]
        return [make_file(make_monthly_csv(*returns), landed=landed_date)]

    columns = ("period_date", "action", "emergency_admissions_type_1")
    data_dir = add_rows(
        tmp_path / "first",
        ae_returns=[make_return("A", 0)],
        landed_files=make_landed_files("2026-03-01", 3),
    )
    for _ in range(2):
        merged_df = upsert_landed_files(spark, data_dir, warehouse)
        assert to_sorted_rows(merged_df, *columns) == [
            (month(0), "updated", 3),
            (month(1), "inserted", 3),
        ]
    assert to_sorted_rows(warehouse.read(MERGE_QUARANTINE), "line_no", "reason") == [
        (4, "undated")
    ]

    merged_df = upsert_landed_files(
        spark,
        add_rows(tmp_path / "late", landed_files=make_landed_files("2026-02-01", 2)),
        warehouse,
    )
    assert to_sorted_rows(merged_df, *columns) == [
        (month(0), "stale", 3),
        (month(1), "stale", 3),
    ]

    other_dir = add_rows(
        tmp_path / "other",
        landed_files=[make_file(make_monthly_csv(make_return("B", 1)))],
    )
    merged_df = upsert_landed_files(spark, other_dir, warehouse)
    assert to_sorted_rows(merged_df, "org_code", "action") == [
        ("A", "untouched"),
        ("A", "untouched"),
        ("B", "inserted"),
    ]


def test_releases_replace_their_own_month_in_any_order(spark, tmp_path, warehouse):
    initial = [
        make_return("A", 0),
        make_return("WITHDRAWN", 0),
        make_return("A", 1, release_id=2),
    ]
    revised = [make_return("A", 0, landed="2026-01-01", release_id=3)] * 2
    other_feed = [make_return("B", 0, feed_id=2, release_id=4)]
    for run_index, rows in enumerate([other_feed, revised, initial, revised]):
        replace_revised_months(
            spark, add_rows(tmp_path / str(run_index), ae_returns=rows), warehouse
        )
    assert to_sorted_rows(
        warehouse.read(CURRENT_RELEASES), "org_code", "release_id"
    ) == [("A", 2), ("A", 3), ("B", 4)]


def test_compare_dev_prod_does_not_modify_prod(spark, tmp_path, warehouse):
    prod = warehouse.for_target("prod")
    data_dir = add_rows(tmp_path / "data", ae_returns=[make_return("A", 0)])
    rows_before = to_sorted_rows(build_dim_org(spark, data_dir, prod))
    add_rows(tmp_path / "data", ae_returns=[make_return("B", 1)])
    changes_df = compare_dev_prod(spark, data_dir, warehouse)
    assert to_sorted_rows(changes_df, "org_code", "change") == [
        ("A", "reassigned"),
        ("B", "added"),
    ]
    assert to_sorted_rows(prod.read(DIM_ORG)) == rows_before
