"""Test jobs that chain other jobs against the SQL specs of their steps, applied in sequence."""

from collections import Counter

import pytest

from tests.support import add_rows, run_spec, to_sorted_rows, run_sql
from wardflow.jobs import JOBS
from wardflow.plans.dashboard.tested import FIRST_BUILD_CUTOFF, publish_tested_dashboard
from wardflow.plans.model.refresh import update_warehouse_from_sites
from wardflow.sql_specs import build_spec_query


@pytest.fixture(scope="module")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


def check_monthly_update(spark, data_dir: str, work_dir) -> None:
    all_files_query = f"""
        FROM landed_files UNION ALL
        SELECT -row_number() OVER (), feed_id, file_name, max(fetched_at), any_value(coalesce(csv_text, ''))
        FROM ({build_spec_query("download_outcomes")}) JOIN site_files USING (feed_id)
        WHERE sha256(coalesce(csv_text, '')) = sha256 GROUP BY feed_id, file_name"""
    updated_dir = add_rows(work_dir, landed_files=run_sql(data_dir, all_files_query))
    actual = update_warehouse_from_sites(spark, data_dir).toArrow()

    columns = ("feed_id", "period_date", "files", "staged_rows")
    assert to_sorted_rows(actual, *columns) == to_sorted_rows(
        run_spec(updated_dir, "staged_file_summary"), *columns
    )
    previous_counts = [
        (feed_id, period, files - new_files, rows - new_rows)
        for feed_id, period, files, new_files, rows, new_rows, *_ in to_sorted_rows(
            actual
        )
    ]
    assert [row for row in previous_counts if row[2]] == to_sorted_rows(
        run_spec(data_dir, "staged_file_summary"), *columns
    )
    for measure in ("fact_rows", "admissions"):
        diff_by_period = Counter()
        for table, sign in (
            (actual, 1),
            (run_spec(updated_dir, "warehouse_control_totals"), -1),
        ):
            for period, value in to_sorted_rows(table, "period_date", measure):
                diff_by_period[period] += sign * (value or 0)
        assert not any(diff_by_period.values())


def check_tested_dashboard(spark, data_dir: str, work_dir) -> None:
    initial_returns = run_sql(
        data_dir, f"FROM ae_returns WHERE landed_at < '{FIRST_BUILD_CUTOFF}'"
    )
    published_builds = {}
    for status, source_dir in (
        ("kept", add_rows(work_dir / "early", ae_returns=initial_returns)),
        ("current", data_dir),
    ):
        build_statuses = dict(
            to_sorted_rows(
                run_spec(source_dir, "feed_build_summary"), "feed_id", "status"
            )
        )
        published_builds |= {
            feed_id: (status, source_dir)
            for feed_id, build_status in build_statuses.items()
            if build_status == "published"
        }
    metrics_query = f"""
        SELECT count(*), count(DISTINCT org), sum(total_emergency_admissions),
            (SELECT max(period_date) FROM ({build_spec_query("attendance_flow_edges")})) AS flow_month,
            (SELECT sum(value) FROM ({build_spec_query("attendance_flow_edges")}) WHERE target = 'Over 4 hrs') AS long_stays,
            (SELECT sum(value) FROM ({build_spec_query("published_flow_edges")}) WHERE target = 'Not admitted') AS sent_home
        FROM ({build_spec_query("labelled_admissions")})"""
    expected = {
        feed_id: (feed_id, "withheld", *[None] * 6) for feed_id in build_statuses
    }
    for feed_id, (status, source_dir) in published_builds.items():
        feed_dir = add_rows(
            work_dir / str(feed_id),
            ae_returns=run_sql(
                source_dir, f"FROM ae_returns WHERE feed_id = {feed_id}"
            ),
        )
        expected[feed_id] = (
            feed_id,
            status,
            *to_sorted_rows(run_sql(feed_dir, metrics_query))[0],
        )
    assert to_sorted_rows(publish_tested_dashboard(spark, data_dir)) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "job",
    [
        "update_warehouse_from_sites",
        "publish_tested_dashboard",
        "query_stored_dashboard",
        "load_domain_tables",
    ],
)
def test_empty_tables(request, ahead, spark, empty_data, job):
    assert (
        ahead(request, lambda job: to_sorted_rows(JOBS[job](spark, empty_data))) == []
    )
