"""Tests for serving the dashboard from tested marts and from a warehouse persisted by another session."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_return, add_rows, month, to_sorted_rows
from wardflow import Warehouse
from wardflow.plans.dashboard.charts import (
    chart_admissions_over_time,
    chart_attendance_flow,
)
from wardflow.plans.dashboard.serving import query_stored_dashboard
from wardflow.plans.dashboard.tested import publish_tested_dashboard
from wardflow.plans.model.refresh import build_marts

_NEW_SESSION_SCRIPT = """
import sys
from wardflow import Warehouse
from wardflow.session import start_session

spark = start_session({"spark.master": "local[1]", "spark.sql.warehouse.dir": sys.argv[2]})
Warehouse(spark, sys.argv[1], "prod", name="stored").attach()
print(spark.table("stored_prod.ae_admissions").count(), spark.table("stored_prod.ae_attendance_flow").count())
"""


def test_dashboard_serves_last_passing_build_per_feed(spark, tmp_path, warehouse):
    early_landing = {"landed": "2018-06-01"}
    rows = [
        *[
            make_return("A", 0, **early_landing),
            make_return("A", 1, attendances_over_4hrs_type_1=9),
        ],
        *[
            make_return("A", 0, 50, 5, feed_id=2, **early_landing),
            *[make_return("A", 1, feed_id=2)] * 2,
        ],
        *[
            make_return("B", None, feed_id=3, **early_landing),
            make_return("IDLE", 1, attendances=0, feed_id=4),
        ],
    ]
    data_dir = add_rows(tmp_path / "data", ae_returns=rows)
    assert to_sorted_rows(publish_tested_dashboard(spark, data_dir, warehouse)) == [
        (1, "current", 2, 1, 20, month(1), 9, 80),
        (2, "kept", 1, 1, 5, month(0), 0, 40),
        (3, "withheld", *[None] * 6),
        (4, "current", 0, 0, *[None] * 4),
    ]
    assert to_sorted_rows(
        chart_admissions_over_time(spark, None, warehouse), "admissions"
    ) == [(10,), (15,)]
    assert ("Type 1", "Within 4 hrs", 141) in to_sorted_rows(
        chart_attendance_flow(spark, None, warehouse).drop("position")
    )


def test_stored_warehouse_serves_queries_and_new_session_without_modification(
    spark, tmp_path
):
    rows = [
        make_return(
            "A",
            0,
            admissions=10,
            patients_waited_4_12hrs_dta=None,
            patients_waited_12plus_hrs_dta=2,
        ),
        make_return("A", 1),
        make_return("B", 0, admissions=99),
    ]
    root = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(root), "prod", name="stored")
    build_marts(spark, add_rows(tmp_path / "data", ae_returns=rows), warehouse)
    paths_before = sorted(root.rglob("*"))

    actual_df = query_stored_dashboard(
        spark, None, warehouse, trusts=["A TRUST[A]"], until_date=month(1)
    )
    assert to_sorted_rows(actual_df, "chart", "position", "series", "value") == [
        ("admissions", 1, "A&E Admissions", 10),
        ("admissions", 2, "A&E Admissions waiting >12 hrs", 2),
        ("admissions", 3, "A&E Admissions waiting 4-12 hrs", None),
        ("percentages", 1, "% Admitted after > 12 hrs", 20),
        ("percentages", 2, "%Admitted in 4-12 hrs", None),
    ]
    assert (
        query_stored_dashboard(
            spark, None, warehouse, chart="admission_flow", regions=[]
        ).count()
        == 15
    )
    command = [
        sys.executable,
        "-c",
        _NEW_SESSION_SCRIPT,
        str(root),
        str(tmp_path / "catalog"),
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.stdout.split()[-2:] == ["3", "12"], process.stderr
    assert sorted(root.rglob("*")) == paths_before
