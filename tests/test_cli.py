"""Test the CLI end to end, from a directory of CSV files to chart output."""

import pytest

from tests.support import make_return, month, make_monthly_csv, to_sorted_rows
from wardflow import cli
from wardflow.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_every_job_has_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([job, "--help"])
        assert exc_info.value.code == 0
        assert "--target" in capsys.readouterr().out


def test_csv_to_chart_pipeline_with_prod_target(spark, tmp_path):
    csv_dir = tmp_path / "files"
    warehouse_dir = tmp_path / "warehouse"
    chart_path = str(tmp_path / "chart")
    csv_dir.mkdir()
    (csv_dir / "april.csv").write_text(
        make_monthly_csv(
            make_return("A", 0, admissions=3), make_return("B", 0, admissions=4)
        )
    )

    def run_job(job: str, *options: str) -> int:
        return cli.main(
            [job, "--warehouse", str(warehouse_dir), "--target", "prod", *options]
        )

    assert run_job("stage_returns") == 2
    assert run_job("refresh_warehouse_from_files", "--csv-folder", str(csv_dir)) == 0
    assert run_job("run_staging_tests") == 0
    assert run_job("chart_admissions_over_time", "--output", chart_path) == 0
    assert to_sorted_rows(
        spark.read.parquet(chart_path), "period_date", "admissions"
    ) == [(month(0), 7)]
    assert spark.table("ae_prod.ae_admission_flow").count() == 2 * 15
    assert [target_dir.name for target_dir in warehouse_dir.iterdir()] == ["prod"]

    (csv_dir / "april-again.csv").write_text(make_monthly_csv(make_return("A", 0)))
    assert run_job("load_raw_table", "--csv-folder", str(csv_dir)) == 0
    assert run_job("stage_returns") == 0
    assert run_job("run_staging_tests") == 1
