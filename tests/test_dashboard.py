"""Test the dashboard against hand-calculated values, and for parity between stored marts and the raw table."""

import pytest
from tests.support import make_return, add_rows, month, to_sorted_rows
from wardflow import Warehouse
from wardflow.jobs import JOBS
from wardflow.plans.dashboard import charts
from wardflow.plans.dashboard.datasets import read_admissions, apply_filters
from wardflow.plans.dashboard.filters import filter_value_lists

_STATE_DEPENDENT_JOBS = [
    "filtered_time_charts",
    "filtered_flow_charts",
    "find_stale_filter_values",
]
_READER_JOBS = [name for name in JOBS if name.startswith(("chart_", "dataset_"))] + [
    "filter_value_lists",
    "check_flow_balance",
    "rolling_year_totals",
    *_STATE_DEPENDENT_JOBS,
]


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory) -> str:
    rows = [
        make_return(
            "A",
            1,
            attendances=100,
            admissions=30,
            ae_attendances_booked_type_1=20,
            attendances_over_4hrs_type_1=45,
            ae_attendances_other=50,
            emergency_admissions_type_2=4,
            emergency_admissions_other=6,
            patients_waited_4_12hrs_dta=10,
            patients_waited_12plus_hrs_dta=2,
        ),
        make_return("A", 0, admissions=0, org_name="FORMER NAME"),
        make_return("CLOSED", 0, admissions=0),
        make_return("IDLE", 1, attendances=0, admissions=999),
        make_return("TOTAL", 1, admissions=999),
    ]
    return add_rows(tmp_path_factory.mktemp("example"), ae_returns=rows)


@pytest.fixture(scope="module")
def built(spark, odd_data) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    JOBS["stage_returns"](spark, odd_data, warehouse)
    for job in ("build_marts", "build_provider_months"):
        JOBS[job](spark, None, warehouse)
    return warehouse


def test_time_charts(spark, worked_example):
    totals_df = charts.chart_admissions_over_time(spark, worked_example)
    percentages_df = charts.chart_wait_percentages(spark, worked_example)
    assert to_sorted_rows(totals_df) == [(month(0), 0, 0, 0), (month(1), 40, 10, 2)]
    assert to_sorted_rows(percentages_df) == [
        (month(0), None, None),
        (month(1), 25.0, 5.0),
    ]


def test_attendance_flow_edges(spark, worked_example):
    edges_df = charts.chart_attendance_flow(spark, worked_example).where(
        "'Type 1' IN (source, target)"
    )
    assert to_sorted_rows(edges_df, "source", "target", "value") == [
        ("Type 1", "Over 4 hrs", 45),
        ("Type 1", "Within 4 hrs", 75),
        ("booked", "Type 1", 20),
        ("unplanned", "Type 1", 100),
    ]


def test_published_and_balanced_flows_differ_only_in_not_admitted_edges(
    spark, worked_example
):
    edges_df = charts.chart_admission_flow(spark, worked_example).where(
        "value != balanced_value"
    )
    assert to_sorted_rows(edges_df.drop("position")) == [
        ("Other", "Not admitted", 50 - 2 * 4, 50 - 6),
        ("Type 1", "Not admitted", 120 - 2 * 30, 120 - 30),
        ("Type 2", "Not admitted", 0 - 2 * 4, 0 - 4),
    ]


def test_filter_choices_use_current_labels_of_active_providers(spark, worked_example):
    assert to_sorted_rows(filter_value_lists(spark, worked_example)) == [
        ("Region", "NORTH ", 1),
        ("Region", "No current assignment", 2),
        ("Trust", "A TRUST[A]", 1),
        ("Trust", "CLOSED TRUST[CLOSED]", 2),
    ]


def test_apply_filters_by_region_trust_and_date(spark, worked_example):
    admissions_df = read_admissions(spark, worked_example, None)

    def get_filtered_rows(**filters):
        return to_sorted_rows(
            apply_filters(admissions_df, **filters), "org_code", "period_date"
        )

    assert len(get_filtered_rows()) == 3
    assert get_filtered_rows(regions=["NORTH "], until_date=month(1)) == [
        ("A", month(0))
    ]
    assert get_filtered_rows(
        trusts=["A TRUST[A]", "CLOSED TRUST[CLOSED]"], from_date=month(1)
    ) == [("A", month(1))]
    assert get_filtered_rows(trusts=["FORMER NAME[A]"]) == []


def test_each_chart_applies_filters(spark, worked_example):
    for chart in (charts.chart_admissions_over_time, charts.chart_wait_percentages):
        assert to_sorted_rows(
            chart(spark, worked_example, trusts=["CLOSED TRUST[CLOSED]"]), "period_date"
        ) == [(month(0),)]
    assert (
        charts.chart_attendance_flow(
            spark, worked_example, regions=["NORTH "], from_date=month(1)
        ).count()
        == 12
    )
    assert charts.chart_admission_flow(
        spark, worked_example, until_date=month(1)
    ).isEmpty()
