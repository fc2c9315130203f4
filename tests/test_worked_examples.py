"""Test jobs against results hand-computed from their business rules, and against cross-job invariants."""

from datetime import date
from typing import NamedTuple

import pytest

from tests.support import (
    make_capture,
    make_feed,
    make_file,
    make_return,
    add_rows,
    month,
    make_monthly_csv,
    to_sorted_rows,
)
from wardflow.jobs import JOBS
from wardflow.schema import UNASSIGNED


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


_HEADER = "Period,Org Code,A&E attendances Type 1\n"
_APRIL_CSV = make_monthly_csv(make_return("A", 0))

# A is in the north and B in the south. C has stopped reporting, and IDLE has no attendances.
_PROVIDER_RETURNS = [
    make_return(
        "A",
        0,
        admissions=10,
        patients_waited_4_12hrs_dta=5,
        parent_org="FORMER",
        org_name="OLD NAME",
    ),
    make_return(
        "A",
        1,
        admissions=20,
        patients_waited_4_12hrs_dta=2,
        ae_attendances_booked_type_1=None,
    ),
    make_return(
        "B",
        1,
        50,
        30,
        parent_org="SOUTH",
        attendances_over_4hrs_type_1=7,
        ae_attendances_booked_type_1=5,
    ),
    make_return("C", 0, admissions=40),
    make_return("IDLE", 1, attendances=0, admissions=999),
]
_STATES = [
    {"state_id": 1, "regions": []},
    {
        "state_id": 2,
        "regions": ["NORTH ", "NORTH ", None],
        "from_date": date(2020, 4, 2),
    },
    {"state_id": 3, "regions": ["SOUTH"], "trusts": ["A TRUST[A]", "B TRUST[B]"]},
    {
        "state_id": 4,
        "trusts": ["A TRUST[A]"],
        "picked_month": month(0),
        "picked_in": "admissions",
    },
    {
        "state_id": 5,
        "until_date": month(1),
        "picked_month": month(1),
        "picked_in": "percentages",
    },
    {"state_id": 6, "regions": ["north", "WEST"], "trusts": ["OLD NAME[A]"]},
]
_DASHBOARD_TABLES = {"ae_returns": _PROVIDER_RETURNS, "dashboard_states": _STATES}


def _make_two_type_return(
    period: int,
    type_1_counts: tuple[int, int],
    other_counts: tuple[int, int],
    **columns,
) -> dict:
    measures = {
        "attendances_over_4hrs_type_1": type_1_counts[1],
        "ae_attendances_other": other_counts[0],
    }
    return make_return(
        "A",
        period,
        type_1_counts[0],
        attendances_over_4hrs_other=other_counts[1],
        **measures,
        **columns,
    )


EXAMPLES = {
    "filtered_time_charts": Example(
        _DASHBOARD_TABLES,
        "state_id period_date admissions pct_4_12hrs",
        [
            *[
                (1, month(0), 50, 10.0),
                (1, month(1), 50, 4.0),
                (2, month(1), 20, 10.0),
                (3, month(1), 30, 0.0),
            ],
            *[
                (4, month(0), 10, 50.0),
                (4, month(1), 20, None),
                (5, month(0), None, 10.0),
            ],
        ],
    ),
    "filtered_flow_charts": Example(
        _DASHBOARD_TABLES,
        "state_id target value",
        [
            *[
                (1, "Not admitted", 155 - 2 * 50),
                (1, "Within 4 hrs", 148),
                (2, "Not admitted", 100 - 2 * 20),
            ],
            *[
                (2, "Within 4 hrs", 100),
                (3, "Not admitted", 55 - 2 * 30),
                (3, "Within 4 hrs", 48),
            ],
        ],
        "source = 'Type 1' AND target IN ('Not admitted', 'Within 4 hrs')",
    ),
    "find_stale_filter_values": Example(
        _DASHBOARD_TABLES,
        "state_id value replacement",
        [(6, "OLD NAME[A]", "A TRUST[A]"), (6, "WEST", None), (6, "north", "NORTH ")],
    ),
    "chart_attendance_pivot": Example(
        _DASHBOARD_TABLES,
        "period_date current_parent_org type_1_unplanned type_1_booked",
        [
            *[(month(0), "NORTH ", 100, 0), (month(0), UNASSIGNED, 100, 0)],
            *[(month(1), "NORTH ", 100, None), (month(1), "SOUTH", 50, 5)],
        ],
    ),
    "chart_region_series": Example(
        _DASHBOARD_TABLES,
        "legend_position current_parent_org series_total period_date admissions",
        [
            *[
                (1, UNASSIGNED, 40, month(0), 40),
                (1, UNASSIGNED, 40, month(1), None),
                (2, "NORTH ", 30, month(0), 10),
            ],
            *[
                (2, "NORTH ", 30, month(1), 20),
                (3, "SOUTH", 30, month(0), None),
                (3, "SOUTH", 30, month(1), 30),
            ],
        ],
    ),
    "check_flow_balance": Example(
        _DASHBOARD_TABLES,
        "variant org node inflow outflow",
        [
            ("published", "A TRUST[A]", "Type 1", 100, 80),
            ("published", "B TRUST[B]", "Type 1", 55, 25),
        ],
    ),
    "keep_newest_returns": Example(
        {
            "ae_returns": [
                make_return("A", 0, row_id=9),
                make_return("A", 0, row_id=1, landed="2026-01-01"),
                *[
                    make_return(
                        "A",
                        "x-april-2020",
                        admissions=None,
                        row_id=2,
                        landed="2026-01-01",
                        feed_id=2,
                    )
                ]
                * 2,
                make_return("A", None, row_id=3),
            ]
        },
        "row_id emergency_admissions_type_1 versions",
        [(2, None, 3)],
    ),
    "build_dim_org_history": Example(
        {
            "ae_returns": [
                make_return("A", 0),
                make_return("A", 2),
                make_return("A", 3, parent_org=None),
                make_return("A", 5),
            ]
        },
        "version parent_org valid_from valid_until months_reported",
        [
            (1, "NORTH ", month(0), month(3), 2),
            (2, None, month(3), month(5), 1),
            (3, "NORTH ", month(5), None, 1),
        ],
    ),
    "trace_raw_rows": Example(
        {
            "ae_returns": [
                *[
                    make_return(None, "soon", 1),
                    make_return(" Total", "soon", 2),
                    make_return("IDLE", "soon", 3),
                ],
                *[make_return("IDLE", None, 0), make_return("A", None, 4)],
                *[make_return("A", 0, None, legacy_ae_attendances_type_1=5)] * 2,
            ]
        },
        "fate row_count attendances",
        [
            *[("bad_period", 1, 3), ("charted", 2, 10), ("inactive", 1, 0)],
            *[("no_org_code", 1, 1), ("total_row", 1, 2), ("undated", 1, 4)],
        ],
    ),
    "reconcile_total_rows": Example(
        {
            "ae_returns": [
                *[make_return("A", 0)] * 2,
                *[
                    make_return("B", "soon"),
                    make_return(None, 0),
                    make_return("C", 0, release_id=2),
                ],
                *[make_return("TOTAL", 0, 1, 1), make_return("total ", 0, 205, None)],
            ]
        },
        "release_id measure reported computed difference",
        [(1, "ae_attendances_type_1", 205, 200, 5)],
    ),
    "check_measure_rules": Example(
        {
            "ae_returns": [
                make_return(
                    "EVEN",
                    0,
                    10,
                    10,
                    attendances_over_4hrs_type_1=10,
                    patients_waited_4_12hrs_dta=10,
                ),
                *[make_return("BLANK", None, None, attendances_over_4hrs_type_1=1)] * 2,
                make_return(
                    "NEGATIVE", 0, ae_attendances_type_2=-1, ae_attendances_other=-1
                ),
                make_return(
                    "WAITS",
                    0,
                    patients_waited_4_12hrs_dta=6,
                    patients_waited_12plus_hrs_dta=5,
                ),
            ]
        },
        "org_code rule",
        [
            *[
                ("BLANK", "admissions_exceed_attendances"),
                ("NEGATIVE", "negative_count"),
            ],
            *[
                ("NEGATIVE", "over_4hrs_exceeds_attendances"),
                ("WAITS", "waits_exceed_admissions"),
            ],
        ],
    ),
    "report_file_loads": Example(
        {
            "landed_files": [
                make_file(_HEADER + "x,A,1\n\nTOTAL,TOTAL,\n", "a.csv"),
                make_file(_HEADER + 'x,A,1\nx,B,n/a\nx,"C,n/a\nnote', "b.csv"),
                *[
                    make_file("Period\nx\n", "c.csv"),
                    make_file(_HEADER, "d.csv"),
                    make_file(_HEADER + "x,A,1", "e.CSV"),
                ],
            ]
        },
        "file_name loaded bad_header bad_fields bad_number status",
        [
            *[
                ("a.csv", 2, 0, 0, 0, "complete"),
                ("b.csv", 1, 0, 2, 1, "partial"),
                ("c.csv", 0, 1, 0, 0, "rejected"),
            ],
            *[("d.csv", 0, 0, 0, 0, "empty"), ("e.CSV", 0, 0, 0, 0, "skipped")],
        ],
    ),
    "detect_header_drift": Example(
        {
            "landed_files": [
                *[
                    make_file("Period,Z,B\nX-JULY-2020"),
                    make_file("Period,B,Z\nX-JUNE-2020"),
                    make_file("Other\nundated"),
                ],
                *[
                    make_file('\ufeffPERIOD,"a"\r\nX-MAY-2020'),
                    make_file("Period,A\nX-APRIL-2020"),
                ],
            ]
        },
        "period_date added removed",
        [(month(2), ["b", "z"], ["a"]), (month(3), [], [])],
    ),
    "four_hour_cube": Example(
        {
            "ae_returns": [
                make_return("A", 0, 999),
                _make_two_type_return(0, (100, 30), (100, 10), parent_org=None),
                make_return("B", 0, 200),
            ]
        },
        "level parent_org type attendances pct_within_4hrs",
        [
            *[
                (3, None, None, 200, 80.0),
                (3, "NORTH ", None, 200, 100.0),
                (5, None, "Other", 100, 90.0),
            ],
            *[
                (5, None, "Type 1", 300, 90.0),
                (5, None, "Type 2", 0, None),
                (7, None, None, 400, 90.0),
            ],
        ],
        "level IN (3, 5, 7)",
    ),
    "explain_breach_change": Example(
        {
            "ae_returns": [
                _make_two_type_return(0, (100, 25), (100, 0)),
                _make_two_type_return(
                    12, (300, 150), (100, 25), ae_attendances_type_2=9
                ),
            ]
        },
        "period_date types pct_before pct_at_old_mix pct_now",
        [(month(12), 2, 12.5, 37.5, 43.75)],
    ),
    "provider_churn": Example(
        {
            "ae_returns": [
                make_return("A", 0),
                make_return("A", 0),
                make_return("A", 2),
                make_return("B", 0, 0),
                make_return("C", 2),
            ]
        },
        "period_date reporting started resumed paused stopped",
        [
            (month(0), 2, 2, 0, 0, 0),
            (month(1), 0, 0, 0, 1, 1),
            (month(2), 2, 1, 1, 0, 0),
        ],
    ),
    "seasonal_indices": Example(
        {
            "ae_returns": [
                *(
                    make_return("A", period, 130 if period in (0, 12, 25) else 10, 0)
                    for period in range(30)
                ),
                *(make_return("ONE YEAR", period) for period in range(23)),
            ]
        },
        "org_code calendar_month years admission_index attendance_index",
        [("A", 4, 2, None, 6.5), ("A", 5, 2, None, 0.5)],
        "calendar_month IN (4, 5)",
    ),
    "find_copied_files": Example(
        {
            "landed_files": [
                make_file("﻿" + _APRIL_CSV.replace("\n", "\r\n"), "copy.csv"),
                make_file(_APRIL_CSV, "first.csv", "2020-05-01"),
                *[
                    make_file(_APRIL_CSV, "other feed.csv", feed_id=2),
                    make_file(_APRIL_CSV + "note", "longer.csv"),
                ],
            ]
        },
        "file_name original_file_name",
        [("copy.csv", "first.csv")],
    ),
    "find_outdated_files": Example(
        {
            "landed_files": [make_file("cut", "a.csv"), make_file("same\n", "b.csv")],
            "site_files": [
                make_capture("https://stats.example/a.csv", "cut", "2025-01-01"),
                make_capture("https://stats.example/a.csv", "cut off"),
                make_capture("https://stats.example/b.csv", "same\r\n"),
                make_capture(
                    "https://stats.example/b.csv", "busy", "2027-01-01", http_status=503
                ),
            ],
        },
        "file_name landed_bytes published_bytes",
        [("a.csv", 3, 7)],
    ),
    "check_feed_freshness": Example(
        {
            "feeds": [make_feed(feed_id) for feed_id in range(1, 6)],
            "ae_returns": [
                *(
                    make_return("A", period, feed_id=feed)
                    for feed, period in ((1, 5), (2, 5), (2, 4), (3, 3), (4, 2))
                ),
                make_return("B", 4, feed_id=2),
            ],
        },
        "feed_id status",
        [(1, "current"), (2, "partial"), (3, "late"), (4, "stale"), (5, "no_returns")],
    ),
    "summarize_revisions": Example(
        {
            "ae_returns": [
                make_return(code, 0, attendances)
                for code, attendances in zip("AAABB", (100, 500, 107, 3, None))
            ]
        },
        "measure revised_returns net_change absolute_change largest_change",
        [("ae_attendances_type_1", 2, 4, 10, 7)],
    ),
}

# Each invariant is a boolean SQL query; a {job} placeholder refers to that job's output.
INVARIANTS = {
    "every raw row has one fate": """
        SELECT sum(row_count) = (SELECT count(*) FROM {build_fact_admissions})
        FROM {trace_raw_rows} WHERE fate IN ('undated', 'charted')""",
    "the files' loaded records are the raw table": """
        SELECT sum(loaded) = (SELECT count(*) FROM {load_raw_table}) FROM {report_file_loads}""",
    "a domain has as many values as were inferred": """
        SELECT sum(size(array_compact(bigint_values)) + size(array_compact(double_values))
            + size(array_compact(string_values))) = (SELECT sum(filled_values) FROM {infer_raw_schema})
        FROM {load_domain_tables}""",
    "each return lies in one version of its provider": """
        SELECT sum(months_reported) = (SELECT count(*) FROM {keep_newest_returns}) FROM {build_dim_org_history}""",
    "all levels of the cube have the same totals": """
        SELECT count(DISTINCT period_date, total) = count(DISTINCT period_date)
        FROM (SELECT period_date, sum(attendances) AS total FROM {four_hour_cube} GROUP BY period_date, level)""",
    "arrivals and departures explain who reports": """
        SELECT every(reporting = before + started + resumed - paused - stopped)
        FROM (SELECT *, lag(reporting, 1, 0) OVER (ORDER BY period_date) AS before FROM {provider_churn})""",
    "seasonal indices average one": """
        SELECT every(abs(mean - 1) < 1e-9)
        FROM (SELECT avg(attendance_index) AS mean FROM {seasonal_indices} GROUP BY org_code)""",
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(request, ahead, spark, tmp_path, job):
    def run_example(job: str) -> list[tuple]:
        example = EXAMPLES[job]
        result_df = JOBS[job](spark, add_rows(tmp_path / job, **example.tables))
        return to_sorted_rows(result_df.where(example.where), *example.columns.split())

    assert ahead(request, run_example) == EXAMPLES[job].rows


@pytest.mark.parametrize("law", INVARIANTS)
def test_invariants_hold_on_sample_tables(request, ahead, spark, small_data, law):
    def check_invariant(law: str) -> bool:
        results = {
            name: job(spark, small_data)
            for name, job in JOBS.items()
            if f"{{{name}}}" in INVARIANTS[law]
        }
        return spark.sql(INVARIANTS[law], **results).first()[0]

    assert ahead(request, check_invariant)
