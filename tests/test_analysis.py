"""Test thresholds, ties and date boundaries in the analyses against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.support import make_return, add_rows, month, to_sorted_rows
from wardflow.functions.periods import fiscal_year
from wardflow.plans.analysis import rankings, reporting_history, trends
from wardflow.plans.quality.series_checks import attendance_outliers
from wardflow.sources.tables import read_table
from wardflow.streaming.monitoring import weekly_arrivals


@pytest.fixture
def months(spark):
    """Return a factory that builds provider-month rows from each provider's ``measure`` values; ``None`` skips a month."""

    def build_df(measure: str, **series: list[int | None]) -> DataFrame:
        rows = [
            (code, month(n), value)
            for code, values in series.items()
            for n, value in enumerate(values)
        ]
        default_exprs = (
            f"100L AS {name}"
            for name in ("attendances", "over_4hrs", "admissions")
            if name != measure
        )
        return (
            spark.createDataFrame(
                rows, f"org_code string, period_date date, {measure} bigint"
            )
            .dropna()
            .withColumn("fiscal_year", fiscal_year())
            .selectExpr("*", "string(NULL) AS parent_org", *default_exprs)
        )

    return build_df


def test_exactly_double_or_half_the_baseline_is_not_an_outlier(months):
    series = {
        str(value): [100] * 3 + [value] + [100] * 3 for value in (49, 50, 200, 201)
    }
    outliers_df = attendance_outliers(
        months("attendances", **series, FEW=[100] * 5 + [900])
    )
    assert to_sorted_rows(outliers_df, "org_code", "direction") == [
        ("201", "high"),
        ("49", "low"),
    ]


def test_breach_streak_requires_rate_above_25_percent_and_ends_at_missing_month(months):
    streaks_df = trends.find_breach_streaks(
        months("over_4hrs", A=[26, 26, 26, 25, 26, 26, None, 26, 26, 26])
    )
    assert to_sorted_rows(streaks_df, "first_month", "months", "ongoing") == [
        (month(0), 3, False),
        (month(7), 3, True),
    ]


def test_missing_months_reduce_rolling_window_month_count(months):
    totals_df = trends.rolling_totals(
        months("attendances", A=[1, 10, *[None] * 10, 100])
    )
    columns = (
        "period_date",
        "months_12m",
        "attendances_12m",
        "attendances_fytd",
        "attendances_year_before",
    )
    assert to_sorted_rows(totals_df, *columns)[-1] == (month(12), 2, 110, 100, 1)


def test_level_shift_ties_resolve_to_earliest_change_point(months):
    series = {
        "TIED": [10] * 12 + [70] * 12 + [10] * 12,
        "JUST_UNDER": [100] * 12 + [150] * 12,
    }
    assert to_sorted_rows(trends.level_shifts(months("attendances", **series))) == [
        ("TIED", month(12), 10, 40)
    ]


def test_tied_providers_share_rank_and_next_rank_is_skipped(months):
    league_table_df = rankings.league_table(
        months("over_4hrs", A=[5], B=[5], C=[9, *[None] * 11, 1])
    )
    assert to_sorted_rows(
        league_table_df, "org_code", "fiscal_year", "overall_rank", "places_gained"
    ) == [
        ("A", 2020, 1, None),
        ("B", 2020, 1, None),
        ("C", 2020, 3, None),
        ("C", 2021, 1, 2),
    ]


def test_percentiles_interpolate_and_include_duplicate_values(months):
    percentiles_df = rankings.performance_bands(
        months("over_4hrs", A=[0, 7], B=[20], C=[20], D=[60])
    )
    assert to_sorted_rows(percentiles_df) == [
        (month(0), 4, 52, 70, 80, 85, 94),
        (month(1), 1, *[93] * 5),
    ]


def test_wait_concentration_thresholds_are_inclusive(months):
    concentration_df = rankings.wait_concentration(
        months("waited_12plus_hrs", A=[5, 0], B=[3], C=[2], D=[0])
    )
    assert to_sorted_rows(concentration_df) == [
        (month(0), 4, 10, 1, 2, (2 + 3 + 5 + 1 + 3 + 2) / (4 * 10))
    ]


def test_landing_month_and_week_boundaries_are_midnight_utc(spark, tmp_path):
    rows = [
        make_return("A", 0, admissions=10, landed="2020-05-31 23:59:59.999999"),
        make_return("A", 0, admissions=7, landed="2020-06-01"),
    ]
    data_dir = add_rows(tmp_path, ae_returns=rows)
    may = month(1)
    june = month(2)
    vintages_df = reporting_history.admissions_vintages(spark, data_dir)
    assert to_sorted_rows(vintages_df, "known_month", "admissions", "change") == [
        (may, 10, None),
        (june, 7, -3),
    ]
    arrivals_df = weekly_arrivals(read_table(spark, data_dir, "ae_returns"))
    assert to_sorted_rows(arrivals_df, "week_start", "late_rows") == [
        (date(2020, 5, 25), 0),
        (june, 1),
    ]
