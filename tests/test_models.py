"""Tests for estimates and fitted models, using local brute-force results or accuracy on held-out months."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import make_return, add_rows, run_spec, month, to_sorted_rows
from wardflow.jobs import JOBS
from wardflow.plans.analysis.sketches import (
    approx_provider_counts,
    approx_wait_quantiles,
)
from wardflow.plans.learning.breach_model import breach_coefficients, fit_breach_model
from wardflow.plans.learning.forecast import admission_forecasts, forecast_admissions
from wardflow.plans.learning.long_wait_risk import predict_long_wait_risk
from wardflow.plans.learning.missing_months import (
    estimate_missing_months,
    impute_missing_months,
)
from wardflow.plans.learning.newton import minimize_newton
from wardflow.plans.learning.peer_groups import provider_peer_groups


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def odd_months(spark, odd_data):
    return spark.createDataFrame(run_spec(odd_data, "provider_months"))


def _load_monthly_data(data_dir: str) -> pd.DataFrame:
    monthly_pdf = run_spec(data_dir, "provider_months").to_pandas()
    return monthly_pdf.assign(month=_to_month_numbers(monthly_pdf.period_date))


def _to_month_numbers(dates: pd.Series) -> pd.Series:
    return dates.map(lambda date: (date.year - 2018) * 12 + date.month - 4)


def test_month_disconnected_from_provider_observations_has_null_estimate(
    spark, tmp_path
):
    observations = [
        ("A", 0, 10),
        ("A", 4, 0),
        ("A", 5, 10),
        ("B", 0, 20),
        ("B", 1, 60),
        ("APART", 2, 5),
    ]
    actual_df = estimate_missing_months(
        spark,
        add_rows(
            tmp_path,
            ae_returns=[make_return(*observation) for observation in observations],
        ),
    )
    assert to_sorted_rows(actual_df) == [
        ("A", month(1), pytest.approx(30)),
        ("A", month(2), None),
        ("A", month(3), None),
    ]


def test_imputation_handles_thousands_of_distinct_months(spark):
    grid_df = spark.range(3 * 5000).selectExpr(
        "id % 3 AS provider", "int(id DIV 3) AS number"
    )
    observed_df = grid_df.where("provider + number != 77")
    monthly_df = observed_df.selectExpr(
        "string(provider) AS org_code",
        "add_months(DATE '2020-04-01', number) AS period_date",
        "(1 + provider) * (10 + number) AS attendances",
    )
    expected = [
        (str(code), month(77 - code), pytest.approx((1 + code) * (87 - code)))
        for code in range(3)
    ]
    assert to_sorted_rows(impute_missing_months(monthly_df)) == expected


def test_single_outcome_rows_give_null_coefficients_only_if_linearly_separable(spark):
    monthly_df = spark.range(300).selectExpr(
        "add_months(DATE '2020-04-01', int(id % 30)) AS period_date",
        "100 + id AS attendances",
        "id % 7 AS admissions",
    )
    for breach_condition, has_estimate in (
        ("hash(attendances) % 3 = 0", True),
        ("attendances > 250", False),
    ):
        coefficients_df = breach_coefficients(
            monthly_df.withColumn(
                "over_4hrs", F.expr(f"if({breach_condition}, attendances, 0)")
            )
        )
        assert {
            value is not None
            for (value,) in to_sorted_rows(coefficients_df, "coefficient")
        } == {has_estimate}


def test_newton_raises_when_iteration_limit_is_reached():
    with pytest.raises(ArithmeticError):
        minimize_newton(
            lambda point: (np.exp(point[0]), np.exp(point), np.exp([point])),
            np.zeros(1),
        )


def _k_means_cost(points: np.ndarray, seed: int) -> float:
    def compute_squared_distances() -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < 8:
        min_distances = compute_squared_distances().min(axis=1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    for _ in range(100):
        centroids = (
            pd.DataFrame(points)
            .groupby(compute_squared_distances().argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return compute_squared_distances().min(axis=1).sum()


def test_identical_providers_share_one_peer_group(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        ae_returns=[
            make_return(code, period) for code in "ABC" for period in range(12)
        ],
    )
    assert (
        to_sorted_rows(provider_peer_groups(spark, data_dir), "peer_group")
        == [(0,)] * 3
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("approx_provider_counts", 0),
        ("approx_wait_quantiles", 0),
        ("estimate_missing_months", 0),
        ("forecast_admissions", 0),
        ("provider_peer_groups", 0),
        ("predict_long_wait_risk", 0),
        ("fit_breach_model", 5),
        ("restate_merged_history", 0),
    ],
)
def test_jobs_handle_empty_tables(request, ahead, spark, empty_data, job, rows):
    assert (
        ahead(
            request, lambda job, rows: JOBS[job](spark, empty_data).toArrow()
        ).num_rows
        == rows
    )
