"""Binomial regression of four-hour breaches on provider size, admission rate, a winter indicator and a time trend."""

from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.learning.newton import Derivatives, is_singular, minimize_newton
from wardflow.plans.model.monthly import read_provider_months
from wardflow.sources.scratch import materialize_and_count
from wardflow.sources.warehouse import Warehouse

TERMS = {
    "intercept": "1",
    "log_attendances": "ln(attendances)",
    "admit_rate": "admissions / attendances",
    "winter": "month(period_date) IN (12, 1, 2)",
    "years": "((year(period_date) - 2018) * 12 + month(period_date) - 4) / 12",
}

# With rows normalized to unit length, distances up to this threshold are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9


def breach_coefficients(provider_months: DataFrame) -> DataFrame:
    """Return each term's maximum-likelihood coefficient, or all nulls if there is no unique, finite estimate.

    MLlib's solver returns coefficients even for collinear terms or separated outcomes, where no such estimate exists.
    This function checks for both, then computes each Newton step with a single aggregation over all rows.
    """
    valid_months = provider_months.where(
        "attendances > 0 AND over_4hrs BETWEEN 0 AND attendances AND admissions BETWEEN 0 AND attendances"
    )
    term_exprs = (f"double({formula}) AS {term}" for term, formula in TERMS.items())
    design_matrix, observation_count = materialize_and_count(
        valid_months.selectExpr(
            "double(over_4hrs) AS events",
            "double(attendances - over_4hrs) AS others",
            *term_exprs,
        )
    )
    coefficients = [None] * len(TERMS)
    if _has_unique_mle(design_matrix):
        coefficients = minimize_newton(
            lambda beta: _compute_derivatives(design_matrix, beta), np.zeros(len(TERMS))
        ).tolist()
    coefficients_by_term = F.map_from_arrays(
        F.lit(list(TERMS)), F.lit(coefficients).cast("array<double>")
    )
    return provider_months.sparkSession.range(1).select(
        F.explode(coefficients_by_term).alias("term", "coefficient"),
        F.lit(observation_count).cast("bigint").alias("observations"),
    )


def _has_unique_mle(design_matrix: DataFrame) -> bool:
    def is_collinear(df: DataFrame) -> bool:
        return is_singular(_compute_derivatives(df, np.zeros(len(TERMS)))[2])

    # Fast path for the usual case: separation is impossible if the rows with both outcomes have full rank.
    if not is_collinear(design_matrix.where("events > 0 AND others > 0")):
        return True
    return not is_collinear(design_matrix) and not _is_separated(design_matrix)


def _is_separated(design_matrix: DataFrame) -> bool:
    """Check for separation: a direction in which the coefficients can diverge without making any outcome less likely.

    Each row contributes its feature vector for events and the negation for non-events. There is no separation iff the
    negated sum of these vectors is a non-negative combination of them. Each iteration greedily adds the best vector.
    """
    norm_expr = f"sqrt({' + '.join(f'{term} * {term}' for term in TERMS)})"
    vectors = (
        design_matrix.selectExpr(
            "*", "explode(array(sign(events), -sign(others))) AS side"
        )
        .where("side != 0")
        .selectExpr(*(f"side * {term} / {norm_expr} AS {term}" for term in TERMS))
    )
    target = -np.array(vectors.agg(*map(F.sum, TERMS)).first())
    target /= max(np.linalg.norm(target), 1)
    active_set, residual = [], target
    while (distance := np.linalg.norm(residual)) > _ROUNDING_TOLERANCE:
        projection = F.expr(
            " + ".join(
                f"{value!r}d * {term}"
                for term, value in zip(TERMS, (residual / distance).tolist())
            )
        )
        max_projection, *vector = vectors.agg(
            F.max(F.struct(projection, *TERMS))
        ).first()[0]
        active_set, residual = _find_nearest_combination([*active_set, vector], target)
        if (
            max_projection <= _ROUNDING_TOLERANCE
            or np.linalg.norm(residual) >= distance
        ):
            return True
    return False


def _find_nearest_combination(
    vectors: list[list[float]], target: np.ndarray
) -> tuple[list[list[float]], np.ndarray]:
    """Fit ``target`` by non-negative least squares on at most six ``vectors``; return the active set and residual."""
    best_fit = [], target
    for subset in (
        subset
        for size in range(len(vectors))
        for subset in combinations(vectors, size + 1)
    ):
        weights = np.linalg.lstsq(np.transpose(subset), target, rcond=None)[0]
        residual = target - weights @ subset
        if (weights > 0).all() and np.linalg.norm(residual) < np.linalg.norm(
            best_fit[1]
        ):
            best_fit = list(subset), residual
    return best_fit


def _compute_derivatives(
    design_matrix: DataFrame, coefficients: np.ndarray
) -> Derivatives:
    """Compute the negative log-likelihood, gradient and Hessian, using numerically stable forms for extreme odds."""
    log_odds = " + ".join(
        f"{value!r}d * {term}" for term, value in zip(TERMS, coefficients.tolist())
    )
    row_contributions = (
        design_matrix.selectExpr("*", f"{log_odds} AS log_odds")
        .selectExpr(
            "*", "1 / (1 + exp(-log_odds)) AS p", "1 / (1 + exp(log_odds)) AS q"
        )
        .selectExpr(
            *TERMS,
            "if(log_odds > 0, others, events) * abs(log_odds) - (events + others) * ln(greatest(p, q)) AS loss",
            "others * p - events * q AS residual",
            "(events + others) * p * q AS weight",
        )
    )
    sums = row_contributions.selectExpr(
        "sum(loss)",
        *(f"sum(residual * {term})" for term in TERMS),
        *(
            f"sum(weight * {a} * {b})"
            for a, b in combinations_with_replacement(TERMS, 2)
        ),
    )
    loss, *derivatives = (value or 0.0 for value in sums.first())
    term_count = len(TERMS)
    hessian_upper = np.zeros((term_count, term_count))
    hessian_upper[np.triu_indices(term_count)] = derivatives[term_count:]
    return (
        loss,
        np.array(derivatives[:term_count]),
        hessian_upper + np.triu(hessian_upper, 1).T,
    )


def fit_breach_model(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate how four-hour breaches are associated with provider size, admission rate, winter and time.

    Returns one row per term, with its effect on the log odds of staying over four hours.
    """
    provider_months = read_provider_months(
        spark, data_dir, warehouse, "attendances", "over_4hrs", "admissions"
    )
    return breach_coefficients(provider_months)
