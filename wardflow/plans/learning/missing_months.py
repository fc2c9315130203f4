"""Impute the months that a provider failed to report: attendances = provider factor x month factor.

The factors must reproduce the observed totals per provider and per month. Provider factors have a closed
form given the month factors, so only the month factors are optimised. Each iteration collects one value
per month to the driver; all data that scales with the number of providers stays on the executors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import sum_measures
from wardflow.functions.periods import month_number, month_start
from wardflow.operators.graph import connected_components
from wardflow.plans.learning.newton import Derivatives, minimize_lbfgs
from wardflow.plans.model.monthly import read_provider_months
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

# Relative tolerance between each month's fitted and observed totals.
_TOLERANCE = 1e-11


def impute_missing_months(monthly_df: DataFrame) -> DataFrame:
    """Estimate attendances for each missing month between a provider's first and last month with attendances.

    The estimate is null if the provider and month are not in the same connected component of observations,
    for example when no provider reported that month.
    """
    providers_df = materialize(
        monthly_df.withColumn("month", month_number())
        .groupBy("org_code")
        .agg(
            F.expr(
                "sort_array(collect_list(if(attendances > 0, struct(month, attendances), NULL))) AS cells"
            ),
            F.expr("sum(double(greatest(attendances, 0))) AS total"),
            F.collect_list("month").alias("reported"),
        )
        .where("size(cells) > 0")
        .selectExpr(
            "org_code",
            "cells",
            "total",
            "array_except(sequence(array_min(cells.month), array_max(cells.month)), reported) AS missing",
        )
    )
    edges_df = providers_df.selectExpr(
        "cells[0].month AS a", "explode(cells.month) AS b"
    ).distinct()
    factors_df, components_df = run_concurrently(
        monthly_df.sparkSession,
        lambda: _fit_month_factors(providers_df),
        lambda: connected_components(edges_df),
    )
    # Safe to broadcast: there is only one row per month.
    month_factors_df = F.broadcast(
        factors_df.join(
            components_df.toDF("month", "root"), "month", "left"
        ).withColumn("chain", F.coalesce("root", "month"))
    )
    providers_with_gaps_df = providers_df.where("size(missing) > 0")
    provider_factors_df = (
        providers_with_gaps_df.selectExpr(
            "org_code", "total", "explode(cells.month) AS month"
        )
        .join(month_factors_df, "month")
        .groupBy("org_code")
        .agg(
            F.expr("max(total) / sum(factor) AS own_factor"),
            F.max("chain").alias("own_chain"),
        )
    )
    missing_df = providers_with_gaps_df.selectExpr(
        "org_code", "explode(missing) AS month"
    )
    gaps_df = missing_df.join(provider_factors_df, "org_code").join(
        month_factors_df, "month", "left"
    )
    estimate = F.expr(
        "if(chain = own_chain, own_factor * factor, NULL) AS estimated_attendances"
    )
    return gaps_df.select(
        "org_code", month_start("month").alias("period_date"), estimate
    )


def _fit_month_factors(providers_df: DataFrame) -> DataFrame:
    """Fit a ``factor`` for each observed ``month``. Only ratios within a connected component are meaningful."""
    monthly_totals = (
        providers_df.selectExpr("total / size(cells) AS mean", "inline(cells)")
        .groupBy("month")
        .agg(
            F.expr("sum(double(attendances)) AS observed"),
            F.sum("mean").alias("expected"),
        )
        .toArrow()
        .sort_by("month")
    )
    all_months, observed, expected = (
        column.to_numpy() for column in monthly_totals.columns
    )
    log_factors = np.log(observed / expected)
    if len(all_months):
        # Pre-aggregate providers that reported the same months, as the fit depends only on their combined total.
        patterns_df = materialize(
            providers_df.groupBy(F.col("cells.month").alias("months")).agg(
                *sum_measures("total")
            )
        )

        def evaluate_objective(params: np.ndarray) -> Derivatives:
            loss, allocated = _allocate_totals(patterns_df, all_months, np.exp(params))
            return (
                loss - observed @ params,
                allocated - observed,
                np.maximum(allocated, observed),
            )

        log_factors = minimize_lbfgs(evaluate_objective, log_factors, _TOLERANCE)
    return providers_df.sparkSession.createDataFrame(
        pa.table({"month": all_months, "factor": np.exp(log_factors)})
    )


def _allocate_totals(
    patterns_df: DataFrame, all_months: np.ndarray, factors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Allocate each total to its months in proportion to ``factors``; return the Poisson loss term and monthly sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed_sums = np.zeros(1 + len(all_months))
        for batch in batches:
            months = batch["months"]
            totals = batch["total"].to_numpy()
            row_indices = np.repeat(
                np.arange(len(batch)), months.value_lengths().to_numpy()
            )
            month_indices = np.searchsorted(all_months, months.flatten().to_numpy())
            factor_sums = np.bincount(row_indices, factors[month_indices])
            packed_sums[0] += totals @ np.log(factor_sums)
            packed_sums[1:] += factors * np.bincount(
                month_indices, (totals / factor_sums)[row_indices], len(all_months)
            )
        yield pa.record_batch(
            {"place": np.arange(len(packed_sums)), "value": packed_sums}
        )

    sums_df = (
        patterns_df.mapInArrow(compute_partial_sums, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    packed_sums = sums_df.toArrow().sort_by("place")["sum(value)"].to_numpy()
    return packed_sums[0], packed_sums[1:]


def estimate_missing_months(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute gaps in providers' attendances, so that totals don't dip when a return is missing.

    Returns one row per provider and missing month, estimated as the provider factor times the month factor.
    """
    return impute_missing_months(
        read_provider_months(spark, data_dir, warehouse, "attendances")
    )
