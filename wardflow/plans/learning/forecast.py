"""Forecast each provider's admissions as level x growth x seasonality.

All three components are log-scale medians, so they are robust to data entry errors and a level shift
is not mistaken for growth. Growth and seasonality use the provider's full history up to the forecast origin,
while the level uses its most recent months. Prediction intervals are calibrated on the
same method's errors, pooled across providers, from the origin one horizon earlier.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.periods import month_number, month_start
from wardflow.operators.joins import lookup_join
from wardflow.operators.partitioning import cluster_by_key
from wardflow.plans.model.monthly import read_provider_months
from wardflow.reporting import report_findings
from wardflow.sources.scratch import materialize, materialize_and_count
from wardflow.sources.warehouse import Warehouse

FORECASTS = "admission_forecasts"
BACKTEST = "admission_forecast_backtest"

HORIZON = 10
MIN_MONTHS = 24
INTERVAL_COVERAGE = 0.8

_LEVEL_MONTHS = 6
# Minimum history for a forecast used in interval calibration: a year, plus a month for a year-over-year comparison.
_MIN_CALIBRATION_MONTHS = 13
# Fallback interval half-width, in units of the provider's noise, when no earlier forecast can be scored.
_UNCALIBRATED_WIDTH = 2.0
# Each month is replicated for three origins, and the sorts for the three medians each buffer all of those rows.
_MONTH_FAN_OUT = 3 * 3


def admission_forecasts(provider_months: DataFrame) -> DataFrame:
    """Return forecasts with prediction intervals from the latest month and, as a backtest, from one horizon earlier."""
    series, row_count = materialize_and_count(
        provider_months.select("org_code", month_number().alias("month"), "admissions")
    )
    point_forecasts = materialize(
        _predict(_fit(_expand_by_forecast_origin(series, row_count)))
    )
    quantile_levels = [(1 - INTERVAL_COVERAGE) / 2, (1 + INTERVAL_COVERAGE) / 2]
    error_quantiles = (
        point_forecasts.where("actual IS NOT NULL")
        .groupBy((F.col("origin") + HORIZON).alias("origin"), "ahead")
        .agg(
            F.percentile_approx(
                F.expr("(actual / forecast - 1) / noise"), quantile_levels
            ).alias("errors")
        )
    )
    lower_offset = f"least(coalesce(errors[0], -{_UNCALIBRATED_WIDTH}), 0)"
    upper_offset = f"greatest(coalesce(errors[1], {_UNCALIBRATED_WIDTH}), 0)"
    return lookup_join(
        point_forecasts.where(f"published AND history >= {MIN_MONTHS}"),
        error_quantiles,
        ["origin", "ahead"],
        "left",
    ).select(
        month_start("origin").alias("origin"),
        "org_code",
        month_start("origin + ahead").alias("period_date"),
        "actual",
        "forecast",
        F.expr(f"forecast * greatest(1 + noise * {lower_offset}, 0) AS lower_bound"),
        F.expr(f"forecast * (1 + noise * {upper_offset}) AS upper_bound"),
        "year_before",
    )


def _expand_by_forecast_origin(series: DataFrame, row_count: int) -> DataFrame:
    """Replicate provider months with their ``age`` at three origins; the earliest only calibrates the next's intervals.

    Months after an origin are kept as actuals, but their training columns are nulled to prevent data leakage.
    """
    provider_window = Window.partitionBy("org_code").orderBy("month")
    return (
        cluster_by_key(series, "org_code", row_count, _MONTH_FAN_OUT)
        .withColumns(
            {
                "latest": series.agg(F.max("month")).scalar(),
                "logged": F.log("admissions"),
            }
        )
        .withColumns(
            {
                "history": F.count("logged").over(provider_window),
                "yearly_step": F.col("logged")
                - F.max("logged").over(provider_window.rangeBetween(-12, -12)),
            }
        )
        .withColumn(
            "origin",
            F.expr(f"explode(sequence(latest - {2 * HORIZON}, latest, {HORIZON}))"),
        )
        .withColumn("age", F.expr("origin - month"))
        .where(F.col("age") >= -HORIZON)
        .withColumns(
            {
                name: F.expr(f"if(age >= 0, {name}, NULL)")
                for name in ("logged", "yearly_step")
            }
        )
    )


def _fit(provider_months: DataFrame) -> DataFrame:
    """Fit ``growth``, ``level``, ``seasons`` and the ``spread`` of year-over-year changes per provider and origin.

    ``swing`` is a month's detrended deviation from its year's median, and ``season`` is the median deviation for a
    calendar month. ``seasons`` and ``reported`` are keyed by month offset from the origin.
    """
    return (
        provider_months.withColumn(
            "growth",
            F.expr(
                "coalesce(median(yearly_step) OVER (PARTITION BY org_code, origin), 0)"
            ),
        )
        .withColumn("detrended", F.expr("logged + growth * age / 12"))
        .withColumn(
            "swing",
            F.expr(
                "detrended - median(detrended) OVER (PARTITION BY org_code, origin, age div 12)"
            ),
        )
        .withColumn(
            "season",
            F.expr("median(swing) OVER (PARTITION BY org_code, origin, pmod(age, 12))"),
        )
        .groupBy("org_code", "origin", "latest", "growth")
        .agg(
            F.expr("max(if(age = 0 AND admissions > 0, history, 0)) AS history"),
            F.expr(
                f"median(if(age < {_LEVEL_MONTHS}, detrended - season, NULL)) AS level"
            ),
            F.expr("coalesce(median(abs(yearly_step - growth)), 0) AS spread"),
            F.expr(
                "map_from_entries(collect_set(struct(pmod(-age, 12), season))) AS seasons"
            ),
            F.expr(
                "map_from_entries(collect_list(struct(-age, admissions))) AS reported"
            ),
        )
    )


def _predict(model_params: DataFrame) -> DataFrame:
    """Return the ``forecast`` per month ``ahead`` of an origin and the relative ``noise`` that scales its interval."""
    return (
        model_params.where(F.col("history") >= _MIN_CALIBRATION_MONTHS)
        .withColumn("ahead", F.expr(f"explode(sequence(1, {HORIZON}))"))
        .selectExpr(
            "org_code",
            "origin",
            "ahead",
            "history",
            f"origin >= latest - {HORIZON} AS published",
            "exp(level + growth * ahead / 12 + coalesce(seasons[ahead], 0)) AS forecast",
            # Include Poisson noise: counts vary by their square root even when the history is smooth.
            "sqrt(spread * spread + exp(-level)) AS noise",
            "reported[ahead] AS actual",
            "reported[ahead - 12] AS year_before",
        )
    )


def compute_backtest_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute total absolute error for the forecasts and a seasonal naive baseline, plus interval coverage."""
    return forecasts.dropna(subset=["actual", "year_before"]).selectExpr(
        "count(*) AS scored",
        "sum(abs(actual - forecast)) AS absolute_error",
        "sum(abs(actual - year_before)) AS repeat_error",
        "avg(int(actual BETWEEN lower_bound AND upper_bound)) AS coverage",
    )


def forecast_admissions(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast the next ten months of admissions, with 80% prediction intervals, for providers with enough history.

    Returns ten rows per provider from the latest month, plus ten backtest rows with actuals from an origin
    ten months earlier. Writes ``admission_forecasts`` and ``admission_forecast_backtest``.
    """
    provider_months = read_provider_months(spark, data_dir, warehouse, "admissions")
    warehouse = warehouse or Warehouse.scratch(spark)
    forecasts = warehouse.store(FORECASTS, admission_forecasts(provider_months))
    message_template = "Backtest of {scored} forecasts: error {absolute_error} against {repeat_error}, coverage {coverage}."
    report_findings(
        warehouse,
        BACKTEST,
        compute_backtest_metrics(forecasts),
        message_template,
        logging.INFO,
    )
    return forecasts.drop("year_before")
