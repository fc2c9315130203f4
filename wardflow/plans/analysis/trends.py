"""Time series analysis of provider measures.

The input has one row per provider and month, so every window partition is bounded by the number of months.
Rolling and prior-year frames use calendar ranges, not row offsets, so a gap never pulls in an older month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.functions.measures import percent, sum_measures
from wardflow.functions.periods import month_number
from wardflow.plans.model.monthly import read_provider_months
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

MIN_STREAK_MONTHS = 3
MIN_SEASONAL_YEARS = 2
MIN_SEGMENT_MONTHS = 12
MIN_SHIFT_RATIO = 1.5


def _provider_window() -> WindowSpec:
    return Window.partitionBy("org_code").orderBy("month")


def _prior_year_value(measure: str) -> Column:
    return F.max(measure).over(_provider_window().rangeBetween(-12, -12))


def rolling_totals(monthly_df: DataFrame) -> DataFrame:
    """Compute each provider's rolling 12-month totals, with fiscal year-to-date and prior-year attendances."""
    rolling_window = _provider_window().rangeBetween(-11, 0)
    fytd_window = Window.partitionBy("org_code", "fiscal_year").orderBy("month")
    totals_df = monthly_df.withColumn("month", month_number()).select(
        "org_code",
        "period_date",
        F.count("*").over(rolling_window).cast("int").alias("months_12m"),
        *(
            F.sum(name).over(rolling_window).alias(f"{name}_12m")
            for name in ("attendances", "admissions", "over_4hrs")
        ),
        F.sum("attendances").over(fytd_window).alias("attendances_fytd"),
        _prior_year_value("attendances").alias("attendances_year_before"),
    )
    pct_within_4hrs = percent(
        "attendances_12m - over_4hrs_12m", "attendances_12m"
    ).alias("pct_within_4hrs_12m")
    return totals_df.select(
        *(
            pct_within_4hrs if name == "over_4hrs_12m" else name
            for name in totals_df.columns
        )
    )


def like_for_like(monthly_df: DataFrame) -> DataFrame:
    """Compute year-over-year growth per region, using only providers with attendances in both months."""
    prior_year_columns = {
        f"{name}_before": _prior_year_value(name)
        for name in ("attendances", "admissions")
    }
    return (
        monthly_df.where("attendances > 0")
        .withColumn("month", month_number())
        .withColumns(prior_year_columns)
        .where("attendances_before IS NOT NULL")
        .groupBy("period_date", "parent_org")
        .agg(
            F.count("*").alias("providers"),
            *sum_measures("attendances", "admissions", *prior_year_columns),
        )
        .withColumn(
            "attendance_growth_pct",
            percent("attendances - attendances_before", "attendances_before"),
        )
        .withColumn(
            "admission_growth_pct",
            percent("admissions - admissions_before", "admissions_before"),
        )
        .drop("admissions", "admissions_before")
    )


def find_breach_streaks(monthly_df: DataFrame) -> DataFrame:
    """Find streaks of three or more consecutive months in which over 25% of a provider's attendances exceeded 4 hours."""
    in_breach = F.expr("attendances > 0 AND 4 * over_4hrs > attendances")
    # Gaps and islands: month minus the running breach count is constant within a streak. Other months get null.
    streak_id = F.when(
        in_breach, F.col("month") - F.count_if(in_breach).over(_provider_window())
    )
    streaks_df = materialize(
        monthly_df.withColumn("month", month_number())
        .withColumn("run", streak_id)
        .groupBy("org_code", "run")
        .agg(
            F.min("period_date").alias("first_month"),
            F.max("period_date").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            *sum_measures("attendances", "over_4hrs"),
        )
    )
    is_ongoing = F.col("last_month") == streaks_df.agg(F.max("last_month")).scalar()
    return (
        streaks_df.where(f"run IS NOT NULL AND months >= {MIN_STREAK_MONTHS}")
        .drop("run")
        .withColumn("ongoing", is_ongoing)
    )


def compute_seasonality(monthly_df: DataFrame) -> DataFrame:
    """Compute attendance and admission seasonal indices relative to each provider's mean, over complete fiscal years."""
    provider_window = Window.partitionBy("org_code")

    def seasonal_index(measure: str) -> Column:
        return F.try_divide(12.0 * F.col(measure), F.sum(measure).over(provider_window))

    return (
        monthly_df.where("attendances > 0")
        .withColumn(
            "reported", F.count("*").over(Window.partitionBy("org_code", "fiscal_year"))
        )
        .where("reported = 12")
        .groupBy("org_code", F.month("period_date").alias("calendar_month"))
        .agg(
            F.count("*").cast("int").alias("years"),
            *sum_measures("attendances", "admissions"),
        )
        .where(F.col("years") >= MIN_SEASONAL_YEARS)
        .withColumns(
            {
                "attendance_index": seasonal_index("attendances"),
                "admission_index": seasonal_index("admissions"),
            }
        )
        .drop("attendances", "admissions")
    )


def booking_cohorts(monthly_df: DataFrame) -> DataFrame:
    """Compute the booked share of attendances by cohort (a provider's first month with bookings) and months elapsed."""
    cohort_month = F.expr("min(if(booked_attendances > 0, period_date, NULL))").over(
        Window.partitionBy("org_code")
    )
    return (
        monthly_df.withColumn("cohort_month", cohort_month)
        .where("period_date >= cohort_month")
        .groupBy(
            "cohort_month",
            (month_number() - month_number("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("providers"),
            F.expr("count_if(booked_attendances > 0) AS still_booking"),
            percent("sum(booked_attendances)", "sum(attendances)").alias("pct_booked"),
        )
    )


def level_shifts(monthly_df: DataFrame) -> DataFrame:
    """Return each provider's best-fitting change point, if one segment's mean is over 1.5 times the other's."""
    rank_window = Window.partitionBy("org_code").orderBy(
        *_best_fit_order(), "shift_month"
    )
    scaled_means_sql = (
        "double(sum_before) * rows_after, double(sum_after) * rows_before"
    )
    return (
        _get_candidate_change_points(monthly_df.where("attendances > 0"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(
            f"place = 1 AND greatest({scaled_means_sql}) > {MIN_SHIFT_RATIO} * least({scaled_means_sql})"
        )
        .selectExpr(
            "org_code",
            "shift_month",
            "sum_before / rows_before AS mean_before",
            "sum_after / rows_after AS mean_after",
        )
    )


def _get_candidate_change_points(monthly_df: DataFrame) -> DataFrame:
    """Return each ``shift_month`` with enough rows in both segments, and each segment's row count and attendance total."""
    provider_window = Window.partitionBy("org_code").orderBy("period_date")
    preceding_window = provider_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = provider_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contrast_sql = "CAST(sum_before AS decimal(19)) * rows_after - CAST(sum_after AS decimal(19)) * rows_before"
    return (
        monthly_df.select(
            "org_code",
            F.col("period_date").alias("shift_month"),
            F.count("*").over(preceding_window).alias("rows_before"),
            F.sum("attendances").over(preceding_window).alias("sum_before"),
            (
                F.count("*").over(full_window) - F.count("*").over(preceding_window)
            ).alias("rows_after"),
            (
                F.sum("attendances").over(full_window)
                - F.sum("attendances").over(preceding_window)
            ).alias("sum_after"),
        )
        .where(f"least(rows_before, rows_after) >= {MIN_SEGMENT_MONTHS}")
        .selectExpr(
            "*",
            f"CAST({contrast_sql} AS decimal(25)) AS contrast",
            "int(rows_before * rows_after) AS pairs",
        )
    )


def _best_fit_order() -> list[Column]:
    """Return sort keys that rank candidate change points by their reduction in squared error.

    The reduction is proportional to ``contrast ** 2 / pairs``. Floating-point error could break an exact tie,
    so scores are compared by integer quotient and remainder. A score is only compared approximately if it
    overflows the decimal type, which makes its quotient null.
    """
    square_sql = "try_multiply(contrast, contrast)"
    quotient_sql = f"try_divide({square_sql} - {square_sql} % pairs, pairs)"
    tiebreaker_sql = f"if({quotient_sql} IS NULL, pow(contrast, 2), double({square_sql} % pairs)) / pairs"
    return [F.expr(quotient_sql).desc_nulls_first(), F.expr(tiebreaker_sql).desc()]


def rolling_year_totals(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute rolling 12-month totals to smooth out seasonality in each provider's series.

    Returns one row per provider and month, including the fiscal year to date and the same month of the prior year.
    ``months_12m`` is the number of reported months in the window.
    """
    return rolling_totals(
        read_provider_months(
            spark, data_dir, warehouse, "attendances", "over_4hrs", "admissions"
        )
    )


def like_for_like_growth(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute year-over-year growth, excluding the effect of openings, closures and missing files.

    Returns one row per month and reported region. A provider that moved counts in its new region for both months.
    """
    return like_for_like(
        read_provider_months(
            spark, data_dir, warehouse, "parent_org", "attendances", "admissions"
        )
    )


def breach_streaks(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Identify sustained breaches of the four-hour standard.

    Returns one row per provider and streak. A streak is ``ongoing`` if it includes the latest month. A missing
    month ends a streak.
    """
    return find_breach_streaks(
        read_provider_months(spark, data_dir, warehouse, "attendances", "over_4hrs")
    )


def seasonal_indices(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute seasonal indices per provider and calendar month, for bed and staff planning.

    Returns twelve rows per provider with at least two complete fiscal years. An index of 1 is an average month.
    """
    return compute_seasonality(
        read_provider_months(spark, data_dir, warehouse, "attendances", "admissions")
    )


def booked_uptake_cohorts(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track the uptake of booked attendances after a provider introduces booking.

    Returns one row per cohort month and number of months elapsed, so that early and late adopters can be
    compared.
    """
    return booking_cohorts(
        read_provider_months(
            spark, data_dir, warehouse, "attendances", "booked_attendances"
        )
    )


def find_level_shifts(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find sustained level shifts in attendances, which invalidate comparisons with a provider's earlier data.

    Returns at most one row per provider, with at least twelve reported months on each side of the shift.
    """
    return level_shifts(read_provider_months(spark, data_dir, warehouse, "attendances"))
