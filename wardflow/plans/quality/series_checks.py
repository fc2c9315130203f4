"""Time series checks on each provider's monthly returns. The input has one row per provider and month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.expressions import with_pushdown_barrier
from wardflow.functions.measures import median_of_sorted
from wardflow.functions.periods import month_number
from wardflow.plans.model.monthly import get_latest_returns, read_provider_months
from wardflow.plans.model.staging import read_cleaned
from wardflow.sources.warehouse import Warehouse

NEIGHBOUR_MONTHS = 6
MIN_NEIGHBOURS = 6
OUTLIER_FACTOR = 2


def reporting_gaps(returns_df: DataFrame) -> DataFrame:
    """Return the ranges of missing months between each provider's consecutive returns."""
    next_date = F.lead("period_date").over(
        Window.partitionBy("org_code").orderBy("period_date")
    )
    gaps_df = returns_df.withColumn("next_date", next_date).select(
        "org_code",
        F.add_months("period_date", 1).alias("gap_start"),
        F.add_months("next_date", -1).alias("gap_end"),
        (month_number("next_date") - month_number() - 1).alias("months_missing"),
        "parent_org",
    )
    return gaps_df.where("months_missing > 0")


def attendance_outliers(monthly_df: DataFrame) -> DataFrame:
    """Return months whose attendances are over twice, or under half, the median of the surrounding months."""
    provider_window = Window.partitionBy("org_code").orderBy("month")
    preceding_values = F.collect_list("attendances").over(
        provider_window.rangeBetween(-NEIGHBOUR_MONTHS, -1)
    )
    following_values = F.collect_list("attendances").over(
        provider_window.rangeBetween(1, NEIGHBOUR_MONTHS)
    )
    direction_sql = f"""CASE WHEN attendances > typical * {OUTLIER_FACTOR} THEN 'high'
                         WHEN attendances < typical / {OUTLIER_FACTOR} THEN 'low' END AS direction"""
    return (
        monthly_df.withColumn("month", month_number())
        .withColumn("around", F.concat(preceding_values, following_values))
        .withColumn("around", with_pushdown_barrier(F.sort_array("around")))
        .withColumns(
            {"typical": median_of_sorted("around"), "neighbours": F.size("around")}
        )
        .selectExpr(
            "org_code",
            "period_date",
            "attendances",
            "typical",
            "neighbours",
            direction_sql,
        )
        .where(
            f"neighbours >= {MIN_NEIGHBOURS} AND typical > 0 AND direction IS NOT NULL"
        )
    )


def find_reporting_gaps(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find gaps in each provider's time series so that missing returns can be followed up.

    Returns one row per range of consecutive missing months. Months before a provider's first return or after
    its last do not count as gaps.
    """
    return reporting_gaps(
        get_latest_returns(read_cleaned(spark, data_dir, warehouse), "parent_org")
    )


def find_attendance_outliers(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag months whose attendances suggest a data entry error or a blank return.

    Returns one row per provider and month with attendances over twice, or under half, the median of the six
    months on either side. A month is only checked if at least six of those months have data.
    """
    return attendance_outliers(
        read_provider_months(spark, data_dir, warehouse, "attendances")
    )
