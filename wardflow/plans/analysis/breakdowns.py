"""Activity by region, department type and booking status, using only the latest version of each return."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.measures import percent, sum_measures, total
from wardflow.functions.periods import month_number
from wardflow.plans.dashboard.flows import (
    BALANCED_EDGES,
    build_edge_generator_sql,
    total_admissions,
)
from wardflow.plans.model.marts import unpivot_attendances
from wardflow.plans.model.monthly import (
    get_latest_active_returns,
    provider_months,
    with_current_region,
)
from wardflow.plans.model.staging import read_cleaned
from wardflow.schema import (
    ADMISSIONS,
    ATTENDANCE_KINDS,
    ATTENDANCES,
    DEPARTMENT_TYPES,
    OVER_4HRS,
    UNASSIGNED,
    WAITS,
)
from wardflow.sources.warehouse import Warehouse

FOUR_HOUR_CUBE = "four_hour_cube"


def aggregate_four_hour_totals(cleaned: DataFrame, *dimensions: str) -> DataFrame:
    """Sum attendances and four-hour breaches by month and ``dimensions``, excluding rows where either is null."""
    returns = get_latest_active_returns(cleaned, "parent_org", *ATTENDANCES, *OVER_4HRS)
    return (
        returns.select("period_date", "parent_org", unpivot_attendances())
        .dropna(subset=["attendances", "attendances_over_4hrs"])
        .groupBy("period_date", *dimensions)
        .agg(
            *sum_measures("attendances"),
            F.sum("attendances_over_4hrs").alias("over_4hrs"),
        )
    )


def performance_cube(cleaned: DataFrame) -> DataFrame:
    """Build a cube of monthly four-hour performance over region, department type and booking status.

    ``level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes "all"
    from a null region.
    """
    dimensions = ("parent_org", "type", "booked")
    grouping_sets = [
        [
            "period_date",
            *(name for bit, name in zip((4, 2, 1), dimensions) if not level & bit),
        ]
        for level in range(8)
    ]
    level = F.expr(
        "int(4 * grouping(parent_org) + 2 * grouping(type) + grouping(booked)) AS level"
    )
    # Pre-aggregate the returns, because the grouping sets expand each input row into eight.
    cube = (
        aggregate_four_hour_totals(cleaned, *dimensions)
        .groupingSets(grouping_sets, "period_date", *dimensions)
        .agg(level, *sum_measures("attendances", "over_4hrs"))
    )
    pct_within_4hrs = percent("attendances - over_4hrs", "attendances").alias(
        "pct_within_4hrs"
    )
    return cube.select(
        "period_date", "level", *dimensions, "attendances", "over_4hrs", pct_within_4hrs
    )


def breach_change(cleaned: DataFrame) -> DataFrame:
    """Compute regional four-hour breach rates: prior year, current, and current at the prior year's department mix."""
    prior_year_window = (
        Window.partitionBy("parent_org", "type")
        .orderBy(month_number())
        .rangeBetween(-12, -12)
    )
    mix_adjusted_breaches = "sum(over_4hrs / attendances * before.attendances)"
    return (
        aggregate_four_hour_totals(cleaned, "parent_org", "type")
        .where("attendances > 0")
        .withColumn(
            "before",
            F.first(F.struct("attendances", "over_4hrs")).over(prior_year_window),
        )
        .where("before IS NOT NULL")
        .groupBy("period_date", "parent_org")
        .agg(
            F.count("*").cast("int").alias("types"),
            percent("sum(before.over_4hrs)", "sum(before.attendances)").alias(
                "pct_before"
            ),
            percent(mix_adjusted_breaches, "sum(before.attendances)").alias(
                "pct_at_old_mix"
            ),
            percent("sum(over_4hrs)", "sum(attendances)").alias("pct_now"),
        )
    )


def conversion_rates(cleaned: DataFrame) -> DataFrame:
    """Compute the monthly percentage of attendances resulting in admission, by current region and department type."""
    attendance_totals = [
        total(
            kind.attendances for kind in ATTENDANCE_KINDS if kind.type == label
        ).alias(f"attended_{suffix}")
        for label, suffix in DEPARTMENT_TYPES.items()
    ]
    returns = with_current_region(
        get_latest_active_returns(
            cleaned, "parent_org", *attendance_totals, *ADMISSIONS
        ),
        cleaned,
    )
    stack_args = ", ".join(
        f"'{label}', attended_{suffix}, emergency_admissions_{suffix}"
        for label, suffix in DEPARTMENT_TYPES.items()
    )
    return (
        returns.selectExpr(
            "*",
            f"stack({len(DEPARTMENT_TYPES)}, {stack_args}) AS (type, attendances, admissions)",
        )
        .where("attendances > 0 AND admissions IS NOT NULL")
        .groupBy("period_date", "current_parent_org", "type")
        .agg(
            F.count("*").alias("providers"), *sum_measures("attendances", "admissions")
        )
        .withColumn("pct_admitted", percent("admissions", "attendances"))
    )


def flow_history(cleaned: DataFrame) -> DataFrame:
    """Build the balanced admission flow per month and reported region, with each edge's share of its source."""
    group_cols = ["period_date", "parent_org"]
    returns = get_latest_active_returns(
        cleaned, "parent_org", *ATTENDANCES, *ADMISSIONS, *WAITS
    )
    # Aggregate edges as columns so that only the totals are unpivoted.
    edge_cols = {edge: f"edge_{index}" for index, edge in enumerate(BALANCED_EDGES)}
    return (
        returns.select("*", total_admissions())
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"sum({BALANCED_EDGES[edge]}) AS {column}")
                for edge, column in edge_cols.items()
            )
        )
        .selectExpr(*group_cols, build_edge_generator_sql(value=edge_cols))
        .withColumn(
            "pct_of_source",
            percent(
                "value",
                "sum(value) OVER (PARTITION BY period_date, parent_org, source)",
            ),
        )
    )


def restated_regions(cleaned: DataFrame) -> DataFrame:
    """Aggregate activity by fiscal year, reported region and current region."""
    measure_sums = sum_measures("attendances", "admissions")
    months = with_current_region(
        provider_months(cleaned, ["parent_org", "attendances", "admissions"]), cleaned
    )
    kind_sql = f"""CASE current_parent_org WHEN '{UNASSIGNED}' THEN 'unassigned' WHEN parent_org THEN 'same'
               ELSE 'moved' END"""
    return (
        months.groupBy("org_code", "fiscal_year", "parent_org", "current_parent_org")
        .agg(*measure_sums)
        .groupBy(
            "fiscal_year",
            "parent_org",
            "current_parent_org",
            F.expr(kind_sql).alias("kind"),
        )
        .agg(F.count("*").alias("providers"), *measure_sums)
    )


def four_hour_cube(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``four_hour_cube``, which serves the dashboard's breakdowns of four-hour performance.

    Returns one row per month and combination of reported region, department type and booking status, each of
    which may be rolled up to "all".
    """
    cube = performance_cube(read_cleaned(spark, data_dir, warehouse))
    return (warehouse or Warehouse.scratch(spark)).store(FOUR_HOUR_CUBE, cube)


def explain_breach_change(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Decompose each region's year-over-year change in breach rate into rate and mix effects.

    Returns one row per month and reported region. The change from ``pct_before`` to ``pct_at_old_mix`` is the
    rate effect within department types; the change from ``pct_at_old_mix`` to ``pct_now`` is the mix effect.
    """
    return breach_change(read_cleaned(spark, data_dir, warehouse))


def admission_conversion_rates(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the percentage of attendances that result in admission.

    Returns one row per month, current region and department type. A provider is included only if it had
    attendances of that type and reported the corresponding admissions.
    """
    return conversion_rates(read_cleaned(spark, data_dir, warehouse))


def admission_flow_history(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the balanced admission flow for every month, to show how patient pathways have changed.

    Returns fifteen edges per month and reported region, each with its percentage of the source node's outflow.
    """
    return flow_history(read_cleaned(spark, data_dir, warehouse))


def region_restatement(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the dashboard's regional history with what regions originally reported.

    Returns one row per fiscal year, reported region and current region, with ``kind`` set to ``same``,
    ``moved`` or ``unassigned``.
    """
    return restated_regions(read_cleaned(spark, data_dir, warehouse))
