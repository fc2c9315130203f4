"""Dashboard chart queries, each with its own output schema. ``serving`` computes all four at once, with legends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import percent, sum_measures
from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.ordering import with_row_number
from wardflow.plans.dashboard.datasets import (
    get_active_provider_labels,
    read_admissions,
    apply_filters,
    read_flow_sums,
)
from wardflow.plans.dashboard.flows import (
    ATTENDANCE_EDGES,
    BALANCED_EDGES,
    PUBLISHED_EDGES,
    Edges,
    build_provider_edges,
)
from wardflow.plans.model.marts import fact_admissions
from wardflow.plans.model.staging import (
    read_cleaned,
    filter_dated_rows,
    filter_active_providers,
    compute_provider_activity,
)
from wardflow.schema import ATTENDANCE_KINDS, DEPARTMENT_TYPES
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

TIME_CHART_ROW_LIMIT = 10_000

# Maps each series of the admissions chart to the dataset column it sums.
ADMISSION_SERIES = {
    "admissions": "total_emergency_admissions",
    "waited_4_12hrs": "admissions_waited_4_12hrs",
    "waited_12plus_hrs": "admissions_waited_12plus_hrs",
}


def select_admission_series(admissions_df: DataFrame) -> DataFrame:
    """Filter the admissions dataset to dated rows and rename its measures to the chart series names."""
    return filter_dated_rows(admissions_df).withColumnsRenamed(
        {column: series for series, column in ADMISSION_SERIES.items()}
    )


def wait_percentages() -> list[Column]:
    """Return the percentage of admissions in each wait band, as a ratio of sums rather than a mean of ratios."""
    return [
        percent(f"waited_{band}", "admissions").alias(f"pct_{band}")
        for band in ("4_12hrs", "12plus_hrs")
    ]


def build_admissions_chart(admissions_df: DataFrame) -> DataFrame:
    """Aggregate admissions and waits by month, keeping the months with the most admissions up to the row limit."""
    return _limit_to_top_months(
        aggregate_monthly_admissions(admissions_df), "admissions"
    )


def build_wait_percentages_chart(admissions_df: DataFrame) -> DataFrame:
    """Compute the monthly percentage of admissions in each wait band."""
    return _limit_to_top_months(
        aggregate_monthly_admissions(admissions_df).select(
            "period_date", *wait_percentages()
        ),
        "pct_4_12hrs",
    )


def aggregate_monthly_admissions(admissions_df: DataFrame) -> DataFrame:
    return (
        select_admission_series(admissions_df)
        .groupBy("period_date")
        .agg(*sum_measures(*ADMISSION_SERIES))
    )


def _limit_to_top_months(chart_df: DataFrame, sort_column: str) -> DataFrame:
    return chart_df.orderBy(F.desc_nulls_last(sort_column), "period_date").limit(
        TIME_CHART_ROW_LIMIT
    )


def build_flow_chart(flow_sums_df: DataFrame, **edges_by_column: Edges) -> DataFrame:
    """Sum edge values across providers and number the edges in source and target label order."""
    labels = F.lit(
        [f"{source}\n{target}" for source, target in sorted(edges_by_column["value"])]
    )
    position = F.array_position(labels, F.concat_ws("\n", "source", "target")).cast(
        "int"
    )
    edges_df = build_provider_edges(flow_sums_df, **edges_by_column)
    return (
        edges_df.groupBy("source", "target")
        .agg(*sum_measures(*edges_by_column))
        .withColumn("position", position)
    )


def attendance_pivot(cleaned_df: DataFrame) -> DataFrame:
    """Sum attendances by month and current region, with a column for each department type and booking status."""
    # The input already has these six columns, so nothing needs to be unpivoted and pivoted back.
    region_lookup = LookupTable(
        get_active_provider_labels(cleaned_df).select("org_code", "current_parent_org"),
        ["org_code"],
    )
    aggregates = (
        F.sum(kind.attendances).alias(f"{DEPARTMENT_TYPES[kind.type]}_{kind.booked}")
        for kind in ATTENDANCE_KINDS
    )
    return (
        region_lookup.join(filter_dated_rows(cleaned_df))
        .groupBy("period_date", "current_parent_org")
        .agg(*aggregates)
    )


def aggregate_admissions_by_series(
    admissions_df: DataFrame, series_column: str = "current_parent_org"
) -> DataFrame:
    """Sum monthly admissions by ``series_column`` on a shared time axis, with the legend ordered by total."""
    monthly_df = materialize(
        select_admission_series(admissions_df)
        .groupBy(series_column, "period_date")
        .agg(*sum_measures("admissions"))
    )
    totals_df = monthly_df.groupBy(series_column).agg(
        F.sum("admissions").alias("series_total")
    )
    legend_df = with_row_number(
        totals_df,
        [],
        [F.desc_nulls_last("series_total"), series_column],
        "legend_position",
    )
    date_spine = monthly_df.agg(F.collect_set("period_date")).scalar()
    grid_df = legend_df.withColumn("axis", date_spine).withColumn(
        "period_date", F.explode("axis")
    )
    return lookup_join(
        grid_df, monthly_df, [series_column, "period_date"], "left"
    ).selectExpr(
        series_column,
        "period_date",
        "admissions",
        "series_total",
        "int(legend_position) AS legend_position",
    )


def _read_chart_admissions(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None,
    labelled: bool,
) -> DataFrame:
    """Read admissions, skipping the dimension join on raw data unless a region or trust filter needs labels."""
    if labelled or data_dir is None:
        return read_admissions(spark, data_dir, warehouse)
    cleaned_df = read_cleaned(spark, data_dir, warehouse)
    return fact_admissions(
        filter_active_providers(cleaned_df, compute_provider_activity(cleaned_df))
    )


def chart_admissions_over_time(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    regions: Sequence[str] = (),
    trusts: Sequence[str] = (),
    from_date: date | None = None,
    until_date: date | None = None,
) -> DataFrame:
    """Compute the admissions chart, applying any dashboard filters.

    Returns one row per month: emergency admissions, and those who waited 4 to 12 and over 12 hours for a bed.
    """
    admissions_df = _read_chart_admissions(
        spark, data_dir, warehouse, labelled=bool(regions or trusts)
    )
    return build_admissions_chart(
        apply_filters(admissions_df, regions, trusts, from_date, until_date)
    )


def chart_wait_percentages(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    regions: Sequence[str] = (),
    trusts: Sequence[str] = (),
    from_date: date | None = None,
    until_date: date | None = None,
) -> DataFrame:
    """Compute the chart of waits as percentages of admissions, applying any dashboard filters.

    Returns one row per month. Percentages are null for months with no admissions.
    """
    admissions_df = _read_chart_admissions(
        spark, data_dir, warehouse, labelled=bool(regions or trusts)
    )
    return build_wait_percentages_chart(
        apply_filters(admissions_df, regions, trusts, from_date, until_date)
    )


def chart_attendance_flow(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    regions: Sequence[str] = (),
    trusts: Sequence[str] = (),
    from_date: date | None = None,
    until_date: date | None = None,
) -> DataFrame:
    """Compute the Sankey chart of attendances, applying any dashboard filters.

    Returns the twelve edges for the latest month, each summed across providers.
    """
    flow_sums_df = apply_filters(
        read_flow_sums(spark, data_dir, warehouse),
        regions,
        trusts,
        from_date,
        until_date,
    )
    return build_flow_chart(flow_sums_df, value=ATTENDANCE_EDGES)


def chart_admission_flow(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    regions: Sequence[str] = (),
    trusts: Sequence[str] = (),
    from_date: date | None = None,
    until_date: date | None = None,
) -> DataFrame:
    """Compute the Sankey chart of admissions, applying any dashboard filters.

    Returns the fifteen edges for the latest month, with both the published ``value`` and the ``balanced_value``
    to show the size of the known error in the published values.
    """
    flow_sums_df = apply_filters(
        read_flow_sums(spark, data_dir, warehouse),
        regions,
        trusts,
        from_date,
        until_date,
    )
    return build_flow_chart(
        flow_sums_df, value=PUBLISHED_EDGES, balanced_value=BALANCED_EDGES
    )


def chart_attendance_pivot(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute a pivot table of attendances by department type and booking status.

    Returns one row per month and current region. A measure that no provider reported is null, not 0.
    """
    return attendance_pivot(read_cleaned(spark, data_dir, warehouse))


def chart_region_series(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the admissions chart with one line per current region.

    Returns a row for every region and month, with nulls for missing values so that they appear as gaps.
    """
    return aggregate_admissions_by_series(read_admissions(spark, data_dir, warehouse))
