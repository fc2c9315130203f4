"""The dashboard's Region, Trust and date filters, and cross-filtering by a month selected in a time chart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import sum_measures
from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.ordering import with_row_number
from wardflow.plans.dashboard.charts import (
    ADMISSION_SERIES,
    select_admission_series,
    wait_percentages,
)
from wardflow.plans.dashboard.datasets import (
    read_admissions,
    read_flow_sums,
    read_provider_labels,
)
from wardflow.plans.dashboard.flows import ATTENDANCE_EDGES, PUBLISHED_EDGES
from wardflow.sources.scratch import materialize
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse

_FLOW_CHARTS = {"attendance": ATTENDANCE_EDGES, "admission": PUBLISHED_EDGES}


def extract_filter_values(df: DataFrame) -> DataFrame:
    """Unpivot the region and trust columns into ``filter_name`` and ``value`` rows."""
    return df.selectExpr(
        "stack(2, 'Region', current_parent_org, 'Trust', org) AS (filter_name, value)"
    )


def filter_choices(df: DataFrame) -> DataFrame:
    """Return the distinct values of each filter, numbered in code point order."""
    return with_row_number(
        extract_filter_values(df).distinct(), ["filter_name"], ["value"], "position"
    )


def aggregate_by_state(
    df: DataFrame,
    states_df: DataFrame,
    measures: Sequence[str],
    *passthrough_columns: str,
) -> DataFrame:
    """Sum ``measures`` by saved dashboard state and month, over the rows that match each state's filters.

    To avoid a cross join, each state is joined to pre-aggregated totals: by trust if it selects any, otherwise by
    region if it selects any, otherwise overall. Trusts that no state selects are rolled up by region before any shuffle.
    """
    selected_trusts_df = states_df.selectExpr("explode(trusts) AS org").distinct()
    trust_lookup = LookupTable(
        selected_trusts_df.selectExpr("org", "org AS trust"), ["org"]
    )
    totals_df = materialize(
        trust_lookup.join(
            df.select("org", "current_parent_org", "period_date", *measures), "left"
        )
        .groupBy("trust", F.col("current_parent_org").alias("region"), "period_date")
        .agg(*sum_measures(*measures))
    )
    trust_totals_df = totals_df.where("trust IS NOT NULL").selectExpr(
        "'trust' AS level", "trust AS member", "* EXCEPT (trust)"
    )
    # Many states can match these few keys, so the join is broadcast or salted to avoid skew.
    rollup_lookup = LookupTable(
        totals_df.selectExpr(
            "stack(2, 'region', region, 'all', '') AS (level, member)",
            "period_date",
            *measures,
        )
        .groupBy("level", "member", "period_date")
        .agg(*sum_measures(*measures)),
        ["level", "member"],
    )
    level_sql = "CASE WHEN size(trusts) > 0 THEN 'trust' WHEN size(regions) > 0 THEN 'region' ELSE 'all' END"
    members_sql = "array_distinct(CASE level WHEN 'trust' THEN trusts WHEN 'region' THEN regions ELSE array('') END)"
    selections_df = states_df.withColumn("level", F.expr(level_sql)).selectExpr(
        "state_id",
        *passthrough_columns,
        "from_date",
        "until_date",
        "if(level = 'trust' AND size(regions) > 0, regions, NULL) AS only_regions",
        "level",
        f"explode({members_sql}) AS member",
    )
    return (
        lookup_join(
            selections_df.where("level = 'trust'"), trust_totals_df, ["level", "member"]
        )
        .where("only_regions IS NULL OR array_contains(only_regions, region)")
        .drop("region")
        .unionByName(rollup_lookup.join(selections_df.where("level != 'trust'")))
        .where(
            "(from_date IS NULL OR period_date >= from_date) AND (until_date IS NULL OR period_date < until_date)"
        )
        .groupBy("state_id", "period_date", *passthrough_columns)
        .agg(*sum_measures(*measures))
    )


def time_charts_per_state(admissions_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Build both time charts for every state. Selecting a month in one chart nulls the other chart's remaining months."""
    monthly_df = aggregate_by_state(
        select_admission_series(admissions_df),
        states_df,
        list(ADMISSION_SERIES),
        "picked_month",
        "picked_in",
    )

    def build_cross_filter_exprs(source_chart: str, *columns: str) -> list[str]:
        return [
            f"if(picked_in = '{source_chart}' AND period_date != picked_month, NULL, {c}) AS {c}"
            for c in columns
        ]

    return monthly_df.select("*", *wait_percentages()).selectExpr(
        "state_id",
        "period_date",
        *build_cross_filter_exprs("percentages", *ADMISSION_SERIES),
        *build_cross_filter_exprs("admissions", "pct_4_12hrs", "pct_12plus_hrs"),
    )


def flow_charts_per_state(flow_sums_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Build both flow charts for every state. The latest month is fixed, so a state that filters it out has no rows."""
    # Keep one column per distinct formula and unpivot last, so the join sees only one row per provider.
    formulas = dict.fromkeys(
        formula for edges in _FLOW_CHARTS.values() for formula in edges.values()
    )
    column_by_formula = {
        formula: f"edge_{index}" for index, formula in enumerate(formulas)
    }
    wide_df = flow_sums_df.selectExpr(
        "*",
        *(f"{formula} AS {column}" for formula, column in column_by_formula.items()),
    )
    picked_month = F.expr(
        "if(picked_in IN ('admissions', 'percentages'), picked_month, NULL)"
    )
    stack_rows = [
        f"'{chart}', '{source}', '{target}', {column_by_formula[formula]}"
        for chart, edges in _FLOW_CHARTS.items()
        for (source, target), formula in edges.items()
    ]
    return (
        aggregate_by_state(
            wide_df,
            states_df.withColumn("picked_month", picked_month),
            list(column_by_formula.values()),
            "picked_month",
        )
        .where("picked_month IS NULL OR period_date = picked_month")
        .selectExpr(
            "state_id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (chart, source, target, value)",
        )
    )


def filter_value_lists(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the drop-down options for the Region and Trust filters.

    Returns the distinct current regions and labels of active providers, each with its ``position`` in its list.
    """
    return filter_choices(read_provider_labels(spark, data_dir, warehouse))


def filtered_time_charts(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    states_dir: str | None = None,
) -> DataFrame:
    """Compute the two time charts for all saved dashboard states at once, for caches and emailed reports.

    Returns one row per state and month that matches the state's filters.
    """
    states_df = read_table(spark, states_dir or data_dir, "dashboard_states")
    return time_charts_per_state(read_admissions(spark, data_dir, warehouse), states_df)


def filtered_flow_charts(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    states_dir: str | None = None,
) -> DataFrame:
    """Compute the two Sankey charts for all saved dashboard states at once.

    Returns one row per state, chart and edge. The admission chart uses the published values.
    """
    states_df = read_table(spark, states_dir or data_dir, "dashboard_states")
    return flow_charts_per_state(read_flow_sums(spark, data_dir, warehouse), states_df)
