"""Serve read-only dashboard queries from a persisted warehouse, without reading raw input."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.plans.dashboard.charts import (
    aggregate_monthly_admissions,
    wait_percentages,
)
from wardflow.plans.dashboard.datasets import (
    ADMISSION_FLOW,
    ADMISSIONS_DATASET,
    ATTENDANCE_FLOW,
    apply_filters,
    publish_datasets,
)
from wardflow.plans.model.marts import publish_marts
from wardflow.plans.model.staging import read_cleaned
from wardflow.sources.warehouse import Warehouse

# Series labels and their metric columns for each time series chart, and the dataset for each flow chart.
_LEGENDS = {
    "admissions": {
        "A&E Admissions": "admissions",
        "A&E Admissions waiting 4-12 hrs": "waited_4_12hrs",
        "A&E Admissions waiting >12 hrs": "waited_12plus_hrs",
    },
    "percentages": {
        "%Admitted in 4-12 hrs": "pct_4_12hrs",
        "% Admitted after > 12 hrs": "pct_12plus_hrs",
    },
}
_FLOW_DATASETS = {"attendance_flow": ATTENDANCE_FLOW, "admission_flow": ADMISSION_FLOW}
CHARTS = (*_LEGENDS, *_FLOW_DATASETS)

OPENING_REGIONS = 5
OPENING_FROM = date(2024, 4, 1)


def query_charts(
    warehouse: Warehouse,
    charts: Sequence[str] = CHARTS,
    regions: Sequence[str] = (),
    trusts: Sequence[str] = (),
    from_date: date | None = None,
    until_date: date | None = None,
) -> DataFrame:
    """Return one row per data point in the filtered ``charts``, with its edge or legend ``position``."""
    if not charts or not set(charts) <= set(CHARTS):
        raise ValueError(f"The charts must be among {CHARTS}, not {charts!r}.")

    def read_filtered(dataset: str) -> DataFrame:
        return apply_filters(
            warehouse.read(dataset), regions, trusts, from_date, until_date
        )

    chart_dfs = [
        _build_flow_edges(read_filtered(_FLOW_DATASETS[chart]), chart)
        for chart in charts
        if chart in _FLOW_DATASETS
    ]
    if time_series_charts := [chart for chart in charts if chart in _LEGENDS]:
        chart_dfs.append(
            _build_time_series(read_filtered(ADMISSIONS_DATASET), time_series_charts)
        )
    columns = ("chart", "series", "target", "period_date", "value", "position")
    return reduce(DataFrame.unionByName, (df.select(*columns) for df in chart_dfs))


def _build_time_series(admissions: DataFrame, charts: Sequence[str]) -> DataFrame:
    """Build monthly series, ranked by descending total. The number of months bounds the window partition size."""
    series_exprs = [
        f"'{chart}', '{label}', double({metric})"
        for chart in charts
        for label, metric in _LEGENDS[chart].items()
    ]
    legend_window = Window.partitionBy("chart").orderBy(
        F.desc_nulls_last("total"), "series"
    )
    return (
        aggregate_monthly_admissions(admissions)
        .select("*", *wait_percentages())
        .selectExpr(
            "period_date",
            f"stack({len(series_exprs)}, {', '.join(series_exprs)}) AS (chart, series, value)",
        )
        .withColumn("total", F.sum("value").over(Window.partitionBy("chart", "series")))
        .withColumns(
            {
                "position": F.dense_rank().over(legend_window),
                "target": F.lit(None).cast("string"),
            }
        )
    )


def _build_flow_edges(flow: DataFrame, chart: str) -> DataFrame:
    edges = flow.groupBy(F.col("source").alias("series"), "target").agg(
        F.max("period_date").alias("period_date"),
        F.sum("value").cast("double").alias("value"),
    )
    position = F.row_number().over(
        Window.partitionBy("chart").orderBy("series", "target")
    )
    return edges.withColumn("chart", F.lit(chart)).withColumn("position", position)


def query_stored_dashboard(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    chart: str | None = None,
    regions: Sequence[str] | None = None,
    trusts: Sequence[str] | None = None,
    from_date: date | None = None,
    until_date: date | None = None,
) -> DataFrame:
    """Query one chart, or all four, from the warehouse's published datasets using the given filters.

    Without filters, returns the default view: the first five regions, from April 2024. Pass an empty list of
    regions to return all data. The marts and datasets are published first only if ``data_dir`` is given.
    """
    warehouse = warehouse or Warehouse.scratch(spark).for_target("prod")
    if data_dir is not None:
        publish_marts(read_cleaned(spark, data_dir, warehouse), warehouse)
        publish_datasets(warehouse)
    serving_warehouse = Warehouse(
        spark, warehouse.root, warehouse.target, warehouse.name
    )
    if all(value is None for value in (regions, trusts, from_date, until_date)):
        available_regions = (
            serving_warehouse.read(ADMISSIONS_DATASET)
            .select("current_parent_org")
            .distinct()
            .sort("current_parent_org")
        )
        regions, from_date = [
            region for (region,) in available_regions.take(OPENING_REGIONS)
        ], OPENING_FROM
    return query_charts(
        serving_warehouse,
        [chart] if chart else CHARTS,
        regions or (),
        trusts or (),
        from_date,
        until_date,
    )
