"""Datasets queried by the dashboard charts.

Datasets are published as views, so they stay in sync with the marts. A chart can also be computed directly
from the raw table, without writing marts first; the ``read_*`` functions return the same rows either way.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import LookupTable
from wardflow.operators.versions import get_latest_records
from wardflow.plans.dashboard.flows import (
    ATTENDANCE_EDGES,
    BALANCED_EDGES,
    FLOW_MEASURES,
    FLOW_SUMS,
    PUBLISHED_EDGES,
    Edges,
    build_edge_generator_sql,
    total_admissions,
)
from wardflow.plans.model.marts import (
    DIM_ORG,
    FACT_ADMISSIONS,
    FACT_ATTENDANCES,
    LATEST_MONTH,
    MARTS,
    current_region,
    dim_org,
    fact_admissions,
    publish_marts,
    summarize_providers,
)
from wardflow.plans.model.staging import (
    read_cleaned,
    filter_by_month,
    compute_provider_activity,
)
from wardflow.schema import (
    ADMISSIONS,
    ATTENDANCE_KINDS,
    ATTENDANCES,
    OVER_4HRS,
    RETURN_KEY,
    VERSION_ORDER,
)
from wardflow.sources.scratch import materialize, materialize_and_aggregate
from wardflow.sources.warehouse import Warehouse

ADMISSIONS_DATASET = "ae_admissions"
ATTENDANCE_FLOW = "ae_attendance_flow"
ADMISSION_FLOW = "ae_admission_flow"
BALANCED_ADMISSION_FLOW = "ae_admission_flow_balanced"
PROVIDER_FLOW_SUMS = "ae_flow_sums"

_ORG_LABEL = "concat_ws('', current_org_name, '[', org_code, ']') AS org"
_FLOW_KEY = ("period_date", "org", "current_parent_org")

_ATTENDANCE_SUMS = [
    f"sum({column}) FILTER (WHERE type = '{kind.type}' AND booked = '{kind.booked}') AS {measure}"
    for kind in ATTENDANCE_KINDS
    for column, measure in (
        ("attendances", kind.attendances),
        ("attendances_over_4hrs", kind.over_4hrs),
    )
]
_ADMISSION_SUMS = [
    "count(*) AS returns",
    *(
        f"sum({measure}) AS {measure}"
        for measure in (*ADMISSIONS, "total_emergency_admissions")
    ),
    "sum(admissions_waited_4_12hrs) AS patients_waited_4_12hrs_dta",
    "sum(admissions_waited_12plus_hrs) AS patients_waited_12plus_hrs_dta",
]


class MartLayout(NamedTuple):
    """Layout of a set of marts: the table name ``prefix``, and the ``scope`` within which provider codes are unique.

    ``is_latest`` is the SQL predicate that selects the latest month's fact rows. It must let Spark prune other months.
    """

    prefix: str = ""
    scope: tuple[str, ...] = ()
    is_latest: str = f"period_date = (SELECT period_date FROM {{{LATEST_MONTH}}})"


def build_dataset_queries(layout: MartLayout) -> dict[str, str]:
    """Return the SQL query for each dataset, keyed by dataset name."""
    dim_table, admissions_table, attendances_table = (
        f"{{{layout.prefix}{mart}}}" for mart in MARTS
    )
    month_key, provider_key = (
        ", ".join([*layout.scope, column]) for column in ("period_date", "org_code")
    )

    def build_latest_sums_sql(fact_table: str, aggregates: Iterable[str]) -> str:
        return f"(SELECT {month_key}, org_code, {', '.join(aggregates)} FROM {fact_table} WHERE {layout.is_latest} GROUP BY ALL)"

    def build_label_sums_sql(provider_sums_sql: str, aggregates: Iterable[str]) -> str:
        return f"""
            SELECT {month_key}, {_ORG_LABEL}, current_parent_org, {", ".join(aggregates)}
            FROM {provider_sums_sql} JOIN {dim_table} USING ({provider_key})
            GROUP BY ALL"""

    def build_flow_sql(edges: Edges, sums_sql: str) -> str:
        return f"SELECT {', '.join([*layout.scope, *_FLOW_KEY])}, {build_edge_generator_sql(value=edges)} FROM ({sums_sql})"

    attendances_sql = build_latest_sums_sql(attendances_table, _ATTENDANCE_SUMS)
    admissions_sql = build_latest_sums_sql(admissions_table, _ADMISSION_SUMS)
    attendance_sums_sql = build_label_sums_sql(
        attendances_sql, (f"sum({m}) AS {m}" for m in (*ATTENDANCES, *OVER_4HRS))
    )
    # Aggregate each fact table before joining them, to avoid join fan-out.
    flow_sums_sql = build_label_sums_sql(
        f"{attendances_sql} JOIN {admissions_sql} USING ({month_key}, org_code)",
        FLOW_SUMS,
    )
    return {
        ADMISSIONS_DATASET: f"""
            SELECT fact.*, labelled.org_code AS org_code__1, current_parent_org, current_org_name, org
            FROM {admissions_table} AS fact JOIN (SELECT *, {_ORG_LABEL} FROM {dim_table}) AS labelled
            ON {" AND ".join(f"fact.{key} = labelled.{key}" for key in (*layout.scope, "org_code"))}""",
        ATTENDANCE_FLOW: build_flow_sql(ATTENDANCE_EDGES, attendance_sums_sql),
        ADMISSION_FLOW: build_flow_sql(PUBLISHED_EDGES, flow_sums_sql),
        BALANCED_ADMISSION_FLOW: build_flow_sql(BALANCED_EDGES, flow_sums_sql),
        PROVIDER_FLOW_SUMS: flow_sums_sql,
    }


DATASETS = build_dataset_queries(MartLayout())


def publish_datasets(warehouse: Warehouse, names: Iterable[str] = DATASETS) -> None:
    """Publish datasets as views over the warehouse's marts."""
    for name in names:
        warehouse.define_view(name, DATASETS[name])


def apply_filters(
    df: DataFrame,
    regions: Sequence[str] = (),
    trusts: Sequence[str] = (),
    from_date: date | None = None,
    until_date: date | None = None,
) -> DataFrame:
    """Filter a dataset by region, trust and date range. Empty lists and unset dates are ignored."""
    if regions:
        df = df.where(F.col("current_parent_org").isin(*regions))
    if trusts:
        df = df.where(F.col("org").isin(*trusts))
    if from_date:
        df = df.where(F.col("period_date") >= from_date)
    if until_date:
        df = df.where(F.col("period_date") < until_date)
    return df


def _read_dataset(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the published dataset, which may point to validated marts, or query the marts directly if it doesn't exist."""
    return (
        warehouse.read(name)
        if warehouse.exists(name)
        else warehouse.query(DATASETS[name])
    )


def get_active_provider_labels(cleaned_df: DataFrame) -> DataFrame:
    """Return the dimension rows for active providers, with their ``org`` label."""
    providers_df = materialize(summarize_providers(cleaned_df))
    return (
        dim_org(providers_df, "attendances")
        .where("attendances > 0")
        .drop("attendances")
        .selectExpr("*", _ORG_LABEL)
    )


def compute_latest_flow_sums(cleaned_df: DataFrame) -> DataFrame:
    """Compute each active provider's flow sums for the latest month in which any active provider reported.

    That month contains the latest row of every active provider in it, so it also supplies their labels. Other
    months are only needed to determine which providers are active.
    """
    activity_df, latest_month, latest_active_month = materialize_and_aggregate(
        compute_provider_activity(cleaned_df, last_month=F.max("period_date")),
        F.max("last_month"),
        F.expr("max(if(attendances > 0, last_month, NULL))"),
    )
    latest_month_df = filter_by_month(cleaned_df, latest_active_month).select(
        "*", total_admissions(), F.lit(1).alias("returns")
    )
    measures = ("returns", *FLOW_MEASURES)
    providers_df = get_latest_records(
        latest_month_df.select(
            *RETURN_KEY,
            *VERSION_ORDER,
            "parent_org",
            F.col("org_name").alias("current_org_name"),
            *measures,
        ),
        RETURN_KEY,
        VERSION_ORDER,
        **{name: F.sum(name) for name in measures},
    )
    return (
        providers_df.join(activity_df.where("attendances > 0"), "org_code", "left_semi")
        .select("*", F.expr(_ORG_LABEL), current_region(F.lit(latest_month)))
        .groupBy(*_FLOW_KEY)
        .agg(*map(F.expr, FLOW_SUMS))
    )


def read_provider_labels(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None
) -> DataFrame:
    """Read one row of labels for each provider in the admissions dataset."""
    if data_dir is None and warehouse is not None:
        label_columns = ("org_code", "current_parent_org", "current_org_name", "org")
        return (
            _read_dataset(warehouse, ADMISSIONS_DATASET)
            .select(*label_columns)
            .distinct()
        )
    return get_active_provider_labels(read_cleaned(spark, data_dir, warehouse))


def read_admissions(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None
) -> DataFrame:
    """Read the admissions dataset from the warehouse, or compute it from raw data."""
    if data_dir is None and warehouse is not None:
        return _read_dataset(warehouse, ADMISSIONS_DATASET)
    cleaned_df = read_cleaned(spark, data_dir, warehouse)
    # A single inner join adds the labels and filters out inactive providers.
    return LookupTable(get_active_provider_labels(cleaned_df), ["org_code"]).join(
        fact_admissions(cleaned_df)
    )


def read_flow_sums(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None
) -> DataFrame:
    """Read the flow sums that the three flow datasets are derived from."""
    if data_dir is None and warehouse is not None:
        return _read_dataset(warehouse, PROVIDER_FLOW_SUMS)
    return compute_latest_flow_sums(read_cleaned(spark, data_dir, warehouse))


def _publish_dataset(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None,
    name: str,
    marts: Sequence[str],
) -> DataFrame:
    """Publish one dataset, first rebuilding its upstream marts from ``data_dir`` if given."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if data_dir is not None:
        publish_marts(read_cleaned(spark, data_dir, warehouse), warehouse, marts)
    publish_datasets(warehouse, [name])
    return warehouse.read(name)


def dataset_admissions(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish ``ae_admissions``, the view used by the time charts and the filters.

    Joins the admissions fact table to each provider's current name, region and ``org`` label (``NAME[CODE]``).
    When a provider moves or is renamed, its full history is reported under the new region or name.
    """
    return _publish_dataset(
        spark, data_dir, warehouse, ADMISSIONS_DATASET, [DIM_ORG, FACT_ADMISSIONS]
    )


def dataset_attendance_flow(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish ``ae_attendance_flow``: how the latest month's patients arrived, and how long they stayed.

    Returns twelve edges per provider, from booking status to department type to four-hour outcome.
    """
    return _publish_dataset(
        spark, data_dir, warehouse, ATTENDANCE_FLOW, [DIM_ORG, FACT_ATTENDANCES]
    )


def dataset_admission_flow(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish ``ae_admission_flow``, which reproduces the dashboard's legacy values.

    Returns fifteen edges per provider for the latest month. The three into "Not admitted" are known to be wrong;
    see ``flows.PUBLISHED_EDGES``. New reports should use the balanced flow.
    """
    return _publish_dataset(spark, data_dir, warehouse, ADMISSION_FLOW, MARTS)


def dataset_admission_flow_balanced(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish ``ae_admission_flow_balanced``, which counts each of the latest month's patients once.

    Returns fifteen edges per provider: into department type, then admission outcome, then wait band.
    """
    return _publish_dataset(spark, data_dir, warehouse, BALANCED_ADMISSION_FLOW, MARTS)
