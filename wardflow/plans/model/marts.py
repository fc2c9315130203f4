"""The star schema: a provider dimension, an admissions fact and an attendances fact."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import total
from wardflow.operators.joins import lookup_join
from wardflow.operators.partitioning import cluster_by_month
from wardflow.operators.versions import get_latest_records
from wardflow.plans.model.staging import (
    filter_active_providers,
    compute_provider_activity,
    read_staged,
)
from wardflow.schema import (
    ADMISSIONS,
    ATTENDANCE_KINDS,
    ATTENDANCES,
    UNASSIGNED,
    VERSION_ORDER,
)
from wardflow.session import run_concurrently
from wardflow.sources.manifest import Batch
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

DIM_ORG = "dim_org"
FACT_ADMISSIONS = "fact_ae_admissions"
FACT_ATTENDANCES = "fact_ae_attendances"
MARTS = (DIM_ORG, FACT_ADMISSIONS, FACT_ATTENDANCES)
LATEST_MONTH = "latest_month"

_REPORTED_COLUMNS = ("period", "period_date", "org_code", "org_name", "parent_org")
LAST_ROW_ORDER = ("period_date", *VERSION_ORDER)


def summarize_providers(
    cleaned: DataFrame, scope: Sequence[str] = (), **counts: Column
) -> DataFrame:
    """Return each provider's latest row and total ``attendances``, used to build the dimension and fact tables."""
    return merge_provider_summaries(
        cleaned.withColumn("attendances", total(ATTENDANCES)), scope, **counts
    )


def merge_provider_summaries(
    summaries: DataFrame, scope: Sequence[str] = (), **counts: Column
) -> DataFrame:
    """Merge partial summaries of disjoint sets of rows into one summary per provider."""
    rows = summaries.select(
        *scope, "org_code", *LAST_ROW_ORDER, "parent_org", "org_name", "attendances"
    )
    return get_latest_records(
        rows,
        [*scope, "org_code"],
        LAST_ROW_ORDER,
        attendances=F.sum("attendances"),
        **counts,
    )


def current_region(
    latest_period: Column,
    period_col: str = "period_date",
    region_col: str = "parent_org",
) -> Column:
    """Return the region from a provider's latest row if that row is in ``latest_period``, else ``UNASSIGNED``.

    Unlike the name, the region is not carried forward when a provider stops reporting, since it may have closed.
    """
    region = F.when(F.col(period_col) == latest_period, F.col(region_col))
    return F.coalesce(region, F.lit(UNASSIGNED)).alias("current_parent_org")


def dim_org(
    providers: DataFrame, *extra_columns: str | Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each provider's last known name, and its region if it reported one in the latest month."""
    if scope:
        latest_months = providers.groupBy(*scope).agg(
            F.max("period_date").alias("latest_month")
        )
        providers = lookup_join(providers, latest_months, scope)
    else:
        providers = providers.withColumn("latest_month", latest_month(providers))
    name = F.col("org_name").alias("current_org_name")
    return providers.select(
        *scope, "org_code", current_region(F.col("latest_month")), name, *extra_columns
    )


def latest_month(df: DataFrame) -> Column:
    """Return the maximum ``period_date`` in ``df`` as a scalar subquery that allows partition pruning."""
    return df.agg(F.max("period_date")).scalar()


def fact_admissions(active: DataFrame, *keep: str) -> DataFrame:
    """Build one fact row per return. The total excludes other emergency admissions and is null if any term is null."""
    return active.selectExpr(
        *keep,
        *_REPORTED_COLUMNS,
        *ADMISSIONS,
        f"{' + '.join(ADMISSIONS)} AS total_emergency_admissions",
        "other_emergency_admissions",
        "patients_waited_4_12hrs_dta AS admissions_waited_4_12hrs",
        "patients_waited_12plus_hrs_dta AS admissions_waited_12plus_hrs",
    )


def unpivot_attendances() -> Column:
    """Unpivot each return into six rows, one per department type and booking status, preserving nulls."""
    values = ", ".join(
        f"'{k.type}', '{k.booked}', {k.attendances}, {k.over_4hrs}"
        for k in ATTENDANCE_KINDS
    )
    return F.expr(
        f"stack({len(ATTENDANCE_KINDS)}, {values}) AS (type, booked, attendances, attendances_over_4hrs)"
    )


def fact_attendances(active: DataFrame, *keep: str) -> DataFrame:
    """Convert the attendance measures to long format in a single pass."""
    return active.select(*keep, *_REPORTED_COLUMNS, unpivot_attendances())


FACT_BUILDERS = {FACT_ADMISSIONS: fact_admissions, FACT_ATTENDANCES: fact_attendances}


def write_marts(
    cleaned: DataFrame,
    providers: DataFrame,
    warehouse: Warehouse,
    marts: Sequence[str] = MARTS,
    batch: Batch | None = None,
) -> None:
    """Overwrite ``marts`` concurrently from the cleaned rows and their provider summary."""
    writes = []
    if DIM_ORG in marts:
        writes.append(
            partial(warehouse.replace, DIM_ORG, dim_org(providers), batch=batch)
        )
    if facts := [mart for mart in marts if mart in FACT_BUILDERS]:
        # Shuffle before the attendances unpivot multiplies the row count by six.
        fan_out = len(ATTENDANCE_KINDS) if FACT_ATTENDANCES in facts else 1
        active = cluster_by_month(filter_active_providers(cleaned, providers), fan_out)
        writes += [
            partial(
                warehouse.replace,
                fact,
                FACT_BUILDERS[fact](active),
                by_month=True,
                batch=batch,
            )
            for fact in facts
        ]
    run_concurrently(warehouse.spark, *writes)
    if FACT_ATTENDANCES in marts:
        publish_latest_month(warehouse)


def publish_latest_month(warehouse: Warehouse) -> None:
    """Publish the attendances fact's latest month as a one-row view, so readers don't have to scan the fact table."""
    latest = max(warehouse.months(FACT_ATTENDANCES), default=None)
    literal = f"DATE '{latest}'" if latest else "date(NULL)"
    warehouse.define_view(LATEST_MONTH, f"SELECT {literal} AS period_date")


def publish_marts(
    cleaned: DataFrame, warehouse: Warehouse, marts: Sequence[str] = MARTS
) -> None:
    """Overwrite ``marts``. Fact-only builds use the cheaper activity totals instead of the full provider summary."""
    providers = (
        materialize(summarize_providers(cleaned))
        if DIM_ORG in marts
        else compute_provider_activity(cleaned)
    )
    write_marts(cleaned, providers, warehouse, marts)


def _build_mart(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None, mart: str
) -> DataFrame:
    staged = read_staged(spark, data_dir, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_marts(staged, warehouse, [mart])
    return warehouse.read(mart)


def build_dim_org(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``dim_org``, which the dashboard uses to look up provider names and regions.

    Returns the latest row for each provider code, active or not, determined by month and then by landing order.
    """
    return _build_mart(spark, data_dir, warehouse, DIM_ORG)


def build_fact_admissions(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``fact_ae_admissions``, which counts emergency admissions and waits for a bed.

    Returns one row per staged row of an active provider. Revised and duplicate returns are not deduplicated.
    """
    return _build_mart(spark, data_dir, warehouse, FACT_ADMISSIONS)


def build_fact_attendances(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``fact_ae_attendances``, which counts attendances and stays over four hours.

    Returns six rows per staged row of an active provider, so that charts can group by department type and booking
    status. Unreported measures remain null.
    """
    return _build_mart(spark, data_dir, warehouse, FACT_ATTENDANCES)
