"""Models at provider-month grain: the latest version of each return, and the summary built from it.

After deduplication, a provider has at most one row per calendar month. Windows partitioned by
``org_code`` are therefore safe from skew, regardless of how many raw rows the provider had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.measures import total
from wardflow.functions.periods import fiscal_year
from wardflow.operators.partitioning import MonthSizes
from wardflow.operators.versions import get_latest_records, get_latest_records_by_month
from wardflow.plans.model.marts import current_region, latest_month
from wardflow.plans.model.staging import (
    read_cleaned,
    filter_dated_rows,
    flag_activity,
    compute_provider_activity,
)
from wardflow.schema import (
    ADMISSIONS,
    ATTENDANCES,
    BOOKED_ATTENDANCES,
    OVER_4HRS,
    RETURN_KEY,
    VERSION_ORDER,
)
from wardflow.sources.warehouse import Warehouse

LATEST_RETURNS = "newest_returns"
PROVIDER_MONTHS = "provider_months"
DIM_ORG_HISTORY = "dim_org_history"

# Maps each metric in the summary mart to the measures it sums.
METRICS = {
    "attendances": ATTENDANCES,
    "booked_attendances": BOOKED_ATTENDANCES,
    "over_4hrs": OVER_4HRS,
    "admissions": ADMISSIONS,
    "waited_4_12hrs": ("patients_waited_4_12hrs_dta",),
    "waited_12plus_hrs": ("patients_waited_12plus_hrs_dta",),
}
_SUMMARY_COLUMNS = ("parent_org", *METRICS)


def figure(name: str) -> Column:
    return total(METRICS[name]).alias(name)


def get_latest_returns(
    cleaned: DataFrame,
    *columns: str | Column,
    by_month: bool = False,
    sizes: MonthSizes | None = None
) -> DataFrame:
    """Select the provider, month and ``columns`` from the latest version of each dated return.

    With ``by_month``, the result is clustered by month. Passing the ``sizes`` of the dated rows then saves a scan.
    """
    versions = filter_dated_rows(cleaned).select(*RETURN_KEY, *VERSION_ORDER, *columns)
    if by_month:
        return get_latest_records_by_month(versions, RETURN_KEY, VERSION_ORDER, sizes)
    return get_latest_records(versions, RETURN_KEY, VERSION_ORDER)


def get_latest_active_returns(cleaned: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the latest version of each dated return for active providers, in a single scan.

    Superseded and undated rows also count towards activity, so their attendances are summed during deduplication.
    """
    versions = cleaned.select(
        *RETURN_KEY, *VERSION_ORDER, *columns, total(ATTENDANCES).alias("_activity")
    )
    return (
        get_latest_records(
            versions, RETURN_KEY, VERSION_ORDER, _activity=F.sum("_activity")
        )
        .withColumn(
            "_activity", F.sum("_activity").over(Window.partitionBy("org_code"))
        )
        .where("_activity > 0 AND period_date IS NOT NULL")
        .drop("_activity", *VERSION_ORDER)
    )


def with_current_region(returns: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Add ``current_parent_org`` to the latest returns of ``cleaned``, which include each provider's latest row."""
    latest_row = F.max(F.struct("period_date", "parent_org")).over(
        Window.partitionBy("org_code")
    )
    region = current_region(
        latest_month(cleaned), "_last.period_date", "_last.parent_org"
    )
    return returns.withColumn("_last", latest_row).select(*returns.columns, region)


def provider_months(
    cleaned: DataFrame, columns: Sequence[str] = _SUMMARY_COLUMNS
) -> DataFrame:
    """Build the summary mart: region and metrics per active provider and reported month. Null measures count as 0."""
    months = get_latest_active_returns(
        cleaned, *(figure(name) if name in METRICS else name for name in columns)
    )
    return months.select(*RETURN_KEY, fiscal_year().alias("fiscal_year"), *columns)


def read_provider_months(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None,
    *columns: str
) -> DataFrame:
    """Return the summary mart with ``columns``, computed from ``data_dir`` if given, else read from the warehouse."""
    if data_dir is None and warehouse is not None:
        return warehouse.read(PROVIDER_MONTHS).select(
            *RETURN_KEY, "fiscal_year", *columns
        )
    return provider_months(read_cleaned(spark, data_dir, warehouse), columns)


def deduplicate_returns(cleaned: DataFrame) -> DataFrame:
    """Keep the latest version of each dated return, with all staged columns and a ``versions`` count."""
    dated = filter_dated_rows(cleaned)
    # Count versions separately: a distinct count in the same aggregation would shuffle the wide latest row twice.
    revised = (
        dated.groupBy(*RETURN_KEY)
        .agg(F.count_distinct("row_id").alias("versions"))
        .where("versions > 1")
    )
    latest = get_latest_records(dated, RETURN_KEY, VERSION_ORDER).join(
        revised, list(RETURN_KEY), "left"
    )
    flagged = flag_activity(latest, compute_provider_activity(cleaned))
    return flagged.selectExpr(
        *cleaned.columns, "has_ae_attendance_data", "coalesce(versions, 1) AS versions"
    )


def dim_org_history(returns: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of provider names and regions. Expects one row per provider and month."""
    provider_window = Window.partitionBy("org_code").orderBy("period_date")
    attributes = F.struct("org_name", "parent_org")
    changed = ~attributes.eqNullSafe(F.lag(attributes).over(provider_window))
    return (
        returns.withColumn("changed", changed)
        .withColumn("version", F.count_if("changed").over(provider_window).cast("int"))
        .groupBy("org_code", "version", "org_name", "parent_org")
        .agg(
            F.min("period_date").alias("valid_from"),
            F.count("*").alias("months_reported"),
        )
        .withColumn(
            "valid_until",
            F.lead("valid_from").over(
                Window.partitionBy("org_code").orderBy("version")
            ),
        )
        .select(
            "org_code",
            "version",
            "org_name",
            "parent_org",
            "valid_from",
            "valid_until",
            "months_reported",
        )
    )


def keep_newest_returns(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the ``newest_returns`` table with one row per provider and month.

    Each row is the most recently landed version, unchanged. Nulls are not filled from older versions.
    """
    returns = deduplicate_returns(read_cleaned(spark, data_dir, warehouse))
    return (warehouse or Warehouse.scratch(spark)).store(LATEST_RETURNS, returns)


def build_provider_months(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``provider_months``, the compact time series used for trends, rankings and models.

    Returns one row per active provider and reported month, from the latest version of its return. Null measures
    count as 0.
    """
    months = provider_months(read_cleaned(spark, data_dir, warehouse))
    return (warehouse or Warehouse.scratch(spark)).store(PROVIDER_MONTHS, months)


def build_dim_org_history(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``dim_org_history``, the SCD Type 2 provider dimension for point-in-time reporting.

    Returns one row per provider and interval with an unchanged name and region. ``valid_until`` is exclusive,
    and null for the current version.
    """
    history = dim_org_history(
        get_latest_returns(
            read_cleaned(spark, data_dir, warehouse), "org_name", "parent_org"
        )
    )
    return (warehouse or Warehouse.scratch(spark)).store(DIM_ORG_HISTORY, history)
