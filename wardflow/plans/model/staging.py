"""Staging: the single source of the rules that filter and clean raw rows into provider returns.

``scope`` lists grouping columns, such as ``feed_id``. Each group is processed independently.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import total
from wardflow.functions.periods import is_period_label, parse_period_label
from wardflow.operators.joins import LookupTable
from wardflow.plans.ingest.load import RAW, to_returns_schema
from wardflow.schema import ATTENDANCES, MEASURES, RAW_MEASURES
from wardflow.sources.tables import read_table
from wardflow.sources.warehouse import Warehouse

PROVIDER_ROWS = "provider_rows"
STAGED = "stg_ae_data"
QUARANTINED_PERIODS = "quarantined_periods"


def is_total_row() -> Column:
    """Check whether a row is its file's total. The code's case and padding vary, and some total rows have a period."""
    return F.expr("lower(trim(org_code)) = 'total'")


def has_invalid_period() -> Column:
    label = F.col("period_label")
    return label.isNotNull() & ~is_period_label(label)


def is_staged() -> Column:
    return F.col("org_code").isNotNull() & ~is_total_row() & ~has_invalid_period()


def coalesce_legacy_measures(raw: DataFrame) -> DataFrame:
    """Coalesce each measure with its legacy column and drop the legacy columns. Missing columns count as null."""
    raw_columns = set(raw.columns)

    def build_coalesce_expr(measure: str) -> str:
        sources = [
            name for name in (measure, f"legacy_{measure}") if name in raw_columns
        ]
        return f"bigint(coalesce({', '.join(sources) or 'NULL'})) AS {measure}"

    return raw.selectExpr(
        *(name for name in raw.columns if name not in RAW_MEASURES),
        *map(build_coalesce_expr, MEASURES),
    )


def conform_to_staging_schema(raw: DataFrame) -> DataFrame:
    """Convert raw rows to the staging schema. ``period_date`` is meaningful only for rows that pass ``is_staged``."""
    dated = coalesce_legacy_measures(raw).withColumn(
        "period_date", parse_period_label(F.col("period_label"))
    )
    return dated.withColumnRenamed("period_label", "period")


def clean(raw: DataFrame) -> DataFrame:
    """Return the staged rows without the activity flag. This is stateless, so it also works on streaming DataFrames."""
    return conform_to_staging_schema(raw.where(is_staged()))


def filter_dated_rows(cleaned: DataFrame) -> DataFrame:
    # Equivalent to filtering on period_date, but this predicate is pushed down to the scan.
    return cleaned.where("period IS NOT NULL")


def filter_by_month(cleaned: DataFrame, month: date | None) -> DataFrame:
    """Return the rows for ``month``, or an empty DataFrame if it is ``None``."""
    if month is None:
        return cleaned.limit(0)
    # The label predicate is pushed down to the scan, skipping row groups that contain only other years.
    return cleaned.where(
        f"contains(period, '-{month.year}') AND period_date = DATE '{month}'"
    )


def compute_provider_activity(
    cleaned: DataFrame, scope: Sequence[str] = (), **extra_aggregates: Column
) -> DataFrame:
    """Compute total ``attendances`` and any ``extra_aggregates`` per provider. A positive total means it is active."""
    aggregates = {"attendances": F.sum(total(ATTENDANCES)), **extra_aggregates}
    return cleaned.groupBy(*scope, "org_code").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def flag_activity(
    cleaned: DataFrame, activity: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``has_ae_attendance_data`` using the output of ``compute_provider_activity``.

    A window partitioned by provider would put all of a provider's rows in one task. This joins to the inactive
    providers instead: there are few of them, so they can be broadcast at much larger scale than the active ones.
    """
    join_key = [*scope, "org_code"]
    inactive = activity.where("attendances <= 0").selectExpr(
        *join_key, "false AS has_ae_attendance_data"
    )
    return (
        LookupTable(inactive, join_key)
        .join(cleaned, "left")
        .fillna({"has_ae_attendance_data": True})
    )


def filter_active_providers(cleaned: DataFrame, activity: DataFrame) -> DataFrame:
    """Keep active providers' rows for the fact tables, skipping the join to ``activity`` if already flagged."""
    flagged = (
        cleaned
        if "has_ae_attendance_data" in cleaned.columns
        else flag_activity(cleaned, activity)
    )
    return flagged.where("has_ae_attendance_data").drop("has_ae_attendance_data")


def stage(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Clean and flag provider rows, keeping duplicates. Rows with an invalid period are marked ``rejected``."""
    provider_rows = conform_to_staging_schema(
        raw.where(~is_total_row()).withColumn("rejected", has_invalid_period())
    )
    return flag_activity(
        provider_rows, compute_provider_activity(clean(raw), scope), scope
    )


def publish_staging(
    raw: DataFrame, warehouse: Warehouse, scope: Sequence[str] = (), prefix: str = ""
) -> DataFrame:
    """Overwrite the staged and quarantined rows under names starting with ``prefix``, and return the staged rows.

    Both are views over one table, so they are written in a single pass and always come from the same run.
    """
    table = prefix + PROVIDER_ROWS
    warehouse.replace(table, stage(raw, scope))
    warehouse.define_view(
        prefix + STAGED,
        f"SELECT * EXCEPT (rejected) FROM {{{table}}} WHERE NOT rejected",
    )
    warehouse.define_view(
        prefix + QUARANTINED_PERIODS,
        f"SELECT * EXCEPT (rejected, period_date, has_ae_attendance_data) FROM {{{table}}} WHERE rejected",
    )
    return warehouse.read(prefix + STAGED)


def read_raw(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None
) -> DataFrame:
    """Read ``ae_returns`` from ``data_dir`` if given, else the warehouse's raw table."""
    if data_dir is None and warehouse is not None:
        return to_returns_schema(warehouse.read(RAW))
    return read_table(spark, data_dir, "ae_returns")


def read_staged(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None
) -> DataFrame:
    """Read and clean ``ae_returns`` from ``data_dir`` if given, else read the staged table with its activity flag."""
    if data_dir is None and warehouse is not None:
        return warehouse.read(STAGED)
    return clean(read_table(spark, data_dir, "ae_returns"))


def read_cleaned(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None
) -> DataFrame:
    """Return the rows from ``read_staged`` without the activity flag, so both sources have the same columns."""
    return read_staged(spark, data_dir, warehouse).drop("has_ae_attendance_data")


def stage_returns(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Transform raw rows into the provider returns used by all downstream models.

    Drops total rows and rows without a provider code, coalesces legacy measure columns, and adds ``period_date``
    and the provider activity flag. Duplicates and revisions are kept. Overwrites ``stg_ae_data`` and
    ``quarantined_periods``.
    """
    return publish_staging(
        read_raw(spark, data_dir, warehouse), warehouse or Warehouse.scratch(spark)
    )
