"""Streaming updates to the provider dimension and the admissions fact table from raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import LookupTable
from wardflow.operators.versions import get_latest_records
from wardflow.plans.model.marts import LAST_ROW_ORDER, fact_admissions
from wardflow.plans.model.monthly import figure
from wardflow.plans.model.staging import clean
from wardflow.schema import UNASSIGNED
from wardflow.sources.manifest import Batch
from wardflow.sources.tables import stream_table
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.runner import deduplicate_stream, run_stream

LIVE_DIM_ORG = "live_dim_org"
PROVIDER_CHANGES = "live_provider_changes"
LIVE_FACT_ADMISSIONS = "live_fact_ae_admissions"
HELD_ADMISSIONS = "live_held_admissions"
ACTIVE_PROVIDERS = "live_active_providers"

# Number of batches between compactions of the change log to one row per provider, which bounds its read cost.
FOLD_EVERY = 100

_DIM_ORG_QUERY = f"""
    WITH providers AS (
        SELECT org_code, max_by(struct(period_date, parent_org, org_name), batch) AS last
        FROM {{{PROVIDER_CHANGES}}} GROUP BY org_code)
    SELECT org_code,
        coalesce(
            if(last.period_date = (SELECT max(period_date) FROM {{{PROVIDER_CHANGES}}}), last.parent_org, NULL),
            '{UNASSIGNED}') AS current_parent_org,
        last.org_name AS current_org_name,
        last.period_date AS last_period
    FROM providers"""


def update_dimension(last_rows: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Write the batch to the provider change log, compacting it periodically.

    The dimension is a view over the log that marks providers absent from the latest month as unassigned.
    """
    changes_df = last_rows.selectExpr(
        "org_code", "period_date", "parent_org", "org_name", f"{batch.number}L AS batch"
    )
    if batch.number % FOLD_EVERY:
        warehouse.append(PROVIDER_CHANGES, changes_df, batch=batch)
    else:
        existing_df = warehouse.read(PROVIDER_CHANGES, or_empty=changes_df)
        warehouse.replace(
            PROVIDER_CHANGES,
            get_latest_records(
                existing_df.unionByName(changes_df), ["org_code"], ["batch"]
            ),
            batch=batch,
        )
    if not warehouse.exists(LIVE_DIM_ORG):
        warehouse.define_view(LIVE_DIM_ORG, _DIM_ORG_QUERY)


def release_admissions(rows: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append active providers' rows to the fact table and backfill the held rows of newly active providers.

    Only providers in the batch are looked up, and held rows are read only if one of them has become active.
    Each table is written before the tables it is derived from, so a replayed batch reads the same rows.
    """
    activity_df = rows.groupBy("org_code").agg(
        F.expr("bool_or(attendances > 0) AS attended")
    )
    already_active_df = LookupTable(activity_df.select("org_code")).join(
        warehouse.read(ACTIVE_PROVIDERS, or_empty=activity_df.select("org_code"))
    )
    providers = LookupTable(
        activity_df.join(
            already_active_df.withColumn("known", F.lit(True)), "org_code", "left"
        ).selectExpr(
            "org_code",
            "(attended OR known) IS TRUE AS is_active",
            "attended AND known IS NULL AS turned_active",
        ),
        ["org_code"],
    )
    incoming_df = rows.drop("attendances")
    held_df = warehouse.read(HELD_ADMISSIONS, or_empty=incoming_df)
    newly_active_df = providers.table.where("turned_active").select("org_code")
    needs_backfill = (
        not newly_active_df.isEmpty()
        and not providers.join(held_df).where("turned_active").isEmpty()
    )
    pending_df = providers.join(
        incoming_df.unionByName(held_df) if needs_backfill else incoming_df, "left"
    )

    warehouse.append(
        LIVE_FACT_ADMISSIONS,
        pending_df.where("is_active").select(incoming_df.columns),
        batch=batch,
    )
    write_held = warehouse.replace if needs_backfill else warehouse.append
    write_held(
        HELD_ADMISSIONS,
        pending_df.where("is_active IS NOT TRUE").select(incoming_df.columns),
        batch=batch,
    )
    warehouse.append(ACTIVE_PROVIDERS, newly_active_df, batch=batch)


def stream_dim_org(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``live_dim_org`` to match a full rebuild of the dimension.

    Once the first return of a new month arrives, every other provider is unassigned until it reports that month.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    cleaned_df = clean(stream_table(spark, data_dir, "ae_returns"))
    providers_df = cleaned_df.select(
        "org_code", *LAST_ROW_ORDER, "parent_org", "org_name"
    )
    run_stream(
        get_latest_records(providers_df, ["org_code"], LAST_ROW_ORDER),
        warehouse,
        LIVE_DIM_ORG,
        update_dimension,
        every,
    )
    return warehouse.read(LIVE_DIM_ORG)


def stream_fact_admissions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append incoming returns to ``live_fact_ae_admissions``, deduplicated by ``row_id``.

    A provider's rows are buffered in ``live_held_admissions`` until one of them reports attendances. The provider
    then stays active permanently, so the fact table is append-only.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    cleaned_df = clean(stream_table(spark, data_dir, "ae_returns")).select(
        "*", figure("attendances")
    )
    admissions_df = deduplicate_stream(
        fact_admissions(cleaned_df, "row_id", "attendances")
    )
    run_stream(
        admissions_df, warehouse, LIVE_FACT_ADMISSIONS, release_admissions, every
    )
    return warehouse.read(LIVE_FACT_ADMISSIONS)
