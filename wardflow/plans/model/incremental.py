"""Load newly landed rows into the marts incrementally, without a full rebuild.

A ledger tracks every row loaded into the marts and its number of copies. An increment is all input not yet in
the ledger, regardless of ``landed_at``. New rows can affect existing ones: a provider that becomes active has its
full history backfilled into the fact tables, and one whose attendances fall back to zero has its history deleted.
The provider summary, stored alongside the marts, is used to identify those providers.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.partitioning import (
    cluster_by_month,
    month_partition_filter,
    count_rows_by_month,
)
from wardflow.plans.model.marts import (
    DIM_ORG,
    FACT_ADMISSIONS,
    FACT_BUILDERS,
    MARTS,
    dim_org,
    fact_admissions,
    merge_provider_summaries,
    publish_latest_month,
    summarize_providers,
    write_marts,
)
from wardflow.plans.model.staging import read_cleaned
from wardflow.reporting import log
from wardflow.schema import ATTENDANCE_KINDS, RETURN_KEY
from wardflow.session import run_concurrently
from wardflow.sources.manifest import Batch
from wardflow.sources.scratch import materialize, materialize_and_aggregate
from wardflow.sources.warehouse import Warehouse

PROVIDERS = "increment_providers"
CHANGES = "increment_changes"
LEDGER = "increment_ledger"

DEFAULT_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Increments are numbered batches from this source. Each is committed to the ledger before any other table.
_SOURCE = "increment"
_RELEASE_KEY = ["release_id", "landed_at"]
_ROW_KEY = [*_RELEASE_KEY, "row_id"]

_ACTIVITY_CHANGED = "is_active != was_active"
_MAX_COPIES_PER_CHUNK = 10_000


def run_full_build(cleaned_df: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the marts and the ledger. The provider summary's batch marker is cleared first and committed last."""
    batch = Batch(_SOURCE, (warehouse.last_batch(LEDGER, _SOURCE) or 0) + 1)
    providers_df = warehouse.store(PROVIDERS, summarize_providers(cleaned_df))
    entries_df = cleaned_df.groupBy(*_ROW_KEY).agg(F.count("*").alias("copies"))
    warehouse.replace(
        LEDGER, entries_df.withColumn("increment", F.lit(batch.number)), batch=batch
    )
    write_marts(cleaned_df, providers_df, warehouse, batch=batch)
    warehouse.note(PROVIDERS, batch)


def filter_changed_releases(
    cleaned_df: DataFrame, ledger_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter the input and the ledger to the releases whose row count or checksum differs between them."""
    differs = F.expr(
        "sum(copies) != 0 OR sum(copies * decimal(hash(row_id))) != 0 AS differs"
    )
    changed_releases = LookupTable(
        _union_signed_counts(cleaned_df, ledger_df)
        .groupBy(*_RELEASE_KEY)
        .agg(differs)
        .where("differs")
        .drop("differs")
    )
    return changed_releases.join(cleaned_df, "left_semi"), changed_releases.join(
        ledger_df, "left_semi"
    )


def find_unapplied_rows(cleaned_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the non-zero differences in ``copies`` (input minus ledger) per row key."""
    return (
        _union_signed_counts(cleaned_df, ledger_df)
        .groupBy(*_ROW_KEY)
        .agg(F.sum("copies").alias("copies"))
        .where("copies != 0")
    )


def finish_increment(
    cleaned_df: DataFrame, warehouse: Warehouse, candidates_df: DataFrame | None = None
) -> None:
    """Apply the latest increment so that the marts match a full build from the rows in the ledger.

    Each table is written only after the tables derived from its previous state, and batch writes are
    idempotent, so a run interrupted at any point can be resumed by rerunning it.

    The run that recorded the increment passes the ``candidates_df`` it was derived from, and its input matches the
    ledger exactly. A resumed run omits ``candidates_df`` and must select the ledger's rows from a newer input.
    """
    batch = Batch(_SOURCE, warehouse.last_batch(LEDGER, _SOURCE))
    ledger_df = warehouse.read(LEDGER)
    if warehouse.last_batch(PROVIDERS, _SOURCE) == batch.number:
        return
    entries_df = ledger_df.where(F.col("increment") == batch.number)
    is_resumed = candidates_df is None
    if is_resumed:
        candidates_df = LookupTable(entries_df.select(_RELEASE_KEY).distinct()).join(
            cleaned_df, "left_semi"
        )
    new_rows_df = materialize(_replicate_by_ledger(candidates_df, entries_df))
    previous_summary_df = warehouse.read(PROVIDERS)
    incoming_summary_df = materialize(summarize_providers(new_rows_df))
    merged_summary_df, activity_lookup, new_months = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            merge_provider_summaries(
                previous_summary_df.unionByName(incoming_summary_df)
            )
        ),
        lambda: LookupTable(
            _compute_activity_changes(previous_summary_df, incoming_summary_df),
            ["org_code"],
        ),
        lambda: count_rows_by_month(new_rows_df),
    )
    changed_providers = LookupTable(
        activity_lookup.table.where(_ACTIVITY_CHANGED), ["org_code"]
    )

    affected_df, months_with_deletes = activity_lookup.join(new_rows_df), []
    if not changed_providers.is_empty:
        history_df = materialize(
            _replicate_by_ledger(changed_providers.join(cleaned_df), ledger_df)
            if is_resumed
            else changed_providers.join(cleaned_df)
        )
        # The history of a provider whose active status changed already includes its new rows.
        affected_df = affected_df.where(
            f"({_ACTIVITY_CHANGED}) IS NOT TRUE"
        ).unionByName(history_df)
        months_with_deletes = count_rows_by_month(history_df.where("NOT is_active"))
    inserts_df = affected_df.where("is_active")
    existing_df = activity_lookup.join(
        warehouse.read(FACT_ADMISSIONS).where(
            month_partition_filter([*new_months, *months_with_deletes])
        )
    )
    warehouse.replace(
        CHANGES,
        _compute_fact_changes(
            existing_df, fact_admissions(inserts_df, "is_active", "was_active")
        ),
        batch=batch,
    )
    clustered_df = cluster_by_month(inserts_df, len(ATTENDANCE_KINDS))

    def update_fact(fact_table: str) -> None:
        fact_df = FACT_BUILDERS[fact_table](clustered_df)
        if months_with_deletes:
            retained_df = changed_providers.join(
                warehouse.read(fact_table).where(
                    month_partition_filter(months_with_deletes)
                ),
                "left_anti",
            )
            fact_df = cluster_by_month(retained_df, fan_out=1).unionByName(fact_df)
        warehouse.replace_months(fact_table, fact_df, months_with_deletes, batch=batch)

    update_tasks = [partial(update_fact, fact_table) for fact_table in FACT_BUILDERS]
    run_concurrently(
        warehouse.spark,
        *update_tasks,
        lambda: warehouse.replace(DIM_ORG, dim_org(merged_summary_df), batch=batch),
    )
    publish_latest_month(warehouse)
    warehouse.replace(PROVIDERS, merged_summary_df, batch=batch)


def _union_signed_counts(cleaned_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    return cleaned_df.selectExpr(*_ROW_KEY, "1L AS copies").unionByName(
        ledger_df.selectExpr(*_ROW_KEY, "-copies AS copies")
    )


def _replicate_by_ledger(df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Replicate each distinct row by its ledger count. Large counts are split across tasks to avoid skew."""
    remaining_copies = F.expr(
        f"explode(sequence(copies, 1L, -{_MAX_COPIES_PER_CHUNK}L)) AS to_go"
    )
    chunks_df = (
        lookup_join(df.distinct(), entries_df, _ROW_KEY)
        .select("*", remaining_copies)
        .hint("rebalance")
    )
    copy_index = F.expr(f"explode(sequence(1L, least(to_go, {_MAX_COPIES_PER_CHUNK})))")
    return chunks_df.select("*", copy_index).select(df.columns)


def _can_run_incrementally(cleaned_df: DataFrame, warehouse: Warehouse) -> bool:
    """Return False if a batch marker is missing, as after a non-incremental build, or the ``row_id`` type changed."""
    if any(
        warehouse.last_batch(table, _SOURCE) is None for table in (*MARTS, PROVIDERS)
    ):
        return False
    return (
        warehouse.read(LEDGER).select("row_id").dtypes
        == cleaned_df.select("row_id").dtypes
    )


def _compute_activity_changes(
    previous_summary_df: DataFrame, incoming_summary_df: DataFrame
) -> DataFrame:
    """Compute ``is_active`` and ``was_active`` for providers with new rows. The latter is null for new providers."""
    previous_totals_df = previous_summary_df.selectExpr(
        "org_code", "attendances AS earlier"
    )
    return incoming_summary_df.join(previous_totals_df, "org_code", "left").selectExpr(
        "org_code",
        "attendances + coalesce(earlier, 0) > 0 AS is_active",
        "earlier > 0 AS was_active",
    )


def _compute_fact_changes(existing_df: DataFrame, inserts_df: DataFrame) -> DataFrame:
    """Return the providers and months whose admissions fact row count changes.

    Both inputs must include the columns from ``_compute_activity_changes``.
    """
    combined_df = existing_df.withColumn("is_old", F.lit(True)).unionByName(
        inserts_df.withColumn("is_old", F.lit(False))
    )
    return (
        combined_df.groupBy(*RETURN_KEY)
        .agg(
            F.expr("count_if(is_old) AS rows_before"),
            F.expr("count_if(is_active) AS rows_after"),
            F.expr(
                "sum(total_emergency_admissions) FILTER (WHERE is_active) AS admissions_after"
            ),
            F.expr(
                f"if(bool_or({_ACTIVITY_CHANGED}), 'activity_changed', 'new_rows') AS cause"
            ),
        )
        .where("rows_before != rows_after")
    )


def refresh_marts_incrementally(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load new rows into the marts and return the changes made by the latest increment.

    The first run builds the marts from the rows landed before ``cutoff`` and loads the rest as an increment.
    If previously loaded rows are missing from the input, the marts are fully rebuilt.
    """
    cleaned_df = read_cleaned(spark, data_dir, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)
    if not _can_run_incrementally(cleaned_df, warehouse):
        run_full_build(
            (
                cleaned_df
                if warehouse.exists(CHANGES)
                else cleaned_df.where(F.col("landed_at") < cutoff)
            ),
            warehouse,
        )
        # Only rows excluded from this build can be new, and none of them are in the ledger.
        is_excluded = (F.col("landed_at") >= cutoff) | F.col("landed_at").isNull()
        candidates_df = (
            cleaned_df.limit(0)
            if warehouse.exists(CHANGES)
            else cleaned_df.where(is_excluded)
        )
        ledger_df = warehouse.read(LEDGER).limit(0)
    else:
        # Resume any interrupted increment with its original rows, ignoring anything that has landed since.
        finish_increment(cleaned_df, warehouse)
        candidates_df, ledger_df = filter_changed_releases(
            cleaned_df, warehouse.read(LEDGER)
        )

    candidates_df = materialize(candidates_df)
    entries_df, min_delta = materialize_and_aggregate(
        find_unapplied_rows(candidates_df, ledger_df), F.min("copies")
    )
    if min_delta is not None and min_delta < 0:
        log.warning("Rows have gone from the input, so the marts are built afresh.")
        run_full_build(cleaned_df, warehouse)
    elif min_delta is not None:
        batch = Batch(_SOURCE, warehouse.last_batch(LEDGER, _SOURCE) + 1)
        warehouse.append(
            LEDGER, entries_df.withColumn("increment", F.lit(batch.number)), batch=batch
        )
        finish_increment(cleaned_df, warehouse, candidates_df)
    if warehouse.exists(CHANGES):
        return warehouse.read(CHANGES)
    empty_df = fact_admissions(cleaned_df.limit(0)).selectExpr(
        "*", "true AS is_active", "true AS was_active"
    )
    return _compute_fact_changes(empty_df, empty_df)
