"""Two strategies for handling revisions: upsert by provider and month, or replace a whole monthly release.

Both tables are partitioned by month, and each run overwrites only the partitions affected by its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import sum_measures
from wardflow.operators.joins import LookupTable
from wardflow.operators.partitioning import (
    MonthSizes,
    RowsPerMonth,
    find_hot_buckets,
    month_partition_filter,
    compute_month_sizes,
    count_rows_by_month,
    reduce_by_month,
)
from wardflow.operators.versions import get_latest_records
from wardflow.plans.ingest.load import read_landed_files
from wardflow.plans.model.file_rows import (
    clean_records,
    publish_accepted_and_quarantined,
)
from wardflow.plans.model.monthly import figure, get_latest_returns
from wardflow.plans.model.staging import read_cleaned, filter_dated_rows
from wardflow.schema import MEASURES, RETURN_KEY
from wardflow.session import run_concurrently
from wardflow.sources.manifest import Batch
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

MERGED_RETURNS = "merged_returns"
MERGE_RECORDS = "merge_records"
MERGE_INCOMING = "merge_incoming"
MERGE_QUARANTINE = "merge_quarantine"
CURRENT_RELEASES = "current_release_rows"

_MERGES = "merges"
_CONTENT_COLUMNS = ("parent_org", "org_name", *MEASURES)
_FEED_MONTH_KEY = ["feed_id", "period_date"]


def seed_returns(cleaned: DataFrame, sizes: MonthSizes | None = None) -> DataFrame:
    """Build the initial merge target: the latest version of each return, clustered by month, with null file lineage."""
    null_lineage = ["bigint(NULL) AS file_id", "bigint(NULL) AS line_no"]
    returns = get_latest_returns(cleaned, *_CONTENT_COLUMNS, by_month=True, sizes=sizes)
    return returns.selectExpr(
        *RETURN_KEY,
        "'untouched' AS action",
        "0 AS merge_no",
        "landed_at",
        *_CONTENT_COLUMNS,
        *null_lineage,
    )


def merge_returns(
    stored: DataFrame,
    incoming: DataFrame,
    merge_no: int,
    sizes: MonthSizes | None = None,
) -> DataFrame:
    """Upsert the latest incoming row per key, updating a stored row only if the incoming one landed strictly later.

    The ``merge_no`` column records the last merge with an incoming row for the key, and ``action`` its outcome.
    Rerunning a merge with the same number is idempotent, including these columns. The result is clustered by month.
    """
    order_columns = ["landed_at", "file_id", "line_no"]
    payload_columns = ["landed_at", *_CONTENT_COLUMNS, "file_id", "line_no"]
    version = F.struct(*order_columns, *_CONTENT_COLUMNS)
    target = stored.select(*RETURN_KEY, "action", "merge_no", version.alias("old"))
    source = incoming.select(*RETURN_KEY, version.alias("new"))
    # Union instead of joining, so one shuffle deduplicates the source, matches the target and clusters for the write.
    target_aggregates = {name: F.max(name) for name in ("action", "merge_no", "old")}
    unioned = target.unionByName(source, allowMissingColumns=True)
    merged = reduce_by_month(
        unioned,
        RETURN_KEY,
        lambda df, key: get_latest_records(df, key, ["new"], **target_aggregates),
        sizes,
    )
    action_expr = f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new.landed_at > old.landed_at THEN 'updated'
             WHEN new IS NULL OR merge_no = {merge_no} THEN action
             ELSE 'stale' END AS action"""
    latest_version_expr = (
        "if(old IS NULL OR new.landed_at > old.landed_at, new, old) AS survivor"
    )
    merge_no_expr = f"if(new IS NULL, merge_no, {merge_no}) AS merge_no"
    resolved = merged.selectExpr(
        *RETURN_KEY, action_expr, merge_no_expr, latest_version_expr
    )
    return resolved.select(
        *RETURN_KEY,
        "action",
        "merge_no",
        *(f"survivor.{name}" for name in payload_columns),
    )


def _estimate_merge_sizes(
    stored_counts: RowsPerMonth, incoming_counts: RowsPerMonth, incoming: DataFrame
) -> MonthSizes:
    """Estimate the combined rows per month of a merge. Stored keys are unique, so only ``incoming`` can have hot keys."""
    row_counts = {
        month: count + stored_counts.get(month, 0)
        for month, count in incoming_counts.items()
    }
    return MonthSizes(
        row_counts, find_hot_buckets(incoming, RETURN_KEY, incoming_counts)
    )


def _assign_merge_number(incoming: DataFrame, warehouse: Warehouse) -> int:
    """Record and return the next merge number, or reuse the last one if the input files are unchanged."""
    file_hashes = incoming.select(
        F.xxhash64("file_id", "landed_at").alias("file")
    ).distinct()
    checksum = file_hashes.agg(F.bit_xor("file")).first()[0] or 0
    last_merge_no = warehouse.last_batch(_MERGES, "number") or 0
    if warehouse.last_batch(_MERGES, "files") == checksum:
        return last_merge_no
    warehouse.note(_MERGES, Batch("number", last_merge_no + 1))
    warehouse.note(_MERGES, Batch("files", checksum))
    return last_merge_no + 1


def upsert_landed_files(
    spark: SparkSession,
    data_dir: str | None,
    warehouse: Warehouse | None = None,
    *,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert landed files into ``merged_returns``, keeping the most recently landed row per provider and month.

    The first run seeds the table with the latest versions of the raw rows. Returns the whole table with this
    merge's ``action`` for each row: ``inserted``, ``updated``, ``stale`` or ``untouched``. Malformed and undated
    records go to ``merge_quarantine``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def seed_if_missing() -> RowsPerMonth | None:
        """Seed the table if missing and return the input row counts per month, an upper bound on the stored counts."""
        if warehouse.exists(MERGED_RETURNS):
            return None
        cleaned = read_cleaned(spark, data_dir, warehouse)
        sizes = compute_month_sizes(filter_dated_rows(cleaned), RETURN_KEY)
        warehouse.replace(MERGED_RETURNS, seed_returns(cleaned, sizes), by_month=True)
        return sizes.rows

    def load_incoming() -> tuple[DataFrame, RowsPerMonth, int]:
        warehouse.replace(
            MERGE_RECORDS,
            clean_records(
                read_landed_files(spark, data_dir, csv_folder), require_period=True
            ),
        )
        publish_accepted_and_quarantined(
            warehouse, MERGE_RECORDS, MERGE_INCOMING, MERGE_QUARANTINE
        )
        accepted = warehouse.read(MERGE_INCOMING)
        file_stats = materialize(
            accepted.groupBy("file_id", "landed_at", "period_date").agg(
                F.count("*").alias("lines")
            )
        )
        return (
            accepted,
            count_rows_by_month(file_stats, weight="lines"),
            _assign_merge_number(file_stats, warehouse),
        )

    seed_counts, (incoming, incoming_counts, merge_no) = run_concurrently(
        spark, seed_if_missing, load_incoming
    )
    stored = warehouse.read(MERGED_RETURNS).where(
        month_partition_filter(incoming_counts)
    )
    sizes = _estimate_merge_sizes(
        count_rows_by_month(stored) if seed_counts is None else seed_counts,
        incoming_counts,
        incoming,
    )
    merged = merge_returns(stored, incoming, merge_no, sizes)
    warehouse.replace_months(MERGED_RETURNS, merged, incoming_counts)
    action = F.expr(f"if(merge_no = {merge_no}, action, 'untouched')")
    return (
        warehouse.read(MERGED_RETURNS)
        .withColumn("action", action)
        .drop("merge_no", "file_id", "line_no")
    )


def winning_releases(df: DataFrame) -> DataFrame:
    """Return the most recently landed release (``winner``) and the number of ``releases`` per feed and month."""
    releases = df.groupBy(*_FEED_MONTH_KEY, "release_id").agg(
        F.max("landed_at").alias("landed_at")
    )
    latest_releases = get_latest_records(
        releases, _FEED_MONTH_KEY, ["landed_at", "release_id"], releases=F.count("*")
    )
    return latest_releases.selectExpr(
        *_FEED_MONTH_KEY, "release_id AS winner", "releases"
    )


def summarize_replacements(
    latest_releases: DataFrame, current: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Count rows kept, rows replaced and providers withdrawn per feed and month. Only ``superseded`` may have duplicates."""
    key = [*_FEED_MONTH_KEY, "org_code"]
    unioned = current.select(*key, figure("admissions")).unionByName(
        superseded.select(*key, "row_id").distinct(), allowMissingColumns=True
    )
    return (
        unioned.groupBy(*key)
        .agg(
            F.count("admissions").alias("rows_kept"),
            F.count("row_id").alias("rows_replaced"),
            *sum_measures("admissions"),
        )
        .groupBy(*_FEED_MONTH_KEY)
        .agg(
            *sum_measures("rows_kept", "rows_replaced", "admissions"),
            F.expr("count_if(rows_kept = 0) AS withdrawn"),
        )
        .join(latest_releases, _FEED_MONTH_KEY)
        .selectExpr(
            *_FEED_MONTH_KEY,
            "winner AS release_id",
            "releases",
            "rows_kept",
            "rows_replaced",
            "withdrawn AS providers_withdrawn",
            "admissions",
        )
    )


def apply_releases(cleaned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the latest of the incoming and stored releases per feed and month, and summarize the affected months."""
    candidates = filter_dated_rows(cleaned)
    months = []
    partition_filter = F.lit(True)
    if warehouse.exists(CURRENT_RELEASES):
        months = count_rows_by_month(candidates)
        partition_filter = month_partition_filter(months)
        candidates = candidates.unionByName(
            warehouse.read(CURRENT_RELEASES).where(partition_filter)
        )
    latest_releases = materialize(winning_releases(candidates))
    # Only months with multiple releases need a lookup. Omitting the rest keeps it broadcastable at much larger scale.
    joined = LookupTable(latest_releases.where("releases > 1"), _FEED_MONTH_KEY).join(
        candidates, "left"
    )
    latest_rows = joined.where(
        "release_id = if(releases IS NULL, release_id, winner)"
    ).select(*candidates.columns)
    deduplicated = reduce_by_month(latest_rows, ["row_id"], lambda df, _: df.distinct())
    warehouse.replace_months(CURRENT_RELEASES, deduplicated, months)
    stored = warehouse.read(CURRENT_RELEASES).where(partition_filter)
    return summarize_replacements(
        latest_releases, stored, joined.where("release_id != winner")
    )


def replace_revised_months(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep only the most recently landed release per feed and month in ``current_release_rows``.

    Unlike an upsert, this also deletes providers that a revision omits. Returns one row per affected feed and
    month, with counts of rows kept, rows replaced and providers withdrawn.
    """
    return apply_releases(
        read_cleaned(spark, data_dir, warehouse), warehouse or Warehouse.scratch(spark)
    )
