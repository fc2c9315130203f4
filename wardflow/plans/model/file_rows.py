"""Build staging rows directly from landed files, for jobs that process files on arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.plans.ingest.load import build_quarantine_query
from wardflow.plans.ingest.records import parse_records
from wardflow.plans.model.staging import (
    conform_to_staging_schema,
    has_invalid_period,
    is_total_row,
)
from wardflow.sources.warehouse import Warehouse


def clean_records(files_df: DataFrame, *, require_period: bool = False) -> DataFrame:
    """Parse and clean files in one pass. Total rows and rows without a code are dropped.

    Rows to quarantine have a non-null ``reason``: a loader rejection reason, ``bad_period`` or, with
    ``require_period``, ``undated``.
    """
    records_df = parse_records(files_df).where(
        F.col("reason").isNotNull() | ~is_total_row()
    )
    reason = F.coalesce(
        "reason",
        F.when(has_invalid_period(), "bad_period"),
        F.when(F.col("period_label").isNull() & F.lit(require_period), "undated"),
    )
    line = F.coalesce("line", F.when(has_invalid_period(), F.col("period_label")))
    return conform_to_staging_schema(
        records_df.withColumns({"reason": reason, "line": line})
    )


def publish_accepted_and_quarantined(
    warehouse: Warehouse, records_table: str, accepted_view: str, quarantine_view: str
) -> None:
    """Define views over the accepted and quarantined rows in a table of ``clean_records`` output."""
    warehouse.define_view(
        accepted_view,
        f"SELECT * EXCEPT (reason, line) FROM {{{records_table}}} WHERE reason IS NULL",
    )
    warehouse.define_view(quarantine_view, build_quarantine_query(records_table))
