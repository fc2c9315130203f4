"""Arrival and duplicate monitoring. Counts are kept in Spark's state store; each batch upserts the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.periods import parse_period_label, utc_date
from wardflow.operators.partitioning import (
    cluster_by_month,
    month_partition_filter,
    count_rows_by_month,
)
from wardflow.operators.versions import upsert
from wardflow.plans.model.staging import (
    clean,
    filter_dated_rows,
    is_staged,
    is_total_row,
)
from wardflow.schema import MEASURES, RETURN_KEY
from wardflow.sources.manifest import Batch
from wardflow.sources.tables import stream_table
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.runner import deduplicate_stream, run_stream

ARRIVALS = "live_arrivals"
DUPLICATE_ALERTS = "live_duplicate_alerts"


def weekly_arrivals(raw_df: DataFrame) -> DataFrame:
    """Count landed, dated, late and unusable rows by feed and UTC week.

    A return is late if it lands after the end of the calendar month following its reporting month.
    """
    period = F.when(is_staged(), parse_period_label(F.col("period_label")))
    arrivals_df = raw_df.select(
        "row_id",
        "feed_id",
        utc_date("landed_at").alias("landed_on"),
        period.alias("period_date"),
        is_total_row().alias("is_total"),
    )
    return (
        deduplicate_stream(arrivals_df)
        .groupBy("feed_id", F.trunc("landed_on", "week").alias("week_start"))
        .agg(
            F.expr("count(*) AS rows_landed"),
            F.expr("count(period_date) AS dated_rows"),
            F.expr("count_if(landed_on >= add_months(period_date, 2)) AS late_rows"),
            F.expr(
                "count_if(period_date IS NULL AND is_total IS NOT TRUE) AS unusable_rows"
            ),
        )
    )


def build_duplicate_alerts(raw_df: DataFrame) -> DataFrame:
    """Find provider-months with multiple versions and flag those with conflicting measures."""
    # Counts are much smaller as strings than as bigints, and two encoded strings match only if all measures match.
    encoded_measures = F.concat_ws(
        ",", *(F.coalesce(F.hex(measure), F.lit("")) for measure in MEASURES)
    )
    returns_df = filter_dated_rows(clean(raw_df)).select(
        "row_id", *RETURN_KEY, "landed_at", encoded_measures.alias("figures")
    )
    return (
        deduplicate_stream(returns_df)
        # Rows are shuffled in this key order. A month's rows have similar timestamps and compress better together.
        .groupBy("period_date", "org_code")
        .agg(
            F.count("*").alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            # All versions match if min equals max, so the state per key has a fixed size.
            (F.min("figures") != F.max("figures")).alias("conflicting"),
        )
        .where("versions > 1")
        .select(
            *RETURN_KEY, "versions", "first_landed_at", "last_landed_at", "conflicting"
        )
    )


def _upsert_stream(
    changes_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key_columns: list[str],
    every: str | None,
) -> DataFrame:
    """Upsert each batch of ``changes_df`` into ``table``, rewriting only the affected month partitions."""

    def upsert_batch(batch_df: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
        months = count_rows_by_month(batch_df)
        existing_df = warehouse.read(table, or_empty=batch_df).where(
            month_partition_filter(months)
        )
        warehouse.replace_months(
            table,
            cluster_by_month(upsert(existing_df, batch_df, key_columns)),
            months,
            batch=batch,
        )

    run_stream(changes_df, warehouse, table, upsert_batch, every)
    return warehouse.read(table)


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Incrementally update ``live_arrivals`` to help detect feeds with missing, late or invalid data.

    Returns one row per feed and landing week. Retried loads are not double-counted.
    """
    arrivals_df = weekly_arrivals(stream_table(spark, data_dir, "ae_returns"))
    # Partition each week by the month in which it starts.
    changes_df = arrivals_df.withColumn("period_date", F.trunc("week_start", "month"))
    result_df = _upsert_stream(
        changes_df,
        warehouse or Warehouse.scratch(spark),
        ARRIVALS,
        ["feed_id", "week_start"],
        every,
    )
    return result_df.drop("period_date")


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Write an alert to ``live_duplicate_alerts`` as soon as a second version of a return arrives.

    Returns one row per provider and month, updated by later versions. Retried loads do not trigger alerts.
    """
    alerts_df = build_duplicate_alerts(stream_table(spark, data_dir, "ae_returns"))
    return _upsert_stream(
        alerts_df,
        warehouse or Warehouse.scratch(spark),
        DUPLICATE_ALERTS,
        list(RETURN_KEY),
        every,
    )
