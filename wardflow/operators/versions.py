"""Deduplication and upserts that keep one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.partitioning import MonthSizes, reduce_by_month


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row by ``order`` (nulls first) for each ``key``, plus any ``aggregates`` over all its rows.

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless of skew.
    The entire row is shuffled, so select only the required columns first.
    """
    struct_columns = [
        *order,
        *(name for name in df.columns if name not in (*key, *order, *aggregates)),
    ]
    latest_record = F.expr(f"max(struct({', '.join(struct_columns)})) AS _newest")
    aggregated_df = df.groupBy(*key).agg(
        latest_record, *(expr.alias(name) for name, expr in aggregates.items())
    )
    output_columns = dict.fromkeys([*df.columns, *aggregates])
    return aggregated_df.selectExpr(
        *(
            f"_newest.{name}" if name in struct_columns else name
            for name in output_columns
        )
    )


def get_latest_records_by_month(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    month_sizes: MonthSizes | None = None,
) -> DataFrame:
    """Apply ``get_latest_records`` for a ``key`` that includes the month.

    The result is ready for a month-partitioned write without another shuffle.
    """
    return reduce_by_month(
        df,
        key,
        lambda versions_df, group_key: get_latest_records(
            versions_df, group_key, order
        ),
        month_sizes,
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``updates_df`` upserted. ``key`` must be unique and non-null in both."""
    return (
        target_df.join(updates_df, list(key), "left_anti")
        .select(*updates_df.columns)
        .unionByName(updates_df)
    )
