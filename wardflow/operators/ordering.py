"""Ordered window calculations over groups of any size.

A regular window sorts each group in a single task. These operators range-partition the rows, compute
within each partition, and propagate one summary row per partition across the boundaries. ``order`` must
uniquely identify each row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join
from wardflow.sources.scratch import materialize


def with_running_sums(
    df: DataFrame,
    group_key: Sequence[str],
    order: Sequence[Column | str],
    *columns: str,
) -> DataFrame:
    """For each column add ``<column>_before``, its sum over the group's preceding rows, and ``<column>_total``."""
    partitioned_df = _partition_by_range(df, group_key, order)
    partition_key = [*group_key, "_slice"]
    group_window = Window.partitionBy(*group_key).orderBy("_slice")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    offsets_df = (
        partitioned_df.groupBy(*partition_key)
        .agg(*(F.sum(column).alias(column) for column in columns))
        .select(
            *partition_key,
            *(
                (F.sum(column).over(group_window) - F.col(column)).alias(
                    f"{column}_before"
                )
                for column in columns
            ),
            *(
                F.sum(column).over(total_window).alias(f"{column}_total")
                for column in columns
            ),
        )
    )
    prefix_sums = {
        f"{c}_before": F.col(f"{c}_before") + F.sum(c).over(running_window) - F.col(c)
        for c in columns
    }
    return (
        lookup_join(partitioned_df, offsets_df, partition_key)
        .withColumns(prefix_sums)
        .drop("_slice")
    )


def with_row_number(
    df: DataFrame,
    group_key: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the 1-based row number within each group."""
    counted_df = with_running_sums(
        df.withColumns({"_all": F.lit(0), "_rows": F.lit(1)}),
        group_key or ["_all"],
        order,
        "_rows",
    )
    return counted_df.selectExpr(*df.columns, f"_rows_before + 1 AS {output_column}")


def with_previous_row(
    df: DataFrame, group_key: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row."""
    partitioned_df = _partition_by_range(df, group_key, order)
    partition_key = [*group_key, "_slice"]
    row_struct = F.struct(*columns)
    boundary_df = (
        partitioned_df.groupBy(*partition_key)
        .agg(F.max_by(row_struct, F.struct(*order)).alias("_last"))
        .select(
            *partition_key,
            F.lag("_last")
            .over(Window.partitionBy(*group_key).orderBy("_slice"))
            .alias("_carried"),
        )
    )
    previous = F.coalesce(
        F.lag(row_struct).over(Window.partitionBy(*partition_key).orderBy(*order)),
        "_carried",
    )
    return (
        lookup_join(partitioned_df, boundary_df, partition_key)
        .withColumn("previous", previous)
        .drop("_slice", "_carried")
    )


def _partition_by_range(
    df: DataFrame, group_key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give every consumer the same partition boundaries.
    return materialize(
        df.repartitionByRange(*group_key, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
