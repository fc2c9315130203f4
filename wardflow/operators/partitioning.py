"""Partitioning strategies for distributing rows across tasks."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from math import ceil, inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key for the maximum rows a task should hold in memory. Adaptive query execution sizes tasks by
# compressed shuffle bytes, a poor proxy for memory use when rows are wide or fan out after the shuffle.
TASK_ROW_LIMIT_KEY = "spark.wardflow.maxRowsPerTask"
_DEFAULT_TASK_ROW_LIMIT = 1_000_000

# The month as a non-null integer key. Null dates map to a sentinel that sorts before every date.
_NULL_MONTH_SENTINEL = -999999999
_MONTH_KEY_SQL = f"coalesce(unix_date(period_date), {_NULL_MONTH_SENTINEL})"
_TASK_COLUMN = "_task"
# Hash buckets per month for detecting hot keys. Counting rows per bucket is far cheaper than counting per key.
_NUM_BUCKETS = 256
# A task holds each row twice: once for the aggregation and once for the write.
_REDUCE_FAN_OUT = 2

RowsPerMonth = dict[date | None, int]


class MonthSizes(NamedTuple):
    """An upper bound on ``rows`` per month, and the ``hot`` key buckets that each exceed the task row limit."""

    rows: RowsPerMonth
    hot: list[int]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing. A large scan isn't shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def cluster_by_key(
    df: DataFrame, key: str, row_count: int, fan_out: int = 1
) -> DataFrame:
    """Repartition by ``key`` into enough partitions for ``row_count * fan_out`` rows, given the task row limit."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, ceil(row_count * fan_out / _get_task_row_limit(df))), key
    )


def cluster_by_month(df: DataFrame, fan_out: int | None = None) -> DataFrame:
    """Repartition for a month-partitioned write, splitting large months and merging small ones for even file sizes.

    The write sorts all of a task's rows. If ``fan_out`` (rows written per input row) is given, rows are first
    counted per month and partitions are sized by row count instead of shuffle bytes.
    """
    if fan_out is None:
        return df.hint("rebalance", "period_date")
    rows_per_month = {
        month: count * fan_out
        for month, count in df.groupBy(F.expr(_MONTH_KEY_SQL)).count().collect()
    }
    # Hash the input partition id too: it separates even exact duplicates and is stable across task retries.
    return _repartition_by_month(
        df, rows_per_month, F.xxhash64("org_code", F.spark_partition_id())
    ).drop(_TASK_COLUMN)


def compute_month_sizes(df: DataFrame, key: Sequence[str]) -> MonthSizes:
    """Count rows per month and find the hot buckets of ``key`` in a single pass."""
    month_stats = (
        df.groupBy("period_date", _key_bucket(key).alias("bucket"))
        .count()
        .groupBy("period_date")
        .agg(
            F.sum("count"),
            F.collect_list(
                F.when(F.col("count") > _get_task_row_limit(df), F.col("bucket"))
            ),
        )
        .collect()
    )
    hot_buckets = [bucket for _, _, buckets in month_stats for bucket in buckets]
    return MonthSizes({month: count for month, count, _ in month_stats}, hot_buckets)


def find_hot_buckets(
    df: DataFrame, key: Sequence[str], rows_per_month: RowsPerMonth
) -> list[int]:
    """Return the hot buckets of ``key``. Only months over the task row limit can have any, so the rest are skipped."""
    row_limit = _get_task_row_limit(df)
    large_months = [
        month for month, count in rows_per_month.items() if count > row_limit
    ]
    return (
        compute_month_sizes(df.where(month_partition_filter(large_months)), key).hot
        if large_months
        else []
    )


def reduce_by_month(
    df: DataFrame,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    month_sizes: MonthSizes | None = None,
) -> DataFrame:
    """Apply ``reduce_fn(df, key)`` and cluster by month in the same shuffle. Suits wide rows with mostly unique keys.

    ``reduce_fn`` must group by at least the given columns, preserve the schema, and be idempotent.
    Keys that exceed the task row limit are pre-aggregated map-side.
    If given, ``month_sizes`` must cover every month in ``df``; otherwise it is computed first.
    """
    rows_per_month, hot_buckets = month_sizes or compute_month_sizes(df, key)
    key, bucket = _prepend_month_column(key), _key_bucket(key)
    if hot_buckets:
        df = df.where(~bucket.isin(hot_buckets)).unionByName(
            reduce_fn(df.where(bucket.isin(hot_buckets)), key)
        )
    weighted_counts = {
        _to_month_key(month): count * _REDUCE_FAN_OUT
        for month, count in rows_per_month.items()
    }
    return reduce_fn(
        _repartition_by_month(df, weighted_counts, F.xxhash64(*key)),
        [*key, _TASK_COLUMN],
    ).drop(_TASK_COLUMN)


def count_rows_by_month(df: DataFrame, weight: str = "1") -> RowsPerMonth:
    """Return the row count of each month in ``df``, weighting each row by the SQL expression ``weight``.

    The result has one entry per month, so it is safe to collect at any input size.
    """
    return dict(df.groupBy("period_date").agg(F.expr(f"sum({weight})")).collect())


def month_partition_filter(months: Collection[date | None]) -> Column:
    """Build a ``period_date`` filter for ``months`` that allows partition pruning. ``None`` matches null dates."""
    date_literals = ", ".join(f"DATE '{month}'" for month in months if month)
    return F.expr(
        f"coalesce(period_date IN ({date_literals or 'NULL'}), period_date IS NULL AND {None in months})"
    )


def _prepend_month_column(key: Sequence[str]) -> list[str]:
    # Put the month first so that the write can reuse the aggregation's sort order.
    return list(dict.fromkeys(["period_date", *key]))


def _key_bucket(key: Sequence[str]) -> Column:
    return F.expr(_MONTH_KEY_SQL).cast("bigint") * _NUM_BUCKETS + F.pmod(
        F.xxhash64(*_prepend_month_column(key)), F.lit(_NUM_BUCKETS)
    )


def _to_month_key(month: date | None) -> int:
    """Return the value that ``_MONTH_KEY_SQL`` evaluates to for ``month``."""
    return (month - date(1970, 1, 1)).days if month else _NULL_MONTH_SENTINEL


def _repartition_by_month(
    df: DataFrame, rows_per_month: dict[int, int], row_hash: Column
) -> DataFrame:
    """Add ``_TASK_COLUMN`` and repartition by it, merging small months and splitting large ones by ``row_hash``."""
    row_limit = _get_task_row_limit(df)
    target_rows = min(
        row_limit,
        sum(rows_per_month.values()) / df.sparkSession.sparkContext.defaultParallelism,
    )
    start_entries = []
    span_entries = []
    num_partitions = 0
    assigned_rows = inf
    for month, row_count in sorted(rows_per_month.items()) or [(0, 1)]:
        if assigned_rows + row_count > target_rows:
            first_partition = num_partitions
            num_partitions = num_partitions + ceil(row_count / row_limit)
            assigned_rows = 0
        assigned_rows += row_count
        start_entries.append(f"{month}, {first_partition}")
        span_entries.append(f"{month}, {num_partitions - first_partition}")
    start, span = (
        F.expr(f"map({', '.join(entries)})[{_MONTH_KEY_SQL}]")
        for entries in (start_entries, span_entries)
    )
    return df.withColumn(
        _TASK_COLUMN, (start + F.pmod(row_hash, span)).cast("int")
    ).repartitionById(num_partitions, F.col(_TASK_COLUMN))


def _get_task_row_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(TASK_ROW_LIMIT_KEY, str(_DEFAULT_TASK_ROW_LIMIT))
    )
