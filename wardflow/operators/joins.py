"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wardflow.sources.scratch import materialize_and_aggregate

# Session config key for the maximum in-memory size, in bytes, of a broadcast lookup table.
BROADCAST_LIMIT_KEY = "spark.wardflow.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A key is hot if it accounts for this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per join key, using null-safe equality.

    Adaptive query execution splits a skewed partition across tasks only when both sides come directly
    from a shuffle, which is not true of a table just aggregated by the join key. Comparing with
    ``<=>`` forces a shuffle on each side, so the skew join optimization can still apply.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


class LookupTable:
    """A lookup table with few rows per ``key`` (default: all columns), for joining to unaggregated data.

    These are the largest joins, so the table is materialized and measured instead of relying on optimizer
    estimates. A small table is broadcast to avoid shuffling the other side; otherwise hot keys are salted.
    """

    def __init__(self, lookup_df: DataFrame, key: Sequence[str] | None = None):
        self.key = list(key or lookup_df.columns)
        self.table, size_bytes = materialize_and_aggregate(
            lookup_df, F.sum(_estimate_row_bytes(lookup_df))
        )
        self.size_bytes: int = size_bytes or 0
        self.is_empty = size_bytes is None

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to this table. ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.size_bytes <= int(
            df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
        ):
            return lookup_join(df, F.broadcast(self.table), self.key, how)
        return self._salted_join(df, how)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        # Cast to string so that a key hashes the same even if it is an int on one side and a bigint on the other.
        key_hash = F.xxhash64(*(F.col(name).cast("string") for name in self.key))
        [hot_hashes] = (
            df.select(key_hash.alias("key"))
            .freqItems(["key"], _HOT_KEY_FRACTION)
            .first()
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = F.when(key_hash.isin(hot_hashes), 2 * num_partitions).otherwise(1)
        # Salt by input partition id: it separates even exact duplicates and is stable across task retries.
        salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return lookup_join(salted_df, replicated_df, [*self.key, "_salt"], how).drop(
            "_salt"
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the memory, in bytes, that each row takes in a hash table."""
    size_exprs = (_value_bytes_sql(field.name, field.dataType) for field in df.schema)
    return F.expr(f"{_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}")


def _value_bytes_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(f"{value_sql}.{field.name}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_sql}, 24L, (sum, item) -> sum + {_value_bytes_sql('item', data_type.elementType)}), 8)"
    return (
        f"coalesce(octet_length({value_sql}), 0) + 8"
        if isinstance(data_type, StringType | BinaryType)
        else "8"
    )
