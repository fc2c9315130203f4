"""Shards of near-equal size, cut at sampled splitters. Only built-in expressions touch the records.

Records are ordered by a key. A size-weighted sample of keys cuts that order into ranges, whose sizes are then
counted exactly. Overfull ranges are sampled and cut again until none is left, and each shard takes the run of
ranges between two quantiles of the total size. The samples, and so all that is collected or sent to tasks,
number about ``6 / tolerance`` per shard, however many records there are. For many thousands of shards, widen it.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.columns import (
    array_literal,
    pack_rows,
    find_range_index,
    deterministic_uniform,
    unpack_rows,
)
from wardflow.sources.scratch import materialize_and_aggregate

# A record's place in the order is (key, tie). Ties lie strictly between these two, which so enclose a whole key.
_BEFORE, _AFTER = -1, 2**62
_SortKey = tuple[int, int]

# A range that is just full expects this many samples, so about one range in 400 comes out overfull by chance.
_SAMPLES_PER_FULL_RANGE = 6
# One task numbers a range's records. A range is also overfull if it has more than one in so many of all records.
_MIN_RANGES = 256


@dataclass(frozen=True)
class _Range:
    number: int
    size: int
    rows: int
    first_key: int | None = None
    has_one_key: bool = False


def text_size(text: Column | str = "text") -> Column:
    """The UTF-8 bytes of a text, plus one for the separator after it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def text_key(text: Column | str = "text") -> Column:
    """A key that orders texts at random and makes equal ones neighbours."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def assign_shards(
    records: DataFrame,
    shards: int,
    *,
    key: Column | None = None,
    size: Column | None = None,
    id_column: str = "doc_id",
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """``records`` with their ``size``, their ``shard`` from 0, and their ``slot`` in it, gapless from 0 in key order.

    ``key`` is a bigint, by default ``text_key``, and ``size`` defaults to ``text_size``. A shard differs from
    the mean size by at most ``tolerance`` of that mean, or by the largest record if that is more. Records with equal
    keys, by default equal texts, are neighbours. They also share a shard, unless together they overfill a range:
    such a hot key is cut up by ``id_column``.

    A null key sorts first, and a size that is null or below 1 counts as 1. Rows equal in key and id, null ids
    included, count as one large record but get a slot each. With few records, or none, some shards stay empty.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive.")
    placed = pack_rows(
        records,
        key=F.coalesce(
            (text_key() if key is None else key).cast("bigint"), F.lit(-(2**63))
        ),
        tie=F.shiftrightunsigned(F.xxhash64(id_column), 2),
        size=F.greatest(
            (text_size() if size is None else size).cast("bigint"), F.lit(1)
        ),
    )
    splitters, ranges = _compute_ranges(placed, tolerance / shards, seed)
    starts = array_literal(
        _compute_range_starts(ranges, len(splitters) + 1, shards),
        "struct<shard: int, slot: bigint>",
    )
    in_range = Window.partitionBy("range").orderBy("key", "tie")
    numbered = placed.withColumn("range", _range_index(splitters)).withColumns(
        {"start": F.get(starts, "range"), "earlier": F.row_number().over(in_range) - 1}
    )
    return unpack_rows(
        numbered,
        size=F.col("size"),
        shard=F.col("start.shard"),
        slot=F.expr("start.slot + earlier"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new ``folder``, as Parquet files in one subfolder per shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _compute_ranges(
    placed: DataFrame, full_share: float, seed: int
) -> tuple[list[_SortKey], list[_Range]]:
    """Splitters between which no range is overfull, and the ranges that hold records."""
    units, total_size, total_rows, largest, most_rows = materialize_and_aggregate(
        placed.groupBy("key", "tie").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        ),
        *(aggregate(name) for aggregate in (F.sum, F.max) for name in ("size", "rows")),
    )
    if not total_rows:
        return [], []
    full_size = full_share * total_size
    full_rows = max(total_rows / _MIN_RANGES, _MIN_RANGES)
    chance = _SAMPLES_PER_FULL_RANGE * F.greatest(
        F.col("size") / full_size, F.col("rows") / full_rows
    )

    splitters: list[_SortKey] = []
    overfull = {0: _Range(0, total_size, total_rows)}
    for attempt in count():
        samples = (
            units.where(
                deterministic_uniform(F.lit(seed), F.lit(attempt), "key", "tie")
                < chance
            )
            .select(_range_index(splitters).alias("range"), "key", "tie")
            .where(F.col("range").isin(list(overfull)))
            .collect()
        )
        splitters = sorted(
            {
                *splitters,
                *(
                    _choose_splitter(overfull[number], key, tie)
                    for number, key, tie in samples
                ),
            }
        )
        ranges = _compute_range_stats(units, splitters)
        overfull = {
            one.number: one
            for one in ranges
            if one.size > max(full_size, largest)
            or one.rows > max(full_rows, most_rows)
        }
        if not overfull:
            return splitters, ranges


def _choose_splitter(overfull: _Range, key: int, tie: int) -> _SortKey:
    """Where a sample cuts its range: between keys for as long as the range has several."""
    if overfull.has_one_key:
        return key, tie
    return key, _AFTER if key == overfull.first_key else _BEFORE


def _range_index(splitters: list[_SortKey]) -> Column:
    places = [{"key": key, "tie": tie} for key, tie in splitters]
    return find_range_index(
        F.struct("key", "tie"), places, "struct<key: bigint, tie: bigint>"
    )


def _compute_range_stats(units: DataFrame, splitters: list[_SortKey]) -> list[_Range]:
    by_range = units.withColumn("range", _range_index(splitters)).groupBy("range")
    totals = by_range.agg(
        F.sum("size"), F.sum("rows"), F.min("key"), F.min("key") == F.max("key")
    )
    return [_Range(*row) for row in sorted(totals.collect())]


def _compute_range_starts(
    ranges: list[_Range], range_count: int, shards: int
) -> list[dict[str, int] | None]:
    """The shard and first slot of each range. A range belongs to the quantile of the total size that has its middle."""
    starts: list[dict[str, int] | None] = [None] * range_count
    total = sum(one.size for one in ranges)
    before = 0
    slots = [0] * shards
    for one in ranges:
        shard = (2 * before + one.size) * shards // (2 * total)
        starts[one.number] = {"shard": shard, "slot": slots[shard]}
        before += one.size
        slots[shard] += one.rows
    return starts
