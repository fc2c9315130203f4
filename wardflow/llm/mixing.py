"""Weighted source mixing, sharded by a hypergeometric splitting tree. Uses only built-in Spark expressions.

Each source forms a stream: its documents in random order, repeated once per epoch and truncated at its target size.
The stream is divided into equal-sized blocks, giving each source an exact block quota. A binary tree over the shards
splits these quotas, each leaf takes its own range of every source's permuted blocks, and the order within each shard
is randomised independently. Planning uses only document sizes, so the documents themselves are shuffled once.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.columns import (
    array_literal,
    pack_rows,
    deterministic_uniform,
    unpack_rows,
    word_count,
)
from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.ordering import with_row_number, with_running_sums
from wardflow.sources.scratch import materialize, materialize_and_aggregate

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

# Documents are mapped to blocks through cells, which are range buckets of the document hash (``rank``).
_CELLS_PER_BLOCK = 8
_RANK_BITS = 52


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are treated as having zero weight."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        records = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights_df = sources_df.sparkSession.range(1).select(
            F.inline(array_literal(records, "struct<source:string,weight:double>"))
        )
        return lookup_join(sources_df, weights_df, ["source"], "left")

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_row_number(
            sources_df, [], [F.col("source").asc_nulls_last()], "place"
        )
        cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return numbered_df.withColumn(
            "weight", F.get(array_literal(cycle, "double"), cycle_index)
        ).drop("place")

    return add_weights


class Mixture:
    """A mixture of ``docs`` that targets ``scale`` times their total size, allocated to sources by ``weights``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    A source's sampled size is within half a document of its target, and its documents' repeat counts differ by at
    most one. ``size`` defaults to the word count of ``text``. Sampling is deterministic given ``seed`` and the
    ``identity`` columns, regardless of row order or partitioning.

    Null is treated as a regular source. Null or negative sizes and weights count as 0, and sources with zero size or
    weight are excluded. Rows with the same ``identity`` and source are sampled together, as one larger document.
    Empty input produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        size: Column | None = None,
        identity: Sequence[str] = ("doc_id", "text"),
        scale: float = 1.0,
        max_epochs: int = 3,
        shards: int = 16,
        blocks_per_shard: int = 64,
        seed: int = 0,
    ):
        if min(scale, max_epochs, shards, blocks_per_shard) <= 0:
            raise ValueError(
                "scale, max_epochs, shards and blocks_per_shard must be positive."
            )
        self._seed = seed
        self._shards = shards
        self._max_epochs = max_epochs
        self._docs = pack_rows(
            docs,
            source=F.col("source").cast("string"),
            rank=F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), *identity), 64 - _RANK_BITS
            ),
            size=F.greatest(
                (word_count("text") if size is None else size).cast("bigint"), F.lit(0)
            ),
        )
        self._sizes = materialize(
            self._docs.groupBy("source", "rank").agg(F.sum("size").alias("size"))
        )
        sources_df = weights(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets_df, mix_size = _allocate_targets(sources_df, scale, max_epochs)
        self._block_size = max(mix_size / (shards * blocks_per_shard), 1.0)
        self.sources = LookupTable(
            targets_df.withColumn("quota", F.ceil(F.col("target") / self._block_size)),
            ["source"],
        )

    def draw(self, with_places: bool = True) -> DataFrame:
        """Return one row per sampled occurrence of a document. ``with_places`` adds ``epoch``, ``shard`` and ``order``.

        Rows are sorted by shard and order across partitions, so files are written in training order.
        """
        cell_lookup = LookupTable(
            lookup_join(self._cells(), self.block_shards(), ["source", "block"]),
            ["source", "cell"],
        )
        sampled_df = cell_lookup.join(
            self.sources.join(self._docs).withColumn("cell", _rank_cell())
        ).where("rank <= last_rank")
        # ``order`` is uniformly distributed, so each shard can be range-partitioned evenly without a sampling pass.
        tasks_per_shard = math.ceil(
            int(sampled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            / self._shards
        )
        shuffled_df = (
            sampled_df.select(
                "row",
                "epoch",
                "shard",
                deterministic_uniform("rank", "epoch").alias("order"),
            )
            .repartitionById(
                self._shards * tasks_per_shard,
                F.col("shard") * tasks_per_shard
                + (F.col("order") * tasks_per_shard).cast("int"),
            )
            .sortWithinPartitions("order")
        )
        return unpack_rows(
            shuffled_df,
            **{
                name: F.col(name) for name in ("epoch", "shard", "order") if with_places
            },
        )

    def block_shards(self) -> DataFrame:
        """Assign a ``shard`` to each ``(source, block)`` by mapping draws to a permutation of the source's blocks."""
        shard_quotas_df = split_quotas(
            self.sources.table.select("source", "quota"), self._shards, self._seed
        )
        permutation_window = Window.partitionBy("source").orderBy(
            F.xxhash64(F.lit(self._seed), "source", "draw"), "draw"
        )
        return _explode_draws(shard_quotas_df).select(
            "source",
            (F.row_number().over(permutation_window) - 1).alias("block"),
            "shard",
        )

    def _cells(self) -> DataFrame:
        """Return the ``block`` and inclusive ``last_rank`` cutoff for each sampled ``(source, cell, epoch)``."""
        streams_df = (
            self.sources.join(
                with_running_sums(self._sizes, ["source"], ["rank"], "size")
            )
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self._max_epochs - 1)))
            )
            .withColumns(
                {
                    "cell": _rank_cell(),
                    "middle": F.expr("epoch * source_size + size_before + size / 2"),
                }
            )
            .where("middle < target")
        )
        block = F.least(F.floor(F.min("middle") / self._block_size), F.max("quota") - 1)
        return streams_df.groupBy("source", "cell", "epoch").agg(
            block.alias("block"), F.max("rank").alias("last_rank")
        )


def split_quotas(quotas_df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split each ``(source, quota)`` across shards so that shard totals differ by at most one.

    Each output row assigns a ``shard`` a range of ``quota`` draws from one source, starting at ``first_draw``. Each
    tree node covers a range of shards, randomly permutes its draws, and fills the lower half of the range to capacity.
    This is sampling without replacement, so the per-source counts are multivariate hypergeometric.
    """
    total = quotas_df.agg(F.sum("quota")).first()[0] or 0
    nodes_df = quotas_df.where("quota > 0").selectExpr(
        "0 AS low", f"{shards} AS high", "source", "0L AS first_draw", "quota"
    )
    lower_capacity = F.expr(
        f"middle * {total}L DIV {shards} - low * {total}L DIV {shards}"
    )
    for level in range(math.ceil(math.log2(shards))):
        permutation_window = Window.partitionBy("low").orderBy(
            F.xxhash64(F.lit(seed), F.lit(level), "source", "draw"), "source"
        )
        nodes_df = (
            _explode_draws(nodes_df)
            .withColumn("middle", F.expr("int((low + high) DIV 2)"))
            .withColumn(
                "goes_lower", F.row_number().over(permutation_window) <= lower_capacity
            )
            .groupBy("low", "middle", "high", "source", "first_draw", "quota")
            .agg(F.count_if("goes_lower").alias("drawn"))
            .selectExpr(
                "source",
                """stack(2, low, middle, first_draw, drawn,
                            middle, high, first_draw + drawn, quota - drawn) AS (low, high, first_draw, quota)""",
            )
            .where("quota > 0")
        )
    return nodes_df.selectExpr("low AS shard", "source", "first_draw", "quota")


def _explode_draws(quotas_df: DataFrame) -> DataFrame:
    return quotas_df.withColumn(
        "draw", F.explode(F.expr("sequence(first_draw, first_draw + quota - 1)"))
    )


def _rank_cell() -> Column:
    return F.floor(
        F.col("rank") / float(2**_RANK_BITS) * F.col("quota") * _CELLS_PER_BLOCK
    )


def _allocate_targets(
    sources_df: DataFrame, scale: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return ``sources_df`` with a ``target`` size column, and the sum of the targets.

    Uses water-filling: the size per unit of weight increases until the uncapped sources absorb the remaining budget.
    """
    sources_df, total_size = materialize_and_aggregate(
        sources_df.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        ),
        F.sum("source_size"),
    )
    budget = scale * (total_size or 0)
    size_cap = F.col("source_size") * max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight >= size_cap
        totals_df = sources_df.agg(
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        capped_size, uncapped_weight = totals_df.first()
        next_size_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            targets_df = sources_df.withColumn(
                "target",
                F.least(size_cap.cast("double"), F.col("weight") * size_per_weight),
            )
            return targets_df, budget if uncapped_weight else capped_size or 0
        size_per_weight = next_size_per_weight
