"""Join-based Stupid Backoff scoring (Brants et al., "Large Language Models in Machine Translation", 2007).

The plan is relational: explode documents into n-grams, aggregate them into a hash-partitioned count table, join the
n-grams to that table, and sum the scores per document. Each task reads only a few partitions of the model.

One Spark row per n-gram would cost several times the n-gram itself, so n-grams are nested in arrays. Documents are
batched into blocks of a few megabytes, with one row per block and hash partition. Counts are pre-aggregated per block,
so even the most frequent n-gram has one entry per block, which avoids partition skew. N-grams are keyed by 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrays import (
    to_list_array,
    count_in_segments,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    run_offsets,
    segment_sums,
    unpack_lists,
)
from wardflow.llm.batches import slice_by_size, sanitize_text
from wardflow.llm.words import hash_strings, hash_windows, split_words
from wardflow.sources.scratch import (
    materialize_and_free_shuffles,
    materialize_and_aggregate,
)

# Partitions are assigned to tasks at random, so each task needs several to balance the load.
_MIN_PARTITIONS_PER_TASK = 2


@dataclass(frozen=True)
class StupidBackoff:
    """Scores each word using the longest observed n-gram that ends with it, up to ``order`` words long.

    The score is the n-gram's count divided by its context's count, multiplied by ``backoff`` for each word dropped from
    the context. An out-of-vocabulary word scores ``backoff`` divided by the number of words in the corpus.

    Each block holds about ``block_bytes`` of text, and each hash partition at most about ``partition_ngrams`` n-grams.
    Partitions are processed in ``waves`` sequential passes, so only one wave's shuffle data is on disk at a time. These
    three settings do not affect the scores.
    """

    order: int = 3
    backoff: float = 0.4
    block_bytes: int = 4 * 2**20
    partition_ngrams: int = 2**20
    waves: int = 4

    def score(
        self, docs_df: DataFrame, corpus_df: DataFrame | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, total ``log10_score``, ``perplexity`` and ``matches`` for each row.

        ``matches[n]`` is the number of words scored by an n-gram, and ``matches[0]`` is the number of unseen words.
        Counts come from all texts in ``corpus_df``. If it is omitted, scoring is leave-one-out over ``docs_df``: a
        row's own counts are excluded, but those of duplicate texts and duplicate rows are included.

        A null or empty text has no words, a score of 0 and a null perplexity. Ids are passed through, even if null, and
        other columns are ignored. With an empty corpus every word is unseen. Empty input produces empty output.
        """
        blocks_df, num_words = self._blocks(docs_df)
        corpus_blocks_df, num_corpus_words = (
            (blocks_df, num_words) if corpus_df is None else self._blocks(corpus_df)
        )
        num_tasks = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        required_partitions = math.ceil(
            max(num_words, num_corpus_words)
            * self.order
            / (self.partition_ngrams * self.waves)
        )
        partitions_per_wave = max(
            required_partitions, _MIN_PARTITIONS_PER_TASK * num_tasks
        )

        count_dfs = []
        for wave in range(self.waves):
            ngrams_df = self._explode(blocks_df, wave, partitions_per_wave)
            if corpus_df is None:
                # Prune singleton n-grams, since their leave-one-out count is always zero.
                count_table_df = _build_count_table(ngrams_df, min_count=2)
            else:
                count_table_df = _build_count_table(
                    self._explode(corpus_blocks_df, wave, partitions_per_wave),
                    min_count=1,
                )
            count_dfs.append(
                materialize_and_free_shuffles(
                    _gather_counts_by_block(
                        _join_counts(ngrams_df, count_table_df), wave
                    )
                )
            )
        scores_df = self._sum_scores(
            blocks_df,
            reduce(DataFrame.union, count_dfs),
            num_corpus_words,
            leave_out=corpus_df is None,
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
        )

    def _blocks(self, docs_df: DataFrame) -> tuple[DataFrame, int]:
        """Return materialized blocks of dictionary-encoded word hashes, and the total word count."""
        block_bytes = self.block_bytes

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_size(
                    pc.binary_length(batch["text"]).to_numpy(), block_bytes
                ):
                    words = split_words(batch["text"][row_slice])
                    block = {
                        "doc_ids": to_list_array(
                            batch["doc_id"][row_slice], [0, len(words.lengths)]
                        ),
                        "n_words": [len(words.ids)],
                        "lengths": [_compress(words.lengths)],
                        "words": [_compress(words.ids)],
                        "hashes": [hash_strings(words.vocabulary).tobytes()],
                    }
                    yield pa.record_batch(block)

        blocks_df = docs_df.select(
            F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        ).mapInArrow(
            to_blocks,
            "doc_ids array<bigint>, n_words bigint, lengths binary, words binary, hashes binary",
        )
        blocks_with_id_df = blocks_df.withColumn(
            "block", F.monotonically_increasing_id()
        )
        materialized_df, num_words = materialize_and_aggregate(
            blocks_with_id_df, F.sum("n_words")
        )
        return materialized_df, num_words or 0

    def _explode(
        self, blocks_df: DataFrame, wave: int, partitions_per_wave: int
    ) -> DataFrame:
        """Return sorted distinct ``ngrams`` and their ``counts`` per ``block`` and hash ``partition`` in this wave."""
        order = self.order
        num_partitions = np.uint64(partitions_per_wave * self.waves)

        def get_partition_ids(ngrams: np.ndarray) -> np.ndarray:
            return (ngrams >> np.uint64(32)) * num_partitions >> np.uint64(32)

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[row : row + 1].to_pylist()[0]
                for batch in batches
                for row in range(len(batch))
            ):
                ngrams = _extract_ngrams(block, order)[0]
                ngrams = np.sort(
                    ngrams[get_partition_ids(ngrams) // partitions_per_wave == wave]
                )
                run_bounds = run_offsets(ngrams)
                ngrams = ngrams[run_bounds[:-1]]
                partition_ids = get_partition_ids(ngrams).astype(np.int32)
                partition_offsets = run_offsets(partition_ids)
                columns = {
                    "partition": partition_ids[partition_offsets[:-1]],
                    "block": np.full(len(partition_offsets) - 1, block["block"]),
                    "ngrams": to_list_array(ngrams.view(np.int64), partition_offsets),
                    "counts": to_list_array(
                        np.diff(run_bounds).astype(np.int32), partition_offsets
                    ),
                }
                yield pa.record_batch(columns)

        schema = "partition int, block bigint, ngrams array<bigint>, counts array<int>"
        return (
            blocks_df.drop("doc_ids")
            .mapInArrow(explode_blocks, schema)
            .repartition("partition")
        )

    def _sum_scores(
        self,
        blocks_df: DataFrame,
        counts_df: DataFrame,
        num_corpus_words: int,
        leave_out: bool,
    ) -> DataFrame:
        order = self.order
        backoff_penalty = math.log10(self.backoff)

        def score_block(block_table: pa.Table, wave_counts: pa.Table) -> pa.Table:
            [block] = block_table.to_pylist()
            ngrams, is_complete, offsets = _extract_ngrams(block, order)
            lengths = np.diff(offsets)
            text_ids = get_segment_ids(offsets)
            count_chunks = map(
                _decompress, wave_counts.sort_by("wave")["counts"].to_pylist()
            )
            counts_in_hash_order = np.concatenate(
                [np.empty(0, np.int64), *count_chunks]
            )
            ngram_counts = counts_in_hash_order[
                np.unique(ngrams, return_inverse=True)[1]
            ]
            if leave_out:
                seen = np.flatnonzero(ngram_counts)
                ngram_counts[seen] -= count_in_segments(
                    ngrams[seen],
                    np.broadcast_to(text_ids, is_complete.shape)[is_complete][seen],
                )
            counts_by_order = np.zeros(is_complete.shape, np.int64)
            counts_by_order[is_complete] = ngram_counts

            context_counts = np.maximum(num_corpus_words - lengths * leave_out, 1)[
                text_ids
            ]
            scores = -np.log10(context_counts)
            matched_order = np.zeros(len(text_ids), np.int64)
            for counts, has_ngram in zip(counts_by_order, is_complete):
                seen = counts > 0
                scores += backoff_penalty * has_ngram
                scores[seen] = np.log10(counts[seen] / context_counts[seen])
                matched_order += seen
                context_counts = np.roll(counts, 1)
            matches = np.bincount(
                text_ids * (order + 1) + matched_order,
                minlength=len(lengths) * (order + 1),
            )
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_words": lengths,
                "log10_score": segment_sums(scores, offsets, np.float64),
                "matches": to_list_array(
                    matches, np.arange(len(offsets)) * (order + 1)
                ),
            }
            return pa.table(columns)

        schema = (
            "doc_id bigint, n_words bigint, log10_score double, matches array<bigint>"
        )
        return (
            blocks_df.groupBy("block")
            .cogroup(counts_df.groupBy("block"))
            .applyInArrow(score_block, schema)
        )


def _build_count_table(ngrams_df: DataFrame, min_count: int) -> DataFrame:
    """Return one row per ``partition``, with its sorted distinct ``ngrams`` and their ``counts`` across all blocks."""

    def aggregate_counts(group: pa.Table) -> pa.Table:
        keys, counts = (
            unpack_lists(group[name].combine_chunks())[0]
            for name in ("ngrams", "counts")
        )
        sort_indices = np.argsort(keys)
        run_bounds = run_offsets(keys[sort_indices])
        totals = segment_sums(counts[sort_indices], run_bounds)
        is_frequent = totals >= min_count
        offsets = [0, is_frequent.sum()]
        unique_keys = keys[sort_indices[run_bounds[:-1]]]
        columns = {
            "ngrams": to_list_array(unique_keys[is_frequent], offsets),
            "counts": to_list_array(totals[is_frequent], offsets),
        }
        return pa.table({"partition": group["partition"][:1], **columns})

    return ngrams_df.groupBy("partition").applyInArrow(
        aggregate_counts, "partition int, ngrams array<bigint>, counts array<bigint>"
    )


def _join_counts(ngrams_df: DataFrame, count_table_df: DataFrame) -> DataFrame:
    """Left join n-grams to the count table within each partition, replacing them with their counts in order."""

    def join_partition(probe_table: pa.Table, count_table: pa.Table) -> pa.Table:
        probe_keys, offsets = unpack_lists(probe_table["ngrams"].combine_chunks())
        keys, counts = (
            unpack_lists(count_table[name].combine_chunks())[0]
            for name in ("ngrams", "counts")
        )
        indices = np.searchsorted(keys, probe_keys)
        joined_counts = np.append(counts, 0)[indices] * (
            np.append(keys, 0)[indices] == probe_keys
        )
        return probe_table.select(["block", "partition"]).append_column(
            "counts", to_list_array(joined_counts, offsets)
        )

    cogrouped = ngrams_df.groupBy("partition").cogroup(
        count_table_df.groupBy("partition")
    )
    return cogrouped.applyInArrow(
        join_partition, "block bigint, partition int, counts array<bigint>"
    )


def _gather_counts_by_block(joined_df: DataFrame, wave: int) -> DataFrame:
    def gather_counts(group: pa.Table) -> pa.Table:
        counts = unpack_lists(group.sort_by("partition")["counts"].combine_chunks())[0]
        return pa.table(
            {"block": group["block"][:1], "wave": [wave], "counts": [_compress(counts)]}
        )

    return joined_df.groupBy("block").applyInArrow(
        gather_counts, "block bigint, wave bigint, counts binary"
    )


def _extract_ngrams(
    block: dict, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's n-grams by length and position, a per-length mask of their end positions, and text offsets."""
    offsets = lengths_to_offsets(_decompress(block["lengths"]))
    word_hashes = np.frombuffer(block["hashes"], np.uint64)[_decompress(block["words"])]
    positions = get_segment_positions(offsets)
    is_complete = positions >= np.arange(order)[:, None]
    ngrams = [
        hash_windows(word_hashes, positions, width)[mask]
        for width, mask in enumerate(is_complete, 1)
    ]
    return np.concatenate(ngrams), is_complete, offsets


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance improves compression of small values."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress(data: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(data), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )
