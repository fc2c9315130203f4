"""Helpers for running NumPy kernels on Spark's Arrow batches, in chunks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wardflow.llm.arrays import lengths_to_offsets, run_offsets

# Kernels use tens of bytes of memory per byte of input text.
MAX_BATCH_BYTES = 2**20


def release_memory() -> None:
    """Release freed memory to the OS. Idle Python workers stay alive and would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose ``sizes`` sum to less than ``limit``, excluding the last row of each slice."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def rebatch_texts(
    batches: Iterable[pa.Array], batch_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    for texts in batches:
        yield from (
            texts[row_slice]
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), batch_bytes
            )
        )


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the kernels by replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: DataType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column in batches of about ``batch_bytes``, without splitting individual texts."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(kernel, rebatch_texts(batches, batch_bytes))
        release_memory()

    return F.arrow_udf(apply_kernel, return_type)(sanitize_text(text))


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Like ``groupBy(key).applyInArrow`` on a bigint key, but efficient when most groups have only a few rows.

    The caller must ensure that every group fits in memory.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            groups = [
                batch[start:end]
                for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist())
            ]
            pending = groups[-1:]
            if groups[:-1]:
                yield pa.concat_batches([kernel(group) for group in groups[:-1]])
        yield from map(kernel, pending)
        release_memory()

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(apply_kernel, schema)
    )
