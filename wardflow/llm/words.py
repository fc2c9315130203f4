"""Vectorized word splitting and hashing for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.arrays import (
    GOLDEN_GAMMA,
    unpack_bytes,
    lengths_to_offsets,
    get_segment_positions,
    mix64,
    segment_sums,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` consists of ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, word_values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sums(word_values[self.ids], self.offsets, dtype)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if not is_non_empty.all():
        words = words.filter(is_non_empty)
        offsets = lengths_to_offsets(segment_sums(is_non_empty, offsets))
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing one pseudorandom value per (position, byte) pair."""
    data, offsets = unpack_bytes(strings)
    byte_hashes = mix64((get_segment_positions(offsets) << 8 | data).view(np.uint64))
    return mix64(segment_sums(byte_hashes, offsets, np.uint64))


def hash_windows(
    word_hashes: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Hash the sliding window of ``width`` words that ends at each word.

    ``positions`` holds each word's position within its text. Windows never cross text boundaries, so the
    first ``width - 1`` windows of a text are shorter.
    """
    window_hashes = word_hashes.copy()
    for lag in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes[lag:] += word_hashes[:-lag] * (positions[lag:] >= lag)
    return mix64(window_hashes)
