"""Locality-sensitive hashing of unit vectors by 2-stable projections (Datar, Immorlica, Indyk and Mirrokni, 2004)."""

import math

import numpy as np
import pyarrow as pa

from wardflow.llm.arrays import (
    GOLDEN_GAMMA,
    get_segment_ids,
    get_segment_positions,
    mix64,
    unpack_lists,
)

SKETCH_WORDS = 4
_SKETCH_BITS = 64 * SKETCH_WORDS
# Quantisation bin width, as a multiple of the maximum distance between near neighbours.
_BUCKET_WIDTH = 4.0
# A near pair's Hamming distance exceeds its mean by this many standard deviations about once in a million times.
_SKETCH_SIGMAS = 5
_PAIRS_PER_BATCH = 2**16


class StableHashes:
    """LSH tables that each bucket a vector by a tuple of quantised projections ``floor((a . x + b) / w)``.

    Each table has enough projections to limit a vector's random collisions among ``num_vectors`` to about
    ``bucket_size``. There are enough tables for a pair exactly at the cosine ``threshold`` to share a bucket with
    probability ``recall``.
    """

    def __init__(
        self,
        threshold: float,
        recall: float,
        num_vectors: int,
        unrelated_cosine: float,
        bucket_size: int,
        seed: int,
    ):
        self._seed = seed
        self._step = _BUCKET_WIDTH * _cosine_to_euclidean(threshold)
        p_near = _collision_probability(_BUCKET_WIDTH)
        p_far = _collision_probability(
            self._step / _cosine_to_euclidean(unrelated_cosine)
        )
        self.projections = max(
            math.ceil(math.log(bucket_size / max(num_vectors, 1)) / math.log(p_far)), 1
        )
        self.tables = math.ceil(
            math.log(1 - recall) / math.log(1 - p_near**self.projections)
        )
        p_flip = math.acos(threshold) / math.pi
        expected_flips = _SKETCH_BITS * p_flip
        self.sketch_radius = math.ceil(
            expected_flips + _SKETCH_SIGMAS * math.sqrt(expected_flips * (1 - p_flip))
        )

    def hash(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket in every table and its sketch (the packed sign bits of extra projections)."""
        matrix, norms = to_scaled_matrix(vectors)
        num_hashes = self.tables * self.projections
        # Sampled row by row, so a vector's projections don't depend on the longest vector in its batch.
        directions = np.random.default_rng([self._seed, 0]).standard_normal(
            (matrix.shape[1], num_hashes + _SKETCH_BITS)
        )
        projected = matrix / norms[:, None] @ directions
        shifts = np.random.default_rng([self._seed, 1]).random(num_hashes)
        bins = (
            np.floor(projected[:, :num_hashes] / self._step + shifts)
            .astype(np.int64)
            .view(np.uint64)
        )
        bin_hashes = mix64(bins + np.arange(num_hashes, dtype=np.uint64) * GOLDEN_GAMMA)
        lengths = vectors.value_lengths().to_numpy().astype(np.uint64)
        buckets = (
            bin_hashes.reshape(-1, self.tables, self.projections).sum(axis=2)
            + mix64(lengths)[:, None]
        )
        return buckets.view(np.int64), np.packbits(
            projected[:, num_hashes:] > 0, axis=1
        )


def find_sketch_components(sketches: np.ndarray, radius: int) -> np.ndarray:
    """Return the lowest index in each sketch's connected component, linking pairs within Hamming distance ``radius``.

    Visited sketches are skipped, so a dense cluster takes linear time.
    """
    words = sketches.view(np.uint64).reshape(-1, SKETCH_WORDS).T.copy()
    roots = np.arange(words.shape[1])
    batch_size = _PAIRS_PER_BATCH // len(roots) + 1

    def is_within_radius(rows: np.ndarray, columns: np.ndarray | slice) -> np.ndarray:
        return (
            sum(
                np.bitwise_count(word[rows, None] ^ word[columns]).astype(np.uint16)
                for word in words
            )
            <= radius
        )

    has_neighbour = np.zeros(len(roots), bool)
    for start in range(0, len(roots), batch_size):
        rows = start + np.flatnonzero(~has_neighbour[start : start + batch_size])
        adjacency = is_within_radius(rows, slice(None))
        adjacency[np.arange(len(rows)), rows] = False
        has_neighbour[rows] = adjacency.any(axis=1)
        has_neighbour |= adjacency.any(axis=0)

    unvisited = np.flatnonzero(has_neighbour)
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            reached = is_within_radius(frontier[:batch_size], unvisited).any(axis=0)
            roots[unvisited[reached]] = root
            frontier = np.append(frontier[batch_size:], unvisited[reached])
            unvisited = unvisited[~reached]
    return roots


def to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a float64 matrix and its row norms. Each vector is scaled by a power of two so squares can't overflow."""
    values, offsets = unpack_lists(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=0)))
    matrix[get_segment_ids(offsets), get_segment_positions(offsets)] = values
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))[1]
    )
    return matrix, np.linalg.norm(matrix, axis=1)


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a projection bin whose width is ``ratio`` times their distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    )
