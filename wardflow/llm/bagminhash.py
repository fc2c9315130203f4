"""BagMinHash signatures of shingle multisets (Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets", 2018).

A shingle's weight is its count. Each unit of weight has a Poisson process of rate 1. Every point is assigned to a
random signature slot, and each slot stores its earliest point. The probability that two bags match in a slot is
therefore exactly their weighted Jaccard similarity.

The processes form a hierarchy. One process represents a range of weights and is split in half only to determine which
unit its point belongs to, and only while that point is early enough to update the signature. The cost per shingle is
therefore logarithmic in its count, and most shingles of a long text need only a single point.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    run_offsets,
    mix64,
    segment_sums,
)
from wardflow.llm.words import hash_strings, hash_windows, split_words

# When few processes remain, advance each by several points at once to keep NumPy arrays at about this length.
_POINTS_PER_STEP = 2**15
_MAX_POINTS_PER_PROCESS = 256


@dataclass(frozen=True)
class ShingleBags:
    """Shingle multisets. Bag ``i`` holds ``shingles[offsets[i]:offsets[i + 1]]``, with multiplicities in ``counts``."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return segment_sums(self.counts, self.offsets)

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return elements and offsets with a distinct hash per occurrence, so set overlap equals multiset overlap."""
        occurrence = get_segment_positions(lengths_to_offsets(self.counts)).astype(
            np.uint64
        )
        return np.repeat(
            self.shingles, self.counts
        ) + occurrence * GOLDEN_GAMMA, lengths_to_offsets(self.sizes)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build a bag of ``width``-word shingles per text. A shorter text, even one with no words, yields one shingle."""
    words = split_words(texts)
    positions = get_segment_positions(words.offsets)
    text_ids = get_segment_ids(words.offsets)
    is_complete = positions >= np.minimum(words.lengths, width)[text_ids] - 1
    empty_text_ids = np.flatnonzero(words.lengths == 0)
    window_hashes = hash_windows(
        hash_strings(words.vocabulary)[words.ids], positions, width
    )
    shingles = np.append(
        window_hashes[is_complete], np.zeros(len(empty_text_ids), np.uint64)
    )
    text_ids = np.append(text_ids[is_complete], empty_text_ids)
    sort_indices = np.argsort(shingles)
    sort_indices = sort_indices[
        np.argsort(
            text_ids[sort_indices].astype(np.min_scalar_type(len(texts))), kind="stable"
        )
    ]
    run_bounds = run_offsets(text_ids[sort_indices], shingles[sort_indices])
    unique_indices = sort_indices[run_bounds[:-1]]
    return ShingleBags(
        shingles[unique_indices],
        np.diff(run_bounds),
        lengths_to_offsets(np.bincount(text_ids[unique_indices], minlength=len(texts))),
    )


class _Processes(NamedTuple):
    """Poisson processes for a shingle's weight range ``(low, low + width]``, each at its current point.

    ``state`` is the PRNG state that determines the current point's ``time`` and slot, and seeds the next point.
    """

    bag: np.ndarray
    count: np.ndarray
    low: np.ndarray
    width: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))

    def next_points(self, num_points: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the states and times of the next ``num_points`` points, one row per point."""
        states = (
            self.state
            + GOLDEN_GAMMA * np.arange(1, num_points + 1, dtype=np.uint64)[:, None]
        )
        interarrival_times = (
            -np.log(((mix64(states) >> np.uint64(11)) + 1.0) / 2**53) / self.width
        )
        interarrival_times[0] += self.time
        return states, np.cumsum(interarrival_times, axis=0)

    def advanced(self) -> "_Processes":
        [state], [time] = self.next_points(1)
        return self._replace(state=state, time=time)

    def halved(self) -> tuple["_Processes", "_Processes"]:
        """Split each range into the half containing the current point and its sibling, restarted from that time."""
        half_width = self.width // 2
        random_bits = mix64(
            self.state ^ mix64((self.low + half_width).astype(np.uint64))
        )
        is_upper = (random_bits & np.uint64(1)).astype(bool)
        sibling = self._replace(
            low=self.low + half_width * ~is_upper, width=half_width, state=random_bits
        )
        return (
            self._replace(low=self.low + half_width * is_upper, width=half_width),
            sibling.advanced(),
        )


def compute_signatures(bags: ShingleBags, num_slots: int, seed: int = 0) -> np.ndarray:
    """Compute one signature per bag, as a row of ``num_slots`` 64-bit values."""
    # Each value packs a point's time as a 32-bit float, followed by 32 hash bits that distinguish it from other points.
    signatures = np.full(
        (len(bags.offsets) - 1, num_slots), _time_bits(np.array([np.inf]))[0]
    )

    def update_signatures(
        bag_ids: np.ndarray, states: np.ndarray, times: np.ndarray
    ) -> None:
        point_hashes = mix64(~states)
        slot_ids = (
            (point_hashes >> np.uint64(32)) * np.uint64(num_slots) >> np.uint64(32)
        ).astype(np.int64)
        values = _time_bits(times) | point_hashes & np.uint64(0xFFFFFFFF)
        np.minimum.at(
            signatures.reshape(-1),
            (bag_ids * num_slots + slot_ids).ravel(),
            values.ravel(),
        )

    processes = _init_root_processes(bags, seed).advanced()
    while len(processes.bag):
        in_range = processes.low + processes.width <= processes.count
        update_signatures(
            processes.bag[in_range], processes.state[in_range], processes.time[in_range]
        )
        can_update = _time_bits(processes.time) <= signatures.max(axis=1)[processes.bag]
        is_active = can_update & (processes.low < processes.count)

        leaves = processes.where(is_active & (processes.width == 1))
        states, times = leaves.next_points(
            min(_POINTS_PER_STEP // (len(leaves.bag) + 1) + 1, _MAX_POINTS_PER_PROCESS)
        )
        update_signatures(leaves.bag, states[:-1], times[:-1])
        children = processes.where(is_active & (processes.width > 1)).halved()
        processes = _Processes(
            *map(
                np.concatenate,
                zip(leaves._replace(state=states[-1], time=times[-1]), *children),
            )
        )
    return signatures


def _init_root_processes(bags: ShingleBags, seed: int) -> _Processes:
    """Create a process for each range (0, 1], (1, 2], (2, 4], (4, 8] ... that overlaps a shingle's (0, count]."""
    offsets = lengths_to_offsets(np.frexp(bags.counts - 1)[1] + 1)
    shingle_ids = get_segment_ids(offsets)
    low = (1 << get_segment_positions(offsets)) >> 1
    states = mix64(
        bags.shingles[shingle_ids] ^ mix64((low + (seed << 32)).astype(np.uint64))
    )
    bag_ids = get_segment_ids(bags.offsets)[shingle_ids]
    return _Processes(
        bag_ids,
        bags.counts[shingle_ids],
        low,
        np.maximum(low, 1),
        states,
        np.zeros(len(low)),
    )


def _time_bits(times: np.ndarray) -> np.ndarray:
    return times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
