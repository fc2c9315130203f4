"""A binary text classifier that averages subword embeddings and feeds them to a linear softmax layer.

The architecture follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). A word's features are
the word itself and its character n-grams, so an unseen misspelling still shares most of the word's vectors.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.arrays import (
    unpack_code_points,
    count_in_segments,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    mix64,
    segment_sums,
)
from wardflow.llm.batches import slice_by_size
from wardflow.llm.words import hash_strings, hash_windows, split_words

_BUCKET_BITS = 22
_NGRAM_WIDTHS = (3, 4, 5)
# Pad every bag with this many zero vectors (about 25 words) so one spurious n-gram can't dominate a very short text.
_PADDING = 400
_WORDS_PER_BATCH = 50_000

# With no training examples, the model always predicts class 0.
_INITIAL_BIAS = -2.0
# L2 regularisation strengths that keep rare embeddings, layer weights and the bias near their initial values.
_RIDGE, _LAYER_PULL, _BIAS_PULL = 0.5, 30.0, 0.01
_NEGLIGIBLE_GAIN = 0.02


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. ``embeddings`` has rows for the hash ``buckets`` updated in training; the rest are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1. The layer is linear, so it is applied to embeddings before averaging."""
        margins = np.zeros(2**_BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return _sigmoid(
            _SubwordBags(texts).means(margins) + self.bias[1] - self.bias[0]
        )


@dataclass(frozen=True)
class Training:
    """Minimises cross-entropy jointly over the embeddings and the softmax layer, in at most ``steps`` steps.

    Only a few words in hundreds determine a text's class, so plain gradient descent would first overfit the others.
    Each step therefore updates only the embeddings whose gradient, in standard errors, is at least ``selectivity``
    times the largest (Friedman and Popescu, "Gradient Directed Regularization", 2004). It updates one of their
    ``dimensions`` by ``learning_rate`` times the line search step size, then applies a Newton step to the layer.
    Training stops early when no gradient exceeds its standard error.
    """

    dimensions: int = 16
    steps: int = 48
    selectivity: float = 0.6
    learning_rate: float = 0.6

    def fit(self, texts: pa.Array, labels: np.ndarray) -> SubwordModel:
        bags = _SubwordBags(texts)
        buckets = bags.renumber()
        term_frequencies = bags.own_repeats()
        embeddings = np.zeros((len(buckets), self.dimensions), np.float32)
        # `hidden` is each text's mean embedding plus a bias term; `layer` is the class 1 minus class 0 parameters.
        hidden = np.append(
            np.zeros((len(labels), self.dimensions)), np.ones((len(labels), 1)), axis=1
        )
        layer = _newton_step(hidden, labels, _initial_layer(self.dimensions))
        for step in range(self.steps if len(buckets) else 0):
            margins = hidden @ layer
            probabilities = _sigmoid(margins)
            variances = probabilities * (1 - probabilities) + 1e-12
            gradient = bags.spread((labels - probabilities) / bags.sizes)
            curvature = bags.spread(
                variances / bags.sizes**2, term_frequencies
            ) + _RIDGE * np.mean(bags.sizes**-2)
            # Updates towards class 0 may only offset evidence for class 1, so unfamiliar text defaults to class 0.
            can_update = (gradient > 0) | (
                embeddings @ layer[:-1].astype(np.float32) > 0
            )
            z_scores = np.abs(gradient) / np.sqrt(curvature) * can_update
            if z_scores.max() < 1:
                break
            direction = (
                gradient / curvature * (z_scores >= self.selectivity * z_scores.max())
            )
            margin_deltas = bags.means(direction)
            mean_delta = np.average(margin_deltas, weights=variances)
            step_size = self.learning_rate * _line_search(
                margins, margin_deltas - mean_delta, labels
            )
            dimension = step % self.dimensions
            embeddings[:, dimension] += step_size / layer[dimension] * direction
            hidden[:, dimension] += step_size / layer[dimension] * margin_deltas
            layer[-1] -= step_size * mean_delta
            layer = _newton_step(hidden, labels, layer)
        is_updated = embeddings.any(axis=1)
        class_params = np.outer(layer, [-0.5, 0.5])
        return SubwordModel(
            buckets[is_updated],
            embeddings[is_updated],
            class_params[:-1],
            class_params[-1],
        )


class _SubwordBags:
    """A sparse text-by-bucket matrix, stored as two factors: text-by-word and word-by-bucket.

    The second factor is batched so that no temporary array has an entry for every n-gram of a large vocabulary.
    """

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self._starts = range(0, len(self._words.vocabulary) + 1, _WORDS_PER_BATCH)
        self._parts = [
            _hash_subwords(self._words.vocabulary[start : start + _WORDS_PER_BATCH])
            for start in self._starts
        ]
        self._bucket_count = 2**_BUCKET_BITS
        self.sizes = (
            self._words.total(
                np.concatenate([counts for _, counts in self._parts]), np.float64
            )
            + _PADDING
        )

    def renumber(self) -> np.ndarray:
        """Reindex the used buckets consecutively from 0, and return their original ids."""
        is_used = np.zeros(self._bucket_count, bool)
        for buckets, _ in self._parts:
            is_used[buckets] = True
        new_ids, self._bucket_count = (
            np.cumsum(is_used, dtype=np.int32) - 1,
            is_used.sum(),
        )
        for buckets, _ in self._parts:
            buckets[:] = new_ids[buckets]
        return np.flatnonzero(is_used)

    def own_repeats(self) -> np.ndarray:
        """Return the term frequency of each word occurrence within its text."""
        frequencies = np.empty_like(self._words.ids)
        for batch in slice_by_size(self._words.lengths, _WORDS_PER_BATCH):
            offsets = self._words.offsets[batch.start : batch.stop + 1]
            span = slice(offsets[0], offsets[-1])
            frequencies[span] = count_in_segments(
                mix64(self._words.ids[span].astype(np.uint64)), get_segment_ids(offsets)
            )
        return frequencies

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        sums = [
            segment_sums(bucket_values[buckets], lengths_to_offsets(counts), np.float64)
            for buckets, counts in self._parts
        ]
        return self._words.total(np.concatenate(sums), np.float64) / self.sizes

    def spread(
        self, text_values: np.ndarray, word_weights: np.ndarray | int = 1
    ) -> np.ndarray:
        """Sum ``text_values`` over the occurrences of each bucket, weighted by ``word_weights``."""
        values = np.repeat(text_values, self._words.lengths)
        values *= word_weights
        word_sums = np.bincount(self._words.ids, values)
        return sum(
            np.bincount(
                buckets,
                np.repeat(word_sums[start : start + _WORDS_PER_BATCH], counts),
                self._bucket_count,
            )
            for start, (buckets, counts) in zip(self._starts, self._parts)
        )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each word and its n-grams, and the count per word. Ignores case and outer punctuation."""
    normalised = pc.utf8_trim(
        pc.utf8_lower(words.cast(pa.string())), string.punctuation
    )
    delimited = pc.binary_join_element_wise("<", normalised, ">", "")
    code_points, offsets = unpack_code_points(delimited)
    char_hashes = mix64(code_points.astype(np.uint64))
    positions = get_segment_positions(offsets)
    hashes = np.stack(
        [hash_windows(char_hashes, positions, width) for width in _NGRAM_WIDTHS], axis=1
    )
    is_valid = positions[:, None] + 1 >= _NGRAM_WIDTHS
    # No n-gram ends at a word's first character, so that slot stores the whole-word hash.
    hashes[offsets[:-1], 0], is_valid[offsets[:-1], 0] = hash_strings(delimited), True
    return (hashes[is_valid] >> np.uint64(64 - _BUCKET_BITS)).astype(
        np.int32
    ), segment_sums(is_valid.sum(axis=1), offsets)


def _initial_layer(dimensions: int) -> np.ndarray:
    return np.append(np.ones(dimensions), _INITIAL_BIAS)


def _newton_step(
    hidden: np.ndarray, labels: np.ndarray, layer: np.ndarray
) -> np.ndarray:
    """Take a damped Newton step, regularising the layer towards its initial value (only weakly for the bias)."""
    penalty = np.append(np.full(len(layer) - 1, _LAYER_PULL), _BIAS_PULL)
    probabilities = _sigmoid(hidden @ layer)
    gradient = hidden.T @ (labels - probabilities) - penalty * (
        layer - _initial_layer(len(layer) - 1)
    )
    step = np.linalg.solve(
        hidden.T * (probabilities * (1 - probabilities)) @ hidden + np.diag(penalty),
        gradient,
    )
    return layer + step / max(np.abs(step).max() / 2, 1)


def _line_search(
    margins: np.ndarray, margin_deltas: np.ndarray, labels: np.ndarray
) -> float:
    """Return the smallest step with near-minimal loss. On separable data, a larger one would only inflate margins."""
    step_sizes = 2 ** np.arange(-14, 4, 0.5)
    losses = np.logaddexp(
        0, (1 - 2 * labels) * (margins + step_sizes[:, None] * margin_deltas)
    ).sum(axis=1)
    return step_sizes[
        np.argmax(
            losses <= losses.min() + _NEGLIGIBLE_GAIN * (losses[0] - losses.min())
        )
    ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, equivalent to a two-class softmax whose logits differ by ``margins``."""
    return np.exp(-np.logaddexp(0, -margins))
