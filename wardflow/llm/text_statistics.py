"""Word, character and repetition counts for texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wardflow.llm.arrays import (
    unpack_code_points,
    count_in_segments,
    get_segment_ids,
    get_segment_positions,
    segment_sums,
)
from wardflow.llm.batches import map_texts
from wardflow.llm.words import Words, hash_strings, hash_windows, split_words

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in a window of eight that occurs more than once, its first occurrence included",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_stutters": "words equal to the word before",
}

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of ``STATISTICS`` for the full text. All counts are 0 for null or empty text."""
    return map_texts(
        count_statistics, text, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def count_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    positions = get_segment_positions(words.offsets)
    code_points, char_offsets = unpack_code_points(words.vocabulary)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))

    def count_chars(predicate) -> np.ndarray:
        lookup = np.zeros(code_points.max(initial=0) + 1, bool)
        lookup[distinct_code_points] = [
            predicate(chr(code_point)) for code_point in distinct_code_points
        ]
        return words.total(segment_sums(lookup[code_points], char_offsets))

    counts = {
        "n_words": words.lengths,
        "word_chars": words.total(np.diff(char_offsets)),
        "n_symbols": count_chars(_SYMBOLS.__contains__),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words, positions),
        "n_letters": count_chars(str.isalpha),
        "n_capitals": count_chars(str.isupper),
        "n_stutters": segment_sums(
            (words.ids == np.roll(words.ids, 1)) & (positions > 0), words.offsets
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    num_distinct = len(lines.dictionary)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[
            line_ids
        ]
        > 0
    )
    keys = np.sort(
        (get_segment_ids(lines_per_text.offsets.to_numpy()) * num_distinct + line_ids)[
            has_word
        ]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // num_distinct, minlength=len(texts)
    )


def _count_repeated_words(words: Words, positions: np.ndarray) -> np.ndarray:
    window_hashes = hash_windows(
        hash_strings(words.vocabulary)[words.ids], positions, _REPEAT_WINDOW
    )
    repeat_ends = np.flatnonzero(
        (count_in_segments(window_hashes, get_segment_ids(words.offsets)) > 1)
        & (positions >= _REPEAT_WINDOW - 1)
    )
    is_repeated = np.zeros(len(window_hashes), bool)
    for lag in range(_REPEAT_WINDOW):
        is_repeated[repeat_ends - lag] = True
    return segment_sums(is_repeated, words.offsets)
