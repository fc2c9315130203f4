"""SentencePiece BPE encoding and decoding, using vectorised merge rounds over flat numpy arrays.

The distinct words in a batch are concatenated into one symbol array. Each round finds every word's best-ranked pair
with a single segmented minimum, merges the leftmost such pair in all words at once, and compacts the array by
dropping words with no mergeable pairs. Token ids match those of the sentencepiece library.
"""

import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.llm.arrays import (
    append_to_each,
    to_binary_array,
    to_list_array,
    unpack_bytes,
    unpack_code_points,
    concatenate_lists,
    lengths_to_offsets,
    segment_sums,
    is_utf8_start_byte,
)
from wardflow.llm.batches import (
    MAX_BATCH_BYTES,
    map_texts,
    slice_by_size,
    release_memory,
)
from wardflow.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    read_piece_model,
)

_NO_PAIR = 2**31 - 1
_TOMBSTONE = -1
# Each merge in a word takes one round, so the cost is quadratic in word length. Longer words use a heap.
_MAX_WORD_FOR_ROUNDS = 512
# Larger batches have a higher proportion of duplicate words, which are only encoded once.
_MAX_BATCH_BYTES = 4 * MAX_BATCH_BYTES
# "surrogateescape" emits one surrogate per malformed byte. Map each to U+FFFD to match sentencepiece.
_MALFORMED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceTokenizer:
    """Column functions for the SentencePiece model in ``model_file``. All run row by row, without a shuffle."""

    def __init__(self, model_file: str | Path):
        model = read_piece_model(model_file)
        self._encoder = PieceEncoder(model)
        self._decoder = PieceDecoder(model)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids and append the EOS id. Null or empty text yields only the EOS id."""
        return map_texts(self._encoder.encode, text, "array<int>", _MAX_BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text.

        A null array yields an empty string. Null and out-of-vocabulary ids decode as the unknown token.
        """
        decode = self._decoder.decode

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                lengths = id_lists.value_lengths().fill_null(0).to_numpy()
                yield from (
                    decode(id_lists[rows])
                    for rows in slice_by_size(lengths, MAX_BATCH_BYTES)
                )
            release_memory()

        return F.arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` text, using one Python worker per task instead of two."""
        encode = self._encoder.encode
        decode = self._decoder.decode

        def round_trip_batch(texts: pa.Array) -> pa.StructArray:
            ids = encode(texts)
            decoded = [
                decode(ids[rows])
                for rows in slice_by_size(
                    ids.value_lengths().to_numpy(), MAX_BATCH_BYTES
                )
            ]
            return pa.StructArray.from_arrays(
                [ids, pa.concat_arrays(decoded)], ["ids", "decoded"]
            )

        return map_texts(
            round_trip_batch, text, "ids array<int>, decoded string", _MAX_BATCH_BYTES
        )


class PieceEncoder:
    """Encodes Arrow arrays of texts."""

    def __init__(self, model: PieceModel):
        vocab = {
            text: id_
            for id_, text in enumerate(model.texts)
            if model.kinds[id_] == NORMAL
        }
        self._size = len(model.texts)
        self._end_id = model.end_id
        self._byte_ids = np.array(
            [model.texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        code_point_ids = {
            ord(text): id_ for text, id_ in vocab.items() if len(text) == 1
        } | {ord(" "): vocab[SPACE_MARK]}
        self._character_ids = np.full(max(code_point_ids) + 2, -1, np.int32)
        self._character_ids[list(code_point_ids)] = list(code_point_ids.values())

        splits = [(text[:i], text[i:]) for text in vocab for i in range(1, len(text))]
        self._neighbours = pd.Index(
            sorted(
                {
                    vocab[left[-1]] * self._size + vocab[right[0]]
                    for left, right in splits
                }
            )
        )
        merges = {
            vocab[a] * self._size + vocab[b]: vocab[a + b]
            for a, b in splits
            if a in vocab and b in vocab
        }
        self._pairs = pd.Index(list(merges))
        self._merged = np.array(list(merges.values()), np.int32)
        # Equal scores share a rank. The last entry is a sentinel for missing pairs, where get_indexer returns -1.
        piece_ranks = np.unique(-np.array(model.scores), return_inverse=True)[1]
        self._ranks = np.append(piece_ranks[self._merged], _NO_PAIR).astype(np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _split_before_spaces(texts)
        dict_array = words.dictionary_encode()
        symbols, offsets = self._symbols(dict_array.dictionary)
        self._merge(symbols, self._independent_parts(symbols, offsets))
        keep_mask = symbols != _TOMBSTONE
        word_ids = to_list_array(
            symbols[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))
        )
        return append_to_each(
            concatenate_lists(word_ids, dict_array.indices, word_offsets), self._end_id
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one symbol per character, with byte fallback for unknown characters, and the word offsets."""
        data, offsets = unpack_bytes(words)
        is_start_byte = is_utf8_start_byte(data)
        character_ids = self._character_ids.take(
            unpack_code_points(words)[0], mode="clip"
        )[np.cumsum(is_start_byte) - 1]
        keep_mask = is_start_byte | (character_ids < 0)
        symbols = np.where(character_ids < 0, self._byte_ids[data], character_ids)
        return symbols[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))

    def _independent_parts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return offsets that also split words between characters that are never adjacent in any piece.

        This keeps segments short for scripts written without spaces.
        """
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(self._key(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply BPE merges in place. The merged piece replaces the left symbol, and ``_TOMBSTONE`` the right."""
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_WORD_FOR_ROUNDS
        self._merge_in_rounds(
            symbols, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        if not is_short.all():
            merges = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._ranks.tolist(), self._merged.tolist()),
                )
            )
            for word_index in np.flatnonzero(~is_short):
                span = slice(offsets[word_index], offsets[word_index + 1])
                symbols[span] = _merge_by_heap(
                    symbols[span].tolist(), merges, self._size
                )

    def _merge_in_rounds(
        self, symbols: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one merge per word per round until no mergeable pairs remain.

        ``active`` holds the symbol indices of the unfinished words, and ``lengths`` their symbol counts.
        """

        def lookup_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self._pairs.get_indexer(self._key(symbols[left], symbols[right]))

        ranks = self._ranks[lookup_pairs(active, np.roll(active, -1))]
        ranks[np.cumsum(lengths) - 1] = _NO_PAIR
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(active)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_PAIR
            pos = best[has_merge] & 0xFFFFFFFF
            symbols[active[pos]] = self._merged[
                lookup_pairs(active[pos], active[pos + 1])
            ]
            symbols[active[pos + 1]] = _TOMBSTONE

            pos_with_prev = pos[pos > offsets[:-1][has_merge]]
            pos_with_next = pos[pos + 2 < offsets[1:][has_merge]]
            ranks[pos] = _NO_PAIR
            ranks[pos_with_prev - 1] = self._ranks[
                lookup_pairs(active[pos_with_prev - 1], active[pos_with_prev])
            ]
            ranks[pos_with_next] = self._ranks[
                lookup_pairs(active[pos_with_next], active[pos_with_next + 2])
            ]

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[has_merge] - 1

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right


class PieceDecoder:
    """Decodes Arrow arrays of token id lists."""

    def __init__(self, model: PieceModel):
        def decode_piece(text: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_surface}
                .get(kind, text.replace(SPACE_MARK, " "))
                .encode()
            )

        self._size = len(model.texts)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._is_visible = np.array(model.kinds) != CONTROL
        # The second half of the table holds each piece's start-of-text form, without the dummy prefix space.
        unprefixed_texts = [text.removeprefix(SPACE_MARK) for text in model.texts]
        self._surfaces = pa.array(
            map(decode_piece, model.texts + unprefixed_texts, 2 * model.kinds),
            pa.large_binary(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        visible_pos = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible_pos = visible_pos[np.searchsorted(visible_pos, offsets[:-1])]
        ids[first_visible_pos[first_visible_pos < offsets[1:]]] += self._size
        data, piece_offsets = unpack_bytes(self._surfaces.take(ids))
        texts = to_binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([text.translate(_MALFORMED_BYTES) for text in escaped])


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words with their leading spaces, and each text's offset into that array."""
    data, offsets = unpack_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_non_empty)
    is_space = data == ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _merge_by_heap(
    symbols: list[int], merges: dict[int, tuple[int, int]], vocab_size: int
) -> list[int]:
    """Apply BPE merges to one very long word in O(n log n), with the same result as ``_merge_in_rounds``."""
    length = len(symbols)
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 1))

    def lookup_merge(pos: int) -> tuple[int, int] | None:
        has_pair = pos >= 0 and next_pos[pos] < length and symbols[pos] != _TOMBSTONE
        return (
            merges.get(symbols[pos] * vocab_size + symbols[next_pos[pos]])
            if has_pair
            else None
        )

    heap = sorted(
        merge[0] * length + pos for pos in range(length) if (merge := lookup_merge(pos))
    )
    while heap:
        rank, pos = divmod(heapq.heappop(heap), length)
        if (merge := lookup_merge(pos)) and merge[0] == rank:
            symbols[pos], symbols[next_pos[pos]] = merge[1], _TOMBSTONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if merge := lookup_merge(changed_pos):
                    heapq.heappush(heap, merge[0] * length + changed_pos)
    return symbols
