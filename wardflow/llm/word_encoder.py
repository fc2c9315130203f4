"""Tokenization with the tokenizers library, cached so that each distinct word is encoded only once."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from wardflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_bytes,
    concatenate_lists,
)
from wardflow.llm.words import split_words

# Pipeline steps, as serialized in JSON, of a tokenizer that drops whitespace and splits letters from punctuation.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_END_OF_WORD_SUFFIX = "</w>"

# A plain word has only Latin-1 letters, so it is already NFC-normalized and is not split by the pre-tokenizer.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Limits the word cache to about 50 MB of memory.
_MAX_REMEMBERED_WORDS = 1_000_000
_TEXTS_PER_CALL, _WORDS_PER_LINE = 4096, 64


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` for ``tokenizer_json``.

    If the tokenizer config guarantees that no token spans whitespace, texts are encoded word by word, and most words
    are cache hits. Any other tokenizer is given full texts.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._plain = _PlainWordEncoder(self._tokenizer) if by_word else None
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return _encode_with_tokenizer(self._tokenizer, texts)
        words = split_words(_detach_punctuation(texts))
        if len(self._known_words) > _MAX_REMEMBERED_WORDS:
            self._forget()
        cache_indices = self._learn(words.vocabulary)
        return concatenate_lists(
            self._known_ids.take(cache_indices), words.ids, words.offsets
        )

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Given distinct words, encode and cache the new ones, and return the cache index of every word."""
        vocab_indices = pc.index_in(self._known_words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            vocabulary.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._known_words
        ) + np.arange(len(misses))
        plain_words = vocabulary.take(misses[is_plain])
        other_words = vocabulary.take(misses[~is_plain])
        new_ids = self._plain.encode(plain_words), _encode_with_tokenizer(
            self._tokenizer, other_words
        )
        self._known_words = pa.concat_arrays(
            [self._known_words, plain_words, other_words]
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return cache_indices


class _PlainWordEncoder:
    """Fast path for plain words that skips the tokenizer steps that would not change them.

    Words are joined into lines for encoding, and the resulting ids are split after each end-of-word token.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._last_tokens = np.array(
            [
                id_
                for token, id_ in tokenizer.get_vocab().items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        lines = pc.binary_join(
            to_list_array(pc.utf8_lower(words).cast(pa.string()), line_offsets), " "
        )
        ids = _encode_with_tokenizer(self._bare, lines).flatten().to_numpy()
        return to_list_array(
            ids, np.append(0, np.flatnonzero(np.isin(ids, self._last_tokens)) + 1)
        )


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    batches = (
        texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether each word, and any trailing period or comma, is guaranteed to encode independently of context.

    The tokenizer must also be case-insensitive and have both a word-internal and an end-of-word token for every byte.
    """
    config = json.loads(tokenizer_json)

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    model = config["model"]
    return (
        all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        and {"type": "Lowercase"} in normalizers
        and get_steps("pre_tokenizer", "pretokenizers")
        == [_WORD_SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER]
        and (
            model.get("end_of_word_suffix"),
            model.get("continuing_subword_prefix") or "",
        )
        == (_END_OF_WORD_SUFFIX, "")
        and all(
            byte + suffix in model["vocab"]
            for byte in ByteLevel.alphabet()
            for suffix in ("", _END_OF_WORD_SUFFIX)
        )
        and not any(
            token["single_word"]
            or token["normalized"]
            or not re.fullmatch(r"<[^\s.,]+>", token["content"])
            for token in config["added_tokens"]
        )
    )


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following period or comma, giving far fewer distinct words."""
    data, offsets = unpack_bytes(texts)
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    preceding_lower = data[punct_positions - 1] | 0x20
    punct_positions = punct_positions[
        (preceding_lower >= ord("a")) & (preceding_lower <= ord("z"))
    ]
    spaced_texts = to_binary_array(
        np.insert(data, punct_positions, ord(" ")),
        offsets + np.searchsorted(punct_positions, offsets),
    )
    return spaced_texts.view(pa.large_string())
