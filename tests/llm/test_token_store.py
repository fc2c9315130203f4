import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, collect_rows
from wardflow.llm.queries import WORD_TOKENIZER, store_token_ids
from wardflow.llm.tables import resolve_tokenizer_path
from wardflow.llm.token_store import TokenStore
from wardflow.llm.word_encoder import WordEncoder, supports_per_word_encoding

FRAGMENTS = st.sampled_from(
    [*"aZ.,' \n ̸́İΣé7<=", "'s", "'LL", "<|endoftext|>"]
) | st.text(max_size=2)


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = WORD_TOKENIZER, end_id: int = 2
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = resolve_tokenizer_path(WORD_TOKENIZER).read_text(encoding="utf-8")
    assert supports_per_word_encoding(tokenizer_json)
    return WordEncoder(tokenizer_json, by_word=True), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, tokenizer = encoders
    assert word_encoder.encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_latin_characters_match_reference_tokenizer_across_cache_evictions(
    encoders, monkeypatch
):
    word_encoder, tokenizer = encoders
    monkeypatch.setattr("wardflow.llm.word_encoder._MAX_REMEMBERED_WORDS", 100)
    texts = [
        f"{char} a{char} {char}Z {char * 3} </w>" for char in map(chr, range(0x250))
    ]
    for batch in (texts, texts[::-1], texts[:1]):
        assert word_encoder.encode(pa.array(batch)).to_pylist() == [
            tokenizer.encode(text).ids for text in batch
        ]


def test_sample_documents_round_trip_in_order(spark, small_data):
    docs = sorted(
        corpus.read_table_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    )
    expected_ids = reference_token_ids([row["text"] for row in docs])
    docs_with_offsets = zip(
        docs, accumulate(map(len, expected_ids), initial=0), expected_ids
    )
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in docs_with_offsets
    ]
    assert sorted(store_token_ids(spark, small_data).collect()) == expected


def test_short_documents_compress_well_and_support_random_access_from_raw_files(
    spark, tmp_path
):
    texts = [prose(n, 25) for n in range(3000)]
    store_dir = tmp_path / "a store"
    store = TokenStore.write(
        make_documents_df(spark, texts),
        str(store_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        parts=3,
    )
    expected_ids = reference_token_ids(texts)
    index = collect_rows(store.index().orderBy("doc_id"))
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for ids in expected_ids
    )
    assert sum(entry["length"] for entry in index) < 0.9 * size_without_dictionary

    entry = index[1234]
    dictionary = (store_dir / "dictionary.zstd").read_bytes()
    frame = (store_dir / entry["file"]).read_bytes()[entry["offset"] :][
        : entry["length"]
    ]
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == expected_ids[1234]

    (store_dir / "part-000000-left-by-a-lost-executor.ids").write_bytes(b"half a file")
    selected_rows = collect_rows(
        TokenStore(spark, str(store_dir)).read("doc_id IN (5, 6, 9, 2999)")
    )
    assert {row["doc_id"]: row["ids"] for row in selected_rows} == {
        doc_id: expected_ids[doc_id] for doc_id in (5, 6, 9, 2999)
    }
    with pytest.raises(FileExistsError):
        TokenStore.write(
            make_documents_df(spark, []),
            str(store_dir),
            resolve_tokenizer_path(WORD_TOKENIZER),
            2,
        )
    (store_dir / "dictionary.zstd").write_bytes(dictionary[:-1])
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(store_dir))


@pytest.mark.parametrize(
    "name, end_id", [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows(spark, tmp_path, name, end_id):
    texts = ["no id", *EDGE_CASE_TEXTS, prose(0, 60_000), "twice", "twice"]
    docs_df = make_documents_df(
        spark,
        texts,
        doc_id=[None, -(2**63), *range(len(texts) - 4), 2**63 - 1, 2**63 - 1],
    )
    store = TokenStore.write(
        corpus.with_conflicting_columns(docs_df),
        str(tmp_path),
        resolve_tokenizer_path(name),
        end_id,
    )
    assert [
        row["ids"] for row in collect_rows(store.read().orderBy("start"))
    ] == reference_token_ids(texts, name, end_id)


def test_long_documents_are_stored_in_full_and_excluded_from_dictionary(
    spark, tmp_path
):
    texts = [prose(n, 5000) for n in range(3)]
    store = TokenStore.write(
        make_documents_df(spark, texts),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert (tmp_path / "dictionary.zstd").read_bytes() == b""
    assert [
        row["ids"] for row in collect_rows(store.read().orderBy("start"))
    ] == reference_token_ids(texts)


def test_empty_input(spark, tmp_path):
    store = TokenStore.write(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert collect_rows(store.read()) == []
