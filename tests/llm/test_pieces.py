import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, collect_rows
from wardflow.llm.piece_model import read_piece_model
from wardflow.llm.pieces import PieceDecoder, PieceEncoder, PieceTokenizer
from wardflow.llm.queries import PIECE_MODEL, encode_documents
from wardflow.llm.tables import resolve_tokenizer_path

FRAGMENTS = st.one_of(
    st.sampled_from([*"ab ▁\n\r=-*é日本😀", "   ", "the", "ing", "</s>"]),
    st.text(max_size=3),
)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(read_piece_model(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def decoder():
    return PieceDecoder(read_piece_model(resolve_tokenizer_path(PIECE_MODEL)))


@hypothesis_settings
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5
    )
)
def test_encoding_and_decoding_arbitrary_text_matches_sentencepiece(
    library, encoder, decoder, texts
):
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, add_eos=True)
    assert decoder.decode(ids).to_pylist() == library.decode(ids.to_pylist())


@hypothesis_settings
@given(
    ids=st.lists(
        st.one_of(st.integers(3, 300), st.integers(3, 31_999), st.just(0)), max_size=12
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(library, decoder, ids):
    assert decoder.decode(pa.array([[1, *ids, 2]])).to_pylist() == [
        library.decode([1, *ids, 2])
    ]


@pytest.mark.parametrize("alphabet", [" ", "a", "=-", "etaoinsh", "日本語の"])
@pytest.mark.parametrize("length", [500, 20_000])
def test_encodes_very_long_words(library, encoder, alphabet, length):
    text = "".join(random.Random(0).choices(alphabet, k=length))
    assert encoder.encode(pa.array([text])).to_pylist() == [
        library.encode(text, add_eos=True)
    ]


def test_sample_document_encodings_match_sentencepiece(spark, small_data, library):
    expected = []
    for row in corpus.read_table_rows(small_data, "documents"):
        ids = library.encode(row["text"], add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(encode_documents(spark, small_data).collect()) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark, library):
    tokenizer = PieceTokenizer(resolve_tokenizer_path(PIECE_MODEL))
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", prose(0, 1000) * 900]
    encoded_df = corpus.with_conflicting_columns(
        make_documents_df(spark, texts)
    ).withColumn("ids", tokenizer.encode("text"))
    rows = collect_rows(encoded_df.withColumn("decoded", tokenizer.decode("ids")))
    assert [row["ids"] for row in rows] == library.encode(
        [text or "" for text in texts], add_eos=True
    )
    assert [row["decoded"] for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    corpus.assert_conflicting_columns_preserved(rows)

    malformed_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(NULL, 32000))) AS ids, string(X'61FF') AS text"
    )
    actual = malformed_df.select(
        tokenizer.decode("ids"), tokenizer.decode(tokenizer.encode(F.col("text")))
    ).collect()
    assert actual == [("", "a�"), ("", "a�"), (library.decode([0, 0]), "a�")]
    assert (
        collect_rows(make_documents_df(spark, []).select(tokenizer.encode("text")))
        == []
    )


def test_rejects_non_bpe_model(tmp_path):
    unigram_override = bytes([0x12, 2, 0x18, 1])
    (tmp_path / "unigram.model").write_bytes(
        resolve_tokenizer_path(PIECE_MODEL).read_bytes() + unigram_override
    )
    with pytest.raises(ValueError, match="the type BPE"):
        read_piece_model(tmp_path / "unigram.model")
