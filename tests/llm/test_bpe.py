"""Tests for byte-level BPE, using the pretokenization regex and tiktoken as references."""

import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm import pair_merging
from postlake.llm.batches import text_bytes
from postlake.llm.bpe import ByteVocabulary, Encoder, decode_tokens, encode_texts
from postlake.llm.pretokenizer import Pretokenizer
from postlake.llm.queries import default_vocabulary
from tests.comparing import assert_rows
from tests.llm.builders import DOCUMENT_SCHEMA, random_prose

# The pretokenization regex used to build the vocabulary.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars) for n in range(6) for chars in product("'srel1! \n", repeat=n)
    ]
    texts.append("".join(texts))
    data, text_bounds = text_bytes(pa.array(texts))
    bounds = Pretokenizer().split(data, text_bounds).tolist()
    expected = [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]
    assert [data[start:end] for start, end in pairwise(bounds)] == expected


@given(st.lists(st.text() | st.text("'stdmvelrS 1²\t\x1c\x85\xa0 é中😀́"), max_size=30))
@settings(deadline=None, max_examples=40)
def test_token_ids_match_tiktoken(encoder, library, texts):
    ids, _ = encoder(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))


def test_encoder_handles_long_pieces_and_cache_overflow(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(pair_merging, "CACHED_PIECES", 20)
    rng = random.Random(8)
    encode = Encoder(vocabulary)
    for length in (47, 48, 49, 50, 3000):
        texts = [random_prose(rng, 30), *(character * length for character in "a =0中")]
        texts.append("".join(rng.choices("theinré", k=length)))
        assert encode(pa.array(texts))[0].to_pylist() == list(
            map(library.encode_ordinary, texts)
        )


def test_edge_case_rows_round_trip_with_offsets(spark, vocabulary, library):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "It's  né 😀\n",
        "It's  né 😀\n",
        "long text " * 300_000,
    ]
    docs = spark.createDataFrame([(None, text) for text in texts], DOCUMENT_SCHEMA)
    encoded_df = encode_texts(docs.selectExpr("*", "'clash' ids"), vocabulary)
    for row, text in zip(
        decode_tokens(encoded_df, vocabulary).collect(), texts, strict=True
    ):
        assert row.ids == library.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()
        spans = pairwise([*row.offsets, len(row.decoded)])
        assert [row.decoded[a:b] for a, b in spans] == library.decode_tokens_bytes(
            row.ids
        )
    assert_rows(encode_texts(docs.filter("doc_id < 0"), vocabulary, decode=True), [])


def test_invalid_ids_decode_to_null(spark, vocabulary):
    invalid_id_lists = [None, [None], [-1], [0, 10**6]]
    df = spark.createDataFrame([(ids,) for ids in invalid_id_lists], "ids array<int>")
    assert_rows(decode_tokens(df, vocabulary).select("decoded"), [(None,)] * 4)


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        ByteVocabulary({b"a": 0})
