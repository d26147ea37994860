from __future__ import annotations

import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.bpe import decode_documents, encode_documents, load_vocabulary
from tillhouse.llm.bpe_merges import MergeList
from tillhouse.llm.bpe_streams import Decoder, Encoder

FRAGMENTS = [
    *" \n\t\u00a0\x1c\x85'.!1²aélsrtv語\U0001f600\u0301",
    "  ",
    "'ll",
    "'re",
    "e",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def encode_in_chunks(text, chunk_size):
    encoder = Encoder(load_vocabulary())
    ids = []
    max_buffered = 0
    for start in range(0, len(text), chunk_size):
        ids += encoder.feed(text[start : start + chunk_size]).tolist()
        max_buffered = max(max_buffered, encoder.held)
    return ids + encoder.feed("", final=True).tolist(), max_buffered


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=15, max_size=70).map("".join),
    st.integers(1, 30),
)
def test_encoding_matches_reference_for_any_chunk_size(library, text, chunk_size):
    assert (
        encode_in_chunks(text, chunk_size)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "=-", " ", "\n ", "0123456789", "etaoinshr", "語本é", "ÃÂ"]
)
def test_long_pretoken_is_encoded_in_constant_memory(library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=8000)) + "x"
    ids, max_buffered = encode_in_chunks(text, 97)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert max_buffered < load_vocabulary().merges.lookahead + 150


def test_pretokenization_matches_reference_across_unicode_ranges(library):
    text = "".join(
        f"{chr(codepoint)}'s"
        for codepoint in range(0, 0x34000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert (
        encode_in_chunks(text, 50_000)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_is_necessary_and_sufficient_for_chained_merges():
    merges = MergeList([(3, 4, 256), (2, 3, 257), (1, 2, 258), (0, 1, 259)], range(256))

    def tokenize(byte_values):
        return merges.apply(
            np.array(byte_values, np.uint8), np.array([0, len(byte_values)])
        ).tolist()

    assert merges.lookahead == 4
    assert tokenize([0, 1, 2, 3])[0] != tokenize([0, 1, 2, 3, 4])[0]
    assert all(
        tokenize([0, 1, *suffix])[0] == tokenize([0, 1, *suffix[:3]])[0]
        for suffix in product(range(5), repeat=4)
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")
    with pytest.raises(ValueError, match="order"):
        MergeList([(256, 2, 257), (0, 1, 256)], range(256))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_reference_on_invalid_utf8(library, ids):
    decoder = Decoder(load_vocabulary())
    parts = [decoder.feed(np.array([token_id])) for token_id in ids] + [
        decoder.feed(np.array([], int), final=True)
    ]
    assert "".join(parts) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("window", [1 << 20, 1000])
def test_document_round_trip_is_lossless(spark, library, window):
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in spaces  ",
        "'s<|endoftext|><|endof",
        "text|>",
        prose(1, 3000),
        "same",
        "same",
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, texts).coalesce(1),
        load_vocabulary(),
        decode=True,
        window=window,
    )
    expected_texts = [text or "" for text in texts]
    expected = [
        (n, library.encode(text, add_special_tokens=False).ids, text)
        for n, text in enumerate(expected_texts)
    ]
    assert collect_sorted_rows(encoded_df) == expected
    assert collect_sorted_rows(
        decode_documents(encoded_df, load_vocabulary(), window)
    ) == [(n, text) for n, _, text in expected]


def test_null_ids_and_empty_tables(spark):
    vocabulary = load_vocabulary()
    assert (
        collect_sorted_rows(
            encode_documents(
                make_documents_df(spark, ["a"] * 2, ids=[None] * 2), vocabulary
            )
        )
        == [(None, [64])] * 2
    )
    assert (
        collect_sorted_rows(encode_documents(make_documents_df(spark, []), vocabulary))
        == []
    )
    edge_case_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        [(1, None), (2, []), (3, [64, None, -1, 10**6, 65])],
    )
    assert collect_sorted_rows(decode_documents(edge_case_df, vocabulary)) == [
        (1, ""),
        (2, ""),
        (3, "ab"),
    ]
