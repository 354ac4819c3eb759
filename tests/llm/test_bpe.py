"""Tests for BPE encoding and decoding against the `tokenizers` library and a naive merge loop."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import create_df, collect_rows
from tillwise.llm import queries
from tillwise.llm.bpe import BytePairCodec, decode_tokens, encode_texts

FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\N{EM SPACE}", "\0"],
    *[
        "'s",
        "'LL",
        "'",
        "the",
        "a",
        "é",
        "語",
        "🍕",
        "12",
        "½",
        "!",
        "==",
        chr(0x10940),
        chr(0x1C89),
    ],
    *["<|endoftext|>", "<|endoftext"],
]


@pytest.fixture(scope="module")
def codec():
    return queries.load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_TOKENIZER)
    )


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_encode_matches_library_and_round_trips(codec, library, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert codec.decode(ids).to_pylist() == [text]


@settings(max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_library_for_arbitrary_ids(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("seed", range(20))
def test_encode_with_random_merges_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens[:8]), rng.choice(tokens[:8])
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = [*(bytes([byte]) for byte in range(256)), *tokens[2:]]
    codec = BytePairCodec(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )

    for _ in range(100):
        parts = rng.choices(tokens[:2], k=rng.randrange(30))
        (ids,) = codec.encode(pa.array([b"".join(parts).decode()])).to_pylist()
        while candidates := [pair for pair in merges if pair in zip(parts, parts[1:])]:
            index = list(zip(parts, parts[1:])).index(candidates[0])
            parts[index : index + 2] = [b"".join(candidates[0])]
        assert [vocab[token_id] for token_id in ids] == parts


def test_sample_digests_match_library(spark, sample, sample_table, library):
    def compute_digests(text):
        ids = library.encode(text, add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    texts = collect_by_doc_id(sample_table("documents"), "text")
    result = collect_by_doc_id(
        queries.token_digests(spark, sample), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert result == {doc_id: compute_digests(text) for doc_id, text in texts.items()}


def test_handles_edge_cases_and_preserves_extra_columns(spark, codec, library):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a b")] * 2,
        (None, "z" * 50_000),
        (4, generate_text(1, 200_000)),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(create_documents_df(spark, rows)), codec
    )
    result_df = decode_tokens(encoded_df, codec).select(
        "token_ids", "n_tokens", "decoded", "`a.b`"
    )
    texts = [text or "" for _, text in rows]
    expected_ids = [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert collect_rows(result_df) == [
        (ids, len(ids), text, "mine") for ids, text in zip(expected_ids, texts)
    ]


def test_decode_skips_null_and_unknown_ids(spark, codec):
    df = create_df(spark, "token_ids array<int>", [(None,), ([None, -1, 64, 10**9],)])
    assert collect_rows(decode_tokens(df, codec).select("decoded")) == [("",), ("a",)]


def test_empty_input_returns_no_rows(spark, codec):
    assert collect_rows(encode_texts(create_documents_df(spark, []), codec)) == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        queries.load_codec("word_bpe_49k.json")
