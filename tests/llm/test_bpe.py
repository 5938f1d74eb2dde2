"""Tests comparing speculative byte-pair encoding with the `tokenizers` library."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cotally.llm.bpe import BpeCodec, SpeculativeEncoder, round_trip_documents
from cotally.llm.merges import MergeTable
from cotally.llm.tokenizing import LibraryEncoder, resolve_tokenizer_path
from tests.llm import plain
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    expected_per_text,
    generate_text,
)
from tests.support import rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    *"aAe'sΣİ \n\t\u00a0\u2003\u0301\x1c\x85.!0é中",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.text() | st.lists(
    st.sampled_from([*EDGE_CASE_STRINGS, "'ll"]), max_size=40
).map("".join)


@cache
def encoder(name: str) -> SpeculativeEncoder:
    return SpeculativeEncoder(resolve_tokenizer_path(name))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def library_encoder(name: str) -> LibraryEncoder:
    return LibraryEncoder(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_encode_and_decode_match_tokenizers_library(name, texts):
    ids = encoder(name).encode(pa.array(texts, pa.binary()))
    assert library_encoder(name).encode(pa.array(texts, pa.binary())) == ids
    results = list(zip(ids.to_pylist(), encoder(name).decode(ids).to_pylist()))
    assert results == [plain.round_trip(library(name), text) for text in texts]


def test_failed_speculation_falls_back_only_for_affected_word(monkeypatch):
    a, b, c, bc, ab = range(5)
    table = MergeTable(np.array([(b, c, bc), (a, b, ab)]), [a, b, c], 5)
    symbols = np.array([a, b, c, a, b, a], np.int32)
    offsets = np.array([0, 3, 6])
    assert table.propose(symbols, offsets[:-1], offsets[1:]).tolist() == [
        ab,
        -1,
        c,
        ab,
        -1,
        a,
    ]

    merged_words = []
    original_merge = table._merge_in_lockstep
    monkeypatch.setattr(
        table,
        "_merge_in_lockstep",
        lambda s, w: merged_words.extend(w) or original_merge(s, w),
    )
    assert table.encode(symbols, offsets)[0].tolist() == [a, bc, ab, a]
    assert set(merged_words) == {0}


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_repeated_symbols_and_long_words(name):
    texts = [symbol * n for symbol in ("a", "!", "ha", "é") for n in range(1, 130)]
    texts.append(generate_text(1, 3000).replace(" ", ""))
    expected = [plain.round_trip(library(name), text)[0] for text in texts]
    assert encoder(name).encode(pa.array(texts, pa.binary())).to_pylist() == expected


def test_cache_overflow_and_collisions_do_not_affect_encoding():
    small_cache_encoder = LibraryEncoder(
        resolve_tokenizer_path(TOKENIZER_FILES[0]), cache_bytes=9000
    )
    for text in (generate_text(seed, 200) for seed in range(8)):
        expected = plain.round_trip(library(TOKENIZER_FILES[0]), text)[0]
        assert small_cache_encoder.encode(
            pa.array([text], pa.binary())
        ).to_pylist() == [expected]


def test_handles_edge_cases_and_empty_input(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    tokenizer = library(TOKENIZER_FILES[0])
    expected = expected_per_text(
        make_edge_case_rows(), lambda text: plain.round_trip(tokenizer, text)
    )
    assert (
        rows(
            round_trip_documents(make_documents_df(spark, make_edge_case_rows()), path)
        )
        == expected
    )
    assert rows(round_trip_documents(make_documents_df(spark, []), path)) == []


def test_codec_encodes_and_decodes_columns(spark):
    codec = BpeCodec(spark, resolve_tokenizer_path(TOKENIZER_FILES[1]))
    docs = make_documents_df(spark, [(1, "Two  wörds\n"), (2, None)])
    decoded = codec.decode(codec.encode(F.col("text")))
    assert rows(docs.select(decoded)) == [("",), ("Two  wörds\n",)]
    ids = spark.createDataFrame(
        [([64, None, -1, 10**6, 65],), (None,)], "ids array<int>"
    )
    assert rows(ids.select(codec.decode(F.col("ids")))) == [("",), ("ab",)]


def test_rejects_tokenizer_that_needs_cross_word_context(tmp_path):
    config = json.loads(library(TOKENIZER_FILES[1]).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="more than single words"):
        SpeculativeEncoder(str(tmp_path / "prefixing.json"))
