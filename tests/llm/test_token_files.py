"""Tests for the rANS coder and rANS-encoded token files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotally.llm.rans import PRECISION, CorruptBlockError, RansCoder, scaled_frequencies
from cotally.llm.token_files import read_token_files, write_token_files
from cotally.llm.tokenizing import LibraryEncoder, resolve_tokenizer_path
from tests.llm import plain
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    expected_per_text,
    generate_text,
)
from tests.support import rows

END_TOKEN_ID = 2
ROWS = [
    ((37 * n) % 101, generate_text(n, 5 * n)) for n in range(101)
] + make_edge_case_rows()


def make_coder(ids: np.ndarray) -> RansCoder:
    tokens, counts = np.unique(ids, return_counts=True)
    return RansCoder(tokens, scaled_frequencies(counts))


@pytest.fixture(scope="module")
def encoder() -> LibraryEncoder:
    return LibraryEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    write_token_files(
        make_documents_df(spark, ROWS),
        path,
        encoder,
        END_TOKEN_ID,
        block_text_bytes=8000,
    )
    return path


@pytest.mark.parametrize("n_ids", [0, 1, 255, 256, 257, 70_001])
@pytest.mark.parametrize("n_tokens", [1, 2, 100_000])
def test_encode_decode_round_trip(n_ids, n_tokens):
    ids = np.random.default_rng(0).zipf(1.3, n_ids) % n_tokens
    coder = make_coder(ids)
    assert coder.decode(*coder.encode(ids)).tolist() == ids.tolist()


def test_block_compresses_near_entropy_and_decodes_from_checkpoint():
    ids = np.random.default_rng(1).zipf(1.2, 1_200_000) % 50_000
    coder = make_coder(ids)
    payload, checkpoints = coder.encode(ids)
    counts = np.unique(ids, return_counts=True)[1]
    assert 8 * len(payload) < 1.01 * -(counts * np.log2(counts / len(ids))).sum()
    assert len(checkpoints) == 3
    stride = checkpoints[0]["n_tokens"]
    assert (coder.decode(payload, checkpoints[1:2]) == ids[stride : 2 * stride]).all()


def test_rare_tokens_have_nonzero_scaled_frequency():
    frequencies = scaled_frequencies(np.array([10**15, 1, 1]))
    assert frequencies.sum() == 2 ** PRECISION and frequencies.min() == 1


def test_decode_detects_corrupt_blocks():
    ids = np.random.default_rng(2).integers(0, 900, 5000)
    coder = make_coder(ids)
    payload, checkpoints = coder.encode(ids)
    # Deliberately corrupt the payload in two ways: a single bit flip and truncation.
    for corrupted in (
        payload[:99] + bytes([payload[99] ^ 1]) + payload[100:],
        payload[:-40],
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupted, checkpoints)


def test_token_stream_is_contiguous_and_ordered_by_doc_id(spark, encoder, written):
    stream = sorted(
        read_token_files(spark, written).collect(), key=lambda row: row.start
    )
    assert [row.start for row in stream] == [
        0,
        *np.cumsum([row.n_tokens for row in stream[:-1]]),
    ]
    doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stream] == [*doc_ids, None]
    expected = expected_per_text(
        ROWS,
        lambda text: ([*plain.round_trip(encoder.tokenizer, text)[0], END_TOKEN_ID],),
    )
    assert sort_rows((row.doc_id, row.ids) for row in stream) == expected
    assert spark.read.parquet(f"{written}/blocks").count() > 10


def test_read_filters_by_doc_id_range(spark, written):
    expected = rows(read_token_files(spark, written).filter("doc_id BETWEEN 40 AND 60"))
    assert rows(read_token_files(spark, written, between=(40, 60))) == expected


def test_corrupt_index_fails_checksum_on_read(spark, written, tmp_path):
    # Deliberately corrupt the index by shifting every block's start offset.
    shifted_blocks = spark.read.parquet(f"{written}/blocks").withColumn(
        "start", F.col("start") + 1
    )
    shifted_blocks.write.parquet(str(tmp_path / "blocks"))
    spark.read.parquet(f"{written}/frequencies").write.parquet(
        str(tmp_path / "frequencies")
    )
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_write_accepts_empty_input_and_refuses_to_overwrite(spark, encoder, tmp_path):
    path = str(tmp_path / "empty")
    write_token_files(make_documents_df(spark, []), path, encoder, END_TOKEN_ID)
    assert rows(read_token_files(spark, path)) == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, ROWS), path, encoder, END_TOKEN_ID)
