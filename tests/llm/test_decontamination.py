"""Tests for the FM-index and for benchmark decontamination against a dict-based reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotally.llm import decontamination
from cotally.llm.arrays import concat_ranges
from cotally.llm.decontamination import drop_contaminated, find_contamination
from cotally.llm.fm_index import FmIndex, build_suffix_array
from tests.llm import plain
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support import rows

SYMBOLS = st.integers(1, 3)
QUESTION = generate_text(1, 30)
OTHER = generate_text(2, 13)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION.upper()),
    (2, OTHER),
    (3, "Short, item!"),
    (4, None),
    (5, "..."),
    (None, "nameless entry"),
]
ROWS = [
    (1, f"Before. {QUESTION.replace(' ', ', ')} After."),
    (2, f"{OTHER} {generate_text(3, 247)}"),
    (3, f"{OTHER} {generate_text(3, 248)}"),
    (4, " ".join(QUESTION.split()[:12])),
    (5, " ".join(QUESTION.split()[12:24])),
    (6, f"short item short item é {OTHER} short"),
    (7, "item nameless entry"),
    *make_edge_case_rows(),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=150, deadline=None)
@given(st.lists(SYMBOLS, max_size=90), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(body, pattern):
    symbols = [1, 2, 3, *body, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    index = FmIndex(np.array(symbols))
    positions = index.locate(
        concat_ranges(*index.search(np.array([pattern]), np.array([len(pattern)])))
    )
    assert positions.tolist() == [
        pos for pos in suffix_array if symbols[pos : pos + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_contamination_matches_reference_regardless_of_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    result = find_contamination(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    counts = result.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    assert rows(counts) == plain.measure_contamination(ROWS, BENCHMARK_ITEMS)
    cleaned = rows(
        result.filter("doc_id IN (1, 6)").select("doc_id", "word_spans", "clean_text")
    )
    assert cleaned == [
        (1, [(1, 31)], "Before.  After."),
        (6, [(0, 4), (5, 18)], "  é  short"),
    ]


def test_drop_contaminated_leaves_other_rows_unchanged(spark):
    docs = make_documents_df(spark, ROWS)
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert rows(clean_docs) == rows(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 6, 7)")
    )


def test_empty_tables(spark):
    assert (
        rows(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    assert drop_contaminated(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)
