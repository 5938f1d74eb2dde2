"""Tests for the distributed suffix array and repeat removal against brute-force window counts."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotally.llm.repeats import PhraseParser, remove_repeats
from cotally.llm.sieve import assign_buckets
from cotally.llm.suffix_array import longest_repeats, suffix_ranks
from tests.llm import plain
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    expected_per_text,
    generate_text,
)
from tests.support import rows


def make_suffixes_and_symbols(spark, n_strings: int, max_length: int):
    rng = random.Random(max_length)
    strings = [
        rng.choices([0, 0, 0, 5], k=rng.randint(1, max_length))
        for _ in range(n_strings)
    ]
    suffixes = {
        (n // 2, n % 2, offset): string[offset:]
        for n, string in enumerate(strings)
        for offset in range(len(string))
    }
    symbols = [(*position, suffix[0]) for position, suffix in suffixes.items()]
    return suffixes, spark.createDataFrame(
        symbols, "text_id long, strand int, at int, symbol long"
    )


def collect_removal_results(spark, input_rows, length):
    result = remove_repeats(make_documents_df(spark, input_rows), length)
    return rows(
        result.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


def test_suffix_ranks_follow_lexicographic_order(spark):
    suffixes, symbols = make_suffixes_and_symbols(spark, 40, 27)
    ranked = sorted(suffix_ranks(symbols, 27).collect(), key=lambda row: row.rank)
    assert [suffixes[tuple(row[:3])] for row in ranked] == sorted(suffixes.values())


def test_longest_repeats_match_brute_force_up_to_max_depth(spark):
    suffixes, symbols = make_suffixes_and_symbols(spark, 30, 50)

    def get_longest_repeat_length(position: tuple) -> int:
        other_suffixes = (suffixes[other] for other in suffixes.keys() - {position})
        return max(
            len(commonprefix([suffixes[position][:9], other]))
            for other in other_suffixes
        )

    expected = [
        (*position, get_longest_repeat_length(position)) for position in suffixes
    ]
    assert rows(longest_repeats(symbols, 9)) == sorted(expected)


@settings(max_examples=100, deadline=None)
@given(
    st.binary(min_size=60, max_size=200) | st.text("ab", min_size=60).map(str.encode)
)
def test_cut_points_are_local_and_windows_with_fewer_than_two_are_flagged(text):
    parser = PhraseParser(40)
    data = np.frombuffer(text, np.uint8)
    cuts = parser.cuts(data)
    unanchored_spans = parser.bare_starts(pa.array([b"a" * 50, text]))[1].as_py()
    for start in range(len(data) - 39):
        window_cuts = parser.cuts(data[start : start + 40]) + start
        assert (len(window_cuts) < 2) == any(
            span["start"] <= start < span["stop"] for span in unanchored_spans
        )
        assert window_cuts.tolist() == [
            cut for cut in cuts if 0 <= cut - start <= 40 - parser.context
        ]


def test_prose_needs_no_fallback_windows_and_periodic_text_needs_few():
    parser = PhraseParser(400)
    texts = pa.array([generate_text(1, 5000), "ha " * 100_000], pa.binary())
    starts = parser.bare_starts(texts)
    batch = pa.record_batch({"text_id": [1, 2], "text": texts, "starts": starts})
    assert batch["starts"].to_pylist() == [[], [{"start": 0, "stop": 299_601}]]
    assert {
        text_id for phrases in parser.phrases(batch) for text_id in phrases["text_id"]
    } == {1}
    assert sum(len(windows["start"]) for windows in parser.windows(batch)) < 800


def test_hot_key_is_salted_without_singleton_buckets():
    keys = np.array([7] * 3001 + [8] * 2 + [9] * 3 + [10])
    buckets = assign_buckets(keys, 50)
    bucket_sizes = np.bincount(buckets[keys == 7])
    assert bucket_sizes.max() < 150 and 1 not in bucket_sizes
    assert (
        buckets[keys > 7].tolist() == keys[keys > 7].tolist()
        and 7 in buckets[keys == 7]
    )


@pytest.mark.parametrize("length", [20, 400])
def test_removal_of_overlapping_repeats_is_byte_exact(spark, length):
    rng = random.Random(length)
    source = generate_text(1, 2 * length).replace("o", "ö")

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + int(length * rng.uniform(0.6, 1.6))]

    input_rows = [
        (n, "".join(sample_excerpt() + rng.choice("XYZ") for _ in range(3)))
        for n in range(14)
    ]
    sizes = enumerate([length, length - 1, 30 * length], start=2)
    exact, short, long = (
        generate_text(seed, 40 * length)[:size] for seed, size in sizes
    )
    input_rows += [
        (20, f"<{exact}>"),
        (21, f"[{exact}]"),
        (22, f"<{short}>"),
        (23, f"[{short}]"),
    ]
    input_rows += [
        (24, f"{long}1"),
        (25, f"2{long}"),
        (26, f"2{long}"),
        (27, long[length : 2 * length]),
    ]
    input_rows += [
        (28, "q" * length),
        (29, "w" * (length + 1)),
        (30, "xy" * length + "!"),
        (31, short),
    ]
    for n in range(40, 55):
        runs = (
            rng.choice(["a", "ab ", "xyzü "]) * rng.randrange(length) for _ in range(4)
        )
        input_rows.append((n, "".join(runs) + source[: rng.randrange(length)]))
    input_rows += make_edge_case_rows()
    assert collect_removal_results(
        spark, input_rows, length
    ) == plain.remove_repeated_substrings(input_rows, length)


def test_overlapping_substrings_of_a_third_text_are_fully_removed(spark):
    # Use many triples so that, under any partitioning, some share a task with the longest last.
    texts = []
    for seed in range(200):
        full_text = generate_text(seed, 200)[:499]
        texts += [full_text[:449], full_text[50:], full_text]
    input_rows = list(enumerate(texts))
    assert collect_removal_results(spark, input_rows, 400) == [
        (n, len(text), len(text), 1, b"") for n, text in input_rows
    ]


@pytest.mark.parametrize("length", [2, 51])
def test_shared_passages_are_word_exact_and_do_not_affect_removal(spark, length):
    rng = random.Random(length)
    source = generate_text(1, 20 * length).replace("o", "ö").split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        size = int(length * rng.uniform(0.6, 2))
        return rng.choice([" ", "\n", " \t"]).join(source[start : start + size])

    input_rows = [(n, " ".join(sample_excerpt() for _ in range(3))) for n in range(14)]
    within_doc, cross_doc, partial_match = (
        generate_text(seed, length) for seed in (2, 3, 4)
    )
    input_rows += [
        (20, f"{within_doc} {within_doc}"),
        (21, within_doc.upper()),
        (22, f"{cross_doc} X {cross_doc}"),
        (23, cross_doc),
    ]
    input_rows += [
        (24, partial_match),
        (25, f"X {partial_match.split(' ', 1)[1]}"),
        (26, partial_match.rsplit(" ", 1)[0]),
    ]
    input_rows += [(27, " ".join("q" * length))] * 2 + [
        (28, "ha " * 5000),
        (29, "ha " * length),
    ]
    input_rows += make_edge_case_rows()
    result = remove_repeats(make_documents_df(spark, input_rows), min_words=length)
    shared = result.select("doc_id", "n_shared_words", "shared_spans")
    assert rows(shared) == expected_per_text(
        input_rows, plain.find_shared_passages(input_rows, length).get
    )
    removal_results = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )
    assert rows(removal_results) == plain.remove_repeated_substrings(input_rows, 400)


@pytest.mark.parametrize(
    "texts", [[], [None, " " * 200], ["z" * 200, "a " * 49 + "word"]]
)
def test_duplicates_below_min_words_have_no_shared_passages(spark, texts):
    input_rows = list(enumerate(texts * 2))
    result = remove_repeats(make_documents_df(spark, input_rows), min_words=51)
    shared = result.select("doc_id", "n_shared_words", "shared_spans")
    assert rows(shared) == [(n, 0, []) for n, _ in input_rows]


def test_empty_input_returns_no_rows(spark):
    assert collect_removal_results(spark, [], 400) == []
