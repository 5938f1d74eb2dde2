"""Tests for tokenization, word counts, stop word filtering and corpus comparison."""

import pytest
from pyspark.sql import functions as F

from cotally.functions.text import tokenize_words
from cotally.operators import corpora, postings, stop_words, words
from cotally.plans import blocks
from cotally.queries.inputs import read_lines_and_stop_words
from tests.support import get_executed_plan, rows

TEXT_A = "the cat The cat sat it. dog dog dog"
TEXT_B = "the The cat cat cat it. dog dog bird"


def create_single_column_df(spark, column_name, *values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("  a\tb\fc\r\nd  ", ["a", "b", "c", "d"]),
        ("x\x0by", ["x\x0by"]),
        ("p\xa0q", ["p\xa0q"]),
        ("It it it.", ["It", "it", "it."]),
        ("", []),
        (None, []),
    ],
)
def test_word_boundaries(spark, text, expected):
    assert (
        create_single_column_df(spark, "text", text)
        .select(tokenize_words("text"))
        .first()[0]
        == expected
    )


@pytest.mark.parametrize("k", [3, 20])
def test_top_k_common_words_ranks_by_min_count_and_breaks_ties(spark, k):
    a = create_single_column_df(spark, "text", TEXT_A)
    b = create_single_column_df(spark, "text", TEXT_B)
    stop_list = create_single_column_df(spark, "word", "the", "it")
    expected = [(1, 2, "cat"), (2, 2, "dog"), (3, 1, "The"), (4, 1, "it.")][:k]
    assert rows(corpora.top_k_common_words(a, b, stop_list, k)) == expected
    assert rows(corpora.top_k_common_words(b, a, stop_list, k)) == expected


def test_common_word_counts_match_token_intersection(spark):
    a = create_single_column_df(spark, "text", TEXT_A)
    b = create_single_column_df(spark, "text", TEXT_B)
    common = corpora.find_common_words(words.word_count(a), words.word_count(b))
    intersection = words.count_words(words.tokenize(a).intersectAll(words.tokenize(b)))
    assert rows(common.select("word", "cnt")) == rows(intersection)


def test_normalization_preserves_inner_punctuation_and_symbols(spark):
    counts = words.word_count(
        create_single_column_df(spark, "text", "It it it. it. «ÉTÉ» don't $5 -- ΟΔΟΣ")
    )
    assert rows(words.merge_counts_by_normalized_term(counts)) == [
        ("$5", 1, 1, "$5"),
        ("don't", 1, 1, "don't"),
        ("it", 4, 3, "it."),
        ("été", 1, 1, "«ÉTÉ»"),
        ("οδος", 1, 1, "ΟΔΟΣ"),
    ]


def test_mask_stop_words_falls_back_to_join_for_large_stop_list(
    spark, odd_tables, monkeypatch
):
    lines, stop_list = read_lines_and_stop_words(spark, odd_tables)
    inlined = stop_words.mask_stop_words(lines, stop_list).select("line_id", "words")
    monkeypatch.setattr(stop_words, "MAX_INLINE_ENTRIES", 2)
    joined = stop_words.mask_stop_words(lines, stop_list).select("line_id", "words")
    assert "Join" not in get_executed_plan(inlined) and "Join" in get_executed_plan(
        joined
    )
    assert rows(joined) == rows(inlined)


def test_empty_corpus_yields_no_common_words(spark):
    lines = spark.createDataFrame(
        [("a", "x"), ("b", "x"), ("c", None)], ["corpus", "text"]
    )
    assert (
        rows(
            corpora.find_words_in_all_corpora(words.word_count(lines, "corpus"), lines)
        )
        == []
    )


def test_single_corpus_has_no_keywords(spark):
    counts = spark.createDataFrame(
        [("a", "x", 900)], "corpus string, word string, cnt long"
    )
    assert rows(corpora.extract_corpus_keywords(counts)) == []


def test_corpus_keywords_avoid_int64_overflow_on_large_counts(spark):
    entries = [
        ("a", "x", 10**13),
        ("a", "y", 10**12),
        ("b", "x", 10**12),
        ("b", "y", 10**13),
    ]
    counts = spark.createDataFrame(entries, "corpus string, word string, cnt long")
    assert rows(corpora.extract_corpus_keywords(counts).select("corpus", "word")) == [
        ("a", "x"),
        ("b", "y"),
    ]


@pytest.mark.parametrize("sortable", [4, 1000])
def test_postings_are_split_into_sorted_blocks(spark, configure, monkeypatch, sortable):
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_SORT", sortable)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files_by_word = {
        "hot": [f"f{i}" for i in range(23)],
        "full": list("edcba"),
        "rare": ["z"],
    }
    entries = [
        (file, word, 1) for word, files in files_by_word.items() for file in files
    ]
    counts = spark.createDataFrame(entries, "file_name string, word string, cnt long")
    index = postings.build_inverted_index(counts, block_size=5)
    assert rows(index.withColumn("postings", F.col("postings.file_name"))) == [
        (word, start // 5 + 1, len(files), sorted(files)[start : start + 5])
        for word, files in sorted(files_by_word.items())
        for start in range(0, len(files), 5)
    ]
