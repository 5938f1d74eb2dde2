"""Tests for the PartEnum signature guarantee and near-duplicate grouping against brute force."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cotally.llm import near_duplicates
from cotally.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from cotally.llm.partenum import PartEnum
from cotally.plans import joins
from tests.llm import plain
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support import measuring_shuffles, rows


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", f"x{rng.random()}", "two words"]
        )
    return " ".join(words)


def make_borderline_duplicate_rows() -> list[tuple]:
    """Build near-duplicates at and around the threshold, a transitive chain, and boilerplate."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(
            generate_text(n % 6, 60 + 40 * (n % 6)), rng.randint(0, 7), rng
        )
        for n in range(180)
    ]
    texts += [make_numbered_words(8 * n, 8 * n + 100) for n in range(25)]
    texts += [
        f"{generate_text(50, 80)} {generate_text(n, rng.randint(4, 20))}"
        for n in range(100, 150)
    ]
    texts += [make_numbered_words(1000, 1084), make_numbered_words(1000, 1104)]
    texts += [make_numbered_words(2000, 2083), make_numbered_words(2000, 2104)]
    texts += ["Two  WORDS", "two\twords\n", "two words two", "É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[7]),
        (9100, ""),
        (9101, None),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([50, 80, 95, 100]),
    st.integers(0, 999),
)
def test_sets_at_the_threshold_share_signatures(
    n_common, split_ratio, percent, start_a
):
    n_different = n_common * 100 // percent - n_common
    start_b = start_a + int(split_ratio * n_different)
    texts = [
        make_numbered_words(start_a, start_b + n_common),
        make_numbered_words(start_b, start_a + n_common + n_different),
    ]
    scheme = PartEnum(1, percent)
    batch = pa.record_batch({"text_id": [0, 1], "text": pa.array(texts, pa.binary())})
    (postings,) = scheme.postings(batch)
    signatures_a, signatures_b = (
        set(postings["signature"][postings["text_id"] == n]) for n in (0, 1)
    )
    min_shared = scheme.profile(batch["text"]).field("min_shared").to_pylist()
    assert len(signatures_a & signatures_b) >= max(min_shared) > 0


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(5, 80, 2**19), (5, 80, 4000), (2, 60, 2**19)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    input_rows = make_borderline_duplicate_rows()
    groups = near_duplicate_groups(make_documents_df(spark, input_rows), width, percent)
    assert rows(groups) == plain.near_duplicate_groups(input_rows, width, percent)


def test_similar_pairs_include_every_match_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    valid_rows = sorted(
        (doc_id, text)
        for doc_id, text in make_borderline_duplicate_rows()
        if doc_id is not None and text
    )
    min_id_by_text = {text: doc_id for doc_id, text in reversed(valid_rows)}
    expected = {
        (min_id_by_text[text], doc_id, 1.0)
        for doc_id, text in valid_rows
        if min_id_by_text[text] < doc_id
    }
    shingle_sets = [
        (doc_id, plain.shingle_set(text, 5)) for text, doc_id in min_id_by_text.items()
    ]
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets, 2):
        n_common = len(shingles_a & shingles_b)
        if (
            100 * n_common
            >= 80 * (union_size := len(shingles_a) + len(shingles_b) - n_common)
            > 0
        ):
            expected.add((min(id_a, id_b), max(id_a, id_b), n_common / union_size))
    assert rows(
        similar_pairs(make_documents_df(spark, make_borderline_duplicate_rows()))
    ) == sorted(expected)


def test_large_group_needs_about_one_comparison_per_document(spark, monkeypatch):
    comparison_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(shingle_sets, tile_assignments, percent):
        by_tile = tile_assignments.groupBy("leader", "probe_block", "block")
        pair_counts = by_tile.agg(
            F.expr("count_if(is_probe) * count_if(NOT is_probe) AS n")
        )
        comparison_counts.extend(row.n for row in pair_counts.collect())
        return original_verify(shingle_sets, tile_assignments, percent)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    rng = random.Random(1)
    text = generate_text(1, 150)
    passage = generate_text(2, 50)
    input_rows = [(n, apply_random_edits(text, 1, rng)) for n in range(0, 3000, 2)]
    input_rows += [
        (n, f"{passage} {generate_text(10 + n, 90)}") for n in range(1, 3000, 2)
    ]
    groups = near_duplicate_groups(make_documents_df(spark, input_rows)).select(
        "doc_id", "component_id"
    )
    assert rows(groups) == [(n, n * (n % 2)) for n in range(3000)]
    assert sum(comparison_counts) < 3000


def make_near_duplicates_and_false_positives() -> list[tuple]:
    """Build near-duplicates of one text, plus a few same-bucket candidates below the threshold."""
    rng = random.Random(1)
    text = generate_text(1, 150)
    return [
        (n, f"{apply_random_edits(text, 5 if n < 20 else 1, rng)} u{n}")
        for n in range(400)
    ]


@pytest.fixture
def join_sizes(spark, monkeypatch) -> list[int]:
    """Record the output row count of each DataFrame join made during the test."""
    dataframe_cls = type(spark.range(0))
    row_counts, original_join = [], dataframe_cls.join

    def join_spy(*args):
        joined = original_join(*args)
        row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    return row_counts


def test_deduplication_avoids_join_explosion(spark, join_sizes):
    input_rows = make_near_duplicates_and_false_positives()
    representative_ids = {
        (doc_id,) for *_, doc_id in plain.near_duplicate_groups(input_rows)
    }
    assert rows(
        drop_near_duplicates(make_documents_df(spark, input_rows)).select("doc_id")
    ) == sorted(representative_ids)
    assert max(join_sizes) < 10 * len(input_rows)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 200)
    expected = [
        (1, text + " more"),
        (4, None),
        (5, None),
        (6, ""),
        (7, "a b"),
        (7, "c d"),
        (None, "e"),
    ]
    duplicates = [
        (2, text),
        (3, text),
        (None, text),
        (1, text + " more"),
        (8, "A B"),
        (4, None),
    ]
    result = drop_near_duplicates(make_documents_df(spark, duplicates + expected))
    assert result.columns == make_documents_df(spark, []).columns
    assert rows(result) == rows(make_documents_df(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_groups(make_documents_df(spark, []))) == []
    assert rows(similar_pairs(make_documents_df(spark, []))) == []


def test_unmatched_texts_are_shuffled_only_once(spark, monkeypatch, configure):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Use synthetic random hex strings so that the texts do not compress.
    rng = random.Random(0)
    text = generate_text(1, 200)
    unique_rows = [(n, rng.randbytes(10_000).hex()) for n in range(2, 202)]
    docs = make_documents_df(spark, [(0, text), (1, text + " more"), *unique_rows])
    with measuring_shuffles(spark) as shuffle_bytes:
        groups = rows(near_duplicate_groups(docs).select("doc_id", "component_id"))
    assert groups == [(n, n * (n > 1)) for n in range(202)]
    assert sum(shuffle_bytes.values()) < 1.5 * 200 * 20_000


def test_second_pass_skips_fully_compared_candidate_groups(spark, monkeypatch):
    passes = []
    original_assign_tiles = near_duplicates._seats

    def assign_tiles_spy(candidates, max_blocks):
        candidate_groups = candidates.select("leader", "n_blocks").distinct().collect()
        passes.append(
            {group.leader: group.n_blocks <= max_blocks for group in candidate_groups}
        )
        return original_assign_tiles(candidates, max_blocks)

    monkeypatch.setattr(near_duplicates, "_seats", assign_tiles_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    input_rows = make_borderline_duplicate_rows()
    groups = near_duplicate_groups(make_documents_df(spark, input_rows))
    assert rows(groups) == plain.near_duplicate_groups(input_rows, 5, 80)
    first_pass, second_pass = passes
    completed = {
        leader for leader, is_fully_compared in first_pass.items() if is_fully_compared
    }
    assert completed and completed.isdisjoint(second_pass)


def test_grouping_avoids_join_explosion(spark, join_sizes):
    input_rows = make_near_duplicates_and_false_positives()
    assert rows(
        near_duplicate_groups(make_documents_df(spark, input_rows))
    ) == plain.near_duplicate_groups(input_rows)
    assert max(join_sizes) < 10 * len(input_rows)


def test_groups_are_exact_with_small_shards_and_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHARD_SHINGLES", 1000)
    monkeypatch.setattr(near_duplicates, "_FILTER_BITS", 1)
    input_rows = make_borderline_duplicate_rows()
    assert rows(
        near_duplicate_groups(make_documents_df(spark, input_rows))
    ) == plain.near_duplicate_groups(input_rows)
