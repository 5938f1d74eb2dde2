"""Check that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cotally.operators import ratings, similarity, sketches
from cotally.queries import estimates
from cotally.queries.inputs import load_rating_pairs
from cotally.queries.inputs_sql import RATINGS_CTES, WORDS_CTES
from tests.support import fetch, load_rating_matrix, rows


@pytest.fixture(autouse=True)
def several_merges(monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)


def fetch_exact(sql: str, data_dir: str) -> list[tuple]:
    return fetch(f"WITH {WORDS_CTES}, {RATINGS_CTES} {sql}", data_dir)


def test_vocabulary_sizes(spark, tables):
    weekly_sql = "SELECT *, date_trunc('week', load_date)::DATE AS week FROM tokens"
    sql = f"SELECT corpus, week, count(*), count(DISTINCT word) FROM ({weekly_sql})"
    exact = {
        row[:2]: row[2:]
        for row in fetch_exact(f"{sql} GROUP BY CUBE (corpus, week)", tables)
    }
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_vocabulary_size(spark, tables).collect()
    }
    assert actual.keys() == exact.keys()
    for group, (n_words, n_distinct) in exact.items():
        assert actual[group] == (n_words, pytest.approx(n_distinct, rel=0.05, abs=2))


def test_vocabulary_overlaps(spark, tables):
    days = fetch_exact(
        "SELECT load_date, list(DISTINCT word) FROM tokens GROUP BY 1 ORDER BY 1",
        tables,
    )
    actual = {
        row[:2]: row[2]
        for row in rows(estimates.approx_vocabulary_overlap(spark, tables))
    }
    errors = [
        abs(actual.pop((day_a, day_b)) - len(a & b) / len(a | b))
        for (day_a, a), (day_b, b) in combinations(
            [(day, set(words)) for day, words in days], 2
        )
    ]
    assert not actual
    assert np.quantile(errors, 0.95) <= 0.02 and max(errors) <= 0.05


def test_vocabulary_overlaps_when_cardinality_exceeds_sketch_size(spark):
    tokens = spark.range(600_000).selectExpr(
        "id % 3 AS day", "string(id div 3 + id % 3 * 100000) AS word"
    )
    actual = [
        overlap
        for *_, overlap in rows(sketches.estimate_vocabulary_overlaps(tokens, "day"))
    ]
    assert actual == pytest.approx([1 / 3, 0, 1 / 3], abs=0.02)


def test_heavy_hitters(spark, tables):
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_words(spark, tables).collect()
    }
    sql = "SELECT corpus, word, count(*), sum(count(*)) OVER (PARTITION BY corpus) FROM tokens"
    for corpus, word, cnt, n_words in fetch_exact(f"{sql} GROUP BY 1, 2", tables):
        if (corpus, word) in actual:
            assert cnt >= n_words / 2000
            assert actual[corpus, word] == (
                pytest.approx(cnt, abs=n_words / 2000),
                n_words,
            )
        else:
            assert cnt <= n_words / 1000


def test_finds_heavy_hitter_just_above_threshold_in_high_cardinality_input(spark):
    tokens = spark.range(400_000).selectExpr(
        "if(id % 998 = 0, 'heavy', string(id)) AS word"
    )
    assert rows(sketches.find_heavy_hitters(tokens)) == [
        ("heavy", pytest.approx(401, abs=200), 400_000)
    ]


def test_top_common_words(spark, tables):
    exact = dict(fetch_exact("SELECT word, cnt FROM common", tables))
    tolerance = fetch_exact(
        "SELECT count(*) / 10000 FROM content WHERE corpus IN ('a', 'b')", tables
    )[0][0]
    actual = rows(estimates.approx_top_common_words(spark, tables))
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))
    assert all(abs(estimate - exact[word]) <= tolerance for _, word, estimate in actual)
    min_count = min(exact.pop(word) for _, word, _ in actual)
    assert max(exact.values(), default=0) <= (
        min_count + 2 * tolerance if len(actual) == 20 else tolerance
    )


def test_word_lookup(spark, tables):
    exact = Counter(
        dict(fetch_exact("SELECT word, count(*) FROM tokens GROUP BY 1", tables))
    )
    count_lines = [
        text for (text,) in fetch("SELECT text FROM count_lines", tables) if text
    ]
    actual = rows(estimates.approx_word_lookup(spark, tables))
    assert [word for word, _ in actual] == sorted(
        {text.split("\t")[0] for text in count_lines if "\t" in text} - {""}
    )
    errors = np.array([estimate - exact[word] for word, estimate in actual])
    assert errors.min() >= 0 and np.mean(errors <= exact.total() / 100_000) >= 0.99


def test_basket_quantiles(spark, tables):
    actual = rows(estimates.approx_basket_quantiles(spark, tables))
    assert len(actual) == 12
    for side, permille, n, size in actual:
        sizes = np.array(
            fetch_exact(f"SELECT count(*) FROM usable GROUP BY {side}_id", tables)
        )
        assert n == len(sizes) and size in sizes
        assert 1000 * np.sum(sizes <= size) >= (permille - 1) * n
        assert 1000 * np.sum(sizes < size) <= (permille + 1) * n


def test_basket_samples_are_deterministic_and_unbiased(spark, medium_tables):
    sample = rows(estimates.sample_baskets(spark, medium_tables))
    assert sample == rows(
        ratings.sample_baskets(load_rating_pairs(spark, medium_tables).repartition(7))
    )
    sample_by_key = {row[:2]: row[2:] for row in sample}
    for order_by in ("item_id", "max(score), item_id", "min(arrived_at), item_id"):
        sql = f"""
            SELECT user_id, item_id, max(score), count(*) OVER (PARTITION BY user_id),
                   row_number() OVER (PARTITION BY user_id ORDER BY {order_by})
            FROM usable GROUP BY 1, 2"""
        pairs = fetch_exact(sql, medium_tables)
        matched = [pair for pair in pairs if sample_by_key.get(pair[:2]) == pair[2:4]]
        assert Counter(pair[0] for pair in matched) == {
            pair[0]: min(20, pair[3]) for pair in pairs
        }
        relative_ranks = [
            (rank - 0.5) / n_items for *_, n_items, rank in matched if n_items > 20
        ]
        assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / len(relative_ranks) ** 0.5
    assert len(matched) == len(sample)


def test_item_cosine_similarity(spark, tables):
    _, items, scores, _ = load_rating_matrix(tables)
    unit_vectors = scores / np.maximum(np.linalg.norm(scores, axis=0), 1e-300)
    cosines = np.triu(unit_vectors.T @ unit_vectors, 1)
    actual = estimates.approx_item_cosine(spark, tables).collect()
    exact, estimate = np.transpose(
        [(cosines[items[a], items[b]], value) for a, b, value in actual]
    )
    assert np.sum(exact >= 0.2) >= 0.95 * np.sum(cosines >= 0.2)
    assert np.mean(exact < 0.1) <= 0.01
    assert np.mean(abs(estimate - exact) <= 0.2 * exact) >= 0.9


def test_cosine_similarity_when_popular_items_are_sampled(spark):
    pairs = spark.range(90_000).selectExpr(
        "id div 3 + id % 3 * 15000 AS user_id",
        "string(id % 3) AS item_id",
        "4D AS score",
    )
    half = pytest.approx(0.5, rel=0.2)
    assert rows(similarity.estimate_cosine_similarity(pairs)) == [
        ("0", "1", half),
        ("1", "2", half),
    ]


@pytest.mark.parametrize("options", [{}, {"block_size": 32}])
def test_similar_users(spark, medium_tables, options):
    users, _, _, counts = load_rating_matrix(medium_tables)
    interactions = np.sign(counts) * (np.count_nonzero(counts, axis=1) >= 5)[:, None]
    intersections = interactions @ interactions.T
    sizes = interactions.sum(axis=1)
    exact = intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)
    np.fill_diagonal(exact, 0)

    totals = np.zeros(len(users))
    actual = similarity.find_similar_users(
        load_rating_pairs(spark, medium_tables), **options
    )
    for user, rank, neighbour, value in actual.collect():
        assert rank <= 5 and value == exact[users[user], users[neighbour]] > 0
        totals[users[user]] += value
    optimal_totals = np.sort(exact)[:, -5:].sum(axis=1)
    assert (
        np.mean(totals[optimal_totals > 0] / optimal_totals[optimal_totals > 0]) >= 0.8
    )


def test_approx_recommendations_have_near_optimal_scores(spark, tables):
    users, items, scores, counts = load_rating_matrix(tables)
    exact = np.where(counts > 0, np.nan, scores @ (counts.T @ counts))
    totals = np.zeros(len(users))
    ranks_by_user = defaultdict(list)
    for user, rank, item in rows(estimates.approx_recommend_top_n(spark, tables)):
        totals[users[user]] += exact[users[user], items[item]]
        ranks_by_user[user].append(rank)
    assert not np.isnan(totals).any()
    assert all(
        ranks == list(range(1, 11))[: len(ranks)] for ranks in ranks_by_user.values()
    )
    optimal_totals = np.sort(np.fmax(exact, 0))[:, -10:].sum(axis=1)
    assert (
        np.mean(totals[optimal_totals > 0] / optimal_totals[optimal_totals > 0]) >= 0.95
    )
