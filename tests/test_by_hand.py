"""Check queries against hand-computed results, brute-force references and invariants."""

from collections import Counter
from datetime import date
from math import log, log2
from pathlib import Path

import numpy as np
import pytest

from cotally.operators.history import get_ratings_as_of
from cotally.queries import corpora, items, ratings, recommendations, words
from tests.odd_tables import DAY, HOUR, MINUTE, START, TICK, write_table
from tests.support import fetch, load_rating_matrix, rows


@pytest.fixture
def rated(spark, tmp_path_factory):
    """A data folder of (user, item, score, time after the start) ratings."""

    def make_data_dir(entries) -> str:
        path = tmp_path_factory.mktemp("rated")
        write_table(
            path, "ratings", [(*row, START + dt, START + dt) for *row, dt in entries]
        )
        return str(path)

    return make_data_dir


@pytest.fixture
def chosen(rated):
    """Return a factory for a data directory of ratings, given one basket string per user.

    Each character is an item ID, and a user's ratings are one minute apart.
    """
    return lambda *baskets: rated(
        (user, item, 1.0, position * MINUTE)
        for user, basket in enumerate(baskets)
        for position, item in enumerate(basket)
    )


@pytest.fixture
def written(spark, tmp_path):
    """Return a factory for a data directory of (text, day) lines, with `the` as the stop word."""

    def make_data_dir(*lines: tuple[str | None, int]) -> str:
        dated = [(text, START + day * DAY, START + day * DAY) for text, day in lines]
        write_table(
            tmp_path,
            "corpus_lines",
            [(n, "a", "f", *row) for n, row in enumerate(dated)],
        )
        write_table(tmp_path, "stop_words", [(1, "the")])
        return str(tmp_path)

    return make_data_dir


def approx_rows(expected: list[tuple]) -> list:
    return [pytest.approx(row) for row in expected]


def compute_jaccard_neighbours(data_dir: str) -> dict[str, list[tuple]]:
    _, item_index, _, counts = load_rating_matrix(data_dir)
    users_by_item = {
        item: set(np.flatnonzero(counts[:, i])) for item, i in item_index.items()
    }
    return {
        item: sorted(
            (
                (
                    other,
                    len(users_a & users_b),
                    len(users_a & users_b) / len(users_a | users_b),
                )
                for other, users_b in users_by_item.items()
                if other != item and users_a & users_b
            ),
            key=lambda neighbour: -neighbour[2],
        )[:10]
        for item, users_a in users_by_item.items()
    }


def test_count_drift_baseline_is_robust_to_outlier(spark, written, tmp_path):
    stable = {f"w{n}": 100 + n for n in range(20)}
    saved = stable | {"up": 10, "down": 200, "slightly": 100, "absurd": 2_492_492_312}
    current = {word: 3 * n for word, n in stable.items()} | {
        "up": 300,
        "down": 30,
        "slightly": 500,
    }
    lines = [
        (n, "a", "f", f"{word}\t{cnt}") for n, (word, cnt) in enumerate(saved.items())
    ]
    write_table(tmp_path, "count_lines", lines)
    data = written(*((f"{word} " * cnt, 0) for word, cnt in current.items()))
    actual = rows(corpora.saved_count_drift(spark, data).select("word", "rising"))
    assert actual == [("absurd", False), ("down", False), ("up", True)]


@pytest.mark.parametrize("score", [3.0, 3.3, 0.1])
def test_adjusted_cosine_is_null_for_constant_ratings(spark, rated, score):
    data = rated((user, item, score, DAY) for user in range(5) for item in "abc")
    assert {
        row.similarity for row in items.item_adjusted_cosine(spark, data).collect()
    } == {None}


def test_adjusted_cosine_removes_user_bias(spark, rated):
    scores = {"a": 0.1, "b": 0.2, "c": 0.3}
    data = rated(
        (n, item, scores[item] + 1.1 * n, DAY) for n in range(5) for item in scores
    )
    expected = [("a", "b", 5, None), ("a", "c", 5, -1.0), ("b", "c", 5, None)]
    assert rows(items.item_adjusted_cosine(spark, data)) == expected


def test_significant_pairs_include_correlated_items_but_not_universal_items(
    spark, chosen
):
    actual = rows(
        items.significant_item_pairs(spark, chosen(*["abz"] * 10, *["cz"] * 10))
    )
    assert actual == approx_rows([("a", "b", 10, 5.0, 40 * log(2))])


def test_association_rules_cover_both_directions(spark, chosen):
    data = chosen(*["aab"] * 5, *"aaaaa", *["cd"] * 4, *"eeeeee")
    actual = rows(items.association_rules(spark, data))
    assert actual == approx_rows(
        [("a", "b", 5, 0.25, 0.5, 2.0), ("b", "a", 5, 0.25, 1.0, 2.0)]
    )


def test_session_ends_after_gap_over_30_minutes(spark, rated):
    offsets = {"a": 0 * HOUR, "b": HOUR / 2, "c": HOUR + TICK, "d": HOUR + MINUTE}
    data = rated((1, item, 1.0, offset) for item, offset in offsets.items())
    assert rows(items.visit_cooccurrence(spark, data)) == [("a", "b", 1), ("c", "d", 1)]


def test_transitions_use_first_rating_of_each_item(spark, chosen):
    actual = rows(ratings.next_item_transitions(spark, chosen("abac", "ab", "ac")))
    assert actual == approx_rows(
        [("a", "b", 2, 2 / 3), ("a", "c", 1, 1 / 3), ("b", "c", 1, 1.0)]
    )


@pytest.mark.parametrize("shift", [0 * DAY, 5 * DAY])
def test_time_decay_halves_rating_every_full_14_days(spark, rated, shift):
    ages = {1: 14 * DAY - TICK, 2: 14 * DAY, 3: 28 * DAY}
    entries = [(0, "a", 1.0, shift), (0, "b", 1.0, shift)]
    data = rated(
        entries + [(user, "a", 4.0, shift - age) for user, age in ages.items()]
    )
    actual = rows(recommendations.recommend_time_decayed(spark, data))
    assert actual == [(1, 1, "b", 4.0), (2, 1, "b", 2.0), (3, 1, "b", 1.0)]


def test_holdout_item_ranked_second_is_a_hit_for_k_at_least_two(spark, chosen):
    data = chosen("abcde", "pqrst", "ae", "ax", "ax")
    actual = rows(recommendations.holdout_hit_rate(spark, data))
    hits = [(k, 2, 1, 0.5, 0.5 / log2(3)) for k in range(2, 11)]
    assert actual == approx_rows([(1, 2, 0, 0.0, 0.0), *hits])


def test_similar_items_match_brute_force_jaccard(spark, odd_tables):
    expected = [
        (item, rank, *neighbour)
        for item, neighbours in compute_jaccard_neighbours(odd_tables).items()
        for rank, neighbour in enumerate(neighbours, 1)
    ]
    assert rows(items.similar_items_jaccard(spark, odd_tables)) == approx_rows(expected)


def test_communities_match_reference_label_propagation(spark, odd_tables):
    knn_graph = compute_jaccard_neighbours(odd_tables)
    adjacency, labels = {item: {item} for item in knn_graph}, {
        item: item for item in knn_graph
    }
    for item, neighbours in knn_graph.items():
        for other, *_ in neighbours:
            adjacency[item].add(other)
            adjacency[other].add(item)
    for _ in range(10):
        votes = {
            item: Counter(sorted(map(labels.get, nodes)))
            for item, nodes in adjacency.items()
        }
        labels = {item: counts.most_common(1)[0][0] for item, counts in votes.items()}
    sizes = Counter(labels.values())
    expected = [(item, label, sizes[label]) for item, label in labels.items()]
    assert rows(items.item_communities(spark, odd_tables)) == expected


def test_random_walk_recommendations_match_dense_iteration(spark, odd_tables):
    user_index, item_index, _, counts = load_rating_matrix(odd_tables)
    transitions = np.zeros((len(item_index), len(item_index)))
    for item, neighbours in compute_jaccard_neighbours(odd_tables).items():
        for other, *_ in neighbours:
            transitions[item_index[item], item_index[other]] = 0.85 / len(neighbours)
    probs = restart_probs = np.sign(counts) / np.sign(counts).sum(axis=1, keepdims=True)
    for _ in range(5):
        probs = probs @ transitions + 0.15 * restart_probs
    request_users = {
        user for (user,) in fetch("SELECT user_id FROM score_requests", odd_tables)
    }
    expected = []
    for user in sorted(request_users & user_index.keys()):
        candidates = zip(
            item_index, np.where(counts[user_index[user]], 0, probs[user_index[user]])
        )
        ranked = sorted(
            (c for c in candidates if c[1] > 0), key=lambda c: -round(c[1], 12)
        )
        expected += [(user, rank, *c) for rank, c in enumerate(ranked[:10], 1)]
    assert rows(
        recommendations.random_walk_recommend(spark, odd_tables)
    ) == approx_rows(expected)


def test_path_graph_centrality_has_mean_one(spark, written):
    end, middle = 1.0, 1.0
    for _ in range(10):
        end, middle = 0.15 + 0.85 * middle / 2, 0.15 + 0.85 * 2 * end
    actual = rows(
        words.word_centrality(spark, written(("x the y y z", 0), ("alone", 0)))
    )
    assert actual == approx_rows(
        [("a", "x", 1, end), ("a", "y", 2, middle), ("a", "z", 1, end)]
    )
    assert sum(row[3] for row in actual) == pytest.approx(3)


def test_collocation_lift_includes_rare_bigrams_in_totals(spark, written):
    data = written(*[("x y the z", 0)] * 5, ("x z", 0), ("p q r s t", 0))
    assert rows(words.word_collocations(spark, data)) == approx_rows(
        [("x", "y", 5, 50 / 30)]
    )


def test_rising_words_compare_only_consecutive_weeks(spark, written):
    data = written(("x y y the", 6), ("x x x y y z the the", 7), ("late", 21))
    monday = date(2025, 3, 10)
    expected = [(monday, 1, "x", 3, 1, 2.0), (monday, 2, "z", 1, 0, 2.0)]
    assert rows(corpora.weekly_rising_words(spark, data)) == expected


def test_cumulative_vocabulary_size_reaches_distinct_word_count(spark, written):
    actual = rows(
        words.vocabulary_growth(spark, written(("x the x", 0), (None, 1), ("x y", 3)))
    )
    assert [row[2:] for row in actual] == [(3, 2, 2), (0, 0, 2), (2, 1, 3)]


def test_spelling_suggestions_cover_each_edit_type(spark, written):
    data = written(
        ("word " * 20 + "ward " * 10, 0), ("wor w😀ord wird wrod Word wd rowd wdor", 0)
    )
    actual = rows(words.spelling_suggestions(spark, data))
    n_corrections = {"Word": 1, "wird": 2, "wor": 1, "wrod": 1, "w😀ord": 1}
    assert actual == [(word, 1, "word", 20, n) for word, n in n_corrections.items()]


def test_search_ignores_term_order_and_duplicates(spark, tmp_path):
    write_table(
        tmp_path, "documents", [(1, "x y", "s"), (2, "y z", "s"), (3, None, "s")]
    )
    write_table(tmp_path, "benchmark", [(1, "x y"), (2, "y q x x")])
    actual = rows(words.document_search_job(spark, str(tmp_path)))
    ranking = [(1, 1, 2, log(2) + log(1.2)), (2, 2, 1, log(1.2))]
    assert actual == approx_rows(
        [(query_id, *row) for query_id in (1, 2) for row in ranking]
    )


def test_influence_audit_flags_account_dominating_pair_with_duplicates(spark, chosen):
    actual = rows(
        items.account_influence_audit(spark, chosen("aaabbc", *["ab"] * 4, "a"))
    )
    others = [(user, 1, 1 / 15, 0, 0) for user in range(1, 5)]
    assert actual == approx_rows([(0, 11, 11 / 15, 2, 1), *others, (5, 0, 0.0, 0, 0)])


def test_rating_history_handles_duplicates_updates_and_deletes(spark, tmp_path):
    days = [START + n * DAY for n in range(6)]
    events = zip([2.0, 1.0, 2.0, 3.0, 9.0], [days[0], *days])
    write_table(
        tmp_path, "ratings", [(1, "a", score, None, ts) for score, ts in events]
    )
    changes = [(n, 1, "a", 3.0, n < 5, days[n]) for n in (3, 4, 5)]
    write_table(tmp_path, "rating_changes", changes * 2)
    history = ratings.rating_history_job(spark, str(tmp_path))
    actual = rows(history.select("version", "score", "ended_by"))
    assert actual == [(1, 2.0, "replaced"), (2, 3.0, "withdrawn"), (3, 3.0, None)]
    scores = [
        [row.score for row in get_ratings_as_of(history, ts).collect()] for ts in days
    ]
    assert scores == [[2.0], [2.0], [3.0], [], [], [3.0]]


def test_backtest_does_not_leak_same_day_ratings(spark, rated):
    earlier = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (4, "c")]
    same_day = [(1, "b"), *((user, item) for user in (5, 6, 7) for item in "ad")]
    data = rated(
        [
            (*pair, 2.0, HOUR if pair in same_day else -TICK)
            for pair in earlier + same_day
        ]
    )
    write_table(
        Path(data),
        "score_requests",
        [(9, 1, list("adcb"), START), (8, 1, ["a"], START)],
    )
    actual = rows(recommendations.request_backtest_job(spark, data))
    assert actual == [(9, "b", 2.0, True, "c", False)]
