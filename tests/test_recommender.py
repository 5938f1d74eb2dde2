"""Test every execution strategy for the matrix and scores against brute-force results."""

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from cotally.kernels import dense
from cotally.models.cooccurrence import CooccurrenceModel
from cotally.operators import (
    candidates,
    cooccurrence,
    itemsets,
    neighbours,
    popularity,
    scoring,
)
from cotally.operators.allocation import allocate
from cotally.operators.ratings import aggregate_rating_pairs
from cotally.plans import row_sums, tiles
from tests.support import get_executed_plan, rows

SCHEMA = "user_id long, item_id string, score double"
ITEMS = ["", "ｋ", "𝐤", *map(str, range(37))]


def generate_skewed_ratings() -> list[tuple]:
    """Generate ratings with two heavy users (over 1/3 of rows), a hot item and an isolated pair."""
    rng = random.Random(1)
    users = [0] * 22 + [1] * 9 + list(range(2, 60))
    items = ITEMS + ["7"] * 12
    scores = [-2.0, 0.0, 1.0, 2.5, 4.0]
    ratings = [
        (rng.choice(users), rng.choice(items), rng.choice(scores)) for _ in range(420)
    ]
    return [*ratings, (99, "island", 5.0)]


RATINGS = generate_skewed_ratings()


def brute_force_matrix() -> Counter:
    return Counter((a[1], b[1]) for a, b in permutations(RATINGS, 2) if a[0] == b[0])


def brute_force_scores(related_only: bool) -> list[tuple]:
    matrix = brute_force_matrix()
    baskets = defaultdict(dict)
    for user, item, score in sorted(RATINGS):
        baskets[user][item] = score
    return sorted(
        (
            user,
            item,
            sum(score * matrix[rated, item] for rated, score in basket.items()),
        )
        for user, basket in baskets.items()
        for item in {rating[1] for rating in RATINGS} - basket.keys()
        if not related_only or any(matrix[rated, item] for rated in basket)
    )


def rank_top_n_per_group(cells: list[tuple], n: int) -> list[tuple]:
    """Return each group's top n positive (group, member, value) as (group, rank, member, value)."""
    ranked, ranks = [], Counter()
    for group, member, value in sorted(
        cells, key=lambda cell: (cell[0], -cell[2], cell[1])
    ):
        ranks[group] += 1
        if value > 0 and ranks[group] <= n:
            ranked.append((group, ranks[group], member, value))
    return ranked


@pytest.fixture(scope="module")
def model(spark) -> CooccurrenceModel:
    return CooccurrenceModel.fit(
        aggregate_rating_pairs(spark.createDataFrame(RATINGS, SCHEMA))
    )


@pytest.fixture
def tiny_pieces(monkeypatch, configure):
    monkeypatch.setattr(row_sums, "ENTRIES_PER_PIECE", 8)
    monkeypatch.setattr(row_sums, "CELLS_PER_PACK", 6)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})


@pytest.fixture(params=["one tile", "many tiles", "sparse"])
def strategy(request, monkeypatch):
    if request.param == "many tiles":
        monkeypatch.setattr(tiles, "MAX_STRIPE_CELLS", 500)
        monkeypatch.setattr(tiles, "MAX_BAND_ENTRIES", 120)
        monkeypatch.setattr(dense, "STRIP_CELLS", 30)
    if request.param == "sparse":
        monkeypatch.setattr(tiles, "SPARSE_CELL_COST", 0)
        request.getfixturevalue("tiny_pieces")


def test_duplicate_ratings_count_in_matrix_but_are_deduplicated_for_scoring(spark):
    entries = [
        (1, "7", 2.0),
        (1, "7", 2.0),
        (1, "8", 1.0),
        (2, "7", 3.0),
        (2, "9", 1.0),
    ]
    ratings = spark.createDataFrame(entries, SCHEMA)
    cells = rows(
        cooccurrence.build_cooccurrence_matrix(aggregate_rating_pairs(ratings)).filter(
            "co > 0"
        )
    )
    assert cells == [
        ("7", "7", 2),
        ("7", "8", 2),
        ("7", "9", 1),
        ("8", "7", 2),
        ("9", "7", 1),
    ]
    assert rows(scoring.recommend(ratings)) == [(1, "9", 2.0), (2, "8", 6.0)]


def test_matrix(model):
    assert {
        (a, b): co for a, b, co in model.matrix.collect() if co
    } == brute_force_matrix()


def test_all_scores(model, strategy):
    assert rows(scoring.all_scores(model.pairs, model.matrix)) == brute_force_scores(
        False
    )


def test_related_scores_keep_zero_and_negative_sums(model, strategy):
    assert rows(
        scoring.related_scores(model.pairs, model.matrix)
    ) == brute_force_scores(True)


@pytest.mark.parametrize("related_only", [False, True])
def test_ordered_scores(model, strategy, related_only):
    score_fn = scoring.related_scores if related_only else scoring.all_scores
    actual = score_fn(model.pairs, model.matrix, in_order=True).collect()
    assert actual == brute_force_scores(related_only)


def test_ordered_scores_avoid_sort_for_small_catalog(model, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TILE_OUTPUT", 400)
    scores = scoring.all_scores(model.pairs, model.matrix, in_order=True)
    assert scores.collect() == brute_force_scores(False)
    assert scores.rdd.getNumPartitions() > 4 and "Sort " not in get_executed_plan(
        scores
    )


def test_densify_with_multiple_stripes(model, monkeypatch):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_STRIPE", 3)
    matrix = brute_force_matrix()
    items = sorted({rating[1] for rating in RATINGS})
    expected = [(a, b, matrix[a, b]) for a in items for b in items]
    assert rows(cooccurrence.densify(model.matrix, model.audiences)) == expected


def test_top_items(model, strategy):
    assert rows(model.top_items(3)) == rank_top_n_per_group(brute_force_scores(True), 3)


@pytest.mark.parametrize("shortlisted", [2, 8, 30])
def test_top_items_with_candidate_shortlist(model, monkeypatch, shortlisted):
    monkeypatch.setattr(scoring, "SHORTLIST_FROM_ITEMS", 0)
    monkeypatch.setattr(scoring, "SHORTLIST_ITEMS", shortlisted)
    monkeypatch.setattr(tiles.TiledProduct, "terms_per_entry", shortlisted + 1)
    assert rows(model.top_items(3)) == rank_top_n_per_group(brute_force_scores(True), 3)


def test_sparsity_is_estimated_from_referenced_matrix_rows(spark):
    long_tail = spark.range(1, 5000).selectExpr(
        "id AS item_a", "0L AS item_b", "1L AS co"
    )
    matrix = long_tail.union(long_tail.select("item_b", "item_a", "co"))
    users = spark.range(1, 100).selectExpr("id AS user_id", "1D AS score")
    dense_product = scoring.build_score_product(
        users.selectExpr("*", "0L AS item_id"), matrix
    )
    sparse_product = scoring.build_score_product(
        users.selectExpr("*", "user_id AS item_id"), matrix
    )
    assert (dense_product.terms_per_entry, dense_product.too_sparse) == (4999, False)
    assert (sparse_product.terms_per_entry, sparse_product.too_sparse) == (1, True)


@pytest.mark.parametrize(
    "stripe_cells", [10_000, 500, 10], ids=["one tile", "many tiles", "join"]
)
def test_score_summaries(spark, model, monkeypatch, stripe_cells):
    monkeypatch.setattr(tiles, "MAX_STRIPE_CELLS", stripe_cells)
    matrix = brute_force_matrix()
    ratings = {rating[:2]: rating[2] for rating in sorted(RATINGS)}
    expected = []
    for user, item, score in brute_force_scores(True):
        contributors = [
            rated for rater, rated in ratings if rater == user and matrix[rated, item]
        ]
        terms = {
            rated: ratings[user, rated] * matrix[rated, item] for rated in contributors
        }
        weight = sum(matrix[rated, item] for rated in contributors)
        top_item = max(terms, key=terms.get)
        expected.append(
            (user, item, score, weight, len(contributors), terms[top_item], top_item)
        )
    requested = [cell[:2] for cell in brute_force_scores(False)] + [
        (0, "unknown"),
        (-1, "7"),
    ]
    requested = spark.createDataFrame(requested, "user_id long, item_id string")
    assert (
        rows(candidates.summarize_contributions(requested, model.pairs, model.matrix))
        == expected
    )


def test_top_users(model, strategy):
    by_item = [(item, user, score) for user, item, score in brute_force_scores(True)]
    assert rows(
        scoring.top_users(model.pairs, model.matrix, 4)
    ) == rank_top_n_per_group(by_item, 4)


def test_dense_matrix_scores_match_brute_force(model):
    dense_matrix = cooccurrence.densify(model.matrix, model.audiences)
    scores = scoring.sum_scores(
        scoring.compute_score_contributions(model.pairs, dense_matrix)
    )
    assert rows(scoring.exclude_rated(scores, model.pairs)) == brute_force_scores(False)


@pytest.mark.parametrize(
    ("giant_from", "most_giants"), [(1000, 32), (20, 1), (20, 32), (5, 6)]
)
def test_top_k_neighbours(model, monkeypatch, tiny_pieces, giant_from, most_giants):
    monkeypatch.setattr(neighbours, "GIANT_BASKET_ITEMS", giant_from)
    monkeypatch.setattr(neighbours, "MAX_GIANT_BASKETS", most_giants)
    actual = neighbours.top_k_neighbours(model.pairs, 3)
    cells = [(a, b, co) for (a, b), co in brute_force_matrix().items() if a != b]
    assert rows(
        actual.select("item_a", "rank", "item_b", "co")
    ) == rank_top_n_per_group(cells, 3)


def test_top_k_neighbours_avoids_pair_explosion_for_oversized_basket(spark):
    basket = spark.range(100_000).selectExpr(
        "0L AS user_id", "id AS item_id", "1 + id % 2 AS n_ratings"
    )
    nearest = neighbours.top_k_neighbours(basket, 2).filter("item_a IN (1, 500)")
    assert rows(nearest) == [(1, 3, 4, 1), (1, 5, 4, 2), (500, 1, 2, 1), (500, 3, 2, 2)]


def test_popular_items_skip_fully_rated_pages(spark, model, monkeypatch):
    monkeypatch.setattr(popularity, "PAGE_PLACES", 4)
    rated = {(user, item) for user, item, _ in RATINGS}
    rater_counts = Counter(item for _, item in rated)
    users = {user for user, _ in rated} | {-1}
    unrated = [
        (user, item, n_raters)
        for user in users
        for item, n_raters in rater_counts.items()
        if (user, item) not in rated
    ]
    new_users = spark.createDataFrame([(-1,), (None,)], "user_id long")
    assert rows(
        popularity.recommend_popular_items(model.pairs, new_users, 3)
    ) == rank_top_n_per_group(unrated, 3)


def test_frequent_itemsets_are_capped_at_four_items(spark):
    pairs = spark.range(5 * 30).selectExpr(
        "id div 30 AS user_id", "string(id % 30) AS item_id"
    )
    sizes = itemsets.find_frequent_itemsets(pairs).groupBy("n_items", "n_users").count()
    assert rows(sizes) == [(2, 5, 435), (3, 5, 4060), (4, 5, 27405)]


def test_ordered_scores_with_multiple_stripes_are_computed_once(
    spark, model, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_STRIPE_CELLS", 500)
    monkeypatch.setattr(tiles, "MAX_TILE_OUTPUT", 400)
    cell_count = spark.sparkContext.accumulator(0)
    original_every_cell = dense.every_cell

    def every_cell_spy(tile, reached_only):
        for cells in original_every_cell(tile, reached_only):
            cell_count.add(len(cells))
            yield cells

    monkeypatch.setattr(dense, "every_cell", every_cell_spy)
    actual = scoring.all_scores(model.pairs, model.matrix, in_order=True).collect()
    assert actual == brute_force_scores(False) and cell_count.value == len(actual)


def test_masking_many_rated_items_uses_bounded_memory():
    columns = np.arange(100_000)
    cells = {
        "stripe": 0 * columns,
        "inner": 0 * columns - 1,
        "column": columns,
        "weight": columns,
    }
    (blocks,) = dense.pack_blocks(iter([pa.record_batch(cells)]))
    rated = np.arange(-1, 100_000, 2)
    entries = pa.table({"row": 0 * rated, "inner": rated, "weight": 1.0 * (rated < 0)})
    tracemalloc.start()
    (top_items,) = dense.best_per_row(
        dense.Tile(entries, blocks["block"]), 2, 0.0, None
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        top_items["column"].to_pylist() == [99_998, 99_996] and peak_bytes < 16 * 2**20
    )


def test_recommend_exact_includes_oversized_basket_contributions(
    model, monkeypatch, strategy
):
    monkeypatch.setattr(neighbours, "GIANT_BASKET_ITEMS", 20)
    assert rows(scoring.recommend_exact(model.pairs, 3)) == rank_top_n_per_group(
        brute_force_scores(True), 3
    )


def test_recommend_exact_avoids_pair_explosion_for_oversized_basket(spark):
    large_basket = spark.range(100_000).selectExpr(
        "0L", "string(id)", "1 + int(id = 77)", "1D"
    )
    small_basket = spark.createDataFrame(
        [(1, "5", 1, 3.0)], ["user_id", "item_id", "n_ratings", "score"]
    )
    assert rows(scoring.recommend_exact(small_basket.union(large_basket), 2)) == [
        (1, 1, "77", 6.0),
        (1, 2, "0", 3.0),
    ]


@pytest.mark.parametrize("shortlisted", [2, 25])
def test_recommend_approx_is_within_five_percent_of_exact(
    model, monkeypatch, shortlisted
):
    monkeypatch.setattr(scoring, "SHORTLIST_ITEMS", shortlisted)
    exact_totals, approx_totals = Counter(), Counter()
    for totals, recommendations in (
        (exact_totals, rank_top_n_per_group(brute_force_scores(True), 3)),
        (approx_totals, rows(scoring.recommend_approx(model.pairs, 3))),
    ):
        for user, _, _, score in recommendations:
            totals[user] += score
    assert all(
        0.95 * total <= approx_totals[user] <= total
        for user, total in exact_totals.items()
    )


def test_single_user_scoring_builds_matrix_rows_only_for_rated_items(spark, model):
    user_pairs = model.pairs.filter("user_id = 5")
    submatrix = cooccurrence.build_cooccurrence_submatrix(model.pairs, user_pairs)
    assert rows(submatrix.select("item_a").distinct()) == rows(
        user_pairs.select("item_id")
    )
    actual = scoring.recommend(
        spark.createDataFrame(RATINGS, SCHEMA), user_pairs, include_zero=False
    )
    assert rows(actual) == [cell for cell in brute_force_scores(True) if cell[0] == 5]


def test_allocation_matches_sequential_greedy_algorithm(model):
    quota = -(-len({user for user, _, _ in RATINGS}) // 8)
    offers = {}
    offer_counts = Counter()
    ranked_items = rank_top_n_per_group(brute_force_scores(True), len(ITEMS))
    for user, rank, item, score in sorted(ranked_items, key=lambda row: -row[3]):
        if user not in offers and offer_counts[item] < quota:
            offers[user] = user, item, score, rank
            offer_counts[item] += 1
    assert rows(allocate(model.pairs, users_per_offer=8)) == sorted(offers.values())
