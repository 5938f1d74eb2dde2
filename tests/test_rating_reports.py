"""Check rating and recommendation reports against a Python reference on edge-case data."""

from collections import Counter, defaultdict
from functools import cache
from math import isfinite
from statistics import fmean

from cotally.queries import items, ratings, recommendations
from tests.odd_tables import START, make_edge_case_tables, write_table
from tests.support import assert_rows

TABLES = make_edge_case_tables()


def rank_top_n(scores: dict, n: int) -> list[tuple]:
    """Return (rank, key, score) for the n highest positive scores."""
    ordered = sorted((-score, key) for key, score in scores.items() if score > 0)
    return [(rank, key, -score) for rank, (score, key) in enumerate(ordered[:n], 1)]


class ReferenceModel:
    """Valid (user, item, score, ...) rows as nested dictionaries, and the scores they lead to."""

    def __init__(self, entries):
        self.baskets = defaultdict(dict)
        for user, item, score, *extra_fields in entries:
            if None not in (user, item, score) and isfinite(score):
                self.baskets[user].setdefault(item, []).append((score, *extra_fields))
        self.items = {item for basket in self.baskets.values() for item in basket}
        self.co = cache(self._co)

    def _co(self, a, b) -> int:
        counts = (
            (len(basket.get(a, ())), len(basket.get(b, ())))
            for basket in self.baskets.values()
        )
        return sum(m * (n - (a == b)) for m, n in counts)

    def rated(self, user) -> dict:
        basket = self.baskets.get(user, {})
        return {
            item: max(score for score, *_ in events) for item, events in basket.items()
        }

    def raters(self, item) -> list:
        return [user for user, basket in self.baskets.items() if item in basket]

    def reasons(self, user, item) -> dict:
        scores = self.rated(user)
        return {
            rated_item: scores[rated_item] * self.co(rated_item, item)
            for rated_item in scores
            if self.co(rated_item, item)
        }

    def score(self, user, item) -> float:
        return sum(self.reasons(user, item).values())

    def unrated(self, user) -> dict:
        return {
            item: self.score(user, item)
            for item in self.items - self.rated(user).keys()
        }


REFERENCE_MODEL = ReferenceModel(TABLES["ratings"])
EXPECTED_RECOMMENDATIONS = [
    (user, *entry)
    for user in REFERENCE_MODEL.baskets
    for entry in rank_top_n(REFERENCE_MODEL.unrated(user), 10)
]
ELIGIBLE_CANDIDATES = {
    (request, user): [
        item
        for item in dict.fromkeys(candidates or ())
        if item is not None and item not in REFERENCE_MODEL.rated(user)
    ]
    for request, user, candidates, _ in TABLES["score_requests"]
}
REQUESTED_PAIRS = {
    (user, item)
    for (_, user), candidates in ELIGIBLE_CANDIDATES.items()
    for item in candidates
    if user is not None
}


def test_ingests_raw_records_and_unions_with_rating_log(spark, tmp_path):
    # The malformed records are synthetic, one per rejection reason.
    records = ["01,K7,4.,x", "1,a", "x,,1", "1,,n/a", "1,a,1e999"]
    write_table(
        tmp_path, "rating_lines", [(5, "f", " \t".join(records)), (6, "f", None)]
    )
    write_table(
        tmp_path,
        "ratings",
        [(2, "a", score, None, START) for score in (3.0, 3.0, None)],
    )
    reject_reasons = ("short", "user", "item", "score")
    parsed = [
        (1, "K7", 4.0, None),
        *((None, None, None, reason) for reason in reject_reasons),
    ]
    expected = [
        (5, idx + 1, records[idx], *fields) for idx, fields in enumerate(parsed)
    ]
    assert_rows(ratings.ingest_rating_lines(spark, str(tmp_path)), expected)
    expected_union = [("file", 1, "K7", 4.0, None), *[("log", 2, "a", 3.0, None)] * 2]
    assert_rows(ratings.union_rating_sources(spark, str(tmp_path)), expected_union)


def test_dedupes_ratings_by_user_and_item(spark, odd_tables):
    expected = [
        (
            user,
            item,
            len(events),
            REFERENCE_MODEL.rated(user)[item],
            max((arrived_at, score) for score, _, arrived_at in events)[1],
        )
        for user, basket in REFERENCE_MODEL.baskets.items()
        for item, events in basket.items()
    ]
    assert_rows(ratings.dedupe_ratings(spark, odd_tables), expected)


def test_item_catalog_matches_reference(spark, odd_tables):
    expected = []
    for item_idx, item in enumerate(sorted(REFERENCE_MODEL.items), 1):
        raters = REFERENCE_MODEL.raters(item)
        n_ratings = sum(len(REFERENCE_MODEL.baskets[user][item]) for user in raters)
        mean = fmean(REFERENCE_MODEL.rated(user)[item] for user in raters)
        expected.append((item, item_idx, n_ratings, len(raters), mean))
    assert_rows(ratings.item_catalog(spark, odd_tables), expected)


def test_basket_size_profile_reconciles_with_cooccurrence_total(spark, odd_tables):
    buckets = defaultdict(Counter)
    for basket in REFERENCE_MODEL.baskets.values():
        n = sum(map(len, basket.values()))
        counts = {
            "users": 1,
            "ratings": n,
            "repeats": n - len(basket),
            "pairs": n * (n - 1),
        }
        buckets[2 ** (n.bit_length() - 1)].update(counts)
    total = sum(
        REFERENCE_MODEL.co(a, b)
        for a in REFERENCE_MODEL.items
        for b in REFERENCE_MODEL.items
    )
    expected = [
        (size, *stats.values(), stats["pairs"] / total)
        for size, stats in buckets.items()
    ]
    assert_rows(ratings.basket_size_profile(spark, odd_tables), expected)


def test_item_cooccurrence_matches_reference(spark, odd_tables):
    expected = [
        (a, b, REFERENCE_MODEL.co(a, b))
        for a in REFERENCE_MODEL.items
        for b in REFERENCE_MODEL.items
        if a == b or REFERENCE_MODEL.co(a, b)
    ]
    assert_rows(items.item_cooccurrence(spark, odd_tables), expected)


def test_bought_together_matches_reference(spark, odd_tables):
    model = ReferenceModel((order, part, 1.0) for order, part, _ in TABLES["lineitem"])
    expected = [
        (part, *entry)
        for part in model.items
        for entry in rank_top_n(
            {other: model.co(part, other) for other in model.items - {part}}, 5
        )
    ]
    assert_rows(items.bought_together(spark, odd_tables), expected)


def test_pruned_recommendations_use_top_50_neighbours_per_product(spark, odd_tables):
    customer_by_order = dict(TABLES["orders"])
    model = ReferenceModel(
        (customer_by_order.get(order), *fields) for order, *fields in TABLES["lineitem"]
    )
    neighbours = {
        part: rank_top_n(
            {other: model.co(part, other) for other in model.items - {part}}, 50
        )
        for part in model.items
    }
    expected = []
    for user, basket in model.baskets.items():
        scores = Counter()
        for part, quantity in model.rated(user).items():
            scores.update(
                {
                    neighbour: quantity * count
                    for _, neighbour, count in neighbours[part]
                }
            )
        unrated = {part: score for part, score in scores.items() if part not in basket}
        expected += [(user, *entry) for entry in rank_top_n(unrated, 10)]
    assert_rows(recommendations.recommend_pruned_matrix(spark, odd_tables), expected)


def test_scores_for_all_and_requested_users_match_reference(spark, odd_tables):
    scores = [
        (user, *entry)
        for user in REFERENCE_MODEL.baskets
        for entry in REFERENCE_MODEL.unrated(user).items()
    ]
    assert_rows(recommendations.recommend_all_items(spark, odd_tables), scores)
    requested_users = {user for _, user in ELIGIBLE_CANDIDATES}
    requested_scores = [
        row
        for row in scores
        if row[0] in requested_users and REFERENCE_MODEL.reasons(*row[:2])
    ]
    assert_rows(
        recommendations.recommend_requested_users(spark, odd_tables), requested_scores
    )


def test_top_n_recommendations_and_explanations_match_reference(spark, odd_tables):
    assert_rows(
        recommendations.recommend_top_n(spark, odd_tables), EXPECTED_RECOMMENDATIONS
    )
    expected = []
    for user, _, item, score in EXPECTED_RECOMMENDATIONS:
        contributions = REFERENCE_MODEL.reasons(user, item)
        ((_, top_contributor, contribution),) = rank_top_n(contributions, 1)
        expected.append(
            (user, item, score, top_contributor, contribution, len(contributions))
        )
    assert_rows(recommendations.explain_recommendations(spark, odd_tables), expected)


def test_item_audience_matches_reference(spark, odd_tables):
    expected = []
    for item in REFERENCE_MODEL.items:
        scores = {
            user: REFERENCE_MODEL.score(user, item)
            for user in REFERENCE_MODEL.baskets.keys() - REFERENCE_MODEL.raters(item)
        }
        expected += [(item, *entry) for entry in rank_top_n(scores, 100)]
    assert_rows(recommendations.item_audience(spark, odd_tables), expected)


def test_recommendation_exposure_matches_reference(spark, odd_tables):
    expected = []
    for item in REFERENCE_MODEL.items:
        ranks = [row[1] for row in EXPECTED_RECOMMENDATIONS if row[2] == item]
        n_raters = len(REFERENCE_MODEL.raters(item))
        n_eligible_users = len(REFERENCE_MODEL.baskets) - n_raters
        exposure = len(ranks) / n_eligible_users if n_eligible_users else None
        expected.append((item, n_raters, len(ranks), ranks.count(1), exposure))
    assert_rows(recommendations.recommendation_exposure(spark, odd_tables), expected)


def test_candidate_scores_and_predictions_match_reference(spark, odd_tables):
    scores = [(*pair, REFERENCE_MODEL.score(*pair)) for pair in REQUESTED_PAIRS]
    assert_rows(recommendations.candidate_scores(spark, odd_tables), scores)
    expected = []
    for user, item, score in scores:
        weight = sum(
            REFERENCE_MODEL.co(rated_item, item)
            for rated_item in REFERENCE_MODEL.rated(user)
        )
        expected.append((user, item, weight, score / weight if weight else None))
    assert_rows(recommendations.predict_weighted_mean(spark, odd_tables), expected)


def test_reranking_preserves_candidate_order_on_ties(spark, odd_tables):
    expected = [
        (request, rank, item, REFERENCE_MODEL.score(user, item))
        for (request, user), candidates in ELIGIBLE_CANDIDATES.items()
        for rank, item in enumerate(
            sorted(candidates, key=lambda item: -REFERENCE_MODEL.score(user, item)), 1
        )
    ]
    assert_rows(recommendations.rerank_candidates(spark, odd_tables), expected)
