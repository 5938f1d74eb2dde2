"""Queries that generate and evaluate item co-occurrence recommendations.

A user's score for a candidate item is the sum, over the items they rated in `ratings`, of their
highest rating times the rated item's co-occurrence with the candidate. Requests and their
candidates come from `score_requests`. Rankings break ties by ascending id.
"""

from pyspark.sql import DataFrame, SparkSession

from cotally.models.cooccurrence import CooccurrenceModel
from cotally.operators import candidates, evaluation, item_graph, popularity, scoring
from cotally.operators.allocation import allocate
from cotally.operators.backtest import replay_requests
from cotally.operators.cooccurrence import build_cooccurrence_submatrix
from cotally.operators.neighbours import top_k_neighbours
from cotally.operators.ratings import (
    build_time_decayed_pairs,
    purchases_as_ratings,
    aggregate_rating_pairs,
)
from cotally.plans.scratch import materialize, new_scratch_path
from cotally.queries.inputs import load_rating_pairs
from cotally.sources.sinks import publish_table
from cotally.sources.tables import read_table


def _fit_model(spark: SparkSession, data_dir: str) -> CooccurrenceModel:
    return CooccurrenceModel.fit(
        aggregate_rating_pairs(read_table(spark, data_dir, "ratings"))
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def _load_requester_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the requesting users' rating pairs and the submatrix needed to score them."""
    pairs = aggregate_rating_pairs(read_table(spark, data_dir, "ratings"))
    pairs, requester_pairs = scoring.get_all_and_filtered_pairs(
        pairs, _read_requests(spark, data_dir)
    )
    return requester_pairs, materialize(
        build_cooccurrence_submatrix(pairs, requester_pairs)
    )


def recommend_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unrated item for every user, directly from the ratings log.

    Returns `user_id`, `item_id` and `score`, which is zero for an unrelated item. The row count is
    roughly the number of users times the number of items.
    """
    return scoring.recommend(read_table(spark, data_dir, "ratings"))


def recommend_top_n(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten unrated items for each user.

    Returns `user_id`, `rank`, `item_id` and `score`. Only positive scores are included.
    """
    recommendations = scoring.recommend_exact(
        aggregate_rating_pairs(read_table(spark, data_dir, "ratings"))
    )
    return publish_table(recommendations, output or new_scratch_path(spark))


def recommend_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all related unrated items for the users who made a request.

    Returns `user_id`, `item_id` and `score`, which may be zero or negative. The matrix is still
    built from all users' ratings.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return scoring.recommend(
        ratings, users=_read_requests(spark, data_dir), include_zero=False
    )


def recommend_time_decayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user, halving a rating's weight for every two weeks of age.

    Returns `user_id`, `rank`, `item_id` and `score`. Age is measured from the latest arrival time.
    Time decay is not applied to the matrix.
    """
    return scoring.recommend_exact(
        build_time_decayed_pairs(read_table(spark, data_dir, "ratings"))
    )


def recommend_pruned_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, using each purchased product's top 50 neighbours.

    Returns `user_id`, `rank`, `item_id` and `score`. Reads `orders` and `lineitem`, using the
    quantity as the rating. The catalog is large, so pruning keeps the matrix linear in its size.
    """
    orders, lineitem = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    pairs = materialize(aggregate_rating_pairs(purchases_as_ratings(orders, lineitem)))
    return scoring.top_items(pairs, materialize(top_k_neighbours(pairs, 50)))


def random_walk_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per requesting user by a random walk on the item similarity graph.

    Returns `user_id`, `rank`, `item_id` and its probability `mass` after up to five hops from the
    user's rated items. This can reach items that never co-occur with those the user rated.
    """
    return item_graph.recommend_by_random_walk(
        load_rating_pairs(spark, data_dir), _read_requests(spark, data_dir)
    )


def popular_unrated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most popular unrated items per user as a fallback.

    Returns `user_id`, `rank`, `item_id` and the item's `n_users`, for every user with a rating or a
    request, including cold-start users.
    """
    pairs = load_rating_pairs(spark, data_dir)
    return popularity.recommend_popular_items(pairs, _read_requests(spark, data_dir))


def item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's target audience: the 100 highest-scoring users who have not rated it.

    Returns `item_id`, `rank`, `user_id` and `score`.
    """
    model = _fit_model(spark, data_dir)
    return scoring.top_users(model.pairs, model.matrix)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each top-ten recommendation with the rated item that contributed most to its score.

    Returns `user_id`, `item_id`, `score`, the top contributor `because_item`, its `contribution`,
    and `n_reasons`, the number of contributing items.
    """
    model = _fit_model(spark, data_dir)
    return candidates.explain(model.top_items(), model.pairs, model.matrix)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every requested candidate that the user has not rated.

    Returns `user_id`, `item_id` and `score`, one row per distinct candidate. The score is zero for
    an unknown user or an unknown or unrelated item.
    """
    pairs, matrix = _load_requester_inputs(spark, data_dir)
    unrated = candidates.unrated_candidates(_read_requests(spark, data_dir), pairs)
    return candidates.score_candidates(unrated, pairs, matrix).drop("weight")


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each requested candidate's score by the user's rated items.

    Returns `user_id`, the candidate `item_id`, a `rated_item`, their co-occurrence `co`, the
    `rating`, and `contribution`, which is `co` times `rating`.
    """
    pairs, matrix = _load_requester_inputs(spark, data_dir)
    unrated = candidates.unrated_candidates(_read_requests(spark, data_dir), pairs)
    return candidates.contributions(unrated, pairs, matrix)


def predict_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested candidate's rating as a weighted mean of the user's ratings.

    Returns `user_id`, `item_id`, the total co-occurrence `weight` with the user's items, and the
    `prediction`, which is null if that weight is zero.
    """
    pairs, matrix = _load_requester_inputs(spark, data_dir)
    unrated = candidates.unrated_candidates(_read_requests(spark, data_dir), pairs)
    return candidates.predict_weighted_means(unrated, pairs, matrix)


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each request's candidates by score, excluding those the user has already rated.

    Returns `request_id`, `rank`, `item_id` and `score`. Tied candidates, such as those of an
    unknown user, keep their order in the request.
    """
    return candidates.rerank(
        _read_requests(spark, data_dir), *_load_requester_inputs(spark, data_dir)
    )


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and NDCG at k from 1 to 10, holding out each user's latest item.

    Returns, per cutoff `k`, the `n_users` evaluated, `hits`, `hit_rate` and `ndcg`. Users with
    fewer than five items are not evaluated.
    """
    training, holdout = evaluation.hold_out_latest_items(
        read_table(spark, data_dir, "ratings")
    )
    return evaluation.compute_hit_rates(scoring.recommend_exact(training), holdout)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each item is recommended and rated, to show coverage and popularity bias.

    Returns `item_id`, `n_users`, the `n_lists` that contain it, the `n_first` that rank it first,
    and `exposure`, the fraction of users who have not rated it to whom it is recommended.
    """
    model = _fit_model(spark, data_dir)
    return evaluation.compute_item_exposure(model.top_items(), model.pairs)


def request_backtest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a backtest of the recommender against a popularity baseline on past requests.

    Returns `request_id`, the recommender's `item_id`, `score` and `hit`, and the baseline's
    `popular_item` and `popular_hit`. Each recommendation uses only ratings that arrived before the
    request's UTC date, and is a hit if the user rated the item within an hour of the request.
    """
    results = replay_requests(
        _read_requests(spark, data_dir), read_table(spark, data_dir, "ratings")
    )
    return publish_table(results, output or new_scratch_path(spark))


def allocate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate one unrated item to each user as a campaign offer, capping each item at 2% of users.

    Returns `user_id`, `item_id`, `score` and `choice`, the item's rank for that user. Allocation is
    greedy by descending score, so a user may receive no offer.
    """
    return allocate(load_rating_pairs(spark, data_dir))
