"""Scoring of specific user-item pairs, such as the candidates supplied with a request.

`requests` has `request_id`, `user_id` and an array of `candidates`, and may contain duplicate rows.
Each distinct user-item pair is scored once, however many requests include it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotally.functions.numbers import coalesce_to_zero
from cotally.operators.ratings import USER_ITEM_KEY
from cotally.operators.scoring import (
    exclude_rated,
    filter_pairs_by_users,
    build_score_product,
)
from cotally.plans.joins import grid_join, lookup
from cotally.plans.ordering import top_k_per_group
from cotally.plans.scratch import materialize


def offers(requests: DataFrame, *keep: str) -> DataFrame:
    """Return one row per request and distinct non-null candidate, with its first `position`."""
    request_cols = ["request_id", "user_id", *keep]
    exploded = requests.select(
        *request_cols, F.posexplode("candidates").alias("position", "item_id")
    )
    non_null = exploded.filter(F.col("item_id").isNotNull())
    return non_null.groupBy(*request_cols, "item_id").agg(
        F.min("position").alias("position")
    )


def unrated_candidates(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct requested user-item pairs that have no rating."""
    requested_pairs = requests.select(
        "user_id", F.explode("candidates").alias("item_id")
    )
    return materialize(exclude_rated(requested_pairs.dropna().distinct(), pairs))


def contributions(
    candidates: DataFrame, pairs: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Return the terms of each distinct candidate's score, one per co-occurring `rated_item`."""
    rated = pairs.selectExpr("user_id", "item_id AS rated_item", "score AS rating")
    cells = matrix.selectExpr("item_a AS rated_item", "item_b AS item_id", "co")
    return (
        grid_join(candidates.select(*USER_ITEM_KEY), rated, ["user_id"])
        .join(cells, ["rated_item", "item_id"])
        .selectExpr(
            *USER_ITEM_KEY, "rated_item", "co", "rating", "co * rating AS contribution"
        )
    )


def summarize_contributions(
    candidates: DataFrame, pairs: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Aggregate the `contributions` of each distinct candidate that has any.

    Returns its `score`, the total co-occurrence `weight`, the number of terms `n_reasons`, and the
    largest `contribution` with its `because_item` (lowest id on a tie). If the catalog is small
    enough, the terms are aggregated within tiles and never shuffled.
    """
    product = build_score_product(pairs, matrix)
    if product.too_wide:
        top_contributor = F.min(
            F.struct((-F.col("contribution")).alias("deficit"), "rated_item")
        )
        per_candidate = contributions(candidates, pairs, matrix).groupBy(*USER_ITEM_KEY)
        return per_candidate.agg(
            F.sum("contribution").alias("score"),
            F.sum("co").alias("weight"),
            F.count("*").alias("n_reasons"),
            F.max("contribution").alias("contribution"),
            top_contributor["rated_item"].alias("because_item"),
        )
    return product.chosen_cells(candidates.select(*USER_ITEM_KEY)).select(
        *USER_ITEM_KEY,
        "score",
        F.col("right_sum").cast(matrix.schema["co"].dataType).alias("weight"),
        F.col("n_terms").alias("n_reasons"),
        F.col("top_term").alias("contribution"),
        F.col("top_inner").alias("because_item"),
    )


def score_candidates(
    candidates: DataFrame, pairs: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Return each distinct candidate's `score` and `weight`, both zero without contributions."""
    summaries = summarize_contributions(
        candidates, filter_pairs_by_users(pairs, candidates), matrix
    )
    scored = candidates.join(summaries, USER_ITEM_KEY, "left")
    return scored.select(
        *USER_ITEM_KEY, coalesce_to_zero("score"), coalesce_to_zero("weight")
    )


def predict_weighted_means(
    candidates: DataFrame, pairs: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Predict each candidate's rating as the co-occurrence-weighted mean of the user's ratings."""
    prediction = F.try_divide("score", "weight").alias("prediction")
    return score_candidates(candidates, pairs, matrix).select(
        *USER_ITEM_KEY, "weight", prediction
    )


def explain(
    recommendations: DataFrame, pairs: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Explain each recommendation with the rated item that contributed most to its score."""
    summaries = summarize_contributions(
        materialize(recommendations.select(*USER_ITEM_KEY)), pairs, matrix
    )
    return summaries.select(
        *USER_ITEM_KEY, "score", "because_item", "contribution", "n_reasons"
    )


def _score_offers(
    requests: DataFrame, pairs: DataFrame, matrix: DataFrame
) -> DataFrame:
    unrated = materialize(exclude_rated(offers(requests), pairs))
    summaries = summarize_contributions(
        unrated.select(*USER_ITEM_KEY).dropna().distinct(), pairs, matrix
    )
    return lookup(
        unrated, summaries.select(*USER_ITEM_KEY, "score"), USER_ITEM_KEY, "left"
    ).fillna({"score": 0.0})


def rerank(requests: DataFrame, pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Rank each request's unrated candidates by score.

    Ties, as for a cold-start user, keep the input order. `pairs` only needs to cover the
    requesting users.
    """
    rank_window = Window.partitionBy("request_id").orderBy(F.desc("score"), "position")
    return _score_offers(requests, pairs, matrix).select(
        "request_id", F.row_number().over(rank_window).alias("rank"), "item_id", "score"
    )


def select_best_candidates(
    requests: DataFrame, pairs: DataFrame, matrix: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Select each request's top unrated candidate by score, then popularity; null if none."""
    scored = _score_offers(requests, filter_pairs_by_users(pairs, requests), matrix)
    scored = scored.join(audiences, "item_id", "left")
    order = [F.desc("score"), F.desc_nulls_last("n_users"), "item_id"]
    top_candidates = top_k_per_group(scored, ["request_id"], order, 1)
    distinct_requests = requests.select("request_id", "user_id").distinct()
    return distinct_requests.join(
        top_candidates.select("request_id", "item_id", "score"), "request_id", "left"
    )
