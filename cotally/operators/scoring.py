"""Item-based collaborative filtering: multiply the ratings by an item-item matrix.

A user's score for an item is the sum, over the items they rated, of their rating times the
corresponding matrix cell. Scores are not normalized, and already rated items are always excluded.

`pairs` has one row per `user_id` and `item_id` with its `score`; `matrix` has `item_a`, `item_b`
and `co`. Both are read more than once, so pass stored or materialized DataFrames. A dense matrix
is multiplied in tiles and a very sparse one cell by cell, with the same result.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.cooccurrence import (
    CELL,
    build_cooccurrence_matrix,
    build_cooccurrence_submatrix,
)
from cotally.operators.neighbours import find_heavy_users
from cotally.operators.ranking import sort_by_key
from cotally.operators.ratings import USER_ITEM_KEY, aggregate_rating_pairs
from cotally.plans.joins import grid_join, lookup, materialize_lookup_table
from cotally.plans.ordering import top_k_per_group
from cotally.plans.row_sums import multiply_top_n
from cotally.plans.scratch import materialize
from cotally.plans.tiles import TiledProduct, highest_score

LIST_LENGTH = 10

SHORTLIST_ITEMS = 512
SHORTLIST_FROM_ITEMS = 4_000


def compute_score_contributions(pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Compute each rating's contribution to each related item: `user_id`, `item_id`, `contribution`."""
    rated = pairs.select("user_id", F.col("item_id").alias("item_a"), "score")
    return grid_join(rated, matrix.select(*CELL, "co"), ["item_a"]).selectExpr(
        "user_id", "item_b AS item_id", "score * co AS contribution"
    )


def sum_scores(contributions: DataFrame) -> DataFrame:
    """Sum the contributions per user and item into `score`."""
    return contributions.groupBy(*USER_ITEM_KEY).agg(
        F.sum("contribution").alias("score")
    )


def exclude_rated(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop the candidate items that the user has already rated."""
    return candidates.join(
        ratings.select(*USER_ITEM_KEY), USER_ITEM_KEY, "left_anti"
    ).select(*candidates.columns)


def build_score_product(pairs: DataFrame, matrix: DataFrame) -> TiledProduct:
    """Prepare the tiled product of the ratings and the matrix, including its size statistics."""
    return TiledProduct(
        pairs.select(*USER_ITEM_KEY, "score"), matrix.select(*CELL, "co")
    )


def _score_by_join(pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    return exclude_rated(sum_scores(compute_score_contributions(pairs, matrix)), pairs)


def all_scores(
    pairs: DataFrame, matrix: DataFrame, in_order: bool = False
) -> DataFrame:
    """Score every unrated item in the matrix for each user, including zero scores.

    `in_order` sorts by user and item, which is much cheaper than sorting the result afterwards.
    """
    return build_score_product(pairs, matrix).cells(
        reached_only=False, in_order=in_order
    )


def related_scores(
    pairs: DataFrame, matrix: DataFrame, in_order: bool = False
) -> DataFrame:
    """Like `all_scores`, but only for items that co-occur with at least one item the user rated."""
    product = build_score_product(pairs, matrix)
    if product.too_sparse:
        scores = _score_by_join(pairs, matrix.filter("co != 0"))
        return sort_by_key(scores, USER_ITEM_KEY) if in_order else scores
    return product.cells(reached_only=True, in_order=in_order)


def top_items(
    pairs: DataFrame,
    matrix: DataFrame,
    n: int = LIST_LENGTH,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top n unrated items with a positive score, breaking ties by `item_id`.

    If `decimals` is set, scores equal to that many decimal places are treated as ties.
    """
    product = build_score_product(pairs, matrix)
    is_wide = decimals is None and product.width > SHORTLIST_FROM_ITEMS
    if is_wide and product.terms_per_entry > SHORTLIST_ITEMS:
        top_n = _top_n_from_shortlist(pairs, matrix.filter("item_a != item_b"), n)
    else:
        top_n = _top_n_from_catalog(product, pairs, matrix, n, decimals)
    return top_n.select("user_id", "rank", "item_id", "score")


def recommend_exact(pairs: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return `top_items` using the co-occurrence matrix of `pairs`, which must have `n_ratings`."""
    return top_items(*_factorize_heavy_baskets(pairs), n)


def recommend_approx(
    pairs: DataFrame, n: int = LIST_LENGTH, min_quality: float = 0.95
) -> DataFrame:
    """Approximate `recommend_exact`, guaranteeing `min_quality` of each user's optimal total score.

    The more a few items dominate the catalog, the fewer users need full-catalog scoring.
    """
    pairs, matrix = _factorize_heavy_baskets(pairs)
    top_n = _top_n_from_shortlist(
        pairs, matrix.filter("item_a != item_b"), n, min_quality
    )
    return top_n.select("user_id", "rank", "item_id", "score")


def _factorize_heavy_baskets(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return pairs and a matrix with the same product, using n cells per heavy basket of n items.

    A heavy user's n * n cells are the outer product of their rating counts. They are replaced by a
    synthetic item whose matrix row holds those counts. Each user's rating for that item is the dot
    product of their own ratings and the counts.
    """
    pairs = materialize(pairs)
    heavy_users = (
        find_heavy_users(pairs) if dict(pairs.dtypes)["item_id"] == "string" else []
    )
    if not heavy_users:
        return pairs, materialize(build_cooccurrence_matrix(pairs))
    is_heavy = F.col("user_id").isin(heavy_users)
    synthetic_id = F.concat(F.lit(uuid4().hex), F.col("user_id").cast("string")).alias(
        "giant"
    )
    synthetic_rows = pairs.filter(is_heavy).select(
        synthetic_id, "item_id", F.col("n_ratings").alias("co")
    )
    overlaps = lookup(pairs, synthetic_rows, "item_id").groupBy("user_id", "giant")
    ratings = pairs.select(*USER_ITEM_KEY, "score").union(
        overlaps.agg(F.expr("sum(score * co)"))
    )
    return materialize(ratings), materialize(
        build_cooccurrence_matrix(pairs.filter(~is_heavy)).union(synthetic_rows)
    )


def _top_n_from_catalog(
    product: TiledProduct,
    pairs: DataFrame,
    matrix: DataFrame,
    n: int,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top n items by scoring the full catalog."""
    if not product.too_sparse:
        return product.best_per_row(n, decimals=decimals)
    if decimals is None:
        operands = pairs.select(*USER_ITEM_KEY, "score"), matrix.select(*CELL, "co")
        top_n = multiply_top_n(*operands, n, without="inner").toDF(
            *USER_ITEM_KEY, "score", "rank"
        )
        return top_n.filter("score > 0")
    order_by = [highest_score(decimals), "item_id"]
    return top_k_per_group(
        _score_by_join(pairs, matrix).filter("score > 0"), ["user_id"], order_by, n
    )


def _top_n_from_shortlist(
    pairs: DataFrame, matrix: DataFrame, n: int, min_quality: float = 1.0
) -> DataFrame:
    """Return each user's top n items, at a cost independent of catalog size for most users.

    All users are first scored on a shortlist of the items with the largest matrix values. The score
    of any other item is bounded by the sum of each rating times its best remaining cell. Only users
    whose top n do not all beat that upper bound are rescored on the full catalog. With `min_quality`
    below 1, users are also skipped if raising every lower score to the bound would gain too little.
    """
    item_maxima = matrix.groupBy("item_b").agg(F.max("co").alias("peak"))
    shortlist = materialize_lookup_table(
        item_maxima.orderBy(F.desc("peak"), "item_b").limit(SHORTLIST_ITEMS)
    )
    shortlist_matrix = materialize(matrix.join(shortlist, "item_b", "left_semi"))
    shortlist_top_n = materialize(
        build_score_product(pairs, shortlist_matrix).best_per_row(n)
    )

    remaining = matrix.join(shortlist, "item_b", "left_anti").groupBy(
        F.expr("item_a AS item_id")
    )
    cell_ranges = remaining.agg(F.min("co").alias("low"), F.max("co").alias("high"))
    upper_bound = F.expr("sum(greatest(score * low, score * high, 0)) AS ceiling")
    upper_bounds = (
        lookup(pairs, cell_ranges, "item_id").groupBy("user_id").agg(upper_bound)
    )
    score_bounds = upper_bounds.join(shortlist_top_n, "user_id", "left").groupBy(
        "user_id", "ceiling"
    )
    score_bounds = score_bounds.agg(
        F.expr(f"IF(count(score) = {n}, min(score), 0) AS last"),
        F.expr("coalesce(sum(score), 0) AS reached"),
        F.expr(f"{n} * ceiling + sum(greatest(score - ceiling, 0)) AS possible"),
    )
    # The tolerance allows for floating-point error in the sums.
    users_to_rescore = score_bounds.filter("ceiling * (1 + 1e-9) > last")
    users_to_rescore = users_to_rescore.filter(
        F.expr("possible * (1 + 1e-9)") * min_quality > F.col("reached")
    )
    users_to_rescore = materialize_lookup_table(users_to_rescore.select("user_id"))

    pairs_to_rescore = materialize(pairs.join(users_to_rescore, "user_id", "left_semi"))
    rescored = _top_n_from_catalog(
        build_score_product(pairs_to_rescore, matrix), pairs_to_rescore, matrix, n
    )
    return shortlist_top_n.join(users_to_rescore, "user_id", "left_anti").unionByName(
        rescored
    )


def top_users(pairs: DataFrame, matrix: DataFrame, n: int = 100) -> DataFrame:
    """Return each item's top n users with a positive score, breaking ties by `user_id`."""
    product = build_score_product(pairs, matrix)
    if product.too_sparse:
        positive_scores = _score_by_join(pairs, matrix).filter("score > 0")
        top_n = top_k_per_group(
            positive_scores, ["item_id"], [highest_score(), "user_id"], n
        )
    else:
        top_n = product.best_per_column(n)
    return top_n.select("item_id", "rank", "user_id", "score")


def filter_pairs_by_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the pairs whose `user_id` appears in `users`."""
    return lookup(pairs, users.select("user_id").distinct(), "user_id", "left_semi")


def get_all_and_filtered_pairs(
    pairs: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs and those of `users` from one materialized table, so the join runs once."""
    selected_users = (
        users.select("user_id").distinct().withColumn("_chosen", F.lit(True))
    )
    flagged_pairs = materialize(lookup(pairs, selected_users, "user_id", "left"))
    return flagged_pairs.drop("_chosen"), flagged_pairs.filter("_chosen").drop(
        "_chosen"
    )


def recommend(
    ratings: DataFrame,
    users: DataFrame | None = None,
    include_zero: bool = True,
    in_order: bool = False,
) -> DataFrame:
    """Score unrated items from raw ratings: `user_id`, `item_id`, `score`.

    Duplicate ratings all count towards the matrix, and the highest is used as the user's rating.
    `users` limits who is scored, but all users contribute to the matrix. Without `include_zero`,
    items that co-occur with none of the user's items are omitted. `in_order` sorts by user and item.
    """
    pairs = materialize(aggregate_rating_pairs(ratings))
    target_pairs = (
        pairs if users is None else materialize(filter_pairs_by_users(pairs, users))
    )
    # The full matrix is needed to enumerate the items with a zero score.
    needs_full_matrix = users is None or include_zero
    matrix = materialize(
        build_cooccurrence_matrix(pairs)
        if needs_full_matrix
        else build_cooccurrence_submatrix(pairs, target_pairs)
    )
    score_fn = all_scores if include_zero else related_scores
    return score_fn(target_pairs, matrix, in_order)
