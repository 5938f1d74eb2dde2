"""Queries for item-to-item relationships based on shared users in `ratings`.

Every ranking breaks ties by the smaller id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.operators import (
    cooccurrence,
    item_graph,
    itemsets,
    neighbours,
    sessions,
    similarity,
)
from cotally.operators.ratings import USER_ITEM_KEY
from cotally.plans.scratch import materialize
from cotally.queries.inputs import load_rating_pairs
from cotally.sources.tables import read_table


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse co-occurrence matrix of items rated by the same user.

    Returns `item_a`, `item_b` and `co`, with each pair in both orders. Every item also has a
    diagonal cell, which counts only repeated ratings and is zero if there are none.
    """
    return cooccurrence.build_cooccurrence_matrix(load_rating_pairs(spark, data_dir))


def visit_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two items are rated in the same session.

    Returns `item_a` < `item_b` and `co`. A session ends after more than 30 minutes of inactivity,
    so a shared account links far fewer unrelated items than in `item_cooccurrence`.
    """
    session_pairs = sessions.build_session_pairs(read_table(spark, data_dir, "ratings"))
    return cooccurrence.build_upper_triangle(materialize(session_pairs))


def significant_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that share significantly more users than expected by chance.

    Returns `item_a` < `item_b`, `n_shared`, the `expected` count under independence, and the
    log-likelihood ratio `surprise`, for p < 0.001. Unlike raw counts, this does not associate every
    item with the most popular ones.
    """
    return similarity.find_significant_pairs(load_rating_pairs(spark, data_dir))


def similar_items_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 10 nearest neighbours by Jaccard similarity, to limit popularity bias.

    Returns `item_id`, `rank`, `neighbour_id`, `n_shared` and `similarity`: the number of users who
    rated both items divided by the number who rated either.
    """
    return similarity.find_similar_items(load_rating_pairs(spark, data_dir))


def item_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted cosine similarity between items, correcting for user rating bias.

    Returns `item_a` < `item_b`, `n_shared` (at least five), and a `similarity` from -1 to 1, or
    null if it is undefined.
    """
    return similarity.compute_adjusted_cosine(load_rating_pairs(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules with at least five supporting users and confidence >= 0.1.

    Returns `antecedent`, `consequent`, `n_both`, `support`, `confidence` and `lift`. Each user is
    treated as one set of items, ignoring repeated ratings and scores.
    """
    return similarity.mine_association_rules(load_rating_pairs(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four items supported by at least five users and 1% of all users.

    Returns the sorted `item_ids`, `n_items`, `n_users` and `support`, the fraction of all users.
    """
    return itemsets.find_frequent_itemsets(load_rating_pairs(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five products most often ordered together with each product in `lineitem`.

    Returns `item_id`, `rank`, `neighbour_id` and `co`. Repeated order lines are all counted.
    """
    order_lines = (
        read_table(spark, data_dir, "lineitem")
        .select("l_orderkey", "l_partkey")
        .toDF(*USER_ITEM_KEY)
    )
    baskets = materialize(
        order_lines.dropna()
        .groupBy(*USER_ITEM_KEY)
        .agg(F.count("*").alias("n_ratings"))
    )
    return neighbours.top_k_neighbours(baskets, 5).selectExpr(
        "item_a AS item_id", "rank", "item_b AS neighbour_id", "co"
    )


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the item graph, where shared users link items.

    Returns `item_id`, its `component` (labelled by its first item), and that component's `n_items`
    and `n_users`. Co-occurrence recommendations never cross components.
    """
    return item_graph.find_item_components(load_rating_pairs(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the co-occurrence graph.

    Returns `item_id` and `centrality`, using a damping factor of 0.85. The values sum to 1.
    """
    return item_graph.compute_item_pagerank(load_rating_pairs(spark, data_dir))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like item communities from user overlap alone.

    Returns `item_id`, its `community` and that community's `n_items`, after 10 iterations of label
    propagation between items and their 10 nearest neighbours.
    """
    return item_graph.detect_item_communities(load_rating_pairs(spark, data_dir))


def account_influence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's influence on the co-occurrence matrix, to detect sharing or abuse.

    Returns `user_id`, its `weight` and `weight_share` across all cells, `n_sole` (item pairs that
    only this account contributes to) and `n_dominated` (pairs with at least five users where it
    contributes over half the weight).
    """
    return cooccurrence.compute_account_influence(load_rating_pairs(spark, data_dir))
