"""Graph analysis of items connected by shared users. `pairs` has one row per user and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators import graphs
from cotally.operators.cooccurrence import build_upper_triangle
from cotally.operators.ratings import USER_ITEM_KEY, count_items_per_user
from cotally.operators.scoring import LIST_LENGTH, filter_pairs_by_users, top_items
from cotally.operators.similarity import find_similar_items
from cotally.plans.joins import lookup
from cotally.plans.scratch import LoopState, materialize


def _items(pairs: DataFrame, output_col: str = "node") -> DataFrame:
    return pairs.select(F.col("item_id").alias(output_col)).distinct()


def _build_similarity_edges(pairs: DataFrame, n_neighbours: int) -> DataFrame:
    return find_similar_items(pairs, n_neighbours).selectExpr(
        "item_id AS source", "neighbour_id AS target"
    )


def find_item_components(pairs: DataFrame) -> DataFrame:
    """Find each item's connected component, with the component's item and user counts.

    `component` is the smallest item ID in the component. Linking each user's items to a single
    anchor item gives the same components as linking every pair of them.
    """
    anchors = materialize(
        pairs.groupBy("user_id").agg(F.min("item_id").alias("anchor"))
    )
    edges = pairs.join(anchors, "user_id").selectExpr(
        "anchor AS source", "item_id AS target"
    )
    users_per_anchor = anchors.groupBy(F.col("anchor").alias("node")).agg(
        F.count("*").alias("n_users")
    )
    items = materialize(
        _items(pairs)
        .join(graphs.find_connected_components(edges), "node", "left")
        .join(users_per_anchor, "node", "left")
        .selectExpr("node AS item_id", "coalesce(label, node) AS label", "n_users")
    )
    components = items.groupBy("label").agg(
        F.min("item_id").alias("component"),
        F.count("*").alias("n_items"),
        F.sum("n_users").alias("n_users"),
    )
    return lookup(items.drop("n_users"), components, "label").drop("label")


def compute_item_pagerank(pairs: DataFrame) -> DataFrame:
    """Compute each item's PageRank `centrality`, using co-occurrence counts as edge weights."""
    edges = graphs.symmetrize_edges(
        materialize(build_upper_triangle(pairs)).toDF("source", "target", "weight")
    )
    return graphs.compute_pagerank(_items(pairs), edges).toDF("item_id", "centrality")


def detect_item_communities(
    pairs: DataFrame, n_neighbours: int = 10, n_steps: int = 10
) -> DataFrame:
    """Detect genre-like communities by label propagation over the item nearest-neighbour graph."""
    labels = graphs.propagate_labels(
        _items(pairs), _build_similarity_edges(pairs, n_neighbours), n_steps
    )
    items = materialize(labels.toDF("item_id", "community"))
    sizes = items.groupBy("community").agg(F.count("*").alias("n_items"))
    return lookup(items, sizes, "community").select("item_id", "community", "n_items")


def recommend_by_random_walk(
    pairs: DataFrame,
    users: DataFrame,
    n: int = LIST_LENGTH,
    n_neighbours: int = 10,
    n_steps: int = 5,
) -> DataFrame:
    """Return each given user's top n unrated items by `mass` after a random walk from their items.

    The walk is linear in its initial distribution, so it runs once per item regardless of the
    number of users. A user's result is the mean of their items' walks.
    """
    query_pairs = filter_pairs_by_users(pairs, users)
    seeds = lookup(query_pairs, count_items_per_user(query_pairs), "user_id")
    seeds = materialize(seeds.selectExpr(*USER_ITEM_KEY, "1 / n_items AS score"))
    origins = materialize(_items(seeds, "origin"))
    walks = graphs.random_walk_with_restart(
        origins, _build_similarity_edges(pairs, n_neighbours), n_steps
    )
    matrix = materialize(walks.toDF("item_a", "item_b", "co"))
    return top_items(seeds, matrix, n, decimals=12).withColumnRenamed("score", "mass")


def find_k_core(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Return the largest subset of pairs with at least k items per user and k users per item."""
    state = LoopState(size=F.count("*"))
    core = pairs.select(*USER_ITEM_KEY, "score")
    prev_size = pairs.count()
    while True:
        for key_col in USER_ITEM_KEY:
            low_degree_nodes = core.groupBy(key_col).count().filter(F.col("count") < k)
            core = lookup(core, low_degree_nodes, key_col, "left_anti")
        core = state.advance(core.select(*USER_ITEM_KEY, "score"))
        if state.measured["size"] == prev_size:
            return core
        prev_size = state.measured["size"]
