"""Find each item's top-k neighbours by co-occurrence without building the full matrix.

For a large catalog the full matrix has far more cells than are needed, and a single heavy user can
make it dense: a basket of 100,000 items produces ten billion cells. The results are still exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.cooccurrence import (
    CELL,
    join_item_pairs,
    sum_cooccurrence_terms,
    build_upper_triangle,
)
from cotally.operators.graphs import symmetrize_edges
from cotally.operators.ratings import count_items_per_user
from cotally.plans.joins import lookup
from cotally.plans.ordering import top_k_per_group
from cotally.plans.row_sums import multiply_top_n
from cotally.plans.scratch import materialize

# The largest baskets above this size use the skew-aware path. All others are expanded in chunks.
GIANT_BASKET_ITEMS = 1_000
MAX_GIANT_BASKETS = 32


def find_heavy_users(pairs: DataFrame) -> list:
    """Return the IDs of users whose baskets are too large to expand into item pairs."""
    oversized = count_items_per_user(pairs).filter(
        F.col("n_items") > GIANT_BASKET_ITEMS
    )
    largest = oversized.orderBy(F.desc("n_items"), "user_id").take(MAX_GIANT_BASKETS)
    return [row.user_id for row in largest]


def top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Return each item's top k off-diagonal cells: `item_a`, `item_b`, `co`, `rank`.

    `pairs` has `user_id`, `item_id` and `n_ratings`. Ties go to the smaller `item_b`.
    """
    if heavy_users := find_heavy_users(pairs):
        return _top_k_cells_per_item(
            _build_skew_aware_candidates(pairs, heavy_users, k), k
        )
    user_items = pairs.select("user_id", "item_id", "n_ratings")
    item_users = pairs.select("item_id", "user_id", "n_ratings")
    return multiply_top_n(item_users, user_items, k, without="row").toDF(
        *CELL, "co", "rank"
    )


def _top_k_cells_per_item(cells: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(cells, ["item_a"], [F.desc("co"), "item_b"], k)


def _build_skew_aware_candidates(
    pairs: DataFrame, heavy_users: list, k: int
) -> DataFrame:
    """Build candidate cells with exact values, guaranteed to include each item's top k.

    An item's `profile` is its vector of rating counts from the heavy users, so their contribution
    to a cell is the dot product of two profiles. Only two kinds of cell can be in a row's top k:

    1. the top cells by heavy-user contribution alone, the lowest of which sets a `threshold`;
    2. cells whose items also share a regular user, provided they reach that threshold.
    """
    is_heavy_user = F.col("user_id").isin(heavy_users)
    heavy_pairs = pairs.filter(is_heavy_user)
    counts = (
        F.sum(F.when(F.col("user_id") == user_id, F.col("n_ratings")).otherwise(0))
        for user_id in heavy_users
    )
    profiles = materialize(
        heavy_pairs.groupBy("item_id").agg(F.array(*counts).alias("profile"))
    )
    item_top_cells = lookup(
        profiles, _top_cells_per_profile(heavy_pairs, profiles, k), "profile"
    )
    heavy_cells = item_top_cells.selectExpr(
        "item_id AS item_a", "inline(strongest)"
    ).filter("item_a != item_b")

    side_a = item_top_cells.selectExpr(
        "item_id AS item_a", "profile AS profile_a", "threshold"
    )
    side_b = profiles.toDF("item_b", "profile_b")
    heavy_contribution = sum(
        F.col("profile_a")[i] * F.col("profile_b")[i] for i in range(len(heavy_users))
    )
    regular_cells = (
        symmetrize_edges(build_upper_triangle(pairs.filter(~is_heavy_user)), *CELL)
        .transform(lookup, side_a, "item_a", "left")
        .transform(lookup, side_b, "item_b", "left")
        .withColumn("co", F.col("co") + F.coalesce(heavy_contribution, F.lit(0)))
        .filter("co >= coalesce(threshold, 0)")
    )
    # Deduplicate cells found in both sets by keeping the larger value, which includes regular users.
    return (
        regular_cells.select(*CELL, "co")
        .union(heavy_cells)
        .groupBy(*CELL)
        .agg(F.max("co").alias("co"))
    )


def _top_cells_per_profile(
    heavy_pairs: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """Return the top k + 1 heavy-user cells per `profile` as `strongest`, with their `threshold`.

    Items with the same profile are interchangeable here, so one representative row is enough. Only
    the first k + 1 of them can win a tie as a column; the extra one allows for the item itself.
    """
    candidates = materialize(top_k_per_group(profiles, ["profile"], ["item_id"], k + 1))
    representatives = candidates.filter("rank = 1").drop("rank")
    row_pairs, col_pairs = (
        heavy_pairs.join(items, "item_id", "left_semi")
        for items in (representatives, candidates)
    )
    cells = _top_k_cells_per_item(
        sum_cooccurrence_terms(join_item_pairs(row_pairs, col_pairs, "n_ratings")),
        k + 1,
    )
    return (
        cells.join(representatives, F.col("item_id") == F.col("item_a"))
        .groupBy("profile")
        .agg(
            F.collect_list(F.struct("item_b", "co")).alias("strongest"),
            F.max(F.when(F.col("rank") == k + 1, F.col("co"))).alias("threshold"),
        )
    )
