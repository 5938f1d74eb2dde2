"""The item co-occurrence matrix: `item_a`, `item_b`, `co`.

If m(u, i) is the number of ratings that user u gave item i, each cell is the sum over all users of
m(u, a) * m(u, b). A rating does not co-occur with itself, so the diagonal sums m * (m - 1).

The matrix is built from `pairs` (`user_id`, `item_id`, `n_ratings`), which stores repeated ratings
as a weight rather than as extra rows. Large baskets are split into tiles that run in parallel. Each
tile is partially aggregated in the same task, so per-user item pairs are never stored or shuffled.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.numbers import coalesce_to_zero
from cotally.operators.graphs import symmetrize_edges
from cotally.plans.joins import self_join_by_key, grid_join, lookup, total
from cotally.plans.partitions import hash_bucket, explode_buckets, repartition_by_keys
from cotally.plans.scratch import LoopState

CELL = ["item_a", "item_b"]

ITEMS_PER_STRIPE = 1_000


def item_pairs(pairs: DataFrame, *value_cols: str) -> DataFrame:
    """Self-join `pairs` on `user_id` to produce each user's item pairs with `item_a` < `item_b`.

    Each column in `value_cols` is included as `<name>_a` and `<name>_b`. Callers should aggregate
    the result by item pair immediately.
    """
    return self_join_by_key(
        pairs.select("user_id", F.col("item_id").alias("item"), *value_cols), "user_id"
    )


def join_item_pairs(left: DataFrame, right: DataFrame, *value_cols: str) -> DataFrame:
    """Like `item_pairs`, but for a submatrix: take `item_a` from `left`, `item_b` from `right`."""

    def select_with_suffix(pairs: DataFrame, suffix: str) -> DataFrame:
        aliased_cols = (F.col(name).alias(f"{name}_{suffix}") for name in value_cols)
        return pairs.select(
            "user_id", F.col("item_id").alias(f"item_{suffix}"), *aliased_cols
        )

    return grid_join(
        select_with_suffix(left, "a"), select_with_suffix(right, "b"), ["user_id"]
    )


def sum_cooccurrence_terms(terms: DataFrame) -> DataFrame:
    """Sum `n_ratings_a` * `n_ratings_b` for each matrix cell."""
    return terms.groupBy(*CELL).agg(F.expr("sum(n_ratings_a * n_ratings_b) AS co"))


def build_upper_triangle(pairs: DataFrame) -> DataFrame:
    """Compute the non-zero cells with `item_a` < `item_b`. The matrix is symmetric."""
    return sum_cooccurrence_terms(item_pairs(pairs, "n_ratings"))


def build_cooccurrence_matrix(pairs: DataFrame) -> DataFrame:
    """Build the sparse matrix: all non-zero cells, plus the diagonal cell of every item."""
    diagonal = pairs.groupBy("item_id").agg(
        F.expr("sum(n_ratings * (n_ratings - 1)) AS co")
    )
    off_diagonal = symmetrize_edges(build_upper_triangle(pairs), *CELL)
    return off_diagonal.union(diagonal.select("item_id", "item_id", "co"))


def build_cooccurrence_submatrix(pairs: DataFrame, query_pairs: DataFrame) -> DataFrame:
    """Compute the off-diagonal cells needed to score `query_pairs`: at least their items' rows.

    If those items account for less than half of all pairs, one side is filtered to them before the
    join. Otherwise it is cheaper to build the whole matrix and exploit its symmetry.
    """
    flagged_items = pairs.selectExpr("item_id", "false AS wanted")
    flagged_items = flagged_items.union(
        query_pairs.selectExpr("item_id", "true")
    ).groupBy("item_id")
    state = LoopState(is_most=F.expr("2 * sum(IF(wanted, n_users, 0)) >= sum(n_users)"))
    items = state.advance(
        flagged_items.agg(
            F.expr("count_if(NOT wanted) AS n_users"),
            F.expr("bool_or(wanted) AS wanted"),
        )
    )
    if state.measured["is_most"]:
        return symmetrize_edges(build_upper_triangle(pairs), *CELL)
    row_pairs = pairs.join(items.filter("wanted"), "item_id", "left_semi")
    terms = join_item_pairs(row_pairs, pairs, "n_ratings")
    return sum_cooccurrence_terms(terms.filter("item_a != item_b"))


def densify(matrix: DataFrame, items: DataFrame) -> DataFrame:
    """Return a cell for every pair of the matrix's distinct `items`, filling missing cells with 0.

    The zeros are never shuffled. Matrix columns are bucketed into stripes, and each row's missing
    cells within a stripe are generated as the output is emitted.
    """
    n_stripes = max(ceil(items.count() / ITEMS_PER_STRIPE), 1)
    stripes = items.groupBy(hash_bucket(["item_id"], n_stripes).alias("stripe")).agg(
        F.collect_list("item_id").alias("columns")
    )
    cells = matrix.select(
        "item_a",
        hash_bucket(["item_b"], n_stripes).alias("stripe"),
        F.struct("item_b", "co").alias("cell"),
    )
    placeholders = items.select("item_id", explode_buckets(n_stripes), F.lit(None))
    row_segments = (
        repartition_by_keys(cells.union(placeholders), "item_a", "stripe")
        .groupBy("item_a", "stripe")
        .agg(F.collect_list("cell").alias("cells"))
    )
    # Populated columns come first, so arrays_zip pads the remaining ones with null.
    columns = F.array_union("cells.item_b", "columns")
    padded_cells = F.inline(F.arrays_zip(columns, "cells.co")).alias("item_b", "co")
    dense = lookup(row_segments, stripes, "stripe").select("item_a", padded_cells)
    return dense.select(*CELL, coalesce_to_zero("co"))


def compute_cooccurrence_delta(baskets: DataFrame) -> DataFrame:
    """Compute the upper-triangle delta for changed baskets: `item_a`, `item_b`, non-zero `shift`.

    `baskets` holds every item of each affected user with its `old` and `new` rating counts.
    Two unchanged items are never joined, so the cost scales with the size of the change.
    """
    terms = join_item_pairs(baskets.filter("old != new"), baskets, "old", "new")
    deduplicated = terms.filter("old_b = new_b OR item_a < item_b")
    cell_key = F.least(*CELL).alias("item_a"), F.greatest(*CELL).alias("item_b")
    deltas = deduplicated.groupBy(*cell_key).agg(
        F.expr("sum(new_a * new_b - old_a * old_b) AS shift")
    )
    return deltas.filter("shift != 0")


def compute_account_influence(pairs: DataFrame, min_users: int = 5) -> DataFrame:
    """Compute each user's `weight` in the upper triangle and their `weight_share` of the total.

    `n_sole` counts cells where the user is the only contributor. `n_dominated` counts cells with at
    least `min_users` contributors where the user accounts for more than half of the value.
    """
    contribution = F.expr("n_ratings_a * n_ratings_b")
    is_dominated = (F.count("*") >= min_users) & (
        2 * F.max(contribution) > F.sum(contribution)
    )
    top_contributor_stats = (
        item_pairs(pairs, "n_ratings")
        .groupBy(*CELL)
        .agg(F.max_by("user_id", contribution), F.count("*") == 1, is_dominated)
        .toDF(*CELL, "user_id", "is_sole", "is_dominated")
        .groupBy("user_id")
        .agg(
            F.expr("count_if(is_sole) AS n_sole"),
            F.expr("count_if(is_dominated) AS n_dominated"),
        )
    )
    weight_expr = (
        "(sum(n_ratings) * sum(n_ratings) - sum(n_ratings * n_ratings)) DIV 2 AS weight"
    )
    user_weights = pairs.groupBy("user_id").agg(F.expr(weight_expr))
    share = F.try_divide(
        "weight", total(user_weights, F.sum(F.col("weight").cast("double")))
    )
    return user_weights.join(top_contributor_stats, "user_id", "left").select(
        "user_id",
        "weight",
        share.alias("weight_share"),
        coalesce_to_zero("n_sole"),
        coalesce_to_zero("n_dominated"),
    )
