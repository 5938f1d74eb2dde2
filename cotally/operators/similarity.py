"""Item-item and user-user similarity measures. `pairs` has one row per user and item."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.numbers import LLR_SIGNIFICANCE_THRESHOLD, log_likelihood_ratio
from cotally.kernels.sets import nearest_sets
from cotally.operators.cooccurrence import CELL, item_pairs
from cotally.operators.graphs import symmetrize_edges
from cotally.operators.ratings import count_users_per_item
from cotally.plans.joins import lookup, materialize_lookup_table, total
from cotally.plans.ordering import top_k_per_group, with_row_number
from cotally.plans.partitions import repartition_by_keys
from cotally.plans.scratch import materialize


def _filter_by_min_support(pairs: DataFrame, min_users: int) -> DataFrame:
    """Count users per item, dropping items too rare to share `min_users` users with another."""
    return materialize_lookup_table(
        count_users_per_item(pairs).filter(F.col("n_users") >= min_users)
    )


def _count_shared_users(pairs: DataFrame, min_shared: int = 1) -> DataFrame:
    """Count `n_shared` users per item pair, in both directions, with item totals `n_a` and `n_b`."""
    item_support = _filter_by_min_support(pairs, min_shared)
    if min_shared > 1:
        pairs = pairs.join(item_support, "item_id", "left_semi")
    cells = item_pairs(pairs).groupBy(*CELL).agg(F.count("*").alias("n_shared"))
    cells = symmetrize_edges(cells.filter(F.col("n_shared") >= min_shared), *CELL)
    for suffix in "ab":
        cells = cells.join(
            item_support.toDF(f"item_{suffix}", f"n_{suffix}"), f"item_{suffix}"
        )
    return cells


def find_similar_items(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's top k neighbours by Jaccard similarity of user sets, breaking ties by id."""
    similarities = _count_shared_users(pairs).selectExpr(
        "item_a AS item_id",
        "item_b AS neighbour_id",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS similarity",
    )
    nearest = top_k_per_group(
        similarities, ["item_id"], [F.desc("similarity"), "neighbour_id"], k
    )
    return nearest.select("item_id", "rank", "neighbour_id", "n_shared", "similarity")


def mine_association_rules(
    pairs: DataFrame, min_users: int = 5, min_confidence: float = 0.1
) -> DataFrame:
    """Mine pairwise association rules between rated items, with support, confidence and lift."""
    return (
        _count_shared_users(pairs, min_users)
        .withColumn("n_users", total(pairs, F.count_distinct("user_id")))
        .selectExpr(
            "item_a AS antecedent",
            "item_b AS consequent",
            "n_shared AS n_both",
            "n_shared / n_users AS support",
            "n_shared / n_a AS confidence",
            "n_shared / n_a * n_users / n_b AS lift",
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def find_significant_pairs(
    pairs: DataFrame, min_llr: float = LLR_SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Return item pairs, `item_a` < `item_b`, that share significantly more users than expected.

    `surprise` is the log-likelihood ratio of the pair's 2x2 contingency table of user counts.
    """
    n_users = pairs.select("user_id").distinct().count()
    n_shared = F.col("n_shared")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    prob_a = n_a / n_users
    llr = log_likelihood_ratio(
        (n_shared, prob_a * n_b),
        (n_a - n_shared, prob_a * (n_users - n_b)),
        (n_b - n_shared, (1 - prob_a) * n_b),
        (n_users - n_a - n_b + n_shared, (1 - prob_a) * (n_users - n_b)),
    )
    return (
        _count_shared_users(pairs)
        .withColumns({"expected": prob_a * n_b, "surprise": llr})
        .filter("item_a < item_b AND n_shared > expected")
        .filter(F.col("surprise") >= min_llr)
        .select(*CELL, "n_shared", "expected", "surprise")
    )


def compute_adjusted_cosine(pairs: DataFrame, min_shared: int = 5) -> DataFrame:
    """Compute item cosine similarity over shared users, after subtracting each user's mean score.

    The result is null if all shared users gave one of the items their mean score. Deviations within
    the mean's rounding error are treated as zero; otherwise users who score everything 3.3 would
    produce spurious similarity.
    """
    tolerance = (F.count("*") + 1) * F.max(F.abs("score")) * sys.float_info.epsilon
    user_means = pairs.groupBy("user_id").agg(
        F.avg("score").alias("mean"), tolerance.alias("error")
    )
    deviation = "IF(abs(score - mean) > error, score - mean, 0) AS d"
    centred = lookup(pairs, user_means, "user_id").selectExpr(
        "user_id", "item_id", deviation
    )
    centred = centred.join(
        _filter_by_min_support(pairs, min_shared), "item_id", "left_semi"
    )
    cosine = F.expr("try_divide(sum(d_a * d_b), sqrt(sum(d_a * d_a) * sum(d_b * d_b)))")
    return (
        item_pairs(materialize(centred), "d")
        .groupBy(*CELL)
        .agg(F.count("*").alias("n_shared"), F.round(cosine, 12).alias("similarity"))
        .filter(F.col("n_shared") >= min_shared)
    )


def estimate_cosine_similarity(
    pairs: DataFrame,
    min_similarity: float = 0.15,
    oversampling: float = 1000.0,
    seed: int = 0,
) -> DataFrame:
    """Return item pairs whose score vectors have an estimated cosine of at least `min_similarity`.

    Uses DIMSUM (Zadeh and Carlsson, 2013). Each rating is sampled with a probability that decreases
    with item popularity and weighted by its inverse. An item pair then shares at most about
    `oversampling` sampled users, and the estimate of a cosine c has variance near c / `oversampling`.
    """
    nonzero_pairs = pairs.filter("score != 0")
    norms = nonzero_pairs.groupBy("item_id").agg(
        F.expr("sqrt(sum(score * score)) AS norm")
    )
    normalized_score = F.try_divide("score", "norm")
    sample_prob = F.least(F.abs(normalized_score) * oversampling**0.5, F.lit(1.0))
    uniform_hash = F.xxhash64(F.lit(seed), "user_id", "item_id") / 2.0**64 + 0.5
    sampled = lookup(nonzero_pairs, norms, "item_id").filter(uniform_hash < sample_prob)
    weighted = materialize(
        sampled.select(
            "user_id", "item_id", (normalized_score / sample_prob).alias("x")
        )
    )
    return (
        item_pairs(weighted, "x")
        .groupBy(*CELL)
        .agg(F.expr("sum(x_a * x_b) AS cosine"))
        .filter(F.col("cosine") >= min_similarity)
        .selectExpr(*CELL, "least(cosine, 1) AS similarity_estimate")
    )


def find_similar_users(
    pairs: DataFrame,
    k: int = 5,
    min_items: int = 5,
    n_orderings: int = 6,
    block_size: int = 512,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each user with at least `min_items` items.

    Users are sorted several times by different MinHash signatures, which places similar baskets
    close together, and exact Jaccard similarity is computed only within blocks of consecutive users.
    Blocks have a fixed size, so the cost is linear in the number of users even if half of them share
    one item. Increasing `n_orderings` improves recall.
    """
    blocks = _assign_minhash_blocks(pairs, min_items, n_orderings, block_size)
    members = pairs.join(blocks, "user_id").selectExpr(
        "ordering", "block", "user_id AS owner", "item_id AS member"
    )
    user_type = pairs.schema["user_id"].dataType.simpleString()
    candidates = (
        repartition_by_keys(members, "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda block: nearest_sets(block, k),
            f"owner {user_type}, neighbour {user_type}, similarity double",
        )
        .toDF("user_id", "neighbour_id", "similarity")
        .distinct()
    )
    nearest = top_k_per_group(
        candidates, ["user_id"], [F.desc("similarity"), "neighbour_id"], k
    )
    return nearest.select("user_id", "rank", "neighbour_id", "similarity")


def _assign_minhash_blocks(
    pairs: DataFrame, min_items: int, n_orderings: int, block_size: int
) -> DataFrame:
    signatures = (
        F.array(
            *(
                F.expr(f"min(xxhash64({ordering}, {hash_index}, item_id))")
                for hash_index in range(4)
            )
        )
        for ordering in range(n_orderings)
    )
    user_signatures = (
        pairs.groupBy("user_id")
        .agg(F.array(*signatures).alias("signatures"), F.count("*").alias("n_items"))
        .filter(F.col("n_items") >= min_items)
        .select("user_id", F.posexplode("signatures").alias("ordering", "signature"))
    )
    numbered = with_row_number(
        user_signatures, "place", ["signature", "user_id"], ["ordering"]
    )
    block = F.ceil(F.col("place") / block_size)
    return numbered.select("user_id", "ordering", block.alias("block"))
