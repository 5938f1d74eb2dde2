"""Offline evaluation of ranked `recommendations` (`user_id`, `rank`, `item_id`)."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.ratings import (
    USER_ITEM_KEY,
    count_users_per_item,
    aggregate_rating_pairs,
)
from cotally.operators.scoring import LIST_LENGTH
from cotally.plans.joins import total
from cotally.plans.scratch import materialize


class Holdout(NamedTuple):
    """A train/test split of user-item pairs, where `hidden` is the held-out test set."""

    training: DataFrame
    hidden: DataFrame


def hold_out_latest_items(ratings: DataFrame, min_items: int = 5) -> Holdout:
    """Hold out the item whose first rating arrived last, per user with `min_items` or more."""
    pairs = materialize(aggregate_rating_pairs(ratings, arrived_at=F.min("arrived_at")))
    latest_item = F.max(F.struct("arrived_at", "item_id", "score")).alias("newest")
    held_out = (
        pairs.groupBy("user_id")
        .agg(latest_item, F.count("*").alias("n_items"))
        .filter(F.col("n_items") >= min_items)
        .select("user_id", "newest.item_id", "newest.score")
    )
    return Holdout(
        materialize(
            pairs.join(held_out, USER_ITEM_KEY, "left_anti").drop("arrived_at")
        ),
        held_out,
    )


def compute_hit_rates(
    recommendations: DataFrame, held_out: DataFrame, max_k: int = LIST_LENGTH
) -> DataFrame:
    """Compute hit rate and NDCG on the held-out items at each cutoff `k` from 1 to `max_k`."""
    discounted_gain = 1 / F.log2(F.col("rank") + 1)
    metrics_at_k = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_users"),
            F.count_if(F.col("rank") <= k).alias("hits"),
            F.sum(F.when(F.col("rank") <= k, discounted_gain).otherwise(0)).alias(
                "gain"
            ),
        )
        for k in range(1, max_k + 1)
    ]
    held_out_ranks = held_out.select(*USER_ITEM_KEY).join(
        recommendations, USER_ITEM_KEY, "left"
    )
    return (
        held_out_ranks.agg(F.array(*metrics_at_k).alias("lengths"))
        .select(F.inline("lengths"))
        .withColumn("hit_rate", F.try_divide("hits", "n_users"))
        .withColumn("ndcg", F.try_divide("gain", "n_users"))
        .drop("gain")
    )


def compute_item_exposure(recommendations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count how often each rated item is recommended and how often it is ranked first.

    `exposure` is the recommendation count divided by the number of users who have not rated it.
    """
    list_counts = recommendations.groupBy("item_id").agg(
        F.count("*").alias("n_lists"), F.count_if(F.col("rank") == 1).alias("n_first")
    )
    n_eligible_users = total(pairs, F.count_distinct("user_id")) - F.col("n_users")
    items = (
        count_users_per_item(pairs)
        .join(list_counts, "item_id", "left")
        .fillna(0, ["n_lists", "n_first"])
    )
    return items.withColumn("exposure", F.try_divide("n_lists", n_eligible_users))
