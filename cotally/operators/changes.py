"""Operators for a rating change feed whose events may be late, duplicated or out of order.

`changes` has the columns `change_id`, `user_id`, `item_id`, `score`, `withdrawn` and `changed_at`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.functions.numbers import is_finite
from cotally.operators.ratings import USER_ITEM_KEY
from cotally.plans.scratch import materialize


def _rejection_reason() -> Column:
    return (
        F.when(F.col("user_id").isNull(), "user")
        .when(F.col("item_id").isNull(), "item")
        .when(~F.col("withdrawn") & ~is_finite(F.col("score")), "score")
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a non-null user and item that are withdrawals or have a finite score."""
    return changes.filter(_rejection_reason().isNull())


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes with their rejection `reason`: `user`, `item` or `score`."""
    return changes.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_latest_changes(changes: DataFrame, *flag_cols: str) -> DataFrame:
    """Return the latest valid change per user-item pair, breaking ties by highest `change_id`.

    Each column in `flag_cols` is aggregated with a logical OR over the pair's valid changes.
    """
    latest_change = F.max(
        F.struct("changed_at", "change_id", "withdrawn", "score")
    ).alias("winner")
    by_pair = filter_valid_changes(changes).groupBy(*USER_ITEM_KEY)
    latest_per_pair = by_pair.agg(
        latest_change, *(F.bool_or(flag).alias(flag) for flag in flag_cols)
    )
    return latest_per_pair.select(*USER_ITEM_KEY, "winner.*", *flag_cols)


def get_changed_baskets(
    stored_pairs: DataFrame, updates: DataFrame, new_count: Column
) -> DataFrame:
    """Return the full baskets of the users in `updates`, with `old` and `new` counts per item.

    `stored_pairs` holds those users' current `n_ratings` per item. `new_count` is evaluated for the
    pairs in `updates` and can reference their columns as well as `old`.
    """
    old_counts = stored_pairs.select(*USER_ITEM_KEY, F.col("n_ratings").alias("old"))
    joined = old_counts.join(
        updates.withColumn("arrived", F.lit(True)), USER_ITEM_KEY, "full"
    ).fillna({"old": 0})
    updated_count = F.when(F.col("arrived"), new_count).otherwise(F.col("old"))
    return materialize(joined.select(*USER_ITEM_KEY, "old", updated_count.alias("new")))
