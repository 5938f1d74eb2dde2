"""Clean, aggregate and profile ratings.

`ratings` has `user_id`, `item_id` and `score`, and may contain duplicate user-item keys. `pairs` is
the output of `aggregate_rating_pairs`: one row per user and item. Nearly every job starts from pairs
to limit skew, since a shared account with a third of all rows is reduced to at most one row per item.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.functions.dates import to_microseconds
from cotally.functions.numbers import is_finite
from cotally.plans.blocks import split_into_sorted_blocks
from cotally.plans.joins import lookup, total
from cotally.plans.ordering import top_k_per_group, with_row_number
from cotally.plans.scratch import materialize

USER_ITEM_KEY = ["user_id", "item_id"]


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and item ids and a finite score."""
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return ratings.filter(has_ids & is_finite(F.col("score")))


def purchases_as_ratings(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Convert order lines to customer-product ratings, using the quantity as the score."""
    return lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).selectExpr(
        "o_custkey AS user_id", "l_partkey AS item_id", "l_quantity AS score"
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, tagging rows with `source`. Missing columns are null."""
    tagged = (
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def aggregate_rating_pairs(ratings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate valid ratings per user and item into `n_ratings`, max `score` and `extra_aggs`."""
    aggregates = {"n_ratings": F.count("*"), "score": F.max("score"), **extra_aggs}
    grouped = filter_valid_ratings(ratings).groupBy(*USER_ITEM_KEY)
    return grouped.agg(*(column.alias(name) for name, column in aggregates.items()))


def dedupe_ratings(ratings: DataFrame, order_column: str = "arrived_at") -> DataFrame:
    """Return the highest and latest score per user and item. Ties for latest use the higher score."""
    latest_score = F.max(F.struct(order_column, "score"))["score"]
    return aggregate_rating_pairs(ratings, latest_score=latest_score).withColumnRenamed(
        "score", "highest_score"
    )


def build_time_decayed_pairs(
    ratings: DataFrame, half_life: timedelta = timedelta(days=14)
) -> DataFrame:
    """Build pairs with scores halved per full `half_life` of age, relative to the latest arrival."""
    latest_arrival = F.max(F.unix_micros("arrived_at"))
    age_micros = total(filter_valid_ratings(ratings), latest_arrival) - F.col("arrival")
    n_half_lives = F.call_function("div", age_micros, F.lit(to_microseconds(half_life)))
    pairs = aggregate_rating_pairs(ratings, arrival=latest_arrival)
    return pairs.withColumn("score", F.col("score") / F.pow(2.0, n_half_lives)).drop(
        "arrival"
    )


def build_user_baskets(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into `entries`, sorted by item and score, keeping duplicates.

    Identical ratings are shuffled once with a count and only expanded in the result. Each basket
    must fit in a single row, so no other job depends on this; see `build_basket_blocks`.
    """
    counted_entry = F.struct(F.struct("item_id", "score").alias("entry"), "copies")
    sorted_runs = F.sort_array(F.collect_list(counted_entry))
    expanded_runs = F.transform(
        sorted_runs, lambda run: F.array_repeat(run.entry, run.copies.cast("int"))
    )
    baskets = _count_rating_occurrences(ratings).groupBy("user_id")
    return baskets.agg(
        F.sum("copies").alias("n_entries"), F.flatten(expanded_runs).alias("entries")
    )


def build_basket_blocks(ratings: DataFrame, block_size: int = 1000) -> DataFrame:
    """Split baskets of any size into rows of bounded size: `user_id`, `block_no`, `entries`.

    Entries are distinct, sorted by `item_id` then `score`, and carry their count in `copies`.
    """
    return split_into_sorted_blocks(
        _count_rating_occurrences(ratings), "user_id", block_size
    ).drop("n_rows")


def _count_rating_occurrences(ratings: DataFrame) -> DataFrame:
    return (
        filter_valid_ratings(ratings)
        .groupBy(*USER_ITEM_KEY, "score")
        .agg(F.count("*").alias("copies"))
    )


def count_users_per_item(pairs: DataFrame) -> DataFrame:
    """Count distinct users per item: `item_id`, `n_users`."""
    return pairs.groupBy("item_id").agg(F.count("*").alias("n_users"))


def count_items_per_user(pairs: DataFrame) -> DataFrame:
    """Count distinct items per user: `user_id`, `n_items`."""
    return pairs.groupBy("user_id").agg(F.count("*").alias("n_items"))


def build_item_catalog(pairs: DataFrame) -> DataFrame:
    """Return the rated items, numbered in id order, with their popularity and mean score."""
    item_stats = pairs.groupBy("item_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.count("*").alias("n_users"),
        F.avg("score").alias("mean_score"),
    )
    numbered = with_row_number(item_stats, "item_no", ["item_id"])
    return numbered.select("item_id", "item_no", "n_ratings", "n_users", "mean_score")


def profile_basket_sizes(pairs: DataFrame) -> DataFrame:
    """Bucket users by rating count in powers of two, with each bucket's share of co-occurrences."""
    user_stats = pairs.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n"), F.count("*").alias("items")
    )
    buckets = user_stats.groupBy(
        F.expr("shiftleft(1L, length(bin(n)) - 1) AS min_size")
    ).agg(
        F.count("*").alias("n_users"),
        F.sum("n").alias("n_ratings"),
        F.expr("sum(n - items) AS n_repeats"),
        F.expr("sum(n * (n - 1)) AS n_pairs"),
    )
    buckets = materialize(buckets)
    return buckets.withColumn(
        "pair_share", F.try_divide("n_pairs", total(buckets, F.sum("n_pairs")))
    )


def sample_baskets(pairs: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` items per user. The sample depends only on the ids and seed."""
    sample_hash = F.xxhash64(F.lit(seed), *USER_ITEM_KEY)
    sampled = top_k_per_group(pairs, ["user_id"], [sample_hash, "item_id"], size)
    return sampled.join(count_items_per_user(pairs), "user_id").select(
        *USER_ITEM_KEY, "score", "n_items"
    )


def compute_item_transitions(ratings: DataFrame) -> DataFrame:
    """Count users who first rated `to_item` right after `from_item`, with transition probabilities.

    Consecutive ratings are matched by a self-join on a global row number, so that no task has to
    hold a user's entire history.
    """
    timestamped = ratings.filter(F.col("rated_at").isNotNull())
    first_ratings = aggregate_rating_pairs(
        timestamped, rated_at=F.min("rated_at")
    ).select(*USER_ITEM_KEY, "rated_at")
    numbered = with_row_number(
        first_ratings, "step", ["user_id", "rated_at", "item_id"]
    )
    from_items = numbered.selectExpr(
        "user_id", "step + 1 AS step", "item_id AS from_item"
    )
    to_items = numbered.selectExpr("user_id", "step", "item_id AS to_item")
    transitions = from_items.join(to_items, ["user_id", "step"]).groupBy(
        "from_item", "to_item"
    )
    transitions = materialize(transitions.agg(F.count("*").alias("n_users")))
    outgoing_totals = transitions.groupBy("from_item").agg(
        F.sum("n_users").alias("n_departures")
    )
    return lookup(transitions, outgoing_totals, "from_item").selectExpr(
        *transitions.columns, "n_users / n_departures AS probability"
    )
