"""Frequent itemset mining over the items that each user rated.

Itemsets grow by one item per pass, and only by items that already extend their prefix to a frequent
itemset (Zaki, 2000). MLlib's FP-growth is not used because it cannot limit the itemset size: a few
users who share thirty items would produce a billion itemsets.

`projected_baskets` has one row per user and prefix in their basket: one column per prefix item, and
an array `rest` of the user's subsequent items that are still candidate extensions.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotally.operators.ratings import count_users_per_item
from cotally.plans.joins import lookup, materialize_lookup_table, total, with_salt
from cotally.plans.partitions import explode_buckets, repartition_by_keys
from cotally.plans.scratch import materialize

# Approximate number of a user's one-item prefixes per task. Larger baskets span multiple tasks.
FIRST_ITEMS_PER_SHARE = 128


def find_frequent_itemsets(
    pairs: DataFrame,
    max_size: int = 4,
    min_users: int = 5,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find the itemsets of 2 to `max_size` items that meet both `min_users` and `min_support`.

    `min_support` is a fraction of all users. Only frequent items are encoded and collected into
    baskets. There are at most (mean basket size / `min_support`) such items, regardless of the size
    of the catalog or the largest basket.
    """
    n_users = pairs.select("user_id").distinct().count()
    is_frequent = F.col("n_users") >= max(min_users, ceil(n_users * min_support))
    item_code = F.row_number().over(Window.orderBy("item_id")).alias("code")
    item_codes = materialize_lookup_table(
        count_users_per_item(pairs).filter(is_frequent).select("item_id", item_code)
    )
    projected_baskets = _init_projected_baskets(
        pairs.join(item_codes, "item_id").select("user_id", "code")
    )

    levels = []
    for size in range(2, max_size + 1):
        itemsets = materialize(_count_extensions(projected_baskets).filter(is_frequent))
        levels.append(
            itemsets.selectExpr("array_append(prefix, last) AS codes", "n_users")
        )
        if size < max_size:
            projected_baskets = _extend_prefixes(
                _keep_frequent_extensions(projected_baskets, itemsets)
            )

    item_ids = total(item_codes, F.sort_array(F.collect_list("item_id")))
    all_itemsets = reduce(DataFrame.union, levels).withColumn("ids", item_ids)
    return all_itemsets.select(
        F.transform("codes", lambda code: F.element_at("ids", code)).alias("item_ids"),
        F.size("codes").alias("n_items"),
        "n_users",
        (F.col("n_users") / max(n_users, 1)).alias("support"),
    )


def _init_projected_baskets(encoded_pairs: DataFrame) -> DataFrame:
    """Build projected baskets for one-item prefixes, salting large baskets across tasks."""
    salted = with_salt(encoded_pairs, "user_id", FIRST_ITEMS_PER_SHARE)
    salted = salted.withColumn("share", explode_buckets(F.col("n_pieces")))
    shards = repartition_by_keys(salted, "user_id", "share").groupBy("user_id", "share")
    shards = shards.agg(
        F.expr("sort_array(collect_list(code)) AS basket"),
        F.expr("collect_list(IF(piece = share, code, NULL)) AS firsts"),
    )
    shards = materialize(shards.select("basket", "firsts"))
    suffix_expr = (
        "slice(basket, array_position(basket, item_1) + 1, size(basket)) AS rest"
    )
    return shards.withColumn("item_1", F.explode("firsts")).selectExpr(
        "item_1", suffix_expr
    )


def _get_prefix_columns(projected_baskets: DataFrame) -> list[str]:
    return [name for name in projected_baskets.columns if name != "rest"]


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each item in `rest`, keeping only the subsequent items in `rest`."""
    prefix_cols = _get_prefix_columns(projected_baskets)
    new_item_col = f"item_{len(prefix_cols) + 1}"
    exploded = projected_baskets.select(
        "*", F.posexplode_outer("rest").alias("at", new_item_col)
    )
    return exploded.select(
        *prefix_cols, new_item_col, F.expr("slice(rest, at + 2, size(rest)) AS rest")
    )


def _count_extensions(projected_baskets: DataFrame) -> DataFrame:
    """Compute the support count, `n_users`, of each `prefix` extended by a `last` item."""
    prefix_cols = _get_prefix_columns(projected_baskets)
    extensions = projected_baskets.select(
        *prefix_cols, F.explode_outer("rest").alias("last")
    ).dropna()
    support_counts = extensions.groupBy(*prefix_cols, "last").agg(
        F.count("*").alias("n_users")
    )
    return support_counts.select(
        F.array(*prefix_cols).alias("prefix"), "last", "n_users"
    )


def _keep_frequent_extensions(
    projected_baskets: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Prune `rest` to frequent extensions, dropping prefixes that have fewer than two of them."""
    prefix_cols = _get_prefix_columns(projected_baskets)
    frequent_extensions = itemsets.groupBy("prefix").agg(
        F.collect_list("last").alias("viable")
    )
    # Use an array join key because the next count groups by the prefix columns. Joining on those
    # too would make Spark keep a skewed prefix in one task to save a shuffle, rather than split it.
    keyed = projected_baskets.withColumn("prefix", F.array(*prefix_cols))
    joined = lookup(keyed, frequent_extensions.filter(F.size("viable") > 1), "prefix")
    return joined.select(
        *prefix_cols, F.array_intersect("rest", "viable").alias("rest")
    )
