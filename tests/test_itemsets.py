"""Frequent itemset mining with baskets large enough to be split across tasks."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cotally.operators import itemsets
from cotally.plans.scratch import materialize


@pytest.mark.parametrize("per_share", [2, 128])
def test_itemsets_match_brute_force_subset_counts(spark, monkeypatch, per_share):
    monkeypatch.setattr(itemsets, "FIRST_ITEMS_PER_SHARE", per_share)
    rng, catalog = random.Random(0), "abcdefghijkl"
    baskets = [
        catalog,
        *(sorted(rng.sample(catalog, rng.randint(1, 9))) for _ in range(40)),
    ]
    data = [
        (user, item, 1, 3.0) for user, basket in enumerate(baskets) for item in basket
    ]
    pairs = materialize(
        spark.createDataFrame(data, ["user_id", "item_id", "n_ratings", "score"])
    )
    support_counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    actual = itemsets.find_frequent_itemsets(pairs).collect()
    assert sorted((tuple(row.item_ids), row.n_users) for row in actual) == sorted(
        (items, n_users) for items, n_users in support_counts.items() if n_users >= 5
    )
    assert {row.n_items for row in actual} == {2, 3, 4}


def test_skewed_basket_projections_are_balanced_across_partitions(spark):
    basket = materialize(
        spark.range(12_000).selectExpr("0L AS user_id", "int(id) AS code")
    )
    by_partition = itemsets._init_projected_baskets(basket).groupBy(
        F.spark_partition_id()
    )
    partition_sizes = [
        size for _, size in by_partition.agg(F.sum(F.size("rest"))).collect()
    ]
    assert sum(partition_sizes) == 12_000 * 11_999 // 2
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )
