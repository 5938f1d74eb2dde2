"""Graph algorithm tests for topologies not covered by the sample data."""

import pytest

from cotally.operators import item_graph
from cotally.plans.scratch import materialize
from tests.support import rows


def make_pairs_df(spark, edges):
    pairs = spark.createDataFrame(edges, "user_id long, item_id string")
    return materialize(pairs.selectExpr("*", "1L AS n_ratings", "3D AS score"))


def test_long_chain_is_single_connected_component(spark):
    chain = [
        (user, f"item-{user + offset}") for user in range(300) for offset in (0, 1)
    ]
    components = item_graph.find_item_components(
        make_pairs_df(spark, [*chain, (-1, "alone")])
    )
    assert rows(components.groupBy("component", "n_items", "n_users").count()) == [
        ("alone", 1, 1, 1),
        ("item-0", 301, 300, 301),
    ]


def test_k_core_prunes_until_convergence(spark):
    cycle = [(0, "a"), (0, "b"), (1, "a"), (1, "b")]
    tail = [
        (2, "b"),
        (2, "c"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (4, "e"),
        (5, "e"),
        (5, "f"),
    ]
    assert (
        rows(
            item_graph.find_k_core(make_pairs_df(spark, cycle + tail), k=2).drop(
                "score"
            )
        )
        == cycle
    )
    assert rows(item_graph.find_k_core(make_pairs_df(spark, tail), k=2)) == []


def test_pagerank_is_uniform_for_isolated_items(spark):
    ranks = item_graph.compute_item_pagerank(
        make_pairs_df(spark, [(1, "a"), (2, "b"), (3, "b")])
    )
    assert dict(ranks.collect()) == pytest.approx({"a": 0.5, "b": 0.5})
