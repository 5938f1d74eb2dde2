"""Tests for shuffle volume across linear solver iterations."""

import pytest

from cotally.plans.solver import solve_symmetric
from tests.support import measuring_shuffles, rows


def test_edges_are_shuffled_once_across_iterations(spark):
    nodes = spark.range(500).selectExpr(
        "id AS node", "200 + id AS diagonal", "sin(id) AS target"
    )
    edges = spark.range(250_000).selectExpr(
        "id DIV 500 AS source", "id % 500 AS target"
    )
    edges = edges.filter("source != target").selectExpr(
        "*", "sin(source * target) AS weight"
    )
    with measuring_shuffles(spark) as baseline_bytes:
        edges.repartition("source").write.format("noop").mode("append").save()
    with measuring_shuffles(spark) as shuffle_bytes:
        assert rows(solve_symmetric(nodes, edges, 1e-4))[0] == (
            0,
            pytest.approx(0, abs=1e-6),
        )
    assert sum(shuffle_bytes.values()) < 4 * sum(baseline_bytes.values())
