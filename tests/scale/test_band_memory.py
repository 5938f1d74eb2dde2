"""Tests for the number of left-matrix entries per task."""

from cotally.plans.tiles import TiledProduct


def test_partition_size_stays_bounded_for_large_left_matrix(spark):
    right = spark.range(80).selectExpr(
        "id % 8 AS inner", "8 + id DIV 8 AS column", "1D AS weight"
    )
    left = spark.range(2_000_000).selectExpr(
        "id DIV 8 AS row", "id % 8 AS inner", "1D AS weight"
    )
    assert (
        2_000_000 / TiledProduct(left, right).best_per_row(1).rdd.getNumPartitions()
        < 250_000
    )
