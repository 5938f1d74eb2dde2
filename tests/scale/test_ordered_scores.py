"""Tests for the cost of sorting scores over a large item catalog."""

import numpy as np

from cotally.plans import tiles
from tests.support import measuring_shuffles


def test_sorting_across_stripes_shuffles_few_bytes_per_score(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_STRIPE_CELLS", 400)
    n_users, n_items = 2500, 1000
    left = spark.range(n_users).selectExpr("id", "-1L AS inner", "id + 0.5D AS weight")
    right = spark.range(n_items).selectExpr(
        "-1L AS inner", "id", "id * id % 97 AS weight"
    )
    with measuring_shuffles(spark) as shuffle_bytes:
        cells = (
            tiles.TiledProduct(left, right)
            .cells(reached_only=False, in_order=True)
            .toArrow()
        )
    users, items = np.divmod(np.arange(n_users * n_items), n_items)
    expected = users, items, (users + 0.5) * (items * items % 97)
    for actual_column, expected_column in zip(cells.columns, expected, strict=True):
        np.testing.assert_array_equal(actual_column, expected_column)
    assert sum(shuffle_bytes.values()) < 3 * n_users * n_items


def test_order_is_preserved_across_chunks_of_a_row_band(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_STRIPE_CELLS", 40)
    monkeypatch.setattr(tiles, "SLAB_CELLS", 25)
    left = spark.range(200).selectExpr("string(id)", "id % 10 AS inner", "2D AS weight")
    right = spark.range(100).selectExpr("id div 10 AS inner", "id % 10", "id AS weight")
    actual = (
        tiles.TiledProduct(left, right)
        .cells(reached_only=False, in_order=True)
        .collect()
    )
    unrated = [
        (user, item) for user in range(200) for item in range(10) if item != user % 10
    ]
    assert actual == sorted(
        (str(u), item, 2.0 * (u % 10 * 10 + item)) for u, item in unrated
    )
