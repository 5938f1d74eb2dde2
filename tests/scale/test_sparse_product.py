"""Correctness and shuffle size of sparse matrix multiplication."""

import random
from collections import Counter

import pytest

from cotally.operators.neighbours import top_k_neighbours
from cotally.plans import row_sums
from cotally.plans.scratch import materialize
from tests.support import measuring_shuffles, rows


def test_top_k_neighbours_shuffles_under_three_bytes_per_term(spark, configure):
    item_expr = "pmod(xxhash64(id), 20000) AS item_id"
    pairs = spark.range(60_000).selectExpr(
        "id div 100 AS user_id", item_expr, "1L AS n_ratings"
    )
    pairs = materialize(pairs.distinct())
    configure({"spark.sql.shuffle.partitions": "64"})
    with measuring_shuffles(spark) as shuffle_sizes:
        neighbours = rows(top_k_neighbours(pairs, 2))
    assert len(neighbours) == 2 * pairs.select("item_id").distinct().count()
    assert sum(shuffle_sizes.values()) < 3 * 60_000 * 100


@pytest.mark.parametrize(
    ("kind", "ids"),
    [
        ("long", [-(2**63), 2**63 - 1, 2**40, *range(-8, 9)]),
        ("int", [-(2**31), 2**31 - 1, *range(-9, 9)]),
        ("string", ["", "é", "\uff4b", "\U0001f600", *map(str, range(16))]),
    ],
)
def test_multiply_top_n_matches_brute_force(spark, monkeypatch, kind, ids):
    monkeypatch.setattr(row_sums, "ENTRIES_PER_PIECE", 8)
    monkeypatch.setattr(row_sums, "CELLS_PER_PACK", 5)
    monkeypatch.setattr(row_sums, "MATCHED_ROWS", 12)
    monkeypatch.setattr(row_sums, "HOME_TERMS", 80)
    rng = random.Random(0)
    inner_ids = {row: rng.sample(ids, row) for row in range(1, 14)}
    left = [
        (row, inner, rng.randint(-2, 4) / 2)
        for row in inner_ids
        for inner in inner_ids[row]
    ]
    right = [
        (inner, col, rng.randint(1, 3))
        for inner in ids[::2]
        for col in rng.sample(ids, 7)
    ]

    sums = {row: Counter() for row in inner_ids}
    for row, inner, weight in left:
        for key, column, factor in right:
            if key == inner and column not in inner_ids[row]:
                sums[row][column] += weight * factor
    expected = []
    for row, cells in sums.items():
        top_cells = sorted(cells.items(), key=lambda cell: (-cell[1], cell[0]))[:4]
        expected += [(row, *cell, rank) for rank, cell in enumerate(top_cells, 1)]

    left = spark.createDataFrame(left, f"a long, b {kind}, c double")
    right = spark.createDataFrame(right, f"a {kind}, b {kind}, c long")
    assert rows(row_sums.multiply_top_n(left, right, 4, without="inner")) == sorted(
        expected
    )
