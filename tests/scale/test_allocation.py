"""Tests for offer allocations that take many iterations to converge."""

from cotally.operators.allocation import allocate
from cotally.plans import scratch
from tests.support import rows


def test_ties_are_allocated_in_order_without_materializing_each_iteration(
    spark, monkeypatch
):
    write_calls = []
    original_write = scratch.write_and_scan
    monkeypatch.setattr(
        scratch,
        "write_and_scan",
        lambda *args: write_calls.append(args) or original_write(*args),
    )
    input_rows = [(user, "hit", 1, 1.0) for user in range(24)]
    input_rows += [(0, f"i{item}", 1, 1.0) for item in range(9)]
    pairs = spark.createDataFrame(
        input_rows, ["user_id", "item_id", "n_ratings", "score"]
    )
    expected = [(user + 1, f"i{user // 3}", 1.0, user // 3 + 1) for user in range(23)]
    assert rows(allocate(pairs, users_per_offer=8)) == expected
    assert len(write_calls) <= 3
