"""Tests for point-in-time lookups of co-occurrence matrix entries."""

from cotally.operators.backtest import rating_history_as_of
from tests.support import measuring_shuffles, rows


def test_daily_increments_are_batched_and_shuffled_once(spark):
    daily_ratings = spark.range(30 * 200).selectExpr(
        "id DIV 200 AS user_id",
        "string(id % 200) AS item_id",
        "date_add(DATE '2025-01-01', int(id DIV 200)) AS day",
        "2L AS n_ratings",
        "1D AS rating",
    )
    lookup_keys = daily_ratings.filter("item_id = '0'").selectExpr(
        "0L AS user_id", "item_id", "day"
    )
    with measuring_shuffles(spark) as shuffle_bytes:
        actual = rows(
            rating_history_as_of(lookup_keys, daily_ratings).selectExpr(
                "day(day)", "int(rated_item)", "co"
            )
        )
    days, items = range(2, 31), range(200)
    assert actual == [
        (day, item, 4 * (day - 1) if item else None) for day in days for item in items
    ]
    assert sum(shuffle_bytes.values()) < 8 * 30 * 200 * 199 // 2
