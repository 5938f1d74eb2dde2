"""Tests for search across multiple document blocks."""

from cotally.models.search import SearchIndex
from tests.support import measuring_shuffles, rows


def test_only_top_k_matches_are_shuffled_for_frequent_terms(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "concat('all w', id % 20) AS text"
    )
    queries = spark.range(40).selectExpr(
        "id AS search_id", "concat('all all w', id) AS text"
    )
    with measuring_shuffles(spark) as shuffle_bytes:
        actual = rows(SearchIndex.fit(docs).search(queries, k=2).drop("score"))
    expected = [
        (search_id, n + 1, search_id + 20 * n, 2)
        for search_id in range(20)
        for n in range(2)
    ]
    assert actual == expected + [
        (search_id, n + 1, n, 1) for search_id in range(20, 40) for n in range(2)
    ]
    assert sum(shuffle_bytes.values()) < 4 * 40 * 60_000
