"""TextRank across multiple tiles."""

import numpy as np

from cotally.operators.phrases import compute_word_centrality
from tests.support import measuring_shuffles, rows


def test_centrality_matches_dense_iteration_without_reshuffling_edges(spark):
    pairs = spark.range(150_000).selectExpr(
        "pmod(hash(id), 500) a", "pmod(hash(id, 1), 500) b"
    )
    masked = pairs.selectExpr(
        "'one corpus' AS corpus", "array(string(a), string(b)) AS words"
    )
    with measuring_shuffles(spark) as shuffle_sizes:
        centrality = compute_word_centrality(masked, steps=3).filter(
            "corpus = 'one corpus'"
        )
        actual = rows(centrality.selectExpr("int(word)", "n_links", "centrality"))

    adjacency = np.zeros((500, 500))
    scores = np.ones(500)
    a, b = (column.to_numpy() for column in pairs.filter("a != b").toArrow().columns)
    adjacency[a, b] = adjacency[b, a] = 1
    for _ in range(3):
        scores = 0.15 + 0.85 * adjacency @ (scores / adjacency.sum(0))
    np.testing.assert_allclose(
        actual, np.c_[np.arange(500), adjacency.sum(0), scores], 1e-9
    )
    assert sum(shuffle_sizes.values()) < 10 * 150_000
