"""Word vector training across multiple tiles."""

import numpy as np

from cotally.functions.vectors import random_vector
from cotally.models.embeddings import WordVectors
from tests.support import measuring_shuffles, rows


def test_vectors_match_dense_iteration_without_reshuffling_pairs(spark):
    word_exprs = "pmod(hash(id), 400)", "pmod(hash(id, 1), 400)"
    pairs = spark.range(150_000).selectExpr(*word_exprs).toDF("a", "b").filter("a != b")
    with measuring_shuffles(spark) as shuffle_sizes:
        model = WordVectors.fit(
            pairs.selectExpr("array(string(a), string(b)) AS words"), 4
        )
        actual = np.array(
            [v for _, v in rows(model.vectors.selectExpr("int(word)", "factors"))]
        )

    counts = np.zeros((400, 400))
    np.add.at(counts, tuple(column.to_numpy() for column in pairs.toArrow().columns), 1)
    counts += counts.T
    ppmi = np.log(
        (counts * counts.sum() / np.outer(counts.sum(0), counts.sum(0))).clip(min=1)
    )
    initial_df = (
        spark.range(400)
        .selectExpr("string(id) AS word")
        .select(random_vector("word", 4))
    )
    basis = np.array([v for (v,) in initial_df.collect()])
    for _ in range(4):
        basis, _ = np.linalg.qr(product := ppmi @ basis)
    product /= np.linalg.norm(product, axis=1, keepdims=True)
    np.testing.assert_allclose(actual @ actual.T, product @ product.T, atol=1e-8)
    assert sum(shuffle_sizes.values()) < 12 * 150_000
