"""Topic model training across multiple tiles."""

import numpy as np

from cotally.models.topics import FILE_PRIOR, WORD_PRIOR, TopicModel
from tests.support import measuring_shuffles, rows


def test_fit_matches_reference_em_without_reshuffling_postings(spark):
    postings = spark.range(200_000).selectExpr(
        "string(1000 + id DIV 500) AS file_name",
        "string(1000 + id % 500) AS word",
        "1 + id % 7 AS cnt",
    )

    def fit_counts(steps: int) -> list[np.ndarray]:
        model = TopicModel.fit(postings, n_topics=3, steps=steps)
        return [
            np.array([counts for _, counts in rows(df)])
            for df in (model.files, model.words)
        ]

    files, words = fit_counts(1)
    for _ in range(3):
        word_probs = (words + WORD_PRIOR) / (words + WORD_PRIOR).sum(axis=0)
        weights = (files + FILE_PRIOR)[:, None] * word_probs
        weights *= (1 + np.arange(200_000) % 7).reshape(400, 500, 1) / weights.sum(
            2, keepdims=True
        )
        files = weights.sum(axis=1)
        words = weights.sum(axis=0)
    with measuring_shuffles(spark) as shuffle_sizes:
        np.testing.assert_allclose(
            np.vstack(fit_counts(4)), np.vstack((files, words)), 1e-9
        )
    assert sum(shuffle_sizes.values()) < 10 * 200_000
