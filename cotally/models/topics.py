"""Topic model: smoothed probabilistic latent semantic analysis (Hofmann, 1999), fitted by EM.

The model is two tables of expected topic counts, one per word and one per file. Each iteration
sends both to the tiles of the postings matrix and sums the updated counts. No word or file is
dropped, large files and common words do not become hot keys, and only one total per topic is
collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.functions.vectors import build_array_expr
from cotally.models.base import TableModel
from cotally.plans.grid import COLUMNS, ROWS, TiledMatrix
from cotally.plans.ordering import top_k_per_group
from cotally.plans.scratch import LoopState, materialize

# Smoothing pseudo-counts that keep every topic's probability nonzero for every word and file.
WORD_PRIOR = 0.01
FILE_PRIOR = 0.1


@dataclass(frozen=True)
class TopicModel(TableModel):
    """Holds arrays of expected topic `counts` per `word` (`words`) and `file_name` (`files`)."""

    words: DataFrame
    files: DataFrame

    @classmethod
    def fit(cls, postings: DataFrame, n_topics: int = 10, steps: int = 20) -> Self:
        """Train on rows of `file_name`, `word` and `cnt`. The input is scanned three times."""
        state = LoopState(
            sizes=build_array_expr("sum(IF(word IS NULL, 0, counts[{i}]))", n_topics),
            n_words=F.count("word"),
        )
        random_init = build_array_expr(
            "2 + xxhash64(file_name, word, {i}) / pow(2, 63)", n_topics
        )
        initial_counts = state.advance(
            _expected_counts(postings.withColumn("weights", random_init), n_topics)
        )
        words, files = (
            initial_counts.select(key, "counts").dropna()
            for key in ("word", "file_name")
        )
        topic_totals = state.measured["sizes"]
        n_words = state.measured["n_words"]
        if not n_words or steps == 1:
            return cls(words, files)

        topic_totals = np.array(topic_totals) + WORD_PRIOR * n_words
        with TiledMatrix(postings.select("file_name", "word", "cnt")) as matrix:
            previous_counts = [matrix.load(ROWS, files), matrix.load(COLUMNS, words)]
            for _ in range(steps - 1):
                counts = matrix.sums(
                    _make_topic_allocator(topic_totals), *previous_counts
                )
                topic_totals = counts.total(
                    COLUMNS, lambda word_counts: (word_counts + WORD_PRIOR).sum(axis=0)
                )
                for vectors in previous_counts:
                    vectors.release()
                previous_counts = [counts]
            words, files = (
                materialize(matrix.table(side, counts)) for side in (COLUMNS, ROWS)
            )
        return cls(words.toDF("word", "counts"), files.toDF("file_name", "counts"))

    def topics(self, n_top_words: int = 10) -> DataFrame:
        """Return each `topic` with its `top_words`, ranked by frequency times exclusivity."""
        counts = self.words.select(
            "word", _total_count(), F.posexplode("counts").alias("topic", "own")
        )
        order = [F.expr("own * own / total").desc(), "word"]
        top_words = top_k_per_group(counts, ["topic"], order, n_top_words)
        words_by_rank = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
        return top_words.groupBy("topic").agg(words_by_rank.alias("top_words"))

    def described_mixtures(self) -> DataFrame:
        """Return each file's topic proportions, with the top words of each topic."""
        counts = self.files.select(
            "*", _total_count(), F.posexplode("counts").alias("topic", "own")
        )
        with_top_words = counts.join(F.broadcast(self.topics()), "topic")
        return with_top_words.selectExpr(
            "file_name", "topic", "own / total AS share", "top_words"
        )


def _total_count() -> Column:
    return F.expr("aggregate(counts, 0D, (so_far, own) -> so_far + own) AS total")


def _make_topic_allocator(topic_totals: np.ndarray) -> Callable:
    """Build the E-step function, which splits postings across topics by posterior probability."""

    def allocate_counts(
        cnt: np.ndarray, file_counts: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = (file_counts + FILE_PRIOR) * (
            (word_counts + WORD_PRIOR) / topic_totals
        )
        weights *= cnt / np.einsum("ij->i", weights)[:, None]
        return weights, weights

    return allocate_counts


def _expected_counts(weighted_postings: DataFrame, n_topics: int) -> DataFrame:
    """Compute expected topic `counts` per `word` and per `file_name` in one pass."""
    weight_sum = " + ".join(f"weights[{topic}]" for topic in range(n_topics))
    scaled = weighted_postings.withColumn("scale", F.expr(f"cnt / ({weight_sum})"))
    grouped = scaled.groupingSets([["word"], ["file_name"]], "word", "file_name")
    return grouped.agg(
        build_array_expr("sum(scale * weights[{i}])", n_topics).alias("counts")
    )
