"""Word embeddings from a factorisation of positive pointwise mutual information (PPMI)."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.vectors import dot, build_array_expr, random_vector
from cotally.kernels.nearest import nearest_in_tiles
from cotally.models.base import TableModel
from cotally.operators.phrases import extract_nearby_word_pairs
from cotally.operators.words import count_words
from cotally.plans.grid import ROWS, TiledMatrix, Vectors
from cotally.plans.joins import lookup, materialize_with_join_hint
from cotally.plans.ordering import top_k_per_group
from cotally.plans.partitions import hash_bucket
from cotally.plans.scratch import materialize

# Approximate words per block in the neighbour search. Bounds memory use, not the search space.
BLOCK_WORDS = 2048


@dataclass(frozen=True)
class WordVectors(TableModel):
    """Word embeddings. `vectors` holds each frequent `word` and its L2-normalised `factors`."""

    vectors: DataFrame

    @classmethod
    def fit(
        cls,
        masked_tokens: DataFrame,
        dimensions: int = 16,
        steps: int = 4,
        min_count: int = 5,
    ) -> Self:
        """Train on the output of `mask_stop_words`.

        Factorises the PPMI matrix, as skip-gram training does implicitly (Levy and Goldberg, 2014),
        by subspace iteration (Halko et al., 2011). Each step is one aggregation over a
        `TiledMatrix` of word pairs. All words serve as contexts, and every word with a context and
        at least `min_count` occurrences gets a vector, regardless of corpus size.
        """
        counts = count_words(
            masked_tokens.select(F.explode_outer("words").alias("word")).dropna()
        )
        vocabulary = counts.filter(F.col("cnt") >= min_count).select("word")

        # The first element of each word's vector is its marginal count: the pairs that contain it.
        with TiledMatrix(
            extract_nearby_word_pairs(masked_tokens).withColumn("co", F.lit(1)),
            symmetric=True,
        ) as matrix:
            marginals = matrix.sums(lambda co: (co, co))
            n_pairs = marginals.total(ROWS, np.sum)
            random_init = F.concat("vector", random_vector("id", dimensions))
            basis = matrix.load(
                ROWS, matrix.table(ROWS, marginals).select("id", random_init)
            )
            for _ in range(steps):
                product = matrix.sums(_make_ppmi_weighter(n_pairs), basis)
                previous_basis, basis = basis, _orthonormalize(product, dimensions)
                previous_basis.release()
            factors = F.slice("vector", 2, dimensions)
            words = (
                matrix.table(ROWS, product)
                .select("id", factors)
                .toDF("word", "factors")
            )
            words = materialize(lookup(words, vocabulary, "word", "left_semi"))

        with_norms = words.withColumn(
            "length", F.sqrt(dot("factors", "factors"))
        ).filter("length > 0")
        unit_vector = build_array_expr("factors[{i}] / length", dimensions)
        return cls(with_norms.select("word", unit_vector.alias("factors")))

    def neighbours(self, k: int = 10) -> DataFrame:
        """Find each word's k nearest neighbours by cosine similarity.

        Returns `word`, `rank`, `neighbour` and `similarity`. The search is exact, with ties broken
        by `neighbour`. Words are grouped into blocks, which are cross joined. Compute is therefore
        quadratic in the vocabulary size, but a task multiplies only two blocks at a time and emits
        only the top k per word.
        """
        n_blocks = self.vectors.count() // BLOCK_WORDS + 1
        words = F.sort_array(F.collect_list(F.struct("word", "factors"))).alias("words")
        blocks = self.vectors.groupBy(
            hash_bucket(["word"], n_blocks).alias("block")
        ).agg(words)
        blocks, strategy = materialize_with_join_hint(blocks)
        candidate_blocks = blocks.select(F.col("words").alias("others"))
        query_blocks = blocks.repartitionById(n_blocks, "block")
        if strategy == "broadcast":
            tiles = query_blocks.crossJoin(F.broadcast(candidate_blocks))
        else:
            # Each task streams through all candidate blocks, so it emits one list per word.
            tiles = candidate_blocks.coalesce(1).crossJoin(
                query_blocks.hint("shuffle_replicate_nl")
            )
        candidates = tiles.select("block", "words", "others").mapInArrow(
            partial(nearest_in_tiles, k=k),
            "word string, neighbour string, similarity double",
        )
        nearest = top_k_per_group(
            candidates, ["word"], [F.desc("similarity"), "neighbour"], k
        )
        return nearest.select("word", "rank", "neighbour", "similarity")


def _orthonormalize(product: Vectors, size: int) -> Vectors:
    """Orthonormalise the product's columns for use as the next step's right operand."""
    gram = np.zeros((size, size)) + product.total(
        ROWS, lambda rows: rows[:, 1:].T @ rows[:, 1:]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )
    return product.map(lambda rows: np.hstack((rows[:, :1], rows[:, 1:] @ whitening)))


def _make_ppmi_weighter(n_pairs: float) -> Callable:
    """Build a function giving each word of a pair the count and PPMI-weighted context factors."""

    def weight_by_ppmi(
        co: np.ndarray, word: np.ndarray, context: np.ndarray
    ) -> np.ndarray:
        terms = context * np.log(co / word[:, :1] * n_pairs / context[:, :1]).clip(
            min=0
        )
        terms[:, :1] = co
        return terms

    return lambda co, left, right: (
        weight_by_ppmi(co, left, right),
        weight_by_ppmi(co, right, left),
    )
