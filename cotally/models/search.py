"""Full-text search over documents, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.text import tokenize_words
from cotally.kernels.matches import best_matches
from cotally.models.base import TableModel
from cotally.operators.words import tokenize, word_count
from cotally.plans.joins import cross_join_blocks, lookup
from cotally.plans.ordering import top_k_per_group
from cotally.plans.partitions import hash_bucket, choose_partition_count
from cotally.plans.scratch import materialize

# Standard BM25 parameters: term frequency saturation and document length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

# Approximate postings per document or query block. A document or query never spans blocks.
BLOCK_POSTINGS = 250_000


@dataclass(frozen=True)
class SearchIndex(TableModel):
    """Inverted index for BM25 search.

    `postings` holds the term frequency `cnt` per `doc_id` and `word`, with the document `length`.
    `sizes` holds the document count and mean length.
    """

    postings: DataFrame
    sizes: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Index documents that have a unique `doc_id` and a `text`."""
        with_lengths = docs.select(
            "doc_id", "text", F.size(tokenize_words("text")).alias("length")
        )
        corpus_stats = with_lengths.filter("length > 0").agg(
            F.count("*"), F.avg("length")
        )
        return cls(
            word_count(with_lengths, "doc_id", "length"),
            corpus_stats.toDF("n_docs", "mean_length"),
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Find the top k documents for each query (`search_id`, `text`), breaking ties by `doc_id`.

        Returns `search_id`, `rank`, `doc_id`, `n_matched` (distinct matching words) and `score`.
        Document and query blocks are cross joined, and each pair emits only its top k per query.
        This spreads common words across all tasks and avoids shuffling the remaining scores.
        """
        n_docs, mean_length = self.sizes.first()
        query_terms = materialize(tokenize(queries, "search_id").distinct())
        postings = lookup(
            self.postings, query_terms.select("word").distinct(), "word", "left_semi"
        )
        idf = F.log1p((n_docs - F.count("*") + 0.5) / (F.count("*") + 0.5))
        postings = lookup(
            postings, postings.groupBy("word").agg(idf.alias("rarity")), "word"
        )

        length_norm = 1 - BM25_B + BM25_B * F.col("length") / mean_length
        tf_weight = (
            (BM25_K1 + 1) * F.col("cnt") / (F.col("cnt") + BM25_K1 * length_norm)
        )
        weights = postings.select(
            "word", "doc_id", (F.col("rarity") * tf_weight).alias("weight")
        )
        weights = materialize(weights)
        tiles = cross_join_blocks(
            *_assign_blocks(weights, "doc_id"),
            *_assign_blocks(query_terms, "search_id"),
        )
        dtypes = dict(query_terms.dtypes + weights.dtypes)
        schema = "search_id {search_id}, doc_id {doc_id}, n_matched int, score double"
        scores = tiles.mapInArrow(partial(best_matches, k=k), schema.format(**dtypes))
        # Scores that agree to nine decimals count as tied.
        order = [F.rint(F.col("score") * 1e9).desc(), "doc_id"]
        top_k = top_k_per_group(scores, ["search_id"], order, k)
        return top_k.select("search_id", "rank", "doc_id", "n_matched", "score")


def _assign_blocks(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    n_blocks = choose_partition_count(df.sparkSession, df.count(), BLOCK_POSTINGS)
    return df.withColumn("part", hash_bucket([key], n_blocks)), n_blocks
