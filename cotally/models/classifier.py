"""Predict a line's source corpus using multinomial naive Bayes with add-one smoothing."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.functions.dates import to_microseconds
from cotally.models.base import TableModel
from cotally.operators.words import tokenize, word_count
from cotally.plans.joins import lookup, total
from cotally.plans.ordering import top_k_per_group
from cotally.plans.partitions import choose_partition_count
from cotally.plans.scratch import materialize

# Target amount of input text per task when aggregating word weights.
TEXT_BYTES_PER_TASK = 2_000_000


def split_by_arrival_time(
    lines: DataFrame, lookback: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Split into (older, recent), where recent lines arrived less than `lookback` before the last."""
    # Collect the cutoff as a literal so it is computed once and the filter is pushed down to the scan.
    (cutoff,) = lines.agg(
        F.max(F.unix_micros("arrived_at")) - to_microseconds(lookback)
    ).first()
    is_recent = F.col("arrived_at") > F.timestamp_micros(F.lit(cutoff or 0))
    return lines.filter(~is_recent), lines.filter(is_recent)


@dataclass(frozen=True)
class CorpusClassifier(TableModel):
    """Naive Bayes model stored as two tables, so the vocabulary needs no size limit or broadcast.

    `corpora` has each `corpus`, its `log_prior` and the `log_size` subtracted per known word.
    `evidence` has the `weight`, ln(count + 1), that each `word` adds to a corpus's score.
    """

    corpora: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame) -> Self:
        """Train on lines with `corpus` and `text`."""
        counts = materialize(word_count(lines, "corpus"))
        word_totals = counts.groupBy("corpus").agg(F.sum("cnt").alias("n_words"))
        smoothed_size = F.coalesce("n_words", F.lit(0)) + total(
            counts, F.count_distinct("word")
        )
        corpora = materialize(
            lines.groupBy("corpus")
            .agg(F.ln(F.count("*")).alias("log_prior"))
            .join(word_totals, "corpus", "left")
            .select("corpus", "log_prior", F.ln(smoothed_size).alias("log_size"))
        )
        # Pad the most common corpus with a zero-count row for every known word, so that it is always
        # a candidate and its match count equals the number of known words in the line.
        padding = counts.select(
            _most_common_corpus(corpora).alias("corpus"), "word", F.lit(0).alias("cnt")
        )
        grouped_counts = counts.union(padding).groupBy("corpus", "word")
        return cls(corpora, grouped_counts.agg(F.log1p(F.sum("cnt")).alias("weight")))

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add a `predicted` corpus based only on `text`. Each line must have a unique `line_id`.

        Candidates are the most common corpus and any corpus containing one of the line's words.
        Each word's weights are joined as one array, and lines are scored in bounded-size partitions.
        """
        (n_bytes,) = lines.agg(F.sum(F.octet_length("text"))).first()
        n_partitions = choose_partition_count(
            lines.sparkSession, n_bytes or 0, TEXT_BYTES_PER_TASK
        )
        weights = F.collect_list(F.struct("corpus", "weight")).alias("weights")
        candidates = (
            tokenize(lines, "line_id")
            .transform(lookup, self.evidence.groupBy("word").agg(weights), "word")
            .repartition(n_partitions, "line_id")
            .select("line_id", F.inline("weights"))
            .groupBy("line_id", "corpus")
            .agg(F.sum("weight").alias("support"), F.count("*").alias("n_seen"))
            .transform(lookup, self.corpora, "corpus")
        )
        n_known_words = F.max("n_seen").over(Window.partitionBy("line_id"))
        log_score = (
            F.col("log_prior") + F.col("support") - n_known_words * F.col("log_size")
        )
        scored = candidates.withColumn("fit", log_score)
        best = top_k_per_group(scored, ["line_id"], [F.desc("fit"), "corpus"], 1)
        labelled = lines.join(
            best.selectExpr("line_id", "corpus AS predicted"), "line_id", "left"
        )
        return labelled.withColumn(
            "predicted", F.coalesce("predicted", _most_common_corpus(self.corpora))
        )


def _most_common_corpus(corpora: DataFrame) -> Column:
    return total(corpora, F.min(F.struct(-F.col("log_prior"), "corpus"))["corpus"])
