"""Input loaders shared across queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from cotally.operators.ratings import aggregate_rating_pairs
from cotally.operators.stop_words import mask_stop_words, remove_stop_words
from cotally.operators.words import word_count
from cotally.plans.scratch import materialize
from cotally.sources.tables import read_table


def read_lines_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the `corpus_lines` and `stop_words` tables."""
    return read_table(spark, data_dir, "corpus_lines"), read_table(
        spark, data_dir, "stop_words"
    )


def count_content_words(
    spark: SparkSession, data_dir: str, group_col: Column | str
) -> DataFrame:
    """Count words per `group_col`, excluding stop words."""
    lines, stop_words = read_lines_and_stop_words(spark, data_dir)
    return remove_stop_words(word_count(lines, group_col), stop_words)


def read_masked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus lines as word arrays, replacing each stop word with null."""
    return mask_stop_words(*read_lines_and_stop_words(spark, data_dir))


def load_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings to one row per user and item, materialized to avoid rescanning the log."""
    return materialize(aggregate_rating_pairs(read_table(spark, data_dir, "ratings")))
