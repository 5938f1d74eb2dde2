"""Queries that compare the corpora in `corpus_lines` with each other and over time.

Words in the `stop_words` table are excluded unless a query says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.functions.dates import utc_week_start
from cotally.operators import corpora
from cotally.operators.records import get_valid_records, parse_count_lines
from cotally.operators.stop_words import remove_stop_words
from cotally.operators.words import merge_partial_counts, word_count
from cotally.queries.inputs import count_content_words, read_lines_and_stop_words
from cotally.sources.tables import read_table

# Stop words for the `documents` table: the most common English function words.
DOCUMENT_STOP_WORDS = (
    "the of and to in a is that for it on was with be as by are".split()
)


def top_k_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words shared by corpora `a` and `b`, ranked by the smaller count.

    Returns `rank`, `cnt` and `word`. Ties are broken by word, including at the cutoff.
    """
    lines, stop_words = read_lines_and_stop_words(spark, data_dir)
    lines_a = lines.filter("corpus = 'a'")
    lines_b = lines.filter("corpus = 'b'")
    return corpora.top_k_common_words(lines_a, lines_b, stop_words)


def common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all words shared by corpora `a` and `b`, with both counts and their minimum.

    Returns `word`, `cnt_a`, `cnt_b` and `cnt`.
    """
    lines, stop_words = read_lines_and_stop_words(spark, data_dir)
    lines_a = lines.filter("corpus = 'a'")
    lines_b = lines.filter("corpus = 'b'")
    return corpora.find_common_words_in_texts(lines_a, lines_b, stop_words)


def corpus_exclusive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in exactly one of corpora `a` and `b`, the complement of `common_words`.

    Returns `word`, the `corpus` that contains it and its `cnt` in that corpus.
    """
    counts = count_content_words(spark, data_dir, "corpus")
    return corpora.find_exclusive_words(counts.filter("corpus IN ('a', 'b')"))


def common_words_all_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words shared by all corpora, with their minimum count and the corpus that has it.

    Returns `word`, the minimum `cnt`, the `total` across all corpora and the `rarest_corpus`. The
    result is empty if any corpus has no words.
    """
    counts = count_content_words(spark, data_dir, "corpus")
    return corpora.find_words_in_all_corpora(
        counts, read_table(spark, data_dir, "corpus_lines")
    )


def source_pair_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 common words for every pair of sources in `documents`, in one run.

    Returns `source_a` < `source_b`, `rank`, `word` and `cnt`, the smaller of the two counts.
    """
    documents = read_table(spark, data_dir, "documents").filter("source IS NOT NULL")
    counts = word_count(documents, F.col("source").alias("corpus"))
    top_words = corpora.top_common_words_per_pair(
        counts.filter(~F.col("word").isin(DOCUMENT_STOP_WORDS))
    )
    return top_words.withColumnsRenamed(
        {"corpus_a": "source_a", "corpus_b": "source_b"}
    )


def corpus_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary and token overlap for every pair of corpora.

    Returns `corpus_a` < `corpus_b`, `shared_words`, `common_cnt` (the sum of per-word minimum
    counts), and the corresponding ratios from 0 to 1: `jaccard` and `weighted_jaccard`.
    """
    return corpora.build_overlap_matrix(count_content_words(spark, data_dir, "corpus"))


def corpus_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the words that are significantly more frequent in each corpus than in the rest.

    Returns `corpus`, `word`, its `cnt` in that corpus, its `other_cnt` in the rest and the
    log-likelihood ratio `keyness`, for differences with p < 0.001.
    """
    return corpora.extract_corpus_keywords(
        count_content_words(spark, data_dir, "corpus")
    )


def weekly_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing words per UTC week, based on `written_at`.

    Returns `week_start` (Monday), `rank`, `word`, `cnt`, `prev_cnt` and `growth`, defined as
    (cnt + 1) / (prev_cnt + 1). Weeks with no data for the preceding week are excluded.
    """
    lines, stop_words = read_lines_and_stop_words(spark, data_dir)
    week = utc_week_start("written_at").alias("week_start")
    counts = word_count(lines.filter("written_at IS NOT NULL"), week)
    return corpora.find_rising_words(remove_stop_words(counts, stop_words))


def saved_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect words that are over twice or under half as frequent as in the saved baseline counts.

    Returns `word`, its `earlier_cnt` in `count_lines`, its `cnt` in `corpus_lines`, a `rising`
    flag and the log-likelihood ratio `keyness`. Stop words are included. A large result indicates
    that the saved counts are stale.
    """
    baseline = merge_partial_counts(
        get_valid_records(parse_count_lines(read_table(spark, data_dir, "count_lines")))
    )
    return corpora.detect_word_drift(
        baseline, word_count(read_table(spark, data_dir, "corpus_lines"))
    )
