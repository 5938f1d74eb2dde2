"""Compare corpora by their word counts.

A word's *common count* is its minimum count across the corpora being compared. `corpus_counts` is
a DataFrame with one row per `corpus` and `word`, with the count in `cnt`.
"""

from bisect import bisect_left
from itertools import accumulate
from math import exp

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotally.functions.numbers import (
    LLR_SIGNIFICANCE_THRESHOLD,
    log_likelihood_ratio,
    widen_count,
)
from cotally.operators.ranking import TOP_WORDS, count_order, top_k
from cotally.operators.stop_words import remove_stop_words
from cotally.operators.words import word_count
from cotally.plans.joins import self_join_by_key, pair_group_summaries, lookup, total
from cotally.plans.ordering import top_k_per_group
from cotally.plans.scratch import materialize

_CORPUS_PAIR_KEY = ["corpus_a", "corpus_b"]


def find_common_words(counts_a: DataFrame, counts_b: DataFrame) -> DataFrame:
    """Return the words in both count tables: `word`, `cnt_a`, `cnt_b` and their minimum, `cnt`."""
    side_a = counts_a.select("word", F.col("cnt").alias("cnt_a"))
    side_b = counts_b.select("word", F.col("cnt").alias("cnt_b"))
    return side_a.join(side_b, "word").withColumn("cnt", F.least("cnt_a", "cnt_b"))


def find_common_words_in_texts(
    lines_a: DataFrame, lines_b: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Find the words in both texts, excluding stop words. The join reuses the counts' shuffles."""
    counts_a, counts_b = (
        remove_stop_words(word_count(text), stop_words) for text in (lines_a, lines_b)
    )
    return find_common_words(counts_a, counts_b)


def top_k_common_words(
    lines_a: DataFrame, lines_b: DataFrame, stop_words: DataFrame, k: int = TOP_WORDS
) -> DataFrame:
    """Return the top k words by common count, excluding stop words: `rank`, `cnt`, `word`."""
    return top_k(find_common_words_in_texts(lines_a, lines_b, stop_words), k)


def find_words_in_all_corpora(
    corpus_counts: DataFrame, corpora: DataFrame
) -> DataFrame:
    """Return the words found in every `corpus` in `corpora`, or no rows if any corpus is empty."""
    min_entry = F.min(F.struct("cnt", "corpus"))
    return (
        corpus_counts.groupBy("word")
        .agg(
            F.min("cnt").alias("cnt"),
            F.sum("cnt").alias("total"),
            min_entry["corpus"].alias("rarest_corpus"),
            F.count("*").alias("n_corpora"),
        )
        .filter(F.col("n_corpora") == total(corpora, F.count_distinct("corpus")))
        .drop("n_corpora")
    )


def find_exclusive_words(corpus_counts: DataFrame) -> DataFrame:
    """Return the words that occur in exactly one corpus: `word`, `corpus`, `cnt`."""
    return (
        corpus_counts.groupBy("word")
        .agg(
            F.min("corpus").alias("corpus"),
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == 1)
        .drop("n")
    )


def _compute_pairwise_common_counts(corpus_counts: DataFrame) -> DataFrame:
    joined = self_join_by_key(corpus_counts.select("word", "corpus", "cnt"), "word")
    return joined.select(
        *_CORPUS_PAIR_KEY, "word", F.least("cnt_a", "cnt_b").alias("cnt")
    )


def top_common_words_per_pair(
    corpus_counts: DataFrame, k: int = TOP_WORDS
) -> DataFrame:
    """Rank the top k words by common count for each pair of corpora.

    If k words reach a given count in *every* corpus, that count is a lower bound for each pair's
    top k. Rows below it cannot rank, so they are pruned before the self-join.
    """
    counts = materialize(corpus_counts)
    global_top_k = top_k(find_words_in_all_corpora(counts, counts), k)
    cutoff_row = global_top_k.filter(F.col("rank") == k).first()
    candidates = counts.filter(F.col("cnt") >= cutoff_row.cnt) if cutoff_row else counts
    ranked = top_k_per_group(
        _compute_pairwise_common_counts(candidates), _CORPUS_PAIR_KEY, count_order(), k
    )
    return ranked.select(*_CORPUS_PAIR_KEY, "rank", "word", "cnt")


def build_overlap_matrix(corpus_counts: DataFrame) -> DataFrame:
    """Count shared words and occurrences per corpus pair, with the Jaccard similarity of each."""
    counts = materialize(corpus_counts)
    sizes = materialize(
        counts.groupBy("corpus").agg(
            F.count("*").alias("words"), F.sum("cnt").alias("total")
        )
    )
    overlap = (
        _compute_pairwise_common_counts(counts)
        .groupBy(*_CORPUS_PAIR_KEY)
        .agg(F.count("*").alias("shared_words"), F.sum("cnt").alias("common_cnt"))
    )
    return (
        pair_group_summaries(sizes)
        .join(overlap, _CORPUS_PAIR_KEY, "left")
        .fillna(0)
        .selectExpr(
            *overlap.columns,
            "shared_words / (words_a + words_b - shared_words) AS jaccard",
            "common_cnt / (total_a + total_b - common_cnt) AS weighted_jaccard",
        )
    )


def extract_corpus_keywords(
    corpus_counts: DataFrame, min_keyness: float = LLR_SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Find words that are significantly more frequent in one corpus than in all others combined.

    `keyness` is the log-likelihood ratio of Rayson and Garside (2000).
    """
    counts = materialize(corpus_counts)
    token_count = F.sum(widen_count("cnt"))
    sizes = (
        counts.groupBy("corpus")
        .agg(token_count.alias("size"))
        .withColumn("n", total(counts, token_count))
    )
    sizes = sizes.selectExpr(
        "corpus", "double(size) AS size", "double(n - size) AS other_size"
    )
    other_cnt = F.sum("cnt").over(Window.partitionBy("word")) - F.col("cnt")
    word_stats = lookup(counts.withColumn("other_cnt", other_cnt), sizes, "corpus")

    pooled_rate = F.expr("(cnt + other_cnt) / (size + other_size)")
    keyness = log_likelihood_ratio(
        (F.col("cnt"), F.col("size") * pooled_rate),
        (F.col("other_cnt"), F.col("other_size") * pooled_rate),
    )
    return (
        word_stats.withColumn("keyness", keyness)
        .filter(F.col("keyness") >= min_keyness)
        .filter("cnt * other_size > other_cnt * size")
        .select("corpus", "word", "cnt", "other_cnt", "keyness")
    )


def detect_word_drift(
    baseline: DataFrame, current: DataFrame, min_factor: float = 2.0
) -> DataFrame:
    """Find words whose normalised count changed significantly and by more than `min_factor`.

    Returns `word`, `earlier_cnt`, `cnt`, a `rising` flag and `keyness`. A count of zero or less is
    treated as absent. Counts are normalised by the median growth ratio rather than by the table
    totals, so an outlier count flags only its own word.
    """
    baseline = baseline.filter("cnt > 0").selectExpr("word", "cnt AS earlier_cnt")
    joined_counts = baseline.join(
        current.filter("cnt > 0").select("word", "cnt"), "word", "full"
    )
    joined_counts = materialize(joined_counts.fillna(0))
    growth = _compute_median_growth(joined_counts)
    old_cnt = F.col("earlier_cnt").cast("double")
    new_cnt = F.col("cnt").cast("double")
    expected_old_cnt = (old_cnt + new_cnt) / (1 + growth)
    keyness = log_likelihood_ratio(
        (old_cnt, expected_old_cnt), (new_cnt, expected_old_cnt * growth)
    )
    return (
        joined_counts.filter(
            (new_cnt > min_factor * growth * old_cnt)
            | (min_factor * new_cnt < growth * old_cnt)
        )
        .withColumns({"rising": new_cnt > growth * old_cnt, "keyness": keyness})
        .filter(F.col("keyness") >= LLR_SIGNIFICANCE_THRESHOLD)
    )


def _compute_median_growth(joined_counts: DataFrame) -> float:
    """Return the median `cnt` / `earlier_cnt`, weighted by their minimum, or 1 if no word has both.

    Ratios are binned in 1% steps, so 64-bit counts give a histogram of fewer than 9,000 rows.
    """
    shared_words = joined_counts.filter("earlier_cnt > 0 AND cnt > 0")
    bins = shared_words.groupBy(F.expr("floor(100 * ln(cnt / earlier_cnt) + 0.5)"))
    bins = sorted(bins.agg(F.expr("sum(double(least(cnt, earlier_cnt)))")).collect())
    cum_weights = list(accumulate(weight for _, weight in bins))
    return (
        exp(bins[bisect_left(cum_weights, cum_weights[-1] / 2)][0] / 100)
        if bins
        else 1.0
    )


def find_rising_words(weekly_counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the top k words by week-over-week growth for each `week_start`.

    `growth` is (cnt + 1) / (prev_cnt + 1). A week is excluded if the previous week has no words.
    """
    word_window = Window.partitionBy("word").orderBy("week_start")
    used_last_week = F.lag("week_start").over(word_window) == F.date_sub(
        "week_start", 7
    )
    prev_cnt = F.when(used_last_week, F.lag("cnt").over(word_window)).otherwise(0)
    weekly_stats = weekly_counts.withColumn("prev_cnt", prev_cnt)
    weekly_stats = weekly_stats.withColumn(
        "growth", (F.col("cnt") + 1) / (F.col("prev_cnt") + 1)
    )
    # Words that did not grow are not filtered out yet, so the top k covers every non-empty week.
    top_words = materialize(
        top_k_per_group(weekly_stats, ["week_start"], [F.desc("growth"), "word"], k)
    )
    comparable_weeks = top_words.select(F.date_add("week_start", 7).alias("week_start"))
    return (
        top_words.join(comparable_weeks, "week_start", "left_semi")
        .filter(F.col("cnt") > F.col("prev_cnt"))
        .select("week_start", "rank", "word", "cnt", "prev_cnt", "growth")
    )
