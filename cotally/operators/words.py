"""Tokenization, word counts and vocabulary statistics.

`lines` is any DataFrame with a `text` column; `counts` has `word` and `cnt`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.functions.dates import utc_date
from cotally.functions.numbers import widen_count
from cotally.functions.text import normalize_word, split_at_separators, tokenize_words
from cotally.operators.ranking import count_order
from cotally.plans.joins import total
from cotally.plans.ordering import with_running_totals


def tokenize(lines: DataFrame, *keep: Column | str) -> DataFrame:
    """Return one row per word occurrence, with the `keep` columns and `word`."""
    per_line = lines.select(*keep, "text")
    tokens = per_line.withColumn("word", F.explode(split_at_separators("text"))).drop(
        "text"
    )
    return tokens.filter(F.col("word") != "")


def tokenize_with_positions(lines: DataFrame, *keep: str) -> DataFrame:
    """Like `tokenize`, but add `pos`, the word's 1-based position in its line."""
    words = lines.select(
        *keep, F.posexplode(tokenize_words("text")).alias("pos", "word")
    )
    return words.withColumn("pos", F.col("pos") + 1)


def count_words(tokens: DataFrame) -> DataFrame:
    """Count identical token rows as `cnt`. Map-side aggregation prevents skew from hot words."""
    return tokens.groupBy(*tokens.columns).agg(F.count("*").alias("cnt"))


def word_count(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the occurrences of each word, optionally grouped by `group_cols`."""
    return count_words(tokenize(lines, *group_cols))


def merge_partial_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum partial counts per group and word. Overflows only if a final total exceeds 64 bits."""
    return counts.groupBy(*group_cols, "word").agg(
        F.sum(widen_count("cnt")).cast("long").alias("cnt")
    )


def merge_counts_by_normalized_term(counts: DataFrame) -> DataFrame:
    """Merge words that differ in case or surrounding punctuation into one `term`.

    `n_forms` is the number of spellings merged and `top_form` the most frequent of them.
    """
    most_frequent = F.min(F.struct((-F.col("cnt")).alias("rarity"), "word"))
    return (
        counts.groupBy(normalize_word("word").alias("term")).agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_forms"),
            most_frequent["word"].alias("top_form"),
        )
        # A filter on `term` would be pushed below the aggregation and normalize every occurrence.
        .filter(normalize_word("top_form") != "")
    )


def compute_rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank the vocabulary by frequency, with the cumulative share of the text at each rank."""
    ranked = with_running_totals(
        counts, count_order(), {"rank": F.lit(1), "cum_cnt": F.col("cnt")}
    )
    coverage = F.col("cum_cnt") / total(ranked, F.sum("cnt"))
    return ranked.select("rank", "word", "cnt", "cum_cnt", coverage.alias("coverage"))


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Count lines, blank lines, characters, words and distinct words per `file_name`."""
    tokens = lines.select(
        "file_name", "text", F.length("text").alias("n_chars")
    ).select(
        "file_name",
        "n_chars",
        F.posexplode_outer(tokenize_words("text")).alias("pos", "word"),
    )
    # Count each line at its first token (null for a blank line) to get all metrics in one pass.
    is_first_token = F.coalesce("pos", F.lit(0)) == 0
    per_word = tokens.groupBy("file_name", "word").agg(
        F.count_if(is_first_token).alias("n_lines"),
        F.sum(F.when(is_first_token, F.col("n_chars"))).alias("n_chars"),
        F.count("word").alias("n_words"),
    )
    per_file = per_word.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.when(F.col("word").isNull(), F.col("n_lines"))).alias("n_blank"),
        F.sum("n_chars").alias("n_chars"),
        F.sum("n_words").alias("n_words"),
        F.count("word").alias("n_distinct"),
    )
    return per_file.fillna(0)


def compute_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Count words, new words and cumulative vocabulary per `corpus` and UTC day of `arrived_at`.

    The text is read once. Each word is shuffled once per task with its earliest date, rather than
    once per day. A null sentinel appended to each line adds its word count to the daily total.
    """
    day_keys = ["corpus", "load_date"]
    tokenized = lines.withColumns(
        {"load_date": utc_date("arrived_at"), "words": tokenize_words("text")}
    )
    tokens = tokenized.withColumn("length", F.size("words")).select(
        *day_keys,
        "length",
        F.explode(F.array_append("words", F.lit(None))).alias("word")
    )
    is_sentinel = F.col("word").isNull()
    first_seen_and_totals = tokens.groupBy(
        "corpus", "word", F.when(is_sentinel, F.col("load_date"))
    ).agg(
        F.min("load_date").alias("load_date"),
        F.sum(F.when(is_sentinel, F.col("length"))).alias("n_words"),
    )
    running_window = Window.partitionBy("corpus").orderBy("load_date")
    return (
        first_seen_and_totals.groupBy(*day_keys)
        .agg(F.sum("n_words").alias("n_words"), F.count("word").alias("new_words"))
        .withColumn("vocabulary", F.sum("new_words").over(running_window))
    )
