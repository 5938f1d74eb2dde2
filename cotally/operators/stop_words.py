"""Apply and maintain a stop word list.

`stop` is any DataFrame with a `word` column. Matching is exact, so `it` matches neither `It` nor
`it.`. Duplicate, empty and null entries are harmless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.numbers import coalesce_to_zero
from cotally.functions.text import has_words, is_word, tokenize_words
from cotally.operators.words import word_count
from cotally.plans.joins import lookup, total
from cotally.plans.scratch import materialize

MAX_INLINE_ENTRIES = 10_000


def remove_stop_words(words: DataFrame, stop: DataFrame) -> DataFrame:
    """Drop the rows whose `word` is in the stop list.

    Apply this to counts rather than tokens. Spark pushes a broadcastable list below the aggregation
    automatically, and a larger list is joined to one row per word, which avoids hot keys.
    """
    return words.join(stop.select("word"), "word", "left_anti").select(*words.columns)


def mask_stop_words(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Add `words`, the line's words in order with null in place of each stop word.

    A list of up to `MAX_INLINE_ENTRIES` is inlined in the query plan, so the text is not shuffled.
    A longer list is joined to the exploded words, which are then regrouped by line.
    """
    entries = stop.select("word").filter(is_word(F.col("word")))
    head = entries.take(MAX_INLINE_ENTRIES + 1)
    if len(head) > MAX_INLINE_ENTRIES:
        return _mask_by_join(lines, entries)
    # Hex literals need no escaping. The empty string keeps the IN clause valid for an empty list.
    stop_words = sorted({row.word for row in head} | {""})
    literals = ", ".join(f"string(X'{word.encode().hex()}')" for word in stop_words)
    masked = F.expr(f"transform(words, word -> if(word IN ({literals}), NULL, word))")
    return lines.withColumn("words", tokenize_words("text")).withColumn("words", masked)


def _mask_by_join(lines: DataFrame, entries: DataFrame) -> DataFrame:
    lines = materialize(lines.withColumn("_line", F.monotonically_increasing_id()))
    tokens = lines.select(
        "_line", F.posexplode(tokenize_words("text")).alias("pos", "word")
    )
    flagged = lookup(
        tokens, entries.distinct().withColumn("listed", F.lit(True)), "word", "left"
    )
    token = F.struct(
        "pos", F.when(F.col("listed").isNull(), F.col("word")).alias("word")
    )
    masked = flagged.groupBy("_line").agg(
        F.sort_array(F.collect_list(token))["word"].alias("words")
    )
    masked_lines = lines.join(masked, "_line", "left").drop("_line")
    return masked_lines.withColumn("words", F.coalesce("words", F.array()))


def strip_stop_words(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Return each line without its stop words, with counts of kept and dropped words."""
    tokenized = mask_stop_words(lines, stop).withColumn(
        "kept", F.array_compact("words")
    )
    return tokenized.select(
        "line_id",
        F.when(F.col("text").isNotNull(), F.array_join("kept", " ")).alias("kept_text"),
        F.size("kept").alias("n_kept"),
        (F.size("words") - F.size("kept")).alias("n_dropped"),
    )


def audit_stop_list(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Report how often each entry is listed, whether it can match, and its token and file counts."""
    entries = stop.filter(F.col("word").isNotNull()).groupBy("word")
    removal_stats = _compute_document_frequencies(lines).join(stop, "word", "left_semi")
    removal_stats = removal_stats.withColumnRenamed("cnt", "n_removed")
    return (
        entries.agg(F.count("*").alias("n_listed"))
        .withColumn("matchable", is_word(F.col("word")))
        .join(removal_stats, "word", "left")
        .select(
            "word",
            "n_listed",
            "matchable",
            coalesce_to_zero("n_removed"),
            coalesce_to_zero("n_files"),
        )
    )


def propose_stop_words(
    lines: DataFrame, stop: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Return unlisted words that occur in at least `min_share` of the files containing any word."""
    total_files = total(
        lines.filter(has_words(F.col("text"))), F.count_distinct("file_name")
    )
    return (
        remove_stop_words(_compute_document_frequencies(lines), stop)
        .withColumn("file_share", F.col("n_files") / total_files)
        .filter(F.col("file_share") >= min_share)
    )


def _compute_document_frequencies(lines: DataFrame) -> DataFrame:
    per_word = word_count(lines, "file_name").groupBy("word")
    return per_word.agg(F.count("*").alias("n_files"), F.sum("cnt").alias("cnt"))
