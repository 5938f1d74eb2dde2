"""Word count jobs that read and write text files.

Each job fails if the output directory exists, and publishes its output only once it is complete.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cotally.jobs.output import publishing_with_quarantine
from cotally.operators.corpora import find_common_words, top_k_common_words
from cotally.operators.ranking import TOP_WORDS, sort_by_count
from cotally.operators.ratings import union_sources
from cotally.operators.stop_words import remove_stop_words
from cotally.operators.words import merge_partial_counts, word_count
from cotally.sources.files import publishing
from cotally.sources.sinks import write_key_values
from cotally.sources.text import (
    read_corpora,
    read_count_records,
    read_lines,
    read_word_list,
)


def count_words(
    spark: SparkSession,
    text: str,
    output: str,
    single_file: bool = False,
    stop_list: str | None = None,
) -> None:
    """Count words, excluding any stop words, and write `word<TAB>count` lines sorted by word."""
    with publishing(spark, output) as staging:
        counts = word_count(read_lines(spark, text))
        if stop_list is not None:
            counts = remove_stop_words(counts, read_word_list(spark, stop_list))
        write_key_values(counts, staging, "word", "cnt", ["word"], single_file)


def find_top_common_words(
    spark: SparkSession,
    text_a: str,
    text_b: str,
    stop_list: str,
    output: str,
    k: int = TOP_WORDS,
) -> None:
    """Write the top k non-stop words common to two texts to one file, as `count<TAB>word`."""
    with publishing(spark, output) as staging:
        lines_a = read_lines(spark, text_a)
        lines_b = read_lines(spark, text_b)
        top_words = top_k_common_words(
            lines_a, lines_b, read_word_list(spark, stop_list), k
        )
        write_key_values(top_words, staging, "cnt", "word", ["rank"], single_file=True)


def count_corpora(
    spark: SparkSession, corpora: str, stop_list: str, output: str
) -> None:
    """Count non-stop words in each `corpus=NAME` directory and partition the output by corpus."""
    with publishing(spark, output) as staging:
        counts = word_count(read_corpora(spark, corpora), "corpus")
        counts = remove_stop_words(counts, read_word_list(spark, stop_list))
        write_key_values(
            counts, staging, "word", "cnt", ["word"], folder_per=["corpus"]
        )


def join_saved_counts(
    spark: SparkSession, counts_a: str, counts_b: str, output: str, strict: bool = False
) -> None:
    """Inner join two saved count tables on word and write the smaller count as `word<TAB>count`."""
    sides = {
        "a": read_count_records(spark, counts_a),
        "b": read_count_records(spark, counts_b),
    }
    with publishing_with_quarantine(union_sources(sides), output, strict) as (
        valid,
        staging,
    ):
        totals = (
            merge_partial_counts(valid.filter(F.col("source") == side))
            for side in sides
        )
        common_words = find_common_words(*totals)
        write_key_values(common_words, staging, "word", "cnt", ["word"])


def rank_saved_counts(
    spark: SparkSession, counts: str, output: str, strict: bool = False
) -> None:
    """Sum saved counts per word and write `count<TAB>word` lines sorted by descending count."""
    records = read_count_records(spark, counts)
    with publishing_with_quarantine(records, output, strict) as (valid, staging):
        write_key_values(
            sort_by_count(merge_partial_counts(valid)), staging, "cnt", "word"
        )
