"""Word-level queries over `corpus_lines`.

Word matching is sensitive to case and punctuation. Stop words come from the `stop_words` table.
"""

from pyspark.sql import DataFrame, SparkSession

from cotally.models.search import SearchIndex
from cotally.operators import phrases, postings, ranking, spelling, stop_words, words
from cotally.plans.scratch import new_scratch_path
from cotally.queries.inputs import (
    count_content_words,
    read_lines_and_stop_words,
    read_masked_lines,
)
from cotally.sources.sinks import publish_table
from cotally.sources.tables import read_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into one row per word occurrence, with its position in the line.

    Returns `line_id`, the 1-based `pos` and `word`. Null and blank lines produce no rows.
    """
    return words.tokenize_with_positions(
        read_table(spark, data_dir, "corpus_lines"), "line_id"
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word, preserving case and punctuation.

    Returns `word` and `cnt`. Stop words are included.
    """
    return words.word_count(read_table(spark, data_dir, "corpus_lines"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most frequent words, excluding stop words.

    Returns `rank`, `cnt` and `word`. Ties are broken by word, including at the cutoff.
    """
    lines_df, stop_words_df = read_lines_and_stop_words(spark, data_dir)
    return ranking.top_k(
        stop_words.remove_stop_words(words.word_count(lines_df), stop_words_df)
    )


def folded_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by normalized term, ignoring case and surrounding punctuation.

    Returns the lowercase `term`, its `cnt`, its number of surface forms `n_forms` and the most
    frequent one, `top_form`. Punctuation-only words are excluded.
    """
    return words.merge_counts_by_normalized_term(word_count(spark, data_dir))


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute their cumulative coverage of the text.

    Returns `rank`, `word`, `cnt`, the running total `cum_cnt` and `coverage`, which is that total
    as a fraction of all occurrences. Ties are broken by word.
    """
    return words.compute_rank_coverage(word_count(spark, data_dir))


def file_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, blank lines, characters, words and distinct words in each file.

    Returns `file_name`, `n_lines`, `n_blank`, `n_chars` in code points, `n_words` and `n_distinct`.
    Use it to spot empty, truncated or repetitive files.
    """
    return words.compute_file_stats(read_table(spark, data_dir, "corpus_lines"))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily vocabulary growth of each corpus.

    Returns `corpus`, the UTC `load_date`, its `n_words`, the number of first-seen words `new_words`,
    and the cumulative `vocabulary` size. Days with only blank lines are included.
    """
    return words.compute_vocabulary_growth(read_table(spark, data_dir, "corpus_lines"))


def strip_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each line, preserving word order.

    Returns `line_id`, `kept_text` joined by single spaces, `n_kept` and `n_dropped`. Null text
    stays null.
    """
    return stop_words.strip_stop_words(*read_lines_and_stop_words(spark, data_dir))


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences each stop word removes and flag entries that can never match.

    Returns each distinct `word`, how often it is listed (`n_listed`), whether it is `matchable`,
    and the `n_removed` occurrences in `n_files` files. An entry that is empty or contains a
    delimiter is not matchable.
    """
    return stop_words.audit_stop_list(*read_lines_and_stop_words(spark, data_dir))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in at least half of the files but are not on the stop list.

    Returns `word`, `n_files`, `cnt` and `file_share`, relative to files with at least one word.
    Using document frequency prevents terms specific to one very large file from qualifying.
    """
    return stop_words.propose_stop_words(*read_lines_and_stop_words(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur at least five times and compute their lift.

    Returns `first_word`, `second_word`, `cnt` and `lift`, the ratio of the observed count to the
    count expected under independence. Bigrams never span a stop word or a line boundary.
    """
    return phrases.find_collocations(read_masked_lines(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word pairs that co-occur within five positions of each other at least five times.

    Returns `word_a` < `word_b` and their count `co`. Stop words are excluded from pairs but count
    toward the distance.
    """
    return phrases.count_word_cooccurrences(read_masked_lines(spark, data_dir))


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word centrality with ten PageRank iterations on each corpus's word adjacency graph.

    Returns `corpus`, `word`, `n_links` and `centrality`, which averages 1 per corpus. Two words
    share an edge if they are adjacent after stop word removal.
    """
    return phrases.compute_word_centrality(read_masked_lines(spark, data_dir))


def inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a word-to-file inverted index in blocks of 1,000 postings, excluding stop words.

    Returns `word`, the 1-based `block_no`, the word's `n_files` and the block's `postings`, an
    array of (`file_name`, `cnt`) structs sorted by file name.
    """
    index_df = postings.build_inverted_index(
        count_content_words(spark, data_dir, "file_name")
    )
    return publish_table(index_df, output or new_scratch_path(spark))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five keywords of each file by TF-IDF weight.

    Returns `file_name`, `rank`, `word`, `cnt`, `n_files` and `weight`. Ties are broken by word.
    """
    return postings.extract_file_keywords(
        count_content_words(spark, data_dir, "file_name")
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: words one edit away from a word at least ten times as frequent.

    Returns `word`, `cnt`, the most frequent candidate `suggestion`, its `suggestion_cnt`, and the
    number of candidates, `n_corrections`.
    """
    return spelling.suggest_spelling_corrections(word_count(spark, data_dir))


def document_search_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a search index over `documents`, then query it with each `benchmark` text.

    Returns `search_id`, `rank`, `doc_id`, `n_matched` and the BM25 `score` of the top ten documents
    per query. The saved index can serve later queries without the source text.
    """
    index = SearchIndex.fit(read_table(spark, data_dir, "documents"))
    queries_df = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "search_id"
    )
    return index.save(output or new_scratch_path(spark)).search(queries_df)
