"""Approximate queries, for when exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from cotally.functions.dates import utc_date, utc_week_start
from cotally.operators import ratings, scoring, similarity, sketches
from cotally.operators.records import split_key_values
from cotally.operators.stop_words import remove_stop_words
from cotally.operators.words import tokenize
from cotally.plans.scratch import new_scratch_path
from cotally.queries.inputs import read_lines_and_stop_words, load_rating_pairs
from cotally.sources.sinks import publish_table
from cotally.sources.tables import read_table


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct words per corpus and arrival week, with totals, from stored sketches.

    Returns `corpus` and `week_start` (null in total rows), the exact `n_words`, and a
    `distinct_estimate` with a standard error below 1%.
    """
    week = utc_week_start("arrived_at").alias("week_start")
    tokens = tokenize(read_table(spark, data_dir, "corpus_lines"), "corpus", week)
    vocab_sketches = sketches.build_vocabulary_sketches(tokens, "corpus", "week_start")
    stored_sketches = publish_table(vocab_sketches, output or new_scratch_path(spark))
    return sketches.estimate_vocabulary_sizes(stored_sketches, "corpus", "week_start")


def approx_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary overlap for every pair of daily loads, to detect drift.

    Returns `date_a` < `date_b` and `overlap_estimate`, the Jaccard similarity with a standard error
    of at most 0.006.
    """
    load_date = utc_date("arrived_at").alias("date")
    tokens = tokenize(read_table(spark, data_dir, "corpus_lines"), load_date)
    return sketches.estimate_vocabulary_overlaps(tokens, "date")


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words above 0.1% of a corpus) without a full word count.

    Returns `corpus`, `word`, `cnt_estimate` and the corpus's exact `n_words`. The estimation error
    is at most `n_words` / 2,000.
    """
    tokens = tokenize(read_table(spark, data_dir, "corpus_lines"), "corpus")
    return sketches.find_heavy_hitters(tokens, "corpus")


def approx_top_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 common words of corpora `a` and `b`, excluding stop words.

    Returns `rank`, `word` and `cnt_estimate`, accurate to within 1/10,000 of the corpora's length.
    """
    lines, stop_words = read_lines_and_stop_words(spark, data_dir)
    tokens = remove_stop_words(tokenize(lines, "corpus"), stop_words)
    corpus_tokens = tokens.filter("corpus = 'a'"), tokens.filter("corpus = 'b'")
    return sketches.estimate_top_common_words(*corpus_tokens)


def approx_word_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate current counts for the words in `count_lines` from a stored count-min sketch.

    Returns `word` and `cnt_estimate`, which never underestimates and rarely overestimates by more
    than 1/100,000 of the total token count. The sketch size is bounded.
    """
    sketch = sketches.build_count_min_sketch(
        tokenize(read_table(spark, data_dir, "corpus_lines"))
    )
    stored_sketch = publish_table(sketch, output or new_scratch_path(spark))
    saved_counts = split_key_values(read_table(spark, data_dir, "count_lines"))
    lookup_words = saved_counts.filter("key != '' AND value IS NOT NULL").selectExpr(
        "key AS word"
    )
    return sketches.estimate_counts(stored_sketch, lookup_words)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating counts per user and per item.

    Returns `side` (`user` or `item`), `permille`, the number `n` of users or items, and
    `size_estimate`. Useful for choosing sample sizes and minimum support thresholds.
    """
    valid_ratings = ratings.filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    quantiles = {
        side: sketches.estimate_group_size_quantiles(valid_ratings, f"{side}_id")
        for side in ("user", "item")
    }
    return ratings.union_sources(quantiles).withColumnRenamed("source", "side")


def sample_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of at most 20 items per user.

    Returns `user_id`, `item_id`, the highest `score` and the user's `n_items` before sampling.
    Sampling prevents heavy users from dominating a matrix built from the result.
    """
    return ratings.sample_baskets(load_rating_pairs(spark, data_dir))


def approx_item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar item pairs, downsampling the ratings of popular items.

    Returns `item_a` < `item_b` and `similarity_estimate`, the cosine similarity of their score
    vectors. Nearly all pairs with a similarity of at least 0.2 are found.
    """
    return similarity.estimate_cosine_similarity(load_rating_pairs(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate five nearest neighbours of each user with at least five items.

    Returns `user_id`, `rank`, `neighbour_id` and `similarity`. Neighbour selection is approximate,
    but the reported Jaccard similarity is exact.
    """
    return similarity.find_similar_users(load_rating_pairs(spark, data_dir))


def approx_recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 items per user from a pruned candidate set.

    Returns `user_id`, `rank` and `item_id`. Each list is guaranteed at least 95% of the exact
    list's total score, for any catalog distribution. The candidate set is expanded only for users
    whose list could miss that bound.
    """
    pairs = ratings.aggregate_rating_pairs(read_table(spark, data_dir, "ratings"))
    return scoring.recommend_approx(pairs).drop("score")
