"""Streaming jobs that run until they have processed all available files in a data directory.

Rerunning a job with the same `output` resumes it and reads only new files. If `every` is set to a
trigger interval, such as "1 minute", the job keeps running instead of returning.
"""

from pyspark.sql import DataFrame, SparkSession

from cotally.models.cooccurrence import CooccurrenceModel
from cotally.operators.ratings import aggregate_rating_pairs
from cotally.plans.scratch import new_scratch_path
from cotally.sources import files
from cotally.sources.tables import read_table, stream_table
from cotally.streaming import ratings, requests, words


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update word counts incrementally as lines arrive.

    Returns `word`, `cnt` and the arrival times `first_seen` and `last_seen`.
    """
    job = words.WordCounts(spark, output or new_scratch_path(spark), every)
    return job.run(stream_table(spark, data_dir, "corpus_lines"))


def stream_top_common_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top twenty words common to corpora `a` and `b` as lines arrive.

    Returns `rank`, `word`, `cnt`, `cnt_a` and `cnt_b`, excluding stop words.
    """
    job = words.TopCommonWords(spark, output or new_scratch_path(spark), every)
    stop_words = read_table(spark, data_dir, "stop_words")
    return job.run(stream_table(spark, data_dir, "corpus_lines"), stop_words)


def stream_daily_top_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each day's twenty most frequent words, excluding stop words and late-arriving lines.

    Returns the UTC date `written_on`, `rank`, `word` and `cnt`. Lines that arrive after 01:00 on
    the next day are late and are written to the `set_aside` table.
    """
    job = words.DailyTopWords(spark, output or new_scratch_path(spark), every)
    stop_words = read_table(spark, data_dir, "stop_words")
    return job.run(stream_table(spark, data_dir, "corpus_lines"), stop_words)


def stream_rating_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest raw rating lines into a typed table exactly once and report per-file totals.

    Returns `file_name`, `n_lines`, `n_valid`, `n_rejected` and `score_sum`, computed from the
    stored tables so that they can be reconciled with the source.
    """
    job = ratings.RatingIngest(spark, output or new_scratch_path(spark), every)
    return job.run(stream_table(spark, data_dir, "rating_lines"))


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain current ratings from a CDC stream with late, duplicate and out-of-order events.

    Returns `user_id`, `item_id`, `score` and the latest change's `change_id` and `changed_at`. A
    withdrawn pair stays deleted even if an older change arrives later.
    """
    job = ratings.LatestRatings(spark, output or new_scratch_path(spark), every)
    return job.run(stream_table(spark, data_dir, "rating_changes"))


def stream_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the co-occurrence matrix incrementally as ratings arrive.

    Returns `item_a` < `item_b` and `co`. Each new rating is paired with all earlier ratings by the
    same user.
    """
    job = ratings.Cooccurrence(spark, output or new_scratch_path(spark), every)
    return job.run(stream_table(spark, data_dir, "ratings"))


def stream_item_trends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rank the top ten items by distinct user count in each sliding 24-hour window.

    Returns `window_start`, `rank`, `item_id` and `n_users`. Windows start every six hours from
    midnight UTC and use `rated_at` as the event time.
    """
    job = ratings.ItemTrends(spark, output or new_scratch_path(spark), every)
    return job.run(stream_table(spark, data_dir, "ratings"))


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each user's ratings into sessions separated by over 30 minutes of inactivity.

    Returns `user_id`, `first_at`, `last_at`, `n_ratings` and `n_items`, including open sessions.
    """
    job = ratings.RatingSessions(spark, output or new_scratch_path(spark), every)
    return job.run(stream_table(spark, data_dir, "ratings"))


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Serve the top candidate for each request, using a model saved before the stream starts.

    Returns `request_id`, `user_id`, `item_id` and `score`. Ties are broken by popularity, so
    unknown users get the most popular candidate. The item and score are null if the request has no
    unrated candidates.
    """
    output_dir = output or new_scratch_path(spark)
    model_path = f"{output_dir}/model"
    if files.exists(spark, model_path):
        model = CooccurrenceModel.load(spark, model_path)
    else:
        pairs = aggregate_rating_pairs(read_table(spark, data_dir, "ratings"))
        model = CooccurrenceModel.fit(pairs).save(model_path)
    job = requests.RequestAnswers(spark, output_dir, every)
    return job.run(stream_table(spark, data_dir, "score_requests"), model)


def stream_request_conversions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count each request's conversions: candidates that the user rated within the next hour.

    Returns `request_id`, `n_converted` and `first_rated_at`. Handles late data on either stream.
    """
    job = requests.RequestConversions(spark, output or new_scratch_path(spark), every)
    return job.run(
        *(stream_table(spark, data_dir, name) for name in ("score_requests", "ratings"))
    )
