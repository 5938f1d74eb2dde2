"""Queries that ingest, clean and profile ratings.

A row in the `ratings` log is valid only if it has a user, an item and a finite score.
"""

from pyspark.sql import DataFrame, SparkSession

from cotally.jobs.output import QUARANTINE_FOLDER
from cotally.jobs.ratings import publish_records
from cotally.operators import item_graph, ratings
from cotally.operators.history import build_rating_history
from cotally.operators.records import (
    RATING_FIELDS,
    get_valid_records,
    parse_rating_lines,
)
from cotally.plans.scratch import new_scratch_path
from cotally.queries.inputs import load_rating_pairs
from cotally.sources.sinks import publish_table
from cotally.sources.tables import read_table


def ingest_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest `rating_lines` into a typed table and quarantine invalid records.

    Returns `line_id`, `pos`, the raw `record`, and either `user_id`, `item_id` and `score` or the
    rejection `reason`: `short`, `user`, `item` or `score`.
    """
    output = output or new_scratch_path(spark)
    records = parse_rating_lines(
        read_table(spark, data_dir, "rating_lines").drop("file_name")
    )
    publish_records(records, output)
    reader = spark.read.schema(records.schema)
    return reader.parquet(output).union(reader.parquet(f"{output}/{QUARANTINE_FOLDER}"))


def union_rating_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid ratings from the raw files and the typed log, tagged by source.

    Returns `source` (`file` or `log`), `user_id`, `item_id`, `score` and `rated_at`, which is null
    for file records. Duplicates are kept.
    """
    file_ratings = get_valid_records(
        parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    )
    log_ratings = ratings.filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    return ratings.union_sources(
        {
            "file": file_ratings.select(*RATING_FIELDS),
            "log": log_ratings.select(*RATING_FIELDS, "rated_at"),
        }
    )


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and item, keeping the highest score and the latest by arrival.

    Returns `user_id`, `item_id`, `n_ratings`, `highest_score` and `latest_score`.
    """
    return ratings.dedupe_ratings(read_table(spark, data_dir, "ratings"))


def user_basket_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's basket into blocks, so row size stays bounded even for very active users.

    Returns `user_id`, a 1-based `block_no` and up to 1,000 `entries`, sorted by item and score.
    Each entry is a distinct `item_id` and `score` with its occurrence count, `copies`.
    """
    return ratings.build_basket_blocks(read_table(spark, data_dir, "ratings"))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of rated items with their popularity and mean score.

    Returns `item_id`, its lexicographic position `item_no`, `n_ratings`, `n_users` and
    `mean_score`, the mean of each user's highest score for the item.
    """
    return ratings.build_item_catalog(
        ratings.aggregate_rating_pairs(read_table(spark, data_dir, "ratings"))
    )


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of ratings per user and the skew it causes in the matrix.

    Users are bucketed by rating count. Returns each bucket's power-of-two lower bound `min_size`,
    `n_users`, `n_ratings`, `n_repeats`, the `n_pairs` it contributes to the co-occurrence matrix,
    and its `pair_share` of the total.
    """
    return ratings.profile_basket_sizes(
        ratings.aggregate_rating_pairs(read_table(spark, data_dir, "ratings"))
    )


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5-core of the ratings: at least five items per user and five users per item.

    Returns `user_id`, `item_id` and the highest `score`. Models train better on this subset, as it
    excludes users and items with very few ratings.
    """
    return item_graph.find_k_core(load_rating_pairs(spark, data_dir))


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities from each rated item to the next one the user rates.

    Returns `from_item`, `to_item`, `n_users` and the transition `probability`. Each user's items
    are ordered by their earliest `rated_at`.
    """
    return ratings.compute_item_transitions(read_table(spark, data_dir, "ratings"))


def rating_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the rating history as an SCD Type 2 table for point-in-time queries.

    Returns `user_id`, `item_id`, `version`, `score`, `valid_from`, `valid_to` and `ended_by`: one
    row per interval in which a pair's score is unchanged across `ratings` and `rating_changes`.
    """
    log_ratings, changes = (
        read_table(spark, data_dir, name) for name in ("ratings", "rating_changes")
    )
    return publish_table(
        build_rating_history(log_ratings, changes), output or new_scratch_path(spark)
    )
