"""Incremental updates of stored results from a batch of new text or rating changes.

Each query is idempotent: rerunning it on the same `output` is a no-op. Pass a new `batch` name to
apply text or changes from another data directory to the existing results.
"""

from pyspark.sql import DataFrame, SparkSession

from cotally.jobs.updates import (
    RecommendationStore,
    MatrixStore,
    RatingStore,
    WordCountStore,
)
from cotally.plans.scratch import new_scratch_path
from cotally.sources.tables import read_table

FIRST_UPDATE = "update-1"


def merge_word_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str = FIRST_UPDATE,
) -> DataFrame:
    """Merge the word counts of `corpus_lines` into the saved counts from `count_lines`.

    Returns `corpus`, `word`, `saved_cnt`, `new_cnt` and their sum `cnt`. A count is null if the word
    is missing on that side. Malformed count lines are written to the `quarantine` table.
    """
    store = WordCountStore(spark, output or new_scratch_path(spark))
    store.load(read_table(spark, data_dir, "count_lines"))
    store.apply(read_table(spark, data_dir, "corpus_lines"), batch)
    return store.counts.read()


def upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str = FIRST_UPDATE,
) -> DataFrame:
    """Apply the updates, inserts and deletes in `rating_changes` and return the current ratings.

    Returns `user_id`, `item_id`, `score` and `status`: `kept`, `updated` or `inserted`. The latest
    change per user-item pair is applied, and invalid changes are written to the `quarantine` table.
    """
    store = RatingStore(spark, output or new_scratch_path(spark))
    store.load(read_table(spark, data_dir, "ratings"))
    store.apply(read_table(spark, data_dir, "rating_changes"), batch)
    return store.ratings.read()


def update_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str = FIRST_UPDATE,
) -> DataFrame:
    """Apply `rating_changes` to the stored co-occurrence matrix and return the changed cells.

    Returns `item_a` < `item_b`, `old_co` and `new_co`. Only the baskets of affected users are
    reloaded.
    """
    store = MatrixStore(spark, output or new_scratch_path(spark))
    store.load(read_table(spark, data_dir, "ratings"))
    store.apply(read_table(spark, data_dir, "rating_changes"), batch)
    return store.moved.read()


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str = FIRST_UPDATE,
) -> DataFrame:
    """Apply `rating_changes` and return the published top-10 recommendations with previous ranks.

    Returns `user_id`, `rank`, `item_id`, `score` and `old_rank`, which is null for a new entry.
    """
    store = RecommendationStore(spark, output or new_scratch_path(spark))
    store.load(read_table(spark, data_dir, "ratings"))
    store.apply(read_table(spark, data_dir, "rating_changes"), batch)
    return store.lists.read()
