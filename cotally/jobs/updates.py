"""Stored tables with an initial load followed by incremental batch updates.

Updates are idempotent by batch name. Readers see the previous version of a table until the new one
is complete. After a failure, retry the interrupted batch before applying the next one.
The result does not depend on how rating changes are ordered, duplicated or batched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.operators.changes import (
    get_changed_baskets,
    get_rejected_changes,
    get_latest_changes,
)
from cotally.operators.cooccurrence import (
    CELL,
    compute_cooccurrence_delta,
    build_upper_triangle,
)
from cotally.operators.ratings import USER_ITEM_KEY, aggregate_rating_pairs
from cotally.operators.records import (
    get_valid_records,
    parse_count_lines,
    get_rejected_records,
)
from cotally.operators.scoring import recommend_exact
from cotally.operators.words import merge_partial_counts, word_count
from cotally.plans.scratch import materialize, scratch_scope
from cotally.sources.stored import StoredTable
from cotally.sources.tables import MATRIX_SCHEMA, SCHEMAS

INITIAL_BATCH = "initial"

_PAIRS_SCHEMA = "user_id long, item_id string, n_ratings long, score double"


class WordCountStore:
    """Word counts per corpus: `cnt` is `saved_cnt` from count files plus `new_cnt` from text."""

    def __init__(self, spark: SparkSession, base_dir: str):
        counts_schema = (
            "corpus string, word string, saved_cnt long, new_cnt long, cnt long"
        )
        quarantine_schema = "line_id long, corpus string, file_name string, record string, reason string"
        self.spark = spark
        self.counts = StoredTable(
            spark, f"{base_dir}/counts", counts_schema, ["corpus", "word"]
        )
        self.quarantine = StoredTable(
            spark, f"{base_dir}/quarantine", quarantine_schema
        )

    def load(self, count_lines: DataFrame) -> None:
        """Load initial counts from saved `word<TAB>count` lines, quarantining malformed records."""
        records = parse_count_lines(count_lines)
        self.quarantine.append(get_rejected_records(records), INITIAL_BATCH)
        counts = merge_partial_counts(get_valid_records(records), "corpus")
        counts = counts.withColumns({"saved_cnt": F.col("cnt"), "new_cnt": F.lit(None)})
        self.counts.replace(counts, INITIAL_BATCH)

    def apply(self, lines: DataFrame, batch: str) -> None:
        """Add the word counts of new lines to the stored totals."""
        if batch in self.counts.batches():
            return
        deltas = word_count(lines, "corpus").withColumnRenamed("cnt", "added")
        updates = {
            name: F.coalesce(name, F.lit(0)) + F.col("added")
            for name in ("new_cnt", "cnt")
        }
        with scratch_scope(self.spark):
            self.counts.merge(
                self.counts.stored_beside(deltas).withColumns(updates), batch
            )


class _ChangeLog:
    """The latest change per user-item pair, including tombstones so stale changes are ignored."""

    def __init__(self, spark: SparkSession, base_dir: str, *flags: str):
        schema = ", ".join(
            [SCHEMAS["rating_changes"], *(f"{flag} boolean" for flag in flags)]
        )
        self._flags = flags
        self._winners = StoredTable(spark, f"{base_dir}/winners", schema, USER_ITEM_KEY)

    def record(
        self, changes: DataFrame, batch: str, finished: StoredTable
    ) -> DataFrame:
        """Upsert a batch and return the latest change across all batches for each of its pairs.

        A retry returns the same result. `finished` is the table that the store writes last.
        """
        started_batches = self._winners.batches()
        if interrupted := set(started_batches) - set(finished.batches()) - {batch}:
            raise RuntimeError(
                f"apply the interrupted batch {interrupted.pop()!r} again first"
            )
        if started_batches:
            existing = self._winners.read(only=changes.select(*USER_ITEM_KEY))
            changes = changes.select(*existing.columns).union(existing)
        latest_changes = materialize(get_latest_changes(changes, *self._flags))
        self._winners.merge(latest_changes, batch)
        return latest_changes


class RatingStore:
    """Each user's current `score` for an item, and a `status`: kept, updated or inserted."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "user_id long, item_id string, score double, status string"
        quarantine_schema = f"{SCHEMAS['rating_changes']}, reason string"
        self.spark = spark
        self.ratings = StoredTable(spark, f"{base_dir}/ratings", schema, USER_ITEM_KEY)
        self.quarantine = StoredTable(
            spark, f"{base_dir}/quarantine", quarantine_schema
        )
        self._ledger = _ChangeLog(spark, base_dir, "was_loaded")

    def load(self, ratings: DataFrame) -> None:
        """Load initial ratings, keeping the highest score for each user-item pair."""
        initial_ratings = aggregate_rating_pairs(ratings).withColumn(
            "status", F.lit("kept")
        )
        self.ratings.replace(initial_ratings, INITIAL_BATCH)

    def apply(self, changes: DataFrame, batch: str) -> None:
        """Upsert or delete ratings, quarantining changes that cannot be applied."""
        if batch in self.ratings.batches():
            return
        with scratch_scope(self.spark):
            incoming = get_latest_changes(changes)
            existing = self.ratings.read(only=incoming.select(*USER_ITEM_KEY)).select(
                *USER_ITEM_KEY, "status"
            )
            was_loaded = F.expr("status IN ('kept', 'updated')")
            incoming = incoming.join(existing, USER_ITEM_KEY, "left").withColumn(
                "was_loaded", was_loaded
            )
            latest_changes = self._ledger.record(incoming, batch, finished=self.ratings)
            self.quarantine.append(get_rejected_changes(changes), batch)
            updates = latest_changes.withColumn(
                "status", F.expr("if(was_loaded, 'updated', 'inserted')")
            )
            self.ratings.merge(updates, batch, delete_when="withdrawn")


class MatrixStore:
    """The co-occurrence matrix's upper triangle, with the last batch's changed cells in `moved`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        cell_changes_schema = "item_a string, item_b string, old_co long, new_co long"
        self.spark = spark
        self.pairs = StoredTable(
            spark, f"{base_dir}/pairs", _PAIRS_SCHEMA, USER_ITEM_KEY
        )
        self.matrix = StoredTable(spark, f"{base_dir}/matrix", MATRIX_SCHEMA, CELL)
        self.moved = StoredTable(spark, f"{base_dir}/moved", cell_changes_schema)
        self._ledger = _ChangeLog(spark, base_dir)

    def load(self, ratings: DataFrame) -> None:
        """Build the initial co-occurrence matrix from the ratings."""
        self.pairs.replace(aggregate_rating_pairs(ratings), INITIAL_BATCH)
        self.matrix.replace(build_upper_triangle(self.pairs.read()), INITIAL_BATCH)

    def apply(self, changes: DataFrame, batch: str) -> None:
        """Update only the affected cells. A changed user-item pair ends with at most one rating.

        Cell changes are written first and the pairs last, so a retry never computes deltas from a
        table that already includes them.
        """
        if batch in self.pairs.batches():
            return
        with scratch_scope(self.spark):
            latest_changes = self._ledger.record(changes, batch, finished=self.pairs)
            existing = self.pairs.read(only=latest_changes.select("user_id"))
            baskets = get_changed_baskets(
                existing, latest_changes, F.expr("if(withdrawn, 0, 1)")
            )
            deltas = self.matrix.stored_beside(
                compute_cooccurrence_delta(baskets)
            ).fillna({"co": 0})
            cell_changes = deltas.selectExpr(
                *CELL, "co AS old_co", "co + shift AS new_co"
            )
            self.moved.replace(cell_changes, batch)
            cells = self.moved.read().withColumnRenamed("new_co", "co")
            self.matrix.merge(cells, batch, delete_when="co = 0")
            _upsert_pairs(self.pairs, latest_changes, batch)


class RecommendationStore:
    """Each user's top ten recommendations, with each item's `old_rank` before the last batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "user_id long, rank int, item_id string, score double, old_rank int"
        self.spark = spark
        self.pairs = StoredTable(
            spark, f"{base_dir}/pairs", _PAIRS_SCHEMA, USER_ITEM_KEY
        )
        self.lists = StoredTable(spark, f"{base_dir}/lists", schema)
        self._ledger = _ChangeLog(spark, base_dir)

    def load(self, ratings: DataFrame) -> None:
        """Load the ratings and publish the initial recommendations."""
        self.pairs.replace(aggregate_rating_pairs(ratings), INITIAL_BATCH)
        self._publish(INITIAL_BATCH)

    def apply(self, changes: DataFrame, batch: str) -> None:
        """Recompute all recommendations: one change can affect any user's scores via the matrix."""
        if batch not in self.pairs.batches():
            with scratch_scope(self.spark):
                latest_changes = self._ledger.record(
                    changes, batch, finished=self.lists
                )
                _upsert_pairs(self.pairs, latest_changes, batch)
        self._publish(batch)

    def _publish(self, batch: str) -> None:
        if batch in self.lists.batches():
            return
        old_ranks = self.lists.read().select(
            *USER_ITEM_KEY, F.col("rank").alias("old_rank")
        )
        with scratch_scope(self.spark):
            recommendations = recommend_exact(self.pairs.read())
            self.lists.replace(
                recommendations.join(old_ranks, USER_ITEM_KEY, "left"), batch
            )


def _upsert_pairs(pairs: StoredTable, latest_changes: DataFrame, batch: str) -> None:
    pairs.merge(
        latest_changes.withColumn("n_ratings", F.lit(1)), batch, delete_when="withdrawn"
    )
