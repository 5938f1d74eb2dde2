"""Streaming jobs for ratings and rating change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotally.operators import sessions
from cotally.operators.changes import (
    get_changed_baskets,
    get_rejected_changes,
    get_latest_changes,
)
from cotally.operators.cooccurrence import CELL, compute_cooccurrence_delta
from cotally.operators.ratings import (
    USER_ITEM_KEY,
    aggregate_rating_pairs,
    filter_valid_ratings,
)
from cotally.operators.records import (
    get_valid_records,
    parse_rating_lines,
    get_rejected_records,
)
from cotally.plans.partitions import repartition_small_scan, dedupe_skewed_stream
from cotally.plans.scratch import materialize
from cotally.sources.stored import StoredTable
from cotally.sources.tables import MATRIX_SCHEMA
from cotally.streaming.job import StreamJob, update_top_k


class RatingIngest(StreamJob):
    """Ingest raw rating lines into a typed table and a quarantine table, with per-file counts."""

    _ORIGIN = "line_id long, file_name string, pos int"

    @property
    def ratings(self) -> StoredTable:
        return self._table(
            "ratings", f"{self._ORIGIN}, user_id long, item_id string, score double"
        )

    @property
    def quarantine(self) -> StoredTable:
        return self._table(
            "quarantine", f"{self._ORIGIN}, record string, reason string"
        )

    @property
    def lines_read(self) -> StoredTable:
        return self._table("lines_read", "file_name string, n_lines long")

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(lines, self._load)]

    def _load(self, lines: DataFrame, batch_id: str) -> None:
        """Read and parse the batch once. Lines with no records keep a row for the line count."""
        parsed = materialize(
            parse_rating_lines(
                repartition_small_scan(lines, "line_id"), keep_blank=True
            )
        )
        records = parsed.filter("pos IS NOT NULL")
        self.ratings.append(get_valid_records(records), batch_id)
        self.quarantine.append(get_rejected_records(records), batch_id)
        n_lines = F.expr("count_if(pos IS NULL OR pos = 1) AS n_lines")
        self.lines_read.append(parsed.groupBy("file_name").agg(n_lines), batch_id)

    def result(self) -> DataFrame:
        """Return per-file counts of lines read and records actually stored in the two tables."""
        combined = self.lines_read.read()
        for table in (self.ratings, self.quarantine):
            combined = combined.unionByName(table.read(), allowMissingColumns=True)
        file_stats = combined.groupBy("file_name").agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("score").alias("n_valid"),
            F.count("reason").alias("n_rejected"),
            F.sum("score").alias("score_sum"),
        )
        return file_stats.fillna(0)


class LatestRatings(StreamJob):
    """Maintain current ratings from a change stream. Invalid changes go to the `quarantine` table.

    The streaming state keeps the latest change per user-item pair, including deletes as tombstones,
    so an older change that arrives out of order cannot restore a deleted pair.
    """

    @property
    def ratings(self) -> StoredTable:
        schema = "user_id long, item_id string, score double, change_id long, changed_at timestamp"
        return self._table("ratings", schema, key=USER_ITEM_KEY)

    def start(self, changes: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_update(get_latest_changes(changes), self._apply),
            self._set_aside(get_rejected_changes(changes), "quarantine"),
        ]

    def _apply(self, latest_changes: DataFrame, batch_id: str) -> None:
        self.ratings.merge(latest_changes, batch_id, delete_when="withdrawn")

    def result(self) -> DataFrame:
        return self.ratings.read()


class Cooccurrence(StreamJob):
    """Incrementally maintain the upper triangle of the co-occurrence matrix.

    Baskets are stored as table rows rather than one state value per user, so the work for a skewed
    user is distributed across tasks, as in the batch job.
    """

    @property
    def pairs(self) -> StoredTable:
        return self._table(
            "pairs", "user_id long, item_id string, n_ratings long", key=USER_ITEM_KEY
        )

    @property
    def matrix(self) -> StoredTable:
        return self._table("matrix", MATRIX_SCHEMA, key=CELL)

    def start(self, ratings: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(ratings.select(*USER_ITEM_KEY, "score"), self._apply)
        ]

    def _apply(self, ratings: DataFrame, batch_id: str) -> None:
        """Update the matrix. Pairs are written last so a retried batch reads the same baskets."""
        existing_pairs = self.pairs.read(only=ratings.select("user_id"))
        baskets = get_changed_baskets(
            existing_pairs, aggregate_rating_pairs(ratings), F.expr("old + n_ratings")
        )
        cells = self.matrix.stored_beside(compute_cooccurrence_delta(baskets))
        self.matrix.merge(
            cells.withColumn("co", F.expr("coalesce(co, 0) + shift")), batch_id
        )
        self.pairs.merge(
            baskets.filter("old != new").withColumnRenamed("new", "n_ratings"), batch_id
        )

    def result(self) -> DataFrame:
        return self.matrix.read()


class ItemTrends(StreamJob):
    """Track the top 10 items by distinct raters in 24-hour windows that slide every 6 hours."""

    WINDOW, SLIDE, LIST_LENGTH = "24 hours", "6 hours", 10

    @property
    def lists(self) -> StoredTable:
        schema = "window_start timestamp, rank int, item_id string, n_users long"
        return self._table("lists", schema, key=["window_start", "rank"])

    def start(self, ratings: DataFrame) -> list[StreamingQuery]:
        window_start = F.window("rated_at", self.WINDOW, self.SLIDE)["start"]
        windowed = filter_valid_ratings(ratings).select(
            window_start.alias("window_start"), *USER_ITEM_KEY
        )
        raters = dedupe_skewed_stream(windowed, windowed.columns)
        counts = raters.groupBy("window_start", "item_id").agg(
            F.count("*").alias("n_users")
        )
        return [self._for_each_update(counts, self._publish)]

    def _publish(self, updates: DataFrame, batch_id: str) -> None:
        top_items = self.lists.read()
        order = [F.desc("n_users"), "item_id"]
        top_items = update_top_k(
            top_items, updates, "window_start", "item_id", order, self.LIST_LENGTH
        )
        self.lists.merge(top_items, batch_id)

    def result(self) -> DataFrame:
        return self.lists.read()


class RatingSessions(StreamJob):
    """Track user sessions, including open ones. A late rating may extend a session or merge two."""

    _SESSION = "user_id long, first_at timestamp, last_at timestamp"

    @property
    def sessions(self) -> StoredTable:
        schema = f"{self._SESSION}, n_ratings long, n_items long"
        return self._table("sessions", schema, key=["user_id", "first_at"])

    @property
    def baskets(self) -> StoredTable:
        schema = f"{self._SESSION}, item_id string, n_ratings long"
        return self._table("baskets", schema, key=["user_id", "first_at", "item_id"])

    def start(self, ratings: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                ratings.select(*USER_ITEM_KEY, "score", "rated_at"), self._apply
            )
        ]

    def _apply(self, ratings: DataFrame, batch_id: str) -> None:
        """Upsert sessions. Baskets are written last so a retried batch reads the same sessions."""
        new_activity = materialize(sessions.aggregate_activity(ratings))
        existing_baskets = self.baskets.read(only=new_activity.select("user_id"))
        extended = materialize(sessions.extend_sessions(existing_baskets, new_activity))
        baskets = sessions.build_session_baskets(extended)
        superseded = extended.filter("NOT is_new AND first_at != opened_at")
        updates = (self.sessions, sessions.summarize_sessions(baskets)), (
            self.baskets,
            baskets,
        )
        for table, upserts in updates:
            stale_keys = superseded.select(*table.key).distinct()
            changes = upserts.unionByName(stale_keys, allowMissingColumns=True)
            table.merge(changes, batch_id, delete_when="n_ratings IS NULL")

    def result(self) -> DataFrame:
        return self.sessions.read()
