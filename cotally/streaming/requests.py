"""Streaming jobs for candidate scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotally.functions.dates import to_microseconds
from cotally.models.cooccurrence import CooccurrenceModel
from cotally.operators.candidates import select_best_candidates, offers
from cotally.operators.conversions import (
    CONVERSION_WINDOW,
    summarize_conversions,
    find_first_conversions,
)
from cotally.operators.ratings import USER_ITEM_KEY, filter_valid_ratings
from cotally.plans.partitions import dedupe_skewed_stream
from cotally.plans.scratch import materialize
from cotally.sources.stored import StoredTable
from cotally.streaming.job import StreamJob


class RequestAnswers(StreamJob):
    """Deduplicate requests and select the best candidate for each using a saved model."""

    @property
    def answers(self) -> StoredTable:
        return self._table(
            "answers", "request_id long, user_id long, item_id string, score double"
        )

    def start(
        self, requests: DataFrame, model: CooccurrenceModel
    ) -> list[StreamingQuery]:
        def score_batch(new_requests: DataFrame, batch_id: str) -> None:
            best = select_best_candidates(
                new_requests, model.pairs, model.matrix, model.audiences
            )
            self.answers.append(best, batch_id)

        return [
            self._for_each_update(
                dedupe_skewed_stream(requests, ["request_id"]), score_batch
            )
        ]

    def result(self) -> DataFrame:
        return self.answers.read()


class RequestConversions(StreamJob):
    """Count how many of each request's candidates the user rated within an hour.

    Both streams can arrive arbitrarily late, so both are persisted in tables. Each batch reads
    back only the time range, users and items that it can affect.
    """

    @property
    def offers(self) -> StoredTable:
        schema = "request_id long, user_id long, item_id string, requested_at timestamp"
        return self._table("offers", schema, bucket_by="user_id")

    @property
    def ratings(self) -> StoredTable:
        schema = "user_id long, item_id string, rated_at timestamp"
        return self._table("ratings", schema, bucket_by="user_id")

    @property
    def matches(self) -> StoredTable:
        schema = "request_id long, item_id string, rated_at timestamp"
        return self._table("matches", schema, bucket_by="request_id")

    @property
    def summary(self) -> StoredTable:
        schema = "request_id long, n_converted long, first_rated_at timestamp"
        return self._table("summary", schema, key=["request_id"])

    def start(self, requests: DataFrame, ratings: DataFrame) -> list[StreamingQuery]:
        valid_ratings = (
            filter_valid_ratings(ratings).select(*USER_ITEM_KEY, "rated_at").dropna()
        )
        events = requests.unionByName(valid_ratings, allowMissingColumns=True)
        return [self._for_each_batch(events, self._apply)]

    def _apply(self, events: DataFrame, batch_id: str) -> None:
        events = materialize(events)
        requests = events.filter("request_id IS NOT NULL")
        new_offers = offers(requests.filter("user_id IS NOT NULL"), "requested_at")
        new_ratings = events.filter("request_id IS NULL")
        self.offers.append(new_offers, batch_id)
        self.ratings.append(new_ratings, batch_id)

        matches = materialize(self._matches_around(events, new_offers, new_ratings))
        self.matches.append(matches, batch_id)

        affected_ids = requests.select("request_id").union(matches.select("request_id"))
        self.summary.merge(
            summarize_conversions(affected_ids, self.matches.read(only=affected_ids)),
            batch_id,
        )

    def _matches_around(
        self, events: DataFrame, new_offers: DataFrame, new_ratings: DataFrame
    ) -> DataFrame:
        """Find conversions in stored rows matching the batch's time range and user-item keys."""
        affected_keys = new_offers.select(*USER_ITEM_KEY).union(
            new_ratings.select(*USER_ITEM_KEY)
        )
        event_time = F.unix_micros(F.coalesce("requested_at", "rated_at"))
        margin = to_microseconds(CONVERSION_WINDOW)
        bounds = events.agg(
            F.min(event_time) - margin, F.max(event_time) + margin
        ).first()
        time_range = [F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds]
        offers_in_range, ratings_in_range = (
            table.read(only=affected_keys).filter(F.col(time_col).between(*time_range))
            for table, time_col in (
                (self.offers, "requested_at"),
                (self.ratings, "rated_at"),
            )
        )
        return find_first_conversions(offers_in_range, ratings_in_range)

    def result(self) -> DataFrame:
        return self.summary.read()
