"""Streaming word count jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotally.functions.dates import shift_timestamp, utc_date, utc_midnight
from cotally.operators.ranking import TOP_WORDS, count_order
from cotally.operators.stop_words import remove_stop_words
from cotally.operators.words import count_words, tokenize
from cotally.plans.ordering import top_k_rows
from cotally.sources.stored import StoredTable
from cotally.streaming.job import StreamJob, update_top_k


class WordCounts(StreamJob):
    """Track each word's count and its first and last arrival times."""

    @property
    def counts(self) -> StoredTable:
        schema = "word string, cnt long, first_seen timestamp, last_seen timestamp"
        return self._table("counts", schema, key=["word"])

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        counts = (
            tokenize(lines, "arrived_at")
            .groupBy("word")
            .agg(
                F.count("*").alias("cnt"),
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
            )
        )
        return [self._for_each_update(counts, self.counts.merge)]

    def result(self) -> DataFrame:
        return self.counts.read()


class TopCommonWords(StreamJob):
    """Track the top 20 words shared by two streaming corpora, excluding stop words."""

    @property
    def leaders(self) -> StoredTable:
        return self._table(
            "leaders", "rank int, word string, cnt long, cnt_a long, cnt_b long"
        )

    def start(
        self,
        lines: DataFrame,
        stop_words: DataFrame,
        corpus_a: str = "a",
        corpus_b: str = "b",
    ) -> list[StreamingQuery]:
        tokens = tokenize(
            lines.filter(F.col("corpus").isin(corpus_a, corpus_b)), "corpus"
        )
        counts = tokens.groupBy("word").agg(
            F.count_if(F.col("corpus") == corpus_a).alias("cnt_a"),
            F.count_if(F.col("corpus") == corpus_b).alias("cnt_b"),
        )
        common = counts.withColumn("cnt", F.least("cnt_a", "cnt_b")).filter("cnt > 0")
        return [
            self._for_each_update(remove_stop_words(common, stop_words), self._publish)
        ]

    def _publish(self, updates: DataFrame, batch_id: str) -> None:
        """Re-rank the top words. Counts never decrease, so only ranked or updated words qualify."""
        unchanged = self.leaders.read().join(updates, "word", "left_anti").drop("rank")
        candidates = unchanged.unionByName(updates)
        self.leaders.replace(top_k_rows(candidates, count_order(), TOP_WORDS), batch_id)

    def result(self) -> DataFrame:
        return self.leaders.read()


class DailyTopWords(StreamJob):
    """Track the top 20 words for each UTC date of `written_at`, excluding stop words.

    Lines with a null `written_at`, or that arrive more than `GRACE` after their day ends, go to the
    `set_aside` table. Routing depends only on each line's timestamps, so replays are deterministic.
    """

    GRACE = timedelta(hours=1)

    @property
    def lists(self) -> StoredTable:
        schema = "written_on date, rank int, word string, cnt long"
        return self._table(
            "lists", schema, key=["written_on", "rank"], partition_by=["written_on"]
        )

    def start(self, lines: DataFrame, stop_words: DataFrame) -> list[StreamingQuery]:
        event_date = utc_date("written_at")
        deadline = shift_timestamp(
            utc_midnight(event_date), timedelta(days=1) + self.GRACE
        )
        is_on_time = F.col("written_at").isNotNull() & (F.col("arrived_at") <= deadline)
        tokens = tokenize(
            lines.filter(is_on_time).withColumn("written_on", event_date), "written_on"
        )
        return [
            self._for_each_update(
                remove_stop_words(count_words(tokens), stop_words), self._publish
            ),
            self._set_aside(lines.filter(~is_on_time), "set_aside"),
        ]

    def _publish(self, updates: DataFrame, batch_id: str) -> None:
        top_words = self.lists.read()
        top_words = update_top_k(
            top_words, updates, "written_on", "word", count_order(), TOP_WORDS
        )
        self.lists.merge(top_words, batch_id)

    def result(self) -> DataFrame:
        return self.lists.read()
