"""Test that streams match batch results regardless of row order, batching and restarts."""

import random

import pytest

from cotally.queries import streams, streams_sql
from cotally.sources.tables import stream_table
from cotally.streaming.ratings import Cooccurrence, LatestRatings
from cotally.streaming.words import WordCounts
from tests.odd_tables import START, make_edge_case_tables, write_table
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    fetch,
    rows,
    stop_before_commit,
)

# Each stream's source tables and the last table it writes in a micro-batch.
STREAMS = {
    "stream_word_count": (["corpus_lines"], "counts"),
    "stream_top_common_words": (["corpus_lines"], "leaders"),
    "stream_daily_top_words": (["corpus_lines"], "lists"),
    "stream_rating_ingest": (["rating_lines"], "lines_read"),
    "stream_latest_ratings": (["rating_changes"], "ratings"),
    "stream_cooccurrence": (["ratings"], "pairs"),
    "stream_item_trends": (["ratings"], "lists"),
    "stream_rating_sessions": (["ratings"], "baskets"),
    "stream_serve_requests": (["score_requests"], "answers"),
    "stream_request_conversions": (["score_requests", "ratings"], "summary"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_mid_batch_failure_with_out_of_order_input(spark, tmp_path, name):
    source_tables, last_table = STREAMS[name]
    data_dir = tmp_path / "data"
    tables = make_edge_case_tables()
    for table, records in tables.items():
        random.Random(3).shuffle(records)
        if table not in source_tables:
            write_table(data_dir, table, records)

    def write_input_batch(offset: int) -> None:
        for table in source_tables:
            write_table(data_dir, table, tables[table][offset::3])

    def run_stream():
        return getattr(streams, name)(spark, str(data_dir), str(tmp_path / "job"))

    write_input_batch(0)
    run_stream()
    write_input_batch(1)
    with stop_before_commit(last_table, "stream-1"):
        run_stream()
    write_input_batch(2)
    assert_matches_sql(run_stream(), getattr(streams_sql, name.upper()), str(data_dir))


def test_running_job_updates_table_as_files_arrive(spark, tmp_path):
    write_table(tmp_path, "corpus_lines", [(1, "a", "f", "x y", START, START)])
    job = WordCounts(spark, str(tmp_path / "job"), every="100 milliseconds")
    (query,) = job.start(
        stream_table(spark, str(tmp_path), "corpus_lines", files_per_batch=1)
    )
    try:
        query.processAllAvailable()
        assert rows(job.result().select("word", "cnt")) == [("x", 1), ("y", 1)]
        write_table(tmp_path, "corpus_lines", [(2, "a", "f", "x", START, START)])
        query.processAllAvailable()
        assert rows(job.result().select("word", "cnt")) == [("x", 2), ("y", 1)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job_class", "table"),
    [(LatestRatings, "rating_changes"), (Cooccurrence, "ratings")],
)
def test_micro_batches_use_adaptive_query_execution(
    spark, odd_tables, tmp_path, monkeypatch, job_class, table
):
    plans = []

    def record_plan(job, batch_df, batch_id):
        plans.append(get_executed_plan(batch_df.groupBy("user_id").count()))

    monkeypatch.setattr(job_class, "_apply", record_plan)
    job_class(spark, str(tmp_path)).run(stream_table(spark, odd_tables, table))
    assert plans and all("AdaptiveSparkPlan" in plan for plan in plans)


def test_daily_top_words_quarantines_late_lines_and_partitions_by_date(
    spark, odd_tables, tmp_path
):
    streams.stream_daily_top_words(spark, odd_tables, str(tmp_path))
    late_lines_sql = """SELECT line_id FROM corpus_lines
              WHERE written_at IS NULL OR arrived_at > written_at::DATE + INTERVAL 25 HOURS"""
    quarantined = spark.read.parquet(str(tmp_path / "set_aside"))
    assert rows(quarantined.select("line_id")) == sorted(
        fetch(late_lines_sql, odd_tables)
    )
    assert list(tmp_path.glob("lists/*/written_on=2025-03-03"))


def test_invalid_changes_are_quarantined(spark, odd_tables, tmp_path):
    streams.stream_latest_ratings(spark, odd_tables, str(tmp_path))
    reasons = (
        spark.read.parquet(str(tmp_path / "quarantine")).select("reason").distinct()
    )
    assert rows(reasons) == [("item",), ("score",), ("user",)]


def test_state_store_defaults_to_rocksdb(spark, odd_tables, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    lines = stream_table(session, odd_tables, "corpus_lines")
    (query,) = WordCounts(session, str(tmp_path)).start(lines)
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
