"""Tests for stored tables and the stores that apply change batches to them."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from cotally.jobs.updates import (
    RecommendationStore,
    MatrixStore,
    RatingStore,
    WordCountStore,
)
from cotally.operators.cooccurrence import build_upper_triangle
from cotally.queries import updates, updates_sql
from cotally.sources import stored
from cotally.sources.stored import StoredTable
from cotally.sources.tables import SCHEMAS, read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, rows, stop_before_commit

SCHEMA = "key string, value long"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, key=["key"])


@pytest.fixture
def frame(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


def test_merges_insert_update_and_delete(table, frame):
    assert rows(table.read()) == []
    table.replace(frame(a=1, b=2, c=3), "load")
    table.merge(
        frame(a=10, b=None, d=4, never_stored=None),
        "first",
        delete_when="value IS NULL",
    )
    table.merge(frame(b=20, d=None), "second", delete_when="value IS NULL")
    assert rows(table.read()) == [("a", 10), ("b", 20), ("c", 3)]


def test_key_lookup_includes_uncompacted_merges(table, frame):
    table.replace(frame(a=1, b=2, c=3), "load")
    table.merge(frame(a=10, b=None, d=4), "first", delete_when="value IS NULL")
    keys = frame(a=0, b=0, never_stored=0).select("key")
    assert rows(table.read(only=keys.union(keys))) == [("a", 10)]
    assert rows(table.stored_beside(keys)) == [
        ("a", 10),
        ("b", None),
        ("never_stored", None),
    ]


def test_merge_keeps_row_when_delete_condition_is_null(table, frame):
    table.merge(frame(a=None, b=0), "first", delete_when="value = 0")
    assert rows(table.read()) == [("a", None)]


def test_append_is_idempotent_with_special_characters_in_batch_id(
    spark, tmp_path, frame
):
    log = StoredTable(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    for batch_id in ("2025/01/06 v1.2", "other", "2025/01/06 v1.2"):
        log.append(frame(a=1), batch_id)
    assert log.batches() == ["2025/01/06 v1.2", "other"]
    assert rows(log.read()) == [("a", 1), ("a", 1)]


def test_failed_write_preserves_previous_version(table, frame):
    table.replace(frame(a=1), "load")
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            frame(a=2).withColumn("value", F.raise_error("lost executor")), "next"
        )
    assert rows(table.read()) == [("a", 1)]
    table.replace(frame(a=2), "next")
    assert rows(table.read()) == [("a", 2)]


def test_superseded_folders_can_be_deleted_after_compaction(table, frame, monkeypatch):
    monkeypatch.setattr(stored, "MERGES_BETWEEN_REWRITES", 2)
    for i in range(5):
        table.merge(frame(latest=i, **{f"k{i}": i}), f"batch-{i}")
    assert len(table.superseded_folders()) == 3
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert rows(table.read()) == [*((f"k{i}", i) for i in range(5)), ("latest", 4)]


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("merge_word_counts", "counts"),
        ("upsert_ratings", "ratings"),
        ("update_cooccurrence", "pairs"),
        ("refresh_recommendations", "lists"),
    ],
)
def test_updates_are_resumable_and_idempotent(
    spark, odd_tables, tmp_path, name, last_table
):
    query = getattr(updates, name)
    sql = getattr(updates_sql, name.upper())
    with stop_before_commit(last_table, updates.FIRST_UPDATE):
        query(spark, odd_tables, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(query(spark, odd_tables, str(tmp_path)), sql, odd_tables)


def test_incremental_matrix_update_matches_full_rebuild(spark, odd_tables, tmp_path):
    store = MatrixStore(spark, str(tmp_path))
    store.load(read_table(spark, odd_tables, "ratings"))
    changes = read_table(spark, odd_tables, "rating_changes")
    early_batch = changes.filter("change_id < 60")
    late_batch = changes.filter("change_id >= 60")
    with stop_before_commit("matrix", "early"):
        store.apply(early_batch, "early")
    with pytest.raises(RuntimeError, match="interrupted batch 'early'"):
        store.apply(late_batch, "late")
    store.apply(early_batch, "early")
    store.apply(late_batch, "late")
    assert rows(store.matrix.read()) == rows(build_upper_triangle(store.pairs.read()))


def test_invalid_input_is_quarantined_with_reason(spark, odd_tables, tmp_path):
    counts = WordCountStore(spark, f"{tmp_path}/a")
    ratings = RatingStore(spark, f"{tmp_path}/b")
    counts.load(read_table(spark, odd_tables, "count_lines"))
    ratings.apply(read_table(spark, odd_tables, "rating_changes"), "week")
    assert {row.reason for row in counts.quarantine.read().collect()} == {
        "short",
        "word",
        "count",
    }
    assert {row.reason for row in ratings.quarantine.read().collect()} == {
        "user",
        "item",
        "score",
    }


@pytest.mark.parametrize(
    ("store_class", "result"),
    [(RatingStore, "ratings"), (MatrixStore, "matrix"), (RecommendationStore, "lists")],
)
def test_out_of_order_batches_with_duplicates_match_single_batch(
    spark, odd_tables, tmp_path, store_class, result
):
    changes = make_edge_case_tables()["rating_changes"]
    random.Random(4).shuffle(changes)
    outputs = []
    for batches in (
        [changes],
        [changes[offset::3] + changes[:25] for offset in range(3)],
    ):
        store = store_class(spark, str(tmp_path / str(len(batches))))
        store.load(read_table(spark, odd_tables, "ratings"))
        for batch_id, batch in enumerate(batches):
            store.apply(
                spark.createDataFrame(batch, SCHEMAS["rating_changes"]), str(batch_id)
            )
        outputs.append(rows(getattr(store, result).read().drop("old_rank")))
    assert outputs[0] == outputs[1]


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "BUCKET_BYTES", 4000)
    pairs = StoredTable(
        spark, str(tmp_path), "user long, item long, n long", ["user", "item"]
    )
    all_pairs = spark.range(6000).selectExpr("id % 500 AS user", "id AS item", "1 AS n")
    pairs.replace(all_pairs, "load")
    pairs.merge(all_pairs.filter("item < 2000").withColumn("n", F.lit(2)), "change")
    selected = pairs.read(only=spark.createDataFrame([(7,)], "user int"))
    assert rows(selected) == [
        (7, item, 1 + (item < 2000)) for item in range(7, 6000, 500)
    ]
    scanned_dirs = {
        path.rpartition("/")[0]
        for path in selected.inputFiles()
        if str(tmp_path) in path
    }
    assert len(scanned_dirs) == 2 and len(list(tmp_path.glob("*/_bucket=*"))) >= 12
    assert pairs.read().agg(F.sum("n")).first()[0] == 8000


def test_small_merges_do_not_rewrite_large_table(spark, table, frame, monkeypatch):
    monkeypatch.setattr(stored, "MERGES_BETWEEN_REWRITES", 2)
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "id AS value"), "load"
    )
    base_files = set(table.read().inputFiles())
    for i in range(6):
        table.merge(frame(latest=i, **{str(i): None}), str(i), "value IS NULL")
    assert base_files < set(table.read().inputFiles())
    assert rows(table.read().filter("value < 7")) == [("6", 6), ("latest", 5)]


def test_append_compaction_limits_folder_count(spark, tmp_path, frame, monkeypatch):
    monkeypatch.setattr(stored, "MERGES_BETWEEN_REWRITES", 3)
    log = StoredTable(spark, str(tmp_path), SCHEMA)
    for i in range(12):
        log.append(frame(a=i), str(i))
        assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) <= 4
    assert rows(log.read()) == [("a", i) for i in range(12)]
