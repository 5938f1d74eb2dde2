"""Test the skew-handling utilities and the physical plans they produce."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cotally.plans import joins, ordering, partitions, scratch, solver
from cotally.queries import corpora
from tests.support import get_executed_plan, rows


def input_files_exist(df) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_grid_join_matches_inner_join(spark):
    left_df = spark.range(90).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 20, 7)) AS key", "id AS a"
    )
    right_df = spark.range(60).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 30, 7)) AS key", "id AS b"
    )
    assert rows(joins.grid_join(left_df, right_df, ["key"], tile_edge=4)) == rows(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("tile_edge", [4, 1000])
def test_self_join_by_key_matches_filtered_self_join(spark, tile_edge):
    df = spark.range(90).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS key", "id", "-id AS x"
    )
    left_df = df.toDF("key", "id_a", "x_a")
    right_df = df.toDF("key", "id_b", "x_b")
    expected_df = left_df.join(right_df, "key").filter("id_a < id_b")
    actual_df = joins.self_join_by_key(df, "key", tile_edge)
    assert rows(actual_df) == rows(expected_df.select(actual_df.columns))


def test_self_join_by_key_balances_hot_key_across_partitions(spark):
    skewed_df = scratch.materialize(spark.range(4000).selectExpr("0 AS key", "id"))
    pairs_df = joins.self_join_by_key(skewed_df, "key")
    partition_sizes = [
        n for _, n in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 * 3999 // 2
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.35 * sum(
        partition_sizes
    )


def test_pair_group_summaries_emits_each_pair_once(spark):
    pairs_df = joins.pair_group_summaries(spark.range(9), tile_edge=2)
    assert rows(pairs_df) == [(a, b) for a in range(9) for b in range(a + 1, 9)]


def test_grid_join_balances_hot_key_across_partitions(spark):
    skewed_df = scratch.materialize(spark.range(3000).selectExpr("0 AS key", "id AS a"))
    joined_df = joins.grid_join(skewed_df, skewed_df.toDF("key", "b"), ["key"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000**2
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.35 * sum(
        partition_sizes
    )


def test_lookup_broadcasts_small_table_and_uses_skew_join_for_large_table(
    spark, configure, monkeypatch
):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = facts_df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.lookup(facts_df, counts_df, "key")
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        joins.lookup(facts_df, counts_df, "key")
    )


def test_salting_bounds_hot_key_group_size(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    salt_counts_df = joins.with_salt(df, "key", 100).groupBy("key", "piece").count()
    assert salt_counts_df.agg(F.max("count")).first()[0] < 150
    assert salt_counts_df.filter("piece > 0").select("key").distinct().collect() == [
        (0,)
    ]


def test_dedupe_skewed_stream_handles_array_columns(spark):
    key_expr = "if(id % 3 = 0, 9007199254740993, nullif(id % 5, 4)) AS key"
    df = spark.range(900).selectExpr(key_expr).withColumn("listed", F.array("key"))
    assert rows(partitions.dedupe_skewed_stream(df, ["key"])) == rows(df.distinct())


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    plan = get_executed_plan(ordering.top_k_per_group(df, ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_totals_continue_across_range_partitions(spark, configure, group):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("if(id % 3 > 0, 2, id % 5) AS key", "id")
    order_by = [F.desc("id")]
    totals_df = ordering.with_running_totals(
        df, order_by, {"total": F.col("id")}, group
    )
    window_total = F.sum("id").over(Window.partitionBy(*group).orderBy(*order_by))
    assert rows(totals_df) == rows(df.withColumn("total", window_total))


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbers_continue_across_range_partitions(spark, configure, group):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr(
        "if(id % 3 > 0, 2, id % 5) AS key", "hash(id) AS id"
    )
    order_by = [F.desc("id")]
    window_row_number = F.row_number().over(
        Window.partitionBy(*group).orderBy(*order_by)
    )
    numbered_df = ordering.with_row_number(df, "place", order_by, group)
    assert rows(numbered_df) == rows(df.withColumn("place", window_row_number))


@pytest.mark.parametrize("edges_per_piece", [2, 1000])
def test_solver_matches_direct_solution(spark, monkeypatch, edges_per_piece):
    monkeypatch.setattr(solver, "EDGES_PER_PIECE", edges_per_piece)
    rng = np.random.default_rng(0)
    weights = np.triu(rng.normal(size=(8, 8)), 1)
    weights += weights.T
    diagonal = np.abs(weights).sum(axis=1) + 0.5
    target = rng.normal(size=8)
    nodes = [(node, float(diagonal[node]), float(target[node])) for node in range(8)]
    edges = [(*map(int, idx), float(weight)) for idx, weight in np.ndenumerate(weights)]
    solution_df = solver.solve_symmetric(
        scratch.materialize(
            spark.createDataFrame(nodes, ["node", "diagonal", "target"])
        ),
        scratch.materialize(
            spark.createDataFrame(edges, ["source", "target", "weight"])
        ),
        max_residual=1e-10,
    )
    expected = np.linalg.solve(weights + np.diag(diagonal), target)
    assert [value for _, value in rows(solution_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_solver_balances_high_degree_node_without_broadcast_or_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    nodes_df = spark.range(200_001).selectExpr(
        "id AS node", "1 AS diagonal", "1 AS target"
    )
    edges_df = spark.range(1, 200_001).selectExpr(
        "0L AS source", "id AS target", "1D AS weight"
    )
    packed_df = solver._pack_edges(edges_df)
    messages_df = solver._compute_edge_messages(
        solver._init_state(nodes_df, packed_df), packed_df
    )
    partition_sizes = [
        n for _, n in messages_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.35 * sum(
        partition_sizes
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_df = scratch.materialize(spark.range(3))
        assert input_files_exist(inner_df)
    assert input_files_exist(outer_df) and not input_files_exist(inner_df)


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = scratch.LoopState(size=F.count("*"))
    first_df = state.advance(spark.range(10))
    second_df = state.advance(first_df.filter("id < 4"))
    assert state.measured == {"size": 4}
    del state
    assert input_files_exist(second_df) and not input_files_exist(first_df)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_top_k_common_words_uses_pushdown_and_avoids_global_sort(spark, small_tables):
    plan = get_executed_plan(corpora.top_k_common_words(spark, small_tables))
    assert "EqualTo(corpus,a)" in plan
    assert "struct<line_id:bigint,corpus:string,text:string>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "Python" not in plan
