"""Per-task output size of a tiled matrix product."""

from cotally.plans.tiles import TiledProduct


def test_output_per_task_stays_bounded_as_user_count_grows(spark):
    right = spark.range(4000).selectExpr("-1L AS inner", "id", "1D AS weight")
    for n_users in (30_000, 150_000):
        left = spark.range(n_users).selectExpr("id", "-1L AS inner", "1D AS weight")
        n_tasks = (
            TiledProduct(left, right).cells(reached_only=False).rdd.getNumPartitions()
        )
        assert n_users * 4000 / n_tasks < 25_000_000
