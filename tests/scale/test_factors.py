"""Tests for shuffle volume across matrix factorization iterations."""

from cotally.models.factors import factorize
from cotally.plans import joins
from tests.support import measuring_shuffles


def test_matrix_is_not_reshuffled_when_row_factors_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    cells = spark.range(150_000).selectExpr(
        "id % 3000 AS a", "id DIV 3000 AS b", "sin(id) AS c"
    )
    with measuring_shuffles(spark) as baseline_bytes:
        cells.repartition("a").write.format("noop").mode("append").save()
    with measuring_shuffles(spark) as shuffle_bytes:
        factor_matrices = factorize(cells, rank=2, steps=3, damping=0.1)
    assert [factors.count() for factors in factor_matrices] == [3000, 50]
    assert sum(shuffle_bytes.values()) < 2 * sum(baseline_bytes.values())
