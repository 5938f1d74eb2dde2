"""Tests for attaching per-key aggregates to their source rows."""

import pytest
from pyspark.sql import functions as F

from cotally.plans.joins import with_aggregate
from tests.support import rows


@pytest.mark.parametrize("n_hot", [0, 3000])
def test_hot_and_rare_keys_are_counted_exactly(spark, n_hot):
    keyed = spark.range(-n_hot, 200).selectExpr("id", "IF(id < 0, -1, id div 2) AS key")
    expected = [(n, -1, n_hot) for n in range(-n_hot, 0)] + [
        (n, n // 2, 2) for n in range(200)
    ]
    assert rows(with_aggregate(keyed, "key", "n", F.count("*"))) == expected
