"""Tests for the number of lines classified per task."""

from cotally.models.classifier import CorpusClassifier
from tests.support import get_executed_plan, rows


def test_partition_count_scales_with_text_size(spark):
    training = spark.createDataFrame([("0", "w0"), ("1", "w1")], ["corpus", "text"])
    text_expr = "rpad(concat('w', id % 2, ' '), 10000, 'x') AS text"
    lines = spark.range(1400).selectExpr("id AS line_id", text_expr)
    predictions = (
        CorpusClassifier.fit(training).predict(lines).select("line_id", "predicted")
    )
    assert ", 7), REPARTITION_BY_NUM" in get_executed_plan(predictions)
    assert rows(predictions) == [(line_id, str(line_id % 2)) for line_id in range(1400)]
