"""Tests for ordinal regression and for the toxicity and quality models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotally.llm.examples import build_training_set
from cotally.llm.ordinal import OrdinalModel, SparseRows
from cotally.llm.quality import QualityModel, score_quality
from cotally.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    term_features,
)
from tests.llm import plain
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    expected_per_text,
    generate_text,
)
from tests.support import rows

# Synthetic insults, indexed by grade. Each gets a suffix unique to its document.
INSULTS = ["", "blorft", "grunkle", "xwyzzt"]


def labels(spark, pairs, label_col: str):
    return spark.createDataFrame(list(pairs), f"doc_id long, {label_col} int")


def rude(n: int) -> tuple[int, str]:
    return (
        n,
        f"{generate_text(n, 40)} {INSULTS[n % 4] and INSULTS[n % 4].upper() + str(n)}, {generate_text(-n, 9)}",
    )


def junk_or_prose(n: int) -> tuple[int, str]:
    # Synthetic low-quality text: all caps with exclamation marks, or pipe-separated words.
    text = generate_text(n, 80)
    return (
        n,
        [text.upper().replace(" ", "!! "), text.replace(" ", " | "), text, text][n % 4],
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2]
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    matrix = SparseRows(
        np.tile([7, 8, 9], len(values)), values.ravel(), np.arange(0, 60_001, 3)
    )
    model = OrdinalModel.fit(matrix, 10 * grades, l1=0, l2=0.01)
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)
    assert model.grades.tolist() == [0, 10, 20, 30]
    sparse_model = OrdinalModel.fit(matrix, grades, l1=300, l2=0.01, only_raising=True)
    assert sparse_model.vocabulary.tolist() == [7]


def test_training_set_is_capped_and_deduplicated(spark):
    docs = make_documents_df(
        spark, [*map(rude, range(40)), *((100 + n, "copied text") for n in range(50))]
    )
    grades = labels(
        spark, [*((n, n % 2) for n in range(150)), (None, 1), (3, None)], "grade"
    )
    matrix, _ = build_training_set(docs, grades, F.col("grade"), term_features, 1000, 5)
    assert len(matrix) == 41 and len(set(matrix.features)) == 5
    assert (
        len(build_training_set(docs, grades, F.col("grade"), term_features, 10, 5)[1])
        == 10
    )


def test_severity_matches_grades_on_held_out_texts(spark):
    docs = make_documents_df(spark, [*map(rude, range(400)), *make_edge_case_rows()])
    model = ToxicityModel.fit(
        docs, labels(spark, ((n, n % 4) for n in range(300)), "grade")
    )
    assert (np.diff(model.ordinal.thresholds) > 0).all()
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 400 + len(make_edge_case_rows())
    for row in scored:
        grade = row.doc_id % 4 if row.doc_id in range(400) else 0
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert row.severity == pytest.approx(grade, abs=0.3)
    non_toxic = docs.filter("doc_id IS NULL OR doc_id % 4 = 0 OR doc_id > 400")
    assert rows(drop_toxic(docs, model)) == rows(non_toxic)
    assert rows(score_toxicity(make_documents_df(spark, []), model)) == []


def test_model_fit_on_binary_labels_ranks_by_toxic_term_count(spark):
    input_rows = [
        (n, f"{generate_text(n, 50)} {' '.join(INSULTS[: n % 4 + 1])}")
        for n in range(300)
    ]
    docs = make_documents_df(spark, input_rows)
    flags = labels(spark, ((n, min(n % 4, 1)) for n in range(200)), "toxic")
    model = ToxicityModel.fit_flags(docs, flags)
    held_out = score_toxicity(docs.filter("doc_id >= 200"), model)
    assert held_out.filter("toxic != (doc_id % 4 > 0)").count() == 0
    means = [
        mean for _, mean in rows(held_out.groupBy(F.col("doc_id") % 4).avg("severity"))
    ]
    assert np.diff(means).min() > 0.3


def test_quality_metrics_and_held_out_predictions(spark):
    metric_cases = [
        (500, "a b c a b c d\n\nx\n \n \nx\nx \nx"),
        (501, "a " * 60),
        (502, "<#é>|&$%*"),
    ]
    input_rows = [
        *map(junk_or_prose, range(300)),
        *metric_cases,
        *make_edge_case_rows(),
    ]
    docs = make_documents_df(spark, input_rows)
    model = QualityModel.fit(
        docs, labels(spark, ((n, n % 4 // 2) for n in range(200)), "quality")
    )
    scored = score_quality(docs, model)
    assert rows(scored.drop("kept", "probability")) == expected_per_text(
        input_rows, plain.quality_counts
    )
    assert scored.filter("kept AND base_failed").count() == 0
    for row in scored.filter("doc_id BETWEEN 200 AND 299").collect():
        assert row.kept == (row.doc_id % 4 > 1)
        assert row.probability == pytest.approx(float(row.kept), abs=0.1)
    assert rows(score_quality(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize("flags", [[], [0, 0], [1, 1]])
def test_empty_or_single_class_labels_give_constant_prediction(spark, flags):
    docs = make_documents_df(spark, [(n, generate_text(n, 60)) for n in range(3)])
    toxicity_model = ToxicityModel.fit_flags(
        docs, labels(spark, enumerate(flags), "toxic")
    )
    assert {row.toxic for row in score_toxicity(docs, toxicity_model).collect()} == {
        any(flags)
    }
    quality_model = QualityModel.fit(docs, labels(spark, enumerate(flags), "quality"))
    assert {row.kept for row in score_quality(docs, quality_model).collect()} == {
        all(flags)
    }
