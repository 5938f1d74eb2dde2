"""Tests for the built-in reports and the corpus pipeline on the sample tables."""

import os
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cotally.llm import queries
from cotally.llm.corpus import read_table
from cotally.llm.quality import QualityModel, score_quality
from cotally.llm.tokenizing import resolve_tokenizer_path
from cotally.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm import plain
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    expected_per_text,
    generate_text,
    read_table_rows,
)
from tests.support import rows


@pytest.fixture(scope="module")
def texts(medium_tables) -> list[tuple]:
    return read_table_rows(medium_tables, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))


def test_bpe_round_trip(spark, medium_tables, texts, tokenizer):
    def compute_expected(text: str) -> tuple:
        ids, decoded = plain.round_trip(tokenizer, text)
        return len(ids), plain.digest(" ".join(map(str, ids))), plain.digest(decoded)

    assert rows(queries.bpe_round_trip(spark, medium_tables)) == expected_per_text(
        texts, compute_expected
    )


def test_token_file_index(spark, medium_tables, texts, tokenizer):
    expected = plain.build_token_index(tokenizer, texts, queries.END_ID)
    assert rows(queries.token_file_index(spark, medium_tables)) == expected


def test_license_report(spark, medium_tables, texts):
    report = rows(queries.license_report(spark, medium_tables))
    assert [row[:6] for row in report] == expected_per_text(texts, plain.license_names)
    for *_, base_labels, labels, score in report:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert (0 < score <= 1) if labels else score == 0
    assert {"apache,apache-2.0", "all-rights-reserved"} <= {row[6] for row in report}


def test_contamination_report(spark, medium_tables, texts):
    benchmark_rows = read_table_rows(medium_tables, "benchmark", "item_id", "text")
    expected = [
        (*counts, len(matches), plain.digest(",".join(matches)), is_contaminated)
        for *counts, matches, is_contaminated in plain.measure_contamination(
            texts, benchmark_rows
        )
    ]
    assert rows(queries.contamination_report(spark, medium_tables)) == expected
    assert any(row[-1] for row in expected)


def test_language_report(spark, medium_tables):
    true_languages = dict(read_table_rows(medium_tables, "documents", "doc_id", "lang"))
    report = queries.language_report(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in report
    )
    is_correct = [
        row.lang_pred == true_languages[row.doc_id] for row in report if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_repeated_passage_report(spark, medium_tables, texts):
    removal_results = plain.remove_repeated_substrings(texts, 400)
    shared = plain.find_shared_passages(texts, 51)
    n_shared = dict(expected_per_text(texts, lambda text: shared[text][:1]))
    expected = [
        (*counts, plain.digest(cleaned_text), n_shared[counts[0]])
        for *counts, cleaned_text in removal_results
    ]
    assert rows(queries.repeated_passage_report(spark, medium_tables)) == expected


def test_shared_passage_over_50_short_words_is_reported_but_not_removed(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in [("a", 51), ("b", 50)]
    )
    input_rows = [
        (1, f"{generate_text(1, 90)} {over_limit}"),
        (2, f"{over_limit} end"),
        (3, f"x {at_limit}"),
        (4, f"y {at_limit}"),
    ]
    make_documents_df(spark, input_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(queries.repeated_passage_report(spark, str(tmp_path))) == [
        (n, len(text), 0, 0, plain.digest(text), n_shared)
        for (n, text), n_shared in zip(input_rows, [51, 51, 0, 0])
    ]


def test_quality_report(spark, medium_tables, texts):
    report = queries.quality_report(spark, medium_tables).drop("kept", "probability")
    assert rows(report) == expected_per_text(texts, plain.quality_counts)


def test_classifier_accuracy_on_held_out_labels(spark, medium_tables):
    docs, labels = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    training = labels.filter("doc_id % 4 > 0")
    held_out = labels.filter("doc_id % 4 = 0")
    toxicity = score_toxicity(docs, ToxicityModel.fit_flags(docs, training))
    quality = score_quality(docs, QualityModel.fit(docs, training))
    predictions = toxicity.selectExpr("doc_id", "toxic AS flagged").join(
        quality, "doc_id"
    )
    accuracy_exprs = (
        "avg(int(flagged = (toxic = 1)))",
        "avg(int((probability >= 0.5) = (quality = 1)))",
    )
    assert (
        min(held_out.join(predictions, "doc_id").selectExpr(*accuracy_exprs).first())
        >= 0.94
    )


def test_secret_report(spark, medium_tables, texts):
    def compute_expected(text: str) -> tuple:
        spans = plain.find_base_secrets(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            plain.digest(serialized),
            serialized,
        )

    assert rows(queries.secret_report(spark, medium_tables)) == expected_per_text(
        texts, compute_expected
    )


def test_near_duplicate_report(spark, medium_tables, texts):
    expected = plain.near_duplicate_groups(texts)
    assert rows(queries.near_duplicate_report(spark, medium_tables)) == expected


def test_cli_runs_without_package_installed_on_executors(spark, small_tables, tmp_path):
    root = Path(corpus_pipeline.__file__).parent
    script = f"import sys; sys.path.append('{root}'); from cotally.llm.__main__ import main; main()"
    command = [sys.executable, "-c", script, "license_report", small_tables, "report"]
    subprocess.run(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, check=True
    )
    saved_report = spark.read.parquet(str(tmp_path / "report"))
    assert rows(saved_report) == rows(queries.license_report(spark, small_tables))


def write_input_tables(
    spark, data_dir, doc_rows: list, label_rows: list, benchmark_rows: list
) -> str:
    make_documents_df(spark, doc_rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    for name, table_rows, schema in [
        ("labels", label_rows, "doc_id long, toxic int"),
        ("benchmark", benchmark_rows, "item_id long, text string"),
    ]:
        spark.createDataFrame(table_rows, schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    # The toxic term and the password are synthetic test data.
    clean_rows = [(n, generate_text(n, 100)) for n in range(60)]
    toxic_rows = [(n, f"{generate_text(n, 100)} blorft") for n in range(60, 90)]
    duplicate_and_contaminated_rows = [
        (90, clean_rows[0][1]),
        (91, clean_rows[1][1] + " more"),
        (92, generate_text(500, 30)),
    ]
    doc_rows = [
        *clean_rows,
        *toxic_rows,
        *duplicate_and_contaminated_rows,
        (93, "my password=hunter22 here"),
        *make_edge_case_rows(),
    ]
    label_rows = [(n, int(n >= 60)) for n in range(10, 80)]
    data_dir = write_input_tables(
        spark, tmp_path, doc_rows, label_rows, [(1, generate_text(500, 20)), (2, None)]
    )

    expected = [
        *clean_rows,
        (93, "my [REDACTED] here"),
        *dict.fromkeys(make_edge_case_rows()),
    ]
    encoded = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids")
    assert rows(encoded) == expected_per_text(
        expected, lambda text: plain.round_trip(tokenizer, text)[:1]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [], []))
        )
        == []
    )
