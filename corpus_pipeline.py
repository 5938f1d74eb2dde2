"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input schema. Null or empty text passes every stage and yields no token ids,
duplicate rows are reduced to one, and an empty table produces an empty result.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.llm.bpe import round_trip_documents
from cotally.llm.corpus import read_documents, read_table, run_with_shuffle_cleanup
from cotally.llm.decontamination import drop_contaminated
from cotally.llm.near_duplicates import drop_near_duplicates
from cotally.llm.queries import TOKENIZER, train_toxicity_model
from cotally.llm.secrets import redact_secrets
from cotally.llm.tokenizing import resolve_tokenizer_path
from cotally.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their content from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` for the redacted documents."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `doc_id`, `n_tokens`, `ids` and a SHA-256 of the decoded text."""
    return round_trip_documents(docs, resolve_tokenizer_path(TOKENIZER)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("secrets", with_secrets_redacted),
    ("bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor only reruns that executor's tasks for one stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_with_shuffle_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
