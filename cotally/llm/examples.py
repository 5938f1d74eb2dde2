"""Build a bounded text classifier training set with distributed sampling and feature selection."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.arrays import flatten_list_array, lists, to_struct_array
from cotally.llm.batches import map_texts
from cotally.llm.ordinal import SparseRows
from cotally.plans.partitions import repartition_by_keys
from cotally.plans.scratch import materialize, scratch_scope

# Minimum number of examples a feature must appear in to be selected.
MIN_SUPPORT = 3


def build_training_set(
    docs: DataFrame,
    labels: DataFrame,
    grade: Column,
    extract_features: Callable[[pa.Array], SparseRows],
    max_examples: int,
    max_features: int,
) -> tuple[SparseRows, np.ndarray]:
    """Return the features and grades of labelled texts, capped at `max_examples` by `max_features`.

    `grade` is an integer column of `labels`, which has a `doc_id`. Null grades, ids and texts are
    skipped. Duplicate texts and texts with multiple labels count once, with their highest grade.
    Sampling takes the smallest text hashes, so the result does not depend on the cluster.
    """
    texts = docs.filter("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("lot"), "text"
    )
    grades = (
        labels.groupBy("doc_id").agg(F.max(grade.cast("int")).alias("grade")).dropna()
    )
    labelled = texts.select("doc_id", "lot").distinct().join(grades, "doc_id")
    labelled = labelled.groupBy("lot").agg(F.max("grade").alias("grade"))

    def featurize_batch(batch: pa.Array) -> pa.Array:
        rows = extract_features(batch)
        return lists(
            to_struct_array(feature=rows.features, value=rows.values), rows.offsets
        )

    entries = map_texts(
        F.col("text"), featurize_batch, "array<struct<feature: int, value: float>>"
    )
    with scratch_scope(docs.sparkSession):
        sample = texts.drop("doc_id").join(
            F.broadcast(_sample_by_lowest_hash(labelled, max_examples)), "lot"
        )
        sample = repartition_by_keys(sample.dropDuplicates(["lot"]), "lot")
        examples = materialize(sample.select("lot", "grade", entries.alias("entries")))
        feature_ids_sql = (
            ", ".join(map(str, _select_correlated_features(examples, max_features)))
            or "NULL"
        )
        selected_entries = F.expr(
            f"filter(entries, entry -> entry.feature IN ({feature_ids_sql}))"
        )
        table = examples.select("lot", "grade", selected_entries.alias("kept"))
        table = (
            table.select("lot", "grade", "kept.feature", "kept.value")
            .toArrow()
            .sort_by("lot")
        )
    features, offsets = flatten_list_array(table["feature"].combine_chunks())
    values, _ = flatten_list_array(table["value"].combine_chunks())
    return SparseRows(features, values, offsets), table["grade"].to_numpy()


def _sample_by_lowest_hash(df: DataFrame, n: int) -> DataFrame:
    """Return the n rows with the lowest `lot`, a uniformly distributed hash.

    Prefilter with a loose threshold so that thousands of tasks do not each emit their own n rows.
    """
    df = materialize(df)
    fraction = (1.1 * n + 500) / max(df.count(), 1)
    return df.filter(F.col("lot") / 2.0**64 + 0.5 <= fraction).orderBy("lot").limit(n)


def _select_correlated_features(examples: DataFrame, limit: int) -> list[int]:
    """Return the features whose values correlate most strongly with the grade."""
    n_examples, mean_grade = examples.agg(F.count("*"), F.avg("grade")).first()
    value = F.col("value").cast("double")
    covariance = F.sum(value * (F.col("grade") - F.lit(mean_grade)))
    variance = F.sum(value * value) - F.sum(value) ** 2 / n_examples
    # Round so that floating-point summation order across tasks does not break ties.
    score = F.round(F.try_divide(covariance**2, variance), 6).alias("strength")
    ranked = (
        examples.select("grade", F.inline("entries"))
        .groupBy("feature")
        .agg(score, F.count("*").alias("support"))
        .filter(F.col("support") >= MIN_SUPPORT)
        .orderBy(F.desc("strength"), "feature")
    )
    return [row.feature for row in ranked.limit(limit).collect()]
