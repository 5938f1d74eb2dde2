"""Document toxicity scoring using cumulative-link ordinal regression on words and word stems.

The model is fitted on a bounded sample of labelled texts and has at most `max_features` weights.
Scoring does not require a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.arrays import (
    distinct_per_row,
    flatten_binary_array,
    hash_strings,
    mix64,
    to_struct_array,
    row_sums,
)
from cotally.llm.batches import map_texts
from cotally.llm.examples import build_training_set
from cotally.llm.ordinal import OrdinalModel, SparseRows
from cotally.llm.words import NOT_ALPHANUMERIC, split_words

MAX_EXAMPLES = 20_000
MAX_FEATURES = 2048

# Word prefixes of these byte lengths serve as stems, so all inflections of a slur share features.
STEM_BYTES = (4, 5, 6, 7, 8)

# Weights are sparse and non-negative because toxicity depends on few terms and should not be
# offset by any amount of non-toxic text.
_PENALTY = {"l1": 0.5, "l2": 0.01, "only_raising": True}

# Number of grades that `fit_flags` assigns to flagged texts: mild, moderate and severe.
FLAGGED_GRADES = 3


def term_features(texts: pa.Array, only: np.ndarray | None = None) -> SparseRows:
    """Compute the sublinear term frequency, 1 + ln(count), of each hashed word and stem.

    Words with none of the features in `only` are skipped to speed up scoring.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    vocab_bytes, vocab_offsets = flatten_binary_array(words.vocabulary)
    byte_windows = np.ndarray(
        len(vocab_bytes), "<u8", vocab_bytes.tobytes() + bytes(8), strides=1
    )
    widths = np.minimum(np.diff(vocab_offsets)[:, None], STEM_BYTES).astype(np.uint64)
    stems = mix64(
        byte_windows[vocab_offsets[:-1], None] << (64 - 8 * widths)
    ) + np.uint64(STEM_BYTES)
    terms = np.column_stack([hash_strings(words.vocabulary), stems]).astype(np.int32)

    is_candidate = (
        np.ones(len(terms), bool) if only is None else _may_contain_any(terms, only)
    )
    word_indices = np.flatnonzero(is_candidate[words.codes])
    offsets = np.searchsorted(word_indices, words.offsets) * terms.shape[1]
    features, counts, offsets = distinct_per_row(
        terms[words.codes[word_indices]].ravel(), offsets
    )
    return SparseRows(features, 1 + np.log(counts, dtype=np.float32), offsets)


def _may_contain_any(terms: np.ndarray, target_terms: np.ndarray) -> np.ndarray:
    """Check each row for a target term by its low 16 bits. False positives are possible."""
    is_target = np.zeros(2**16, bool)
    is_target[target_terms.astype(np.uint16)] = True
    return is_target[terms.astype(np.uint16)].any(axis=1)


def _assign_severity_grades(rows: SparseRows, flags: np.ndarray) -> np.ndarray:
    """Bucket flagged rows into severity grades by quantile of their abusive-term score."""
    if flags.all() or not flags.any():
        return flags
    _, term_indices, n_texts = np.unique(
        rows.features, return_inverse=True, return_counts=True
    )
    n_flagged = np.bincount(term_indices, np.repeat(flags, np.diff(rows.offsets)))
    is_abusive = (n_flagged >= 0.9 * n_texts) & (flags.mean() ** n_flagged < 1e-3)
    scores = row_sums(rows.values * is_abusive[term_indices], rows.offsets, float)
    thresholds = np.quantile(
        scores[flags > 0], np.arange(1, FLAGGED_GRADES) / FLAGGED_GRADES
    )
    return flags * (1 + np.searchsorted(thresholds, scores))


@dataclass(frozen=True)
class ToxicityModel:
    """Predicts integer severity grades, where 0 means non-toxic."""

    ordinal: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade: str = "grade",
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityModel":
        """Train on `labels` with a `doc_id` and a grade; see `build_training_set` for edge cases.

        If the labels contain only one grade, the model always predicts it. If they contain none,
        it always predicts non-toxic.
        """
        examples = build_training_set(
            docs, labels, F.col(grade), term_features, max_examples, max_features
        )
        return cls(OrdinalModel.fit(*examples, **_PENALTY))

    @classmethod
    def fit_flags(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        flag: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityModel":
        """Train on binary toxic/non-toxic labels.

        Flagged examples are split into tertiles, graded 1 to 3, by their use of terms that occur
        almost exclusively in flagged texts. Only the boundary between 0 and 1 comes from the
        labels; the higher grades just rank the flagged texts.
        """
        rows, flags = build_training_set(
            docs,
            labels,
            F.col(flag).cast("int") > 0,
            term_features,
            max_examples,
            max_features,
        )
        return cls(
            OrdinalModel.fit(rows, _assign_severity_grades(rows, flags), **_PENALTY)
        )

    def assess(self, text: Column) -> Column:
        """Return a struct of the expected `severity`, the median `grade` and `toxic` (grade > 0).

        Null or empty text has no terms and gets the model's lowest severity.
        """
        return map_texts(
            text, self._assess, "severity double, grade int, toxic boolean"
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        grades = (
            self.ordinal.grades if len(self.ordinal.grades) else np.zeros(1, np.int32)
        )
        tail_probs = self.ordinal.above(term_features(texts, self.ordinal.vocabulary))
        median = grades[(tail_probs > 0.5).sum(axis=1)]
        return to_struct_array(
            severity=grades[0] + tail_probs @ np.diff(grades),
            grade=median,
            toxic=median > 0,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `severity`, `grade` and `toxic` for each row; see `ToxicityModel.assess`."""
    scored = docs.select("doc_id", model.assess(F.col("text")).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_toxicity` classifies as toxic, leaving the rest unchanged."""
    return docs.filter(~model.assess(F.col("text")).toxic)
