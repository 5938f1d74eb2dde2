"""Text quality filtering with word-count heuristics and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word and character n-grams. It is fitted on a
bounded sample of labelled texts and scored in Arrow batches, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.arrays import (
    distinct_per_row,
    flatten_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_array,
    row_sums,
)
from cotally.llm.batches import map_texts
from cotally.llm.examples import build_training_set
from cotally.llm.ordinal import OrdinalModel, SparseRows
from cotally.llm.words import WHITE_SPACE, TokenizedTexts, is_one_of, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

MAX_EXAMPLES = 8000
MAX_FEATURES = 1024
# Every Nth example of each class is held out for probability calibration.
CALIBRATION_INTERVAL = 4

_BUCKET_BITS = 16
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngram_features(texts: pa.Array, words: TokenizedTexts | None = None) -> SparseRows:
    """Build sparse features from hashed word unigrams, word bigrams and byte trigrams.

    Each value is the square root of a relative frequency, and each n-gram type has its own hash
    buckets. Case is preserved because all-caps text signals low quality.
    """
    words = words or split_words(texts, WHITE_SPACE, lower=False)
    data, byte_offsets = flatten_binary_array(texts)
    word_hashes = words.hashed()
    trigrams = np.ndarray(len(data), "<u4", data.tobytes() + bytes(4), strides=1) << 8
    feature_groups = [
        _hashed_frequency_features(word_hashes, words.offsets, 1),
        _hashed_frequency_features(
            mix64(word_hashes) + np.roll(word_hashes, -1), words.offsets, 2
        ),
        _hashed_frequency_features(
            trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS), byte_offsets, 3
        ),
    ]
    offsets = sum(group.offsets for group in feature_groups)
    features = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    write_offsets = offsets[:-1]
    for group_index, group in enumerate(feature_groups):
        indices = concat_ranges(write_offsets, np.diff(group.offsets))
        features[indices] = group.features + np.int32(group_index << _BUCKET_BITS)
        values[indices], write_offsets = group.values, write_offsets + np.diff(
            group.offsets
        )
    return SparseRows(features, values, offsets)


def _valid_ngram_mask(offsets: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the start positions whose n-gram does not cross a text boundary."""
    is_valid = np.ones(offsets[-1], bool)
    for shift in range(1, n):
        is_valid[offsets[offsets >= shift] - shift] = False
    return is_valid


def _hashed_frequency_features(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> SparseRows:
    totals = np.maximum(np.diff(offsets) - n + 1, 0)
    buckets = hashes.astype(np.uint16)[_valid_ngram_mask(offsets, n)]
    buckets, counts, offsets = distinct_per_row(buckets, lengths_to_offsets(totals))
    return SparseRows(
        buckets, np.sqrt(counts / np.repeat(totals, np.diff(offsets))), offsets
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in n-grams that repeat within each text, comparing n-grams word by word."""
    starts = np.flatnonzero(_valid_ngram_mask(words.offsets, REPEAT_WORDS))
    group_ids = offsets_to_row_indices(words.offsets)[starts]
    for step in range(REPEAT_WORDS):
        group_ids, _ = pd.factorize(mix64(group_ids << 32 | words.codes[starts + step]))
        duplicate_indices = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        starts = starts[duplicate_indices]
        group_ids = group_ids[duplicate_indices]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return row_sums(is_repeated, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _to_sparse_rows(scores: np.ndarray) -> SparseRows:
    return SparseRows(
        np.zeros(len(scores), np.int32), scores, np.arange(len(scores) + 1)
    )


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with Platt scaling to convert its raw scores to probabilities."""

    classifier: OrdinalModel
    calibration: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
    ) -> "QualityModel":
        """Train on `labels` with a `doc_id` and a high-quality flag; see `build_training_set`.

        If the labels contain only one class, it is predicted for every text. If there are no
        labels, every text is classified as high quality.
        """
        features, targets = build_training_set(
            docs,
            labels,
            F.col(label_column).cast("int") > 0,
            ngram_features,
            max_examples,
            max_features,
        )
        rank_in_class = np.where(targets, np.cumsum(targets), np.cumsum(1 - targets))
        held_out = rank_in_class % CALIBRATION_INTERVAL == 1
        classifier = OrdinalModel.fit(
            features.take(~held_out), targets[~held_out], l1=0, l2=0.01
        )
        scores = _to_sparse_rows(classifier.evidence(features.take(held_out)))
        return cls(
            classifier, OrdinalModel.fit(scores, targets[held_out], l1=0, l2=0.1)
        )

    def probability(self, features: SparseRows) -> np.ndarray:
        """Return the probability of high quality for each row of `ngram_features`."""
        if not len(self.calibration.thresholds):
            return np.full(
                len(features), self.calibration.grades.min(initial=1), np.float64
            )
        return self.calibration.above(
            _to_sparse_rows(self.classifier.evidence(features))
        )[:, 0]

    def measure(self, texts: pa.Array) -> pa.Array:
        """Compute each text's `probability` and the counts described in `score_quality`."""
        words = split_words(texts, WHITE_SPACE, lower=False)
        data, byte_offsets = flatten_binary_array(texts)
        return to_struct_array(
            n_words=words.counts,
            word_chars=row_sums(
                ~is_one_of(data, WHITE_SPACE + _CONTINUATION_BYTES), byte_offsets
            ),
            n_symbols=row_sums(is_one_of(data, SYMBOLS), byte_offsets),
            n_dup_lines=np.fromiter(
                map(_count_duplicate_lines, texts.to_pylist()), np.int64
            ),
            n_repeat_words=_count_repeated_words(words),
            probability=self.probability(ngram_features(texts, words)),
        )


def score_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Compute quality metrics and filter flags for every row. Words split on ASCII whitespace.

    Returns `doc_id` and:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in a word trigram that occurs more than once in the text;
    - `base_failed`: fewer than 50 words, or more than half of them repeated;
    - `kept`: not `base_failed`, and the `probability` of high quality is at least
      `min_probability`.

    A null or empty text has all counts 0 and fails.
    """
    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "probability double"]
    )
    metrics = docs.select(
        "doc_id", map_texts(F.col("text"), model.measure, schema).alias("found")
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return metrics.select("doc_id", "found.*").select(
        "doc_id",
        *_COUNT_COLUMNS,
        failed.alias("base_failed"),
        (~failed & (F.col("probability") >= min_probability)).alias("kept"),
        "probability",
    )
