"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its highest-IDF words. In the second pass, occurrences of these words vote for the template's
start position, and only candidates with enough votes are verified. Only one count per template
word and task is shuffled.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.arrays import (
    distinct,
    lists,
    row_indices_to_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_array,
    row_sums,
)
from cotally.llm.batches import map_texts, text_slices, to_utf8_bytes
from cotally.llm.license_templates import TEMPLATES, LicenseTemplate
from cotally.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    lookup_word_codes,
    split_words,
)
from cotally.llm.workers import prepare_workers

MIN_MATCHING_PERCENT = 80

_SCAN_RESULT_SCHEMA = (
    "n_words long, matches array<struct<"
    "label: string, template: int, start: long, stop: long, score: double>>"
)


class TemplateCatalog:
    """Templates encoded as rows of word codes, with the number of mismatches allowed for each."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_percent: int):
        template_parts = [re.split(r"[\[\]]", template.text) for template in templates]
        n_parts = np.array([len(parts) for parts in template_parts], np.int64)
        flat_parts = pa.array(
            [part for parts in template_parts for part in parts], pa.binary()
        )
        words = split_words(flat_parts, NOT_ALPHANUMERIC)
        self.labels = pa.array([template.label for template in templates], pa.string())
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        self.offsets = words.offsets[lengths_to_offsets(n_parts)]
        self.lengths = np.diff(self.offsets)
        if not self.lengths.all() or not 0 < min_percent <= 100:
            raise ValueError(
                "templates need words, and some share of them must be required"
            )
        self.is_key = np.repeat(concat_ranges(0, n_parts) % 2 == 1, words.counts)
        n_optional = row_sums(~self.is_key, self.offsets)
        self.may_miss = np.minimum(
            self.lengths * (100 - min_percent) // 100, n_optional
        )

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Tokenize the texts and look up each word's template vocabulary code, or -1 if absent."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        return words, lookup_word_codes(words.vocabulary, self.vocabulary)[words.codes]


class RareWordIndex:
    """An inverted index from rare words to (template, position) postings.

    A template that allows m mismatches is indexed by its m + 2 rarest words, so every true match
    gets at least two votes. IDF therefore affects cost and scores, but not which matches are found.
    """

    def __init__(self, catalog: TemplateCatalog, idf: np.ndarray):
        self._catalog = catalog
        self._weights = idf[catalog.codes]
        template_idx = offsets_to_row_indices(catalog.offsets)
        positions = concat_ranges(0, catalog.lengths)
        n_anchors = np.minimum(catalog.may_miss + 2, catalog.lengths)
        anchors = np.lexsort((-self._weights, template_idx))[
            positions < n_anchors[template_idx]
        ]
        anchors = anchors[np.argsort(catalog.codes[anchors])]
        self._template = template_idx[anchors]
        self._position = positions[anchors]
        self._postings = row_indices_to_offsets(catalog.codes[anchors], len(idf))
        self._min_votes = n_anchors - catalog.may_miss

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return `n_words` and the verified `matches` for each text."""
        words, codes = self._catalog.read(texts)
        starts, template_idx = self._agreed_starts(codes)
        text_idx = words.text_of(starts)
        lengths = self._catalog.lengths[template_idx]
        is_match, scores = self._verify(codes, starts, template_idx)
        is_match &= starts + lengths <= words.offsets[text_idx + 1]
        starts = starts - words.offsets[text_idx]
        matches = to_struct_array(
            label=self._catalog.labels.take(template_idx),
            template=template_idx,
            start=starts,
            stop=starts + lengths,
            score=scores,
        )
        match_offsets = row_indices_to_offsets(text_idx[is_match], len(texts))
        return to_struct_array(
            n_words=words.counts, matches=lists(matches.filter(is_match), match_offsets)
        )

    def _agreed_starts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (start, template) candidates with enough votes from rare-word postings."""
        positions = np.flatnonzero(codes >= 0)
        counts = np.diff(self._postings)[codes[positions]]
        postings = concat_ranges(self._postings[codes[positions]], counts)
        starts = np.repeat(positions, counts) - self._position[postings]
        candidate_keys = (starts << 32 | self._template[postings])[starts >= 0]
        candidate_keys, votes = np.unique(candidate_keys, return_counts=True)
        starts, template_idx = np.divmod(candidate_keys, 2**32)
        has_min_votes = votes >= self._min_votes[template_idx]
        return starts[has_min_votes], template_idx[has_min_votes]

    def _verify(
        self, codes: np.ndarray, starts: np.ndarray, template_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether all key phrases and enough other words match, and IDF-weighted scores."""
        catalog = self._catalog
        lengths = catalog.lengths[template_idx]
        offsets = lengths_to_offsets(lengths)
        word_idx = concat_ranges(catalog.offsets[template_idx], lengths)
        is_mismatch = (
            codes.take(concat_ranges(starts, lengths), mode="clip")
            != catalog.codes[word_idx]
        )
        key_phrases_match = (
            row_sums(is_mismatch & catalog.is_key[word_idx], offsets) == 0
        )
        within_tolerance = (
            row_sums(is_mismatch, offsets) <= catalog.may_miss[template_idx]
        )
        weights = self._weights[word_idx]
        penalty = row_sums(weights * is_mismatch, offsets, float) / row_sums(
            weights, offsets, float
        )
        return key_phrases_match & within_tolerance, 1 - penalty


def inverse_document_frequencies(
    docs: DataFrame, catalog: TemplateCatalog
) -> np.ndarray:
    """Compute the smoothed IDF of each template word over all documents."""
    prepare_workers()
    n_codes = len(catalog.vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # An extra slot after the word codes holds the total document count.
        n_docs = np.zeros(n_codes + 1, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words, codes = catalog.read(batch["text"][row_slice])
                positions = np.flatnonzero(codes >= 0)
                np.add.at(
                    n_docs,
                    distinct(words.text_of(positions) << 32 | codes[positions]) % 2**32,
                    1,
                )
            n_docs[n_codes] += len(batch)
        yield pa.record_batch({"code": np.arange(n_codes + 1), "n_docs": n_docs})

    texts = docs.select(to_utf8_bytes(F.col("text")).alias("text"))
    totals = (
        texts.mapInArrow(count_doc_frequencies, "code long, n_docs long")
        .groupBy("code")
        .sum("n_docs")
    )
    n_docs = np.zeros(n_codes + 1)
    for code, total in totals.collect():
        n_docs[code] = total
    return 1 + np.log((1 + n_docs[n_codes]) / (1 + n_docs[:n_codes]))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = MIN_MATCHING_PERCENT,
) -> DataFrame:
    """Scan each row for licence notices, returning `doc_id`, `n_words` and `matches`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A template
    matches when all its key phrases and at least `min_percent` of its words appear at the expected
    positions; other words may be substituted. Each match has a `label`, a `template` index,
    zero-based `start` and exclusive `stop` word offsets, and a `score`: the IDF-weighted fraction
    of template words that match. Matches are ordered by start, then template, and may overlap.
    Null or empty texts have no matches.
    """
    catalog = TemplateCatalog(templates, min_percent)
    index = RareWordIndex(catalog, inverse_document_frequencies(docs, catalog))
    matches_df = docs.select(
        "doc_id",
        map_texts(F.col("text"), index.scan, _SCAN_RESULT_SCHEMA).alias("found"),
    )
    return matches_df.select("doc_id", "found.*")
