"""Exact, word-level detection of passages of a minimum length that are shared between documents.

Hashing every window of words would shuffle several times the corpus size, so each window is first
keyed by its anchor, the smallest hash among its shorter n-grams (winnowing; Schleimer, Wilkerson
and Aiken, 2003). Adjacent windows usually have the same anchor and identical windows always do, so
only windows with a duplicate anchor need to be compared, which is done using 96-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.arrays import (
    ROLLING_BASES,
    flatten_list_array,
    lists,
    row_indices_to_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_array,
    rolling_hashes,
    row_sums,
    run_start_mask,
    sliding_minima,
)
from cotally.llm.batches import SLICE_BYTES, text_slices
from cotally.llm.sieve import Entries, find_duplicate_entries
from cotally.llm.spans import total_span_length, merged
from cotally.llm.words import WHITE_SPACE, TokenizedTexts, split_words
from cotally.plans.joins import lookup
from cotally.plans.scratch import materialize

_ANCHOR_COLUMNS = {
    "anchor": np.int64,
    "text_id": np.int64,
    "start": np.int32,
    "stop": np.int32,
}
_WINDOW_COLUMNS = {
    "content": np.int64,
    "check": np.int32,
    "text_id": np.int64,
    "start": np.int32,
}
_WINDOW_KEY = ["content", "check"]
_PASSAGES_SCHEMA = "text_id long, n_shared_words long, shared_spans array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of `length` words. Starts are zero-based word positions within each text."""

    length: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("shared passages must be at least one word long")

    @property
    def n_grams(self) -> int:
        """The number of n-grams in a window, one of which is its anchor."""
        return self.length // 3 + 1

    def anchors(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        """Yield each run of windows with the same `anchor` as a range [`start`, `stop`)."""
        ngram_size = self.length - self.n_grams + 1
        for chunk, words in _tokenize_batch(batch):
            counts = self._counts(words)
            word_hashes = words.hashed()
            positions = np.arange(len(word_hashes) - ngram_size + 1)
            starts = concat_ranges(0, counts)
            ngram_hashes = rolling_hashes(
                word_hashes, positions, ngram_size, ROLLING_BASES[0]
            )
            anchors = sliding_minima(ngram_hashes, self.n_grams)[
                concat_ranges(words.offsets[:-1], counts)
            ]
            run_starts = np.flatnonzero(run_start_mask(anchors) | (starts == 0))
            yield {
                "anchor": anchors[run_starts],
                "text_id": np.repeat(chunk["text_id"].to_numpy(), counts)[run_starts],
                "start": starts[run_starts],
                "stop": starts[run_starts] + np.diff(run_starts, append=len(starts)),
            }

    def windows(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        """Yield the windows in each text's `starts`, deduplicated per text to avoid self-matches."""
        for chunk, words in _tokenize_batch(batch):
            start, stop = (
                field.to_numpy() for field in chunk["starts"].flatten().flatten()
            )
            text_idx = np.repeat(
                offsets_to_row_indices(chunk["starts"].offsets.to_numpy()), stop - start
            )
            windows = self._hashed(
                chunk, words, text_idx, concat_ranges(start, stop - start)
            )
            windows = windows.drop_duplicates(["text_id", *_WINDOW_KEY])
            yield {name: windows[name].to_numpy() for name in _WINDOW_COLUMNS}

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge every occurrence of a text's `found` windows (all if `copies` > 1) into spans."""
        for chunk, words in (
            tokenized for batch in batches for tokenized in _tokenize_batch(batch)
        ):
            counts = self._counts(words)
            offsets = lengths_to_offsets(counts)
            text_idx = offsets_to_row_indices(offsets)
            starts = concat_ranges(0, counts)
            match_starts, match_offsets = flatten_list_array(chunk["found"])
            is_shared = chunk["copies"].to_numpy()[text_idx] > 1
            is_shared[offsets[offsets_to_row_indices(match_offsets)] + match_starts] = (
                True
            )
            windows = self._hashed(chunk, words, text_idx, starts).assign(
                shared=is_shared
            )
            windows_by_hash = windows.groupby(["text_id", *_WINDOW_KEY], sort=False)
            is_shared = windows_by_hash["shared"].transform("any").to_numpy(bool)

            text_idx, positions = (
                text_idx[is_shared],
                (words.offsets[text_idx] + starts)[is_shared],
            )
            is_span_start = run_start_mask(text_idx) | (
                np.diff(positions, prepend=0) > self.length
            )
            first_word = positions[is_span_start]
            last_word = positions[np.roll(is_span_start, -1)] + self.length - 1
            start = words.starts[first_word].astype(np.int32)
            stop = words.stops[last_word].astype(np.int32)
            span_offsets = row_indices_to_offsets(text_idx[is_span_start], len(chunk))
            yield pa.record_batch(
                {
                    "text_id": chunk["text_id"],
                    "n_shared_words": row_sums(
                        last_word + 1 - first_word, span_offsets
                    ),
                    "shared_spans": lists(
                        to_struct_array(start=start, stop=stop), span_offsets
                    ),
                }
            )

    def _counts(self, words: TokenizedTexts) -> np.ndarray:
        return np.maximum(words.counts - self.length + 1, 0)

    def _hashed(
        self,
        chunk: pa.RecordBatch,
        words: TokenizedTexts,
        text_idx: np.ndarray,
        starts: np.ndarray,
    ) -> pd.DataFrame:
        word_hashes = words.hashed()
        positions = words.offsets[text_idx] + starts
        ids = chunk["text_id"].to_numpy()
        content_hash, check_hash = (
            rolling_hashes(word_hashes, positions, self.length, base)
            for base in ROLLING_BASES
        )
        columns = {
            "content": content_hash,
            "check": check_hash,
            "text_id": ids[text_idx],
            "start": starts,
        }
        return pd.DataFrame(columns, copy=False)


def _tokenize_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for rows in text_slices(batch["text"], SLICE_BYTES // 2):
        yield batch[rows], split_words(batch["text"][rows], WHITE_SPACE, lower=False)


def find_shared_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return `text_id`, `n_shared_words` and `shared_spans` for each text that shares a passage.

    `texts` is a materialized result of `distinct_texts`. A word is shared if it is among
    `min_words` consecutive words that also occur in another document. Matching is case-sensitive
    and allows any whitespace between words. Spans are byte ranges of maximal runs of shared words.
    """
    word_windows = WordWindows(min_words)
    texts = texts.select("text_id", "text", "copies")
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # A word takes at least two bytes, and the anchor changes about twice every `n_grams` words.
    n_anchors = n_bytes // word_windows.n_grams
    anchor_runs = find_duplicate_entries(
        texts, word_windows.anchors, _ANCHOR_COLUMNS, ["anchor"], n_anchors
    )
    starts = anchor_runs.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("starts")
    )
    starts = starts.withColumn("starts", merged(F.col("starts")))
    candidates = materialize(lookup(texts, starts, "text_id"))

    n_windows = (
        candidates.agg(F.sum(total_span_length(F.col("starts")))).first()[0] or 0
    )
    windows = find_duplicate_entries(
        candidates, word_windows.windows, _WINDOW_COLUMNS, _WINDOW_KEY, n_windows
    )
    match_starts = windows.groupBy("text_id").agg(
        F.collect_list("start").alias("found")
    )
    matched_texts = lookup(candidates.where("copies = 1"), match_starts, "text_id")
    matched_texts = matched_texts.unionByName(
        texts.where("copies > 1"), allowMissingColumns=True
    )
    return matched_texts.mapInArrow(word_windows.passages, _PASSAGES_SCHEMA)
