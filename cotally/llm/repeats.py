"""Byte-exact substring deduplication: remove all repeated passages of a minimum length in a corpus.

A byte-level suffix array would shuffle dozens of times the corpus size. Instead, texts are split
into overlapping phrases at content-defined cut points that depend only on the following bytes
(Kempa and Kociumaka, 2019). Identical passages therefore split the same way, and the suffix array
is built over the phrases:

1. Unique phrases cannot be part of a repeat. They are dropped, splitting the phrase sequence there.
2. The difference-cover algorithm sorts the remaining suffixes. The longest common prefixes of
   adjacent suffixes give the run of repeated phrases starting at each cut point.
3. This resolves every minimum-length window except those that start or end in the phrase just
   outside a run, and those in periodic text that contain no complete phrase. These few windows are
   compared individually.

Phrases are compared by 64-bit hashes, in an otherwise equal context, and windows by 96-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.llm.arrays import (
    ROLLING_BASES,
    flatten_binary_array,
    lists,
    mix64,
    row_indices_to_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_array,
    rolling_hashes,
    run_start_mask,
    sliding_minima,
)
from cotally.llm.batches import (
    SLICE_BYTES,
    bounded_slices,
    map_texts,
    text_slices,
    to_utf8_bytes,
)
from cotally.llm.corpus import distinct_texts, run_with_shuffle_cleanup, text_key
from cotally.llm.passages import find_shared_passages
from cotally.llm.sieve import Entries, find_duplicate_entries
from cotally.llm.spans import total_span_length, merged, remove_spans
from cotally.llm.suffix_array import POSITION_KEY, longest_repeats
from cotally.plans.joins import lookup
from cotally.plans.scratch import materialize

MIN_BYTES = 400

# Number of leading phrases used to sort suffixes. A window spans about six phrases; windows that
# exceed this depth are compared individually.
DEPTH = 27

_GRAM_BYTES = 8
_PHRASE_COLUMNS = {"symbol": np.int64, "text_id": np.int64} | dict.fromkeys(
    ("number", "cut", "stop", "next_stop", "first_start", "last_start"), np.int32
)
_WINDOW_COLUMNS = {
    "content": np.int64,
    "check": np.int32,
    "text_id": np.int64,
    "start": np.int32,
}

# Maximum number of windows per rolling-hash chunk.
_ROLL = 2**16


@dataclass(frozen=True)
class PhraseParser:
    """Splits text into the phrases and windows used to detect repeats of `length` bytes.

    A position is a cut point if, among the 8-byte grams from it to `gap` bytes later, the first or
    the last has a smaller hash than all others. Cut points are thus at most `gap` apart, except
    that text with a short period has none. A phrase extends from one cut point to the end of the
    `context` that determines the next, so every window of non-periodic text has a complete phrase.
    """

    length: int

    def __post_init__(self):
        if self.gap < 1:
            raise ValueError(f"repeats must be at least {_GRAM_BYTES + 2} bytes long")

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive cut points in non-periodic text."""
        return (self.length - _GRAM_BYTES + 1) // 3

    @property
    def context(self) -> int:
        """The number of bytes, starting at a position, that determine whether it is a cut point."""
        return self.gap + _GRAM_BYTES

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the cut points of a byte string."""
        if len(data) < self.context:
            return np.zeros(0, np.int64)
        grams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=1)
        hashes = (grams * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(np.uint32)
        minima = sliding_minima(hashes, self.gap)
        first = hashes[: -self.gap]
        last = hashes[self.gap :]
        return np.flatnonzero((first < minima[1:]) | (last < minima[:-1]))

    def _cuts_by_text(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cut points of concatenated texts and the text index of each cut point."""
        cuts = self.cuts(data)
        text_idx = np.searchsorted(offsets, cuts, "right") - 1
        in_bounds = cuts + self.context <= offsets[text_idx + 1]
        return cuts[in_bounds], text_idx[in_bounds]

    def bare_starts(self, texts: pa.Array) -> pa.Array:
        """Return, per text, the ranges of start offsets of windows with no complete phrase."""
        data, offsets = flatten_binary_array(texts)
        cuts, text_idx = self._cuts_by_text(data, offsets)
        # To contain a phrase, a window that starts after a cut point, or at the start of the text,
        # must cover the next two cut points.
        first_cut_idx = np.searchsorted(text_idx, np.arange(len(texts)))
        cuts = np.insert(cuts, first_cut_idx, offsets[:-1] - 1)
        text_idx = np.insert(text_idx, first_cut_idx, np.arange(len(texts)))
        has_phrase = np.append(text_idx, [-1, -1])[2:] == text_idx
        phrase_stops = np.where(
            has_phrase, np.roll(cuts, -2) + self.context, offsets[text_idx + 1] + 1
        )
        starts = cuts + 1 - offsets[text_idx]
        stops = phrase_stops - self.length - offsets[text_idx]
        spans = to_struct_array(start=starts, stop=stops).filter(starts < stops)
        return lists(
            spans, row_indices_to_offsets(text_idx[starts < stops], len(texts))
        )

    def phrases(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        """Yield each phrase's hash (`symbol`), index in the text (`number`), `cut` and `stop`.

        `next_stop` is the `stop` of the following phrase. `first_start` to `last_start` is the
        range of start offsets of the windows whose first cut point is this one.
        """
        for rows in text_slices(batch["text"]):
            data, offsets = flatten_binary_array(batch["text"][rows])
            cuts, text_idx = self._cuts_by_text(data, offsets)
            text_start = offsets[text_idx]
            text_end = offsets[text_idx + 1]
            is_first = run_start_mask(text_idx)
            is_last = np.roll(is_first, -1)
            stops = np.where(is_last, text_end + 1, np.roll(cuts, -1) + self.context)
            raw = data.tobytes()
            phrase_bytes = (
                raw[cut:stop] for cut, stop in zip(cuts.tolist(), stops.tolist())
            )
            entries = {
                "symbol": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, phrase_bytes), np.uint64
                )
                >> 1,
                "text_id": batch["text_id"][rows].to_numpy()[text_idx],
                "number": concat_ranges(0, np.bincount(text_idx)),
                "cut": cuts - text_start,
                "stop": stops - text_start,
                "next_stop": np.roll(stops, -1) - text_start,
                "first_start": np.where(is_first, 0, np.roll(cuts, 1) + 1 - text_start),
                "last_start": np.minimum(cuts, text_end - self.length) - text_start,
            }
            yield {name: values[~is_last] for name, values in entries.items()}

    def windows(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        """Yield `content` and `check` hashes for the windows in each text's disjoint `starts`."""
        data, offsets = flatten_binary_array(batch["text"])
        starts, stops = (
            field.to_numpy() for field in batch["starts"].flatten().flatten()
        )
        n_chunks = -((starts - stops) // _ROLL)
        text_idx = np.repeat(
            offsets_to_row_indices(batch["starts"].offsets.to_numpy()), n_chunks
        )
        starts = np.repeat(starts, n_chunks) + _ROLL * concat_ranges(0, n_chunks)
        counts = np.minimum(np.repeat(stops, n_chunks) - starts, _ROLL)
        for chunks in bounded_slices(counts + self.length, SLICE_BYTES // 4):
            sizes = counts[chunks] + self.length - 1
            values = mix64(np.arange(1, 257))[
                data[concat_ranges(offsets[text_idx[chunks]] + starts[chunks], sizes)]
            ]
            positions = concat_ranges(lengths_to_offsets(sizes)[:-1], counts[chunks])
            content_hashes, check_hashes = (
                rolling_hashes(values, positions, self.length, base)
                for base in ROLLING_BASES
            )
            entries = {
                "content": content_hashes,
                "check": check_hashes,
                "text_id": np.repeat(
                    batch["text_id"].to_numpy()[text_idx[chunks]], counts[chunks]
                ),
                "start": concat_ranges(starts[chunks], counts[chunks]),
            }
            keep_mask = self._needed(content_hashes, positions)
            yield {name: column[keep_mask] for name, column in entries.items()}

    def _needed(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a keep mask that prunes runs of windows seen twice before, preserving coverage.

        The second occurrence is always kept, as it may be the only evidence that the first repeats.
        """
        is_duplicate = pd.Series(hashes).duplicated().to_numpy()
        seen_twice = np.zeros(starts[-1] + 3, bool)
        seen_twice[starts[is_duplicate] + 1] = (
            pd.Series(hashes[is_duplicate]).duplicated().to_numpy()
        )
        return ~(
            seen_twice[starts] & seen_twice[starts + 1] & seen_twice[starts + 2]
        ) | (starts % self.length == 0)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    Occurrences may be in the same text, even overlapping, or in different rows. All are removed,
    so both a duplicate document and its original are emptied. Matches never cross document
    boundaries and are all computed on the original input. Returns `doc_id`, `n_bytes`, `n_removed`,
    the removed `spans`, and the `kept` bytes, which may start or end inside a UTF-8 character. A
    null or empty text has 0 bytes.

    A passage of many short words can fall below `min_bytes`. If `min_words` is set, passages of at
    least that many words that also occur in another row are reported, whether removed or not:
    `n_shared_words` counts their words, and `shared_spans` gives their byte ranges in the input.
    """
    spark = docs.sparkSession
    parser = PhraseParser(min_bytes)
    repeats = run_with_shuffle_cleanup(
        spark, lambda: _find_repeats_by_text(docs, parser, min_words)
    )
    keyed_docs = docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), "text"
    )
    keyed_docs = lookup(keyed_docs, repeats, "text_key", "left")
    text = to_utf8_bytes(F.col("text"))
    spans = F.col("spans")
    shared_passage_columns = (
        F.coalesce("n_shared_words", F.lit(0)).alias("n_shared_words"),
        F.coalesce("shared_spans", F.array()).alias("shared_spans"),
    )
    return keyed_docs.withColumn("spans", F.coalesce(spans, F.array())).select(
        "doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans,
        remove_spans(text, spans).alias("kept"),
        *(() if min_words is None else shared_passage_columns),
    )


def _find_repeats_by_text(
    docs: DataFrame, parser: PhraseParser, min_words: int | None
) -> DataFrame:
    """Return the `spans` to remove and, with `min_words`, shared passages per matched `text_key`."""
    min_text_bytes = (
        parser.length if min_words is None else min(parser.length, 2 * min_words - 1)
    )
    texts = distinct_texts(docs.where(F.octet_length("text") >= min_text_bytes))
    no_phrase_starts = map_texts(
        F.col("text"), parser.bare_starts, "array<struct<start: int, stop: int>>"
    )
    texts = materialize(
        texts.withColumns({"n_bytes": F.length("text"), "bare": no_phrase_starts})
    )
    if min_words is None:
        repeats = _spans_by_text(texts, parser)
    else:
        shared_passages = run_with_shuffle_cleanup(
            docs.sparkSession, lambda: find_shared_passages(texts, min_words)
        )
        repeats = _spans_by_text(texts, parser).join(shared_passages, "text_id", "full")
    return repeats.join(texts.select("text_id", "text_key"), "text_id").drop("text_id")


def _spans_by_text(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return the merged `spans` for each `text_id` that contains a repeat."""
    spark = texts.sparkSession
    texts = texts.where(F.col("n_bytes") >= parser.length)
    runs = run_with_shuffle_cleanup(spark, lambda: _repeated_runs(texts, parser))
    spans = (
        runs.where(F.col("reach") - F.col("cut") >= parser.length)
        .where("reach > reach_before")
        .selectExpr("text_id", "cut AS start", "reach AS stop")
        .union(
            run_with_shuffle_cleanup(
                spark, lambda: _repeated_edges(texts, runs, parser)
            )
        )
        .union(texts.where("copies > 1").selectExpr("text_id", "0", "n_bytes"))
    )
    return _merge_spans_by_text(spans)


def _merge_spans_by_text(spans: DataFrame) -> DataFrame:
    by_text = spans.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    return by_text.withColumn("spans", merged(F.col("spans")))


def _repeated_runs(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Find the end offset (`reach`) of the repeat that starts at each duplicate phrase.

    `last_start` is capped at the last window whose complete phrases all lie in that repeat.
    `reach_before` is the end offset of the repeat that starts at the previous cut point.
    """
    n_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    phrases = find_duplicate_entries(
        texts.select("text_id", "text"),
        parser.phrases,
        _PHRASE_COLUMNS,
        key=["symbol"],
        expected=2 * n_bytes // parser.gap,
    )
    # Gaps and islands: phrases preceded by the same number of dropped phrases form one sequence.
    text_window = Window.partitionBy("text_id").orderBy("number")
    sequence_window = Window.partitionBy("text_id", "strand").orderBy("number")
    phrases = phrases.withColumn(
        "strand", F.col("number") + 1 - F.row_number().over(text_window)
    )
    phrases = materialize(
        phrases.withColumn("at", F.row_number().over(sequence_window) - 1)
    )

    repeat_lengths = longest_repeats(phrases.select(*POSITION_KEY, "symbol"), DEPTH)
    fields = F.struct(
        "number", "shared", *(name for name in _PHRASE_COLUMNS if name != "number")
    )
    by_text = phrases.join(repeat_lengths, POSITION_KEY).groupBy("text_id")
    by_text = by_text.agg(F.sort_array(F.collect_list(fields)).alias("phrases"))

    def build_run(phrase: Column, index: Column) -> Column:
        def get_last_phrase(start_index: Column) -> Column:
            return F.get(
                "phrases", start_index + F.get("phrases", start_index).shared - 1
            )

        max_start = F.when(
            phrase.shared < DEPTH, get_last_phrase(index).next_stop - parser.length - 1
        )
        return F.struct(
            *(phrase[name].alias(name) for name in ("symbol", "cut", "first_start")),
            F.least(phrase.last_start, max_start).alias("last_start"),
            get_last_phrase(index).stop.alias("reach"),
            F.coalesce(get_last_phrase(index - 1).stop, F.lit(0)).alias("reach_before"),
        )

    return by_text.select("text_id", F.inline(F.transform("phrases", build_run)))


def _repeated_edges(
    texts: DataFrame, runs: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Return spans (`text_id`, `start`, `stop`) of repeated windows not resolved by any run.

    An unresolved window can only match a window with the same first phrase, resolved or not.
    """
    candidates = runs.where("first_start <= last_start")
    unresolved = candidates.where(
        F.col("last_start") + parser.length > F.col("reach_before")
    )
    edges = lookup(
        candidates, unresolved.select("symbol").distinct(), "symbol", "left_semi"
    )
    starts = texts.select("text_id", F.inline("bare"))
    starts = starts.union(edges.selectExpr("text_id", "first_start", "last_start + 1"))
    starts = _merge_spans_by_text(starts).toDF("text_id", "starts")
    texts_to_scan = materialize(
        lookup(texts.select("text_id", "text"), starts, "text_id")
    )
    n_windows = (
        texts_to_scan.agg(F.sum(total_span_length(F.col("starts")))).first()[0] or 0
    )
    key = ["content", "check"]
    windows = find_duplicate_entries(
        texts_to_scan, parser.windows, _WINDOW_COLUMNS, key, n_windows
    )
    # Windows that start less than one window length apart overlap, so each span is contiguous.
    spans = windows.groupBy("text_id", F.expr(f"start DIV {parser.length}"))
    spans = spans.agg(
        F.min("start").alias("start"), (F.max("start") + parser.length).alias("stop")
    )
    return spans.select("text_id", "start", "stop")
