"""Detect benchmark contamination in training documents using a per-shard FM-index.

Each task indexes the words of a few megabytes of whole documents at a time and searches the index
for all benchmark windows (word n-grams). The corpus is never shuffled. The benchmark is split into
blocks based on its size in bytes; each block is broadcast and requires one pass over the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.arrays import (
    distinct,
    lists,
    row_indices_to_offsets,
    concat_ranges,
    to_struct_array,
)
from cotally.llm.batches import map_texts, to_utf8_bytes
from cotally.llm.fm_index import FmIndex
from cotally.llm.spans import total_span_length, merged, remove_spans
from cotally.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    lookup_word_codes,
    split_words,
)
from cotally.plans.partitions import hash_bucket
from cotally.plans.scratch import LoopState

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 4 * 2**20

_SPANS = "array<struct<start: int, stop: int>>"
_HITS = f"n_words long, word_spans {_SPANS}, byte_spans {_SPANS}, items array<string>"


@dataclass(frozen=True)
class Windows:
    """Distinct word n-grams of a benchmark block, stored as rows of word codes padded with -1."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "Windows":
        """Build the windows and a window-to-items index from a table of `item_id` and `text`."""
        words = split_words(block["text"].combine_chunks(), NOT_ALPHANUMERIC)
        widths = np.minimum(words.counts, width)
        n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
        item_idx = np.repeat(np.arange(len(block)), n_windows)
        word_positions = concat_ranges(words.offsets[:-1], n_windows)[
            :, None
        ] + np.arange(width)
        codes = words.codes.take(word_positions, mode="clip")
        codes[np.arange(width) >= widths[item_idx, None]] = -1
        codes, window_idx = np.unique(codes, axis=0, return_inverse=True)
        return cls(
            words.vocabulary,
            codes,
            (codes >= 0).sum(axis=1),
            block["item_id"].combine_chunks(),
            item_idx[np.argsort(window_idx)],
            row_indices_to_offsets(window_idx, len(codes)),
        )

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word position and window index of each match in a shard, in order."""
        # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
        sentinels = np.arange(len(words.counts))
        index = FmIndex(
            np.insert(words.codes + len(sentinels), words.offsets[1:], sentinels)
        )
        shard_codes = np.append(
            lookup_word_codes(self.vocabulary, words.vocabulary), np.int32(0)
        )
        candidates = np.flatnonzero((shard_codes >= 0)[self.codes].all(axis=1))
        patterns = shard_codes[self.codes[candidates]] + len(sentinels)
        start_rows, counts = index.search(patterns, self.lengths[candidates])
        positions = index.locate(concat_ranges(start_rows, counts))
        word_positions = positions - np.searchsorted(
            words.offsets[1:] + sentinels, positions
        )
        order = np.argsort(word_positions)
        return word_positions[order], np.repeat(candidates, counts)[order]

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return the word count, merged match spans and matched item ids for each text."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        positions, window_idx = self.occurrences(words)
        max_stops = np.maximum.accumulate(positions + self.lengths[window_idx])
        is_span_start = positions >= np.append(0, max_stops)[:-1]
        starts = positions[is_span_start]
        stops = max_stops[np.roll(is_span_start, -1)]
        text_idx = words.text_of(starts)
        span_offsets = row_indices_to_offsets(text_idx, len(texts))
        base = words.offsets[text_idx]
        byte_spans = to_struct_array(
            start=words.starts[starts], stop=words.stops[stops - 1]
        )
        return to_struct_array(
            n_words=words.counts,
            word_spans=lists(
                to_struct_array(start=starts - base, stop=stops - base), span_offsets
            ),
            byte_spans=lists(byte_spans, span_offsets),
            items=self._items(words.text_of(positions), window_idx, len(texts)),
        )

    def _items(self, text: np.ndarray, window: np.ndarray, n_texts: int) -> pa.Array:
        text, window = np.divmod(distinct(text << 32 | window), 2**32)
        counts = self.item_offsets[window + 1] - self.item_offsets[window]
        item_idx = self.items[concat_ranges(self.item_offsets[window], counts)]
        text, item_idx = np.divmod(
            distinct(np.repeat(text, counts) << 32 | item_idx), 2**32
        )
        return lists(
            self.item_ids.take(item_idx), row_indices_to_offsets(text, n_texts)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with a `benchmark` DataFrame of `item_id` and `text`.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A
    window is `window` consecutive words of an item, or the whole item if it is shorter.

    Returns `doc_id` and the following columns:

    - `n_words`: the total word count;
    - `n_hit`: the number of words covered by at least one matching window;
    - `contaminated`: whether `n_hit` is nonzero and at least `percent`% of `n_words`;
    - `items`: the distinct ids of the matched items, as sorted strings;
    - `word_spans` and `byte_spans`: the merged match spans;
    - `clean_text`: the text with those spans removed.

    A null or empty document or item text has no words and no hits. An item with a null id still
    matches but is omitted from `items`. Benchmark items are deduplicated; documents are not.
    """
    hits_df, hits_col = _with_hits(docs.select("doc_id", "text"), benchmark, window)
    hits = F.col(hits_col)
    return hits_df.select(
        "doc_id",
        hits.n_words.alias("n_words"),
        total_span_length(hits.word_spans).alias("n_hit"),
        _is_contaminated(hits, percent).alias("contaminated"),
        *(hits[name].alias(name) for name in ("items", "word_spans", "byte_spans")),
        remove_spans(to_utf8_bytes(F.col("text")), hits.byte_spans)
        .cast("string")
        .alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    hits_df, hits_col = _with_hits(docs, benchmark, window)
    return hits_df.filter(~_is_contaminated(F.col(hits_col), percent)).drop(hits_col)


def _is_contaminated(hits: Column, percent: int) -> Column:
    n_hit = total_span_length(hits.word_spans)
    return (n_hit > 0) & (100 * n_hit >= percent * hits.n_words)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, str]:
    """Add a column of hits from all blocks; return the DataFrame and the column's unique name."""
    hits_col, block_col = (f"hits_{uuid4().hex}" for _ in range(2))
    loop_state = LoopState(n_docs=F.count("*"))
    for block_idx, windows in enumerate(_iter_benchmark_blocks(benchmark, window)):
        previous = [F.col(hits_col)] if block_idx else []
        docs = loop_state.advance(docs) if block_idx else docs
        docs = docs.withColumn(block_col, _find_hits(docs, windows))
        docs = docs.withColumn(
            hits_col, _merge_hits([F.col(block_col), *previous])
        ).drop(block_col)
    return docs, hits_col


def _iter_benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[Windows]:
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes(F.col("text")).alias("text")
    )
    items = items.distinct()
    item_size = F.length("text") + F.coalesce(F.length("item_id"), F.lit(0))
    n_blocks = ceil(
        (items.agg(F.sum(item_size)).first()[0] or 1) / BENCHMARK_BLOCK_BYTES
    )
    for block in range(n_blocks):
        yield Windows.of(
            items.filter(hash_bucket(items.columns, n_blocks) == block).toArrow(),
            window,
        )


def _find_hits(docs: DataFrame, windows: Windows) -> Column:
    windows_bc = docs.sparkSession.sparkContext.broadcast(windows)
    return map_texts(
        F.col("text"), lambda texts: windows_bc.value.hits(texts), _HITS, SHARD_BYTES
    )


def _merge_hits(parts: list[Column]) -> Column:
    def merge_field(name: str, normalize: Callable[[Column], Column]) -> Column:
        return normalize(F.concat(*(part[name] for part in parts))).alias(name)

    return F.struct(
        parts[0].n_words.alias("n_words"),
        merge_field("word_spans", merged),
        merge_field("byte_spans", merged),
        merge_field(
            "items", lambda ids: F.sort_array(F.array_distinct(F.array_compact(ids)))
        ),
    )
