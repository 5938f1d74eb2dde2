"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for the shingle sets of texts.

Two sets that meet the similarity threshold differ in at most k shingles. The shingle domain is
partitioned into more than k / 2 parts, so some part contains at most one difference. Each part is
split into three cells, and every subset of two cells gives a signature: the hash of the set's
shingles in them. The subset that excludes the difference is the same for both sets, so there are
no false negatives.

The number of parts depends on the size band. A pair is matched in the band of its smaller set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cotally.llm.arrays import (
    binaries,
    distinct_per_row,
    lists,
    mix64,
    row_indices_to_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_array,
    row_sums,
)
from cotally.llm.batches import text_slices
from cotally.llm.sieve import Entries
from cotally.llm.words import WHITE_SPACE, split_words

CELLS_PER_PART = 3
CELLS_PER_SIGNATURE = 2

# Multiplier on the number of parts needed to avoid false negatives. The extra parts let a set drop
# its most frequent signatures, such as those that come entirely from boilerplate.
SPARE_FACTOR = 1.4

_SUBSETS = np.array(list(combinations(range(CELLS_PER_PART), CELLS_PER_SIGNATURE)))
# Entry j is the minimum number of differing shingles needed to change j signatures of one part.
_DIFFERENCES = np.searchsorted(
    [
        len(_SUBSETS) - comb(n_unchanged, CELLS_PER_SIGNATURE)
        for n_unchanged in range(CELLS_PER_PART, -1, -1)
    ],
    np.arange(len(_SUBSETS) + 1),
)


class _BandEntries(NamedTuple):
    """Parallel arrays with one entry per assignment of a set to a size band."""

    text: np.ndarray
    band: np.ndarray
    n_parts: np.ndarray
    max_differences: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for shingles of `shingle_words` and a Jaccard threshold of `percent`."""

    shingle_words: int
    percent: int

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
        words = split_words(texts, WHITE_SPACE)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        # Pad after each text so that the single shingle of a short text ends in zeros.
        text_starts = words.offsets[:-1] + self.shingle_words * np.arange(len(texts))
        padded = np.zeros(len(words.codes) + self.shingle_words * len(texts), np.uint64)
        padded[concat_ranges(text_starts, words.counts)] = words.hashed()
        hashes = padded
        for shift in range(1, self.shingle_words):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + padded[shift:]
        shingles, _, offsets = distinct_per_row(
            mix64(hashes[concat_ranges(text_starts, counts)]),
            lengths_to_offsets(counts),
        )
        return shingles, offsets

    def profile(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_shingles` and `min_shared`, the fewest signatures a match shares."""
        sizes = np.diff(self.shingles(texts)[1])
        entries = self._entrants(sizes)
        min_shared = np.full(len(texts), np.iinfo(np.int64).max)
        band_min_shared = _DIFFERENCES[-1] * entries.n_parts - entries.max_differences
        np.minimum.at(min_shared, entries.text, band_min_shared)
        return to_struct_array(n_shingles=sizes, min_shared=min_shared)

    def postings(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        """Yield a (`signature`, `text_id`) posting for every signature of every text."""
        for rows in text_slices(batch["text"]):
            entries, signatures = self._signatures(*self.shingles(batch["text"][rows]))
            ids = batch["text_id"][rows].to_numpy()[entries.text]
            ids = np.repeat(ids, len(_SUBSETS) * entries.n_parts)
            yield {"signature": signatures.ravel(), "text_id": ids}

    def rarest(
        self, texts: pa.Table, signature_counts: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Yield the `shingles`, prefix-filtered `signatures` and `oddness` of each `text_id`.

        `signature_counts` has the `frequency` of each non-unique `signature` of these texts.
        Signatures are sorted rarest first. All those before the first one shared with a match must
        have been changed by differing shingles, so once that would take too many differences, the
        rest can be dropped. `oddness` is the mean inverse frequency of a text's signatures.
        """
        frequency_lookup = pd.Series(
            signature_counts["frequency"].to_numpy(),
            signature_counts["signature"].to_numpy(),
        )
        slices = (
            chunk[rows]
            for chunk in texts.to_batches()
            for rows in text_slices(chunk["text"])
        )
        for batch in slices:
            shingles, offsets = self.shingles(batch["text"])
            entries, signatures = self._signatures(shingles, offsets)
            frequency = frequency_lookup.reindex(
                signatures.ravel(), fill_value=1
            ).to_numpy()

            entry_offsets = len(_SUBSETS) * lengths_to_offsets(entries.n_parts)
            entry_idx = offsets_to_row_indices(entry_offsets)
            order = np.lexsort((signatures.ravel(), frequency, entry_idx))
            rank_in_part = (
                np.argsort(order).reshape(signatures.shape).argsort().argsort()
            )
            cumulative_costs = lengths_to_offsets(
                np.diff(_DIFFERENCES)[rank_in_part.ravel()[order]]
            )
            prefix_costs = (
                cumulative_costs[:-1] - cumulative_costs[entry_offsets[entry_idx]]
            )
            selected = order[
                (prefix_costs <= entries.max_differences[entry_idx])
                & (frequency[order] > 1)
            ]

            text_idx, n_texts = entries.text[entry_idx], len(offsets) - 1
            text_offsets, selected_offsets = (
                row_indices_to_offsets(idx, n_texts)
                for idx in (text_idx, text_idx[selected])
            )
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"],
                    "shingles": binaries(shingles, offsets),
                    "signatures": lists(signatures.flat[selected], selected_offsets),
                    "oddness": row_sums(1 / frequency, text_offsets, float)
                    / np.diff(text_offsets),
                }
            )

    def _entrants(self, sizes: np.ndarray) -> _BandEntries:
        """Assign each set to its size band, and to the one below if a match can be that small."""
        band_limits = [1]
        while band_limits[-1] < sizes.max(initial=1):
            band_limits.append(ceil(band_limits[-1] * max(1.5, 100 / self.percent)))
        own_band, lowest_band = np.searchsorted(
            band_limits, [sizes, -(-sizes * self.percent // 100)]
        )
        n_bands = np.where(sizes > 0, own_band - lowest_band + 1, 0)
        text_idx = offsets_to_row_indices(lengths_to_offsets(n_bands))
        band = concat_ranges(lowest_band, n_bands)
        max_size = np.array(band_limits)[band]
        n_parts = np.ceil(
            SPARE_FACTOR * (self._differences(max_size) + 1) / _DIFFERENCES[-1]
        )
        max_differences = self._differences(np.minimum(sizes[text_idx], max_size))
        return _BandEntries(text_idx, band, n_parts.astype(np.int64), max_differences)

    def _differences(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given the smaller size."""
        return smaller_size * (100 - self.percent) // self.percent

    def _signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[_BandEntries, np.ndarray]:
        """Return the band entries and a row of signatures for each of their parts."""
        entries = self._entrants(np.diff(offsets))
        sizes = np.diff(offsets)[entries.text]
        n_cells = CELLS_PER_PART * entries.n_parts
        entry_shingles = shingles[concat_ranges(offsets[entries.text], sizes)]
        cells = (entry_shingles >> 33).astype(np.int64) * np.repeat(
            n_cells, sizes
        ) >> 31
        cells += np.repeat(lengths_to_offsets(n_cells)[:-1], sizes)
        cell_hashes = np.zeros(n_cells.sum(), np.uint64)
        np.add.at(cell_hashes, cells, mix64(entry_shingles))
        part_ids = np.repeat(entries.band, entries.n_parts) << 32 | concat_ranges(
            0, entries.n_parts
        )
        salts = mix64(part_ids[:, None] * len(_SUBSETS) + np.arange(len(_SUBSETS)))
        hashes_by_part = cell_hashes.reshape(-1, CELLS_PER_PART)
        return entries, sum(
            (hashes_by_part[:, cell] for cell in _SUBSETS.T), salts
        ).view(np.int64)
