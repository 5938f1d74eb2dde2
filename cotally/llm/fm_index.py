"""An FM-index (Ferragina and Manzini, 2000) for batched pattern search within one shard."""

import numpy as np

from cotally.llm.arrays import lengths_to_offsets, run_start_mask

SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence whose last symbol is unique.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks, step = symbols.astype(np.int64), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + step, mode="clip")
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        step = 2 * step
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._n_zeros = len(bits) - self._before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the bits at the given indices."""
        return (
            self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def ones_before(self, indices: np.ndarray) -> np.ndarray:
        """Count the ones before each index."""
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )

    def sorted_place(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each (index, bit) pair to its index after a stable partition with zeros first."""
        ones = self.ones_before(indices)
        return np.where(bits, self._n_zeros + ones, indices - ones)


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (Claude and Navarro, 2012).

    Levels run from the lowest bit to the highest, so the leaves are sorted by symbol. A traversal
    returns the number of smaller symbols plus the symbol's rank, which is one LF-mapping step.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus the equal symbols before each index."""
        for level, bit_vector in enumerate(self._levels):
            indices = bit_vector.sorted_place(indices, symbols >> level & 1)
        return indices

    def own_rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the `rank` of the symbol stored at each index."""
        for bit_vector in self._levels:
            indices = bit_vector.sorted_place(indices, bit_vector.at(indices))
        return indices


class FmIndex:
    """A sequence's Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array.

    Symbols are non-negative integers, and the last symbol must be unique.
    """

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search.

        Pattern i is the first `lengths[i]` symbols of row i, which must all occur in the sequence.
        """
        bounds = np.tile([[0], [self._size]], len(patterns))
        for column in reversed(range(patterns.shape[1])):
            active = np.flatnonzero((column < lengths) & (bounds[0] < bounds[1]))
            bounds[:, active] = self._preceding.rank(
                patterns[active, column], bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to sequence positions by stepping back to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            done = self._sampled.at(rows)
            positions[pending[done]] = (
                self._samples[self._sampled.ones_before(rows[done])] + steps
            )
            pending = pending[~done]
            rows = self._preceding.own_rank(rows[~done])
        return positions
