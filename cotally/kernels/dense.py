"""Kernels for one tile of a `TiledProduct`: a sparse row band times a dense column stripe."""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotally.kernels.arrays import top_n_per_row, top_n_per_group, encode, run_starts
from cotally.kernels.packs import pack_rows, unpack_rows

Batches = Iterator[pa.RecordBatch]

BATCHES_PER_BLOCK = 20
STRIP_CELLS = 250_000
# Entries processed per row in each step, so memory use does not grow with row length.
ENTRIES_PER_STEP = 16

# Round to extra digits first so floating-point error cannot round equal sums differently at a half.
GUARD_DIGITS = 3


def pack_blocks(batches: Batches) -> Batches:
    """Serialize cells (`stripe`, `inner`, `column`, `weight`) to `stripe` and binary `block` rows.

    Ids are dictionary-encoded, so a block is cheap to replicate to many tasks and to deserialize.
    """
    while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
        cells = pa.concat_batches(chunk).sort_by("stripe")
        for start, end in pairwise(
            [*run_starts(cells["stripe"].to_numpy()), len(cells)]
        ):
            stripe_cells = cells[start:end]
            ids = {
                name: stripe_cells[name].dictionary_encode()
                for name in ("inner", "column")
            }
            block = pack_rows(pa.record_batch(ids | {"weight": stripe_cells["weight"]}))
            yield pa.record_batch(
                {"stripe": stripe_cells["stripe"][:1], "block": [block]}
            )
    pa.default_memory_pool().release_unused()


def _unpack_stripe(payloads: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Deserialize a stripe into its sorted inner keys, sorted column ids and dense matrix.

    Blocks are deserialized one at a time: together they are twice the size of the dense stripe.
    """

    def iter_blocks() -> Batches:
        return (
            block
            for payload in payloads
            for block in unpack_rows([payload.as_buffer()]).to_batches()
        )

    dictionaries = [
        (block["inner"].dictionary, block["column"].dictionary)
        for block in iter_blocks()
    ]
    inner_keys, columns = (
        pa.chunked_array(ids).unique().sort() for ids in zip(*dictionaries)
    )

    def lookup_indices(ids: pa.DictionaryArray, keys: pa.Array) -> np.ndarray:
        return pc.index_in(ids.dictionary, keys).take(ids.indices).to_numpy()

    cells = np.zeros((len(inner_keys), len(columns)))
    for block in iter_blocks():
        idx = lookup_indices(block["inner"], inner_keys), lookup_indices(
            block["column"], columns
        )
        cells[idx] = block["weight"].to_numpy()
    return inner_keys, columns, cells


class Tile:
    """The entries (`row`, `inner`, `weight`) of one band and the serialized blocks of one stripe.

    An entry with a null weight is not part of the matrix. It selects a cell for `chosen_cells`.
    """

    def __init__(self, entries: pa.Table, blocks: pa.Array):
        self.inner_keys, self.columns, self.stripe = _unpack_stripe(blocks)
        self.rows, row = encode(entries["row"])
        inner = pc.index_in(entries["inner"], self.inner_keys).fill_null(-1).to_numpy()
        column = pc.index_in(entries["inner"], self.columns).fill_null(-1).to_numpy()
        weight = entries["weight"].to_numpy()
        order = np.lexsort((inner, row))

        factor_idx = order[(inner[order] >= 0) & ~np.isnan(weight[order])]
        self.inner = inner[factor_idx]
        self.weight = weight[factor_idx]
        self.row_starts = np.searchsorted(
            row[factor_idx], np.arange(len(self.rows) + 1)
        )
        existing = order[column[order] >= 0]
        chosen = existing[np.isnan(weight[existing])]
        self._held = (row[existing], column[existing])
        self.chosen = (row[chosen], column[chosen])

    def strips(
        self, reached_only: bool = False
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the product in chunks of rows, as (row offset, scores, candidate mask).

        Cells outside the mask are set to negative infinity.
        """
        height = max(1, STRIP_CELLS // len(self.columns))
        for offset in range(0, len(self.rows), height):
            starts = self.row_starts[offset : offset + height + 1]
            lengths = np.diff(starts)
            scores = np.zeros((len(lengths), len(self.columns)))
            candidate_mask = np.full(scores.shape, not reached_only)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for start in range(0, length, ENTRIES_PER_STEP):
                    entry_offsets = np.arange(
                        start, min(start + ENTRIES_PER_STEP, length)
                    )
                    idx = starts[rows, None] + entry_offsets
                    terms = self.stripe[self.inner[idx]]
                    # Unlike BLAS, einsum sums every column in the same order, which preserves ties.
                    scores[rows] += np.einsum("ri,rij->rj", self.weight[idx], terms)
                    if reached_only:
                        candidate_mask[rows] |= terms.any(axis=1)
            existing_rows, existing_columns = self._held
            in_strip = slice(
                *np.searchsorted(existing_rows, np.int32([offset, offset + height]))
            )
            candidate_mask[
                existing_rows[in_strip] - offset, existing_columns[in_strip]
            ] = False
            scores[~candidate_mask] = -np.inf
            yield offset, scores, candidate_mask

    def cells(
        self, rows: np.ndarray, columns: np.ndarray, **values: np.ndarray
    ) -> pa.RecordBatch:
        """Build a record batch of product cells, mapping indices back to their original ids."""
        ids = {"row": self.rows.take(rows), "column": self.columns.take(columns)}
        return pa.record_batch(ids | values)


def multiply_tile(batches: Batches, keep: Callable[[Tile], Batches]) -> Batches:
    """Build each tile from the entries in `left` and the blocks in `right`, then apply `keep`."""
    for batch in batches:
        for band, stripe in zip(batch["left"], batch["right"], strict=True):
            entries = pa.Table.from_struct_array(band.values)
            yield from keep(Tile(entries, stripe.values.field("block")))
    pa.default_memory_pool().release_unused()


def every_cell(tile: Tile, reached_only: bool) -> Batches:
    """Yield all candidate cells of the tile, ordered by row and column."""
    for offset, scores, candidate_mask in tile.strips(reached_only):
        rows, columns = np.nonzero(candidate_mask)
        yield tile.cells(rows + offset, columns, score=scores[candidate_mask])


def best_per_row(tile: Tile, n: int, floor: float, decimals: int | None) -> Batches:
    """Yield the top n cells above `floor` per row, compared at `decimals` places if given."""
    for offset, scores, _ in tile.strips():
        if decimals is None:
            rows, columns, rank = top_n_per_row(scores, n, floor)
        else:
            rounded = scores.round(decimals + GUARD_DIGITS).round(decimals)
            rows, columns, rank = top_n_per_row(
                np.where(scores > floor, rounded, -np.inf), n, -np.inf
            )
        yield tile.cells(rows + offset, columns, score=scores[rows, columns], rank=rank)


def best_per_column(tile: Tile, n: int, floor: float) -> Batches:
    """Yield the top n cells above `floor` per column."""
    # Running top n scores for each column, with the minimum first.
    top_scores = np.full((len(tile.columns), n), floor)
    candidates = []
    for offset, scores, _ in tile.strips():
        threshold = top_scores[:, 0]
        top_scores = np.partition(np.hstack((top_scores, scores.T)), -n)[:, -n:]
        rows, columns = np.nonzero((scores > threshold) & (scores >= top_scores[:, 0]))
        candidates.append((rows + offset, columns, scores[rows, columns]))
    rows, columns, score = map(np.concatenate, zip(*candidates, strict=True))
    eligible = np.flatnonzero(score >= top_scores[columns, 0])
    top_idx, rank = top_n_per_group(
        columns[eligible], score[eligible], rows[eligible], n
    )
    selected = eligible[top_idx]
    yield tile.cells(
        rows[selected], columns[selected], score=score[selected], rank=rank
    )


def chosen_cells(tile: Tile) -> Batches:
    """Yield selected cells with at least one term, in the schema of `TiledProduct.chosen_cells`."""
    lengths = np.diff(tile.row_starts)
    rows, columns = (ids[lengths[tile.chosen[0]] > 0] for ids in tile.chosen)
    if not len(rows):
        return
    for start, end in pairwise(
        [*run_starts(lengths[rows].cumsum() // STRIP_CELLS), len(rows)]
    ):
        row, column = rows[start:end], columns[start:end]
        sizes = lengths[row]
        offsets = sizes.cumsum() - sizes
        idx = np.arange(sizes.sum()) + (tile.row_starts[row] - offsets).repeat(sizes)
        factors = tile.stripe[tile.inner[idx], column.repeat(sizes)]
        terms = tile.weight[idx] * factors
        nonzero_mask = factors != 0
        masked_terms = np.where(nonzero_mask, terms, -np.inf)
        top_term = np.maximum.reduceat(masked_terms, offsets)
        top_idx = np.flatnonzero(masked_terms == top_term.repeat(sizes))
        summaries = tile.cells(
            row,
            column,
            score=np.add.reduceat(terms, offsets),
            right_sum=np.add.reduceat(factors, offsets),
            n_terms=np.add.reduceat(nonzero_mask, offsets, dtype=np.int64),
            top_term=top_term,
            top_inner=tile.inner_keys.take(
                tile.inner[idx[top_idx[np.searchsorted(top_idx, offsets)]]]
            ),
        )
        yield summaries.filter(pc.greater(summaries["n_terms"], 0))
