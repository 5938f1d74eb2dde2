"""Merge the tiles of a band into sorted order, shuffling only a few bytes per cell.

A slab is a range of consecutive rows in a band. Each tile packs its fragment of each slab, storing
the row and column ids once. The band's task then merges the fragments one slab at a time.
"""

from collections.abc import Callable
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotally.kernels.arrays import run_starts
from cotally.kernels.dense import STRIP_CELLS, Batches, Tile
from cotally.kernels.packs import pack_rows, pack_numbers, unpack_rows, unpack_numbers

SCHEMA = "slab int, row_ids binary, column_ids binary, gaps binary, scores binary"


def pack_shares(tile: Tile, keep: Callable[[Tile], Batches], height: int) -> Batches:
    """Pack the sorted cells from `keep` into `SCHEMA` fragments, using slabs of `height` rows."""
    column_ids = pack_rows(pa.table({"id": tile.columns}))
    for cells in filter(len, keep(tile)):
        slabs, rows = np.divmod(pc.index_in(cells["row"], tile.rows).to_numpy(), height)
        columns = pc.index_in(cells["column"], tile.columns).to_numpy()
        positions = rows.astype(np.int64) * len(tile.columns) + columns
        for start, end in pairwise([*run_starts(slabs), len(cells)]):
            row_ids = tile.rows.slice(int(slabs[start]) * height, height)
            yield pa.record_batch(
                {
                    "slab": slabs[start : start + 1],
                    "row_ids": [pack_rows(pa.table({"id": row_ids}))],
                    "column_ids": [column_ids],
                    "gaps": [pack_numbers(np.diff(positions[start:end], prepend=0))],
                    "scores": [pack_numbers(cells["score"][start:end].to_numpy())],
                }
            )


def merge_shares(batches: Batches) -> Batches:
    """Merge fragments already sorted by `slab` into sorted cells: `row`, `column`, `score`."""
    records = (fragment for batch in batches for fragment in batch.to_pylist())
    for _, slab in groupby(records, itemgetter("slab")):
        fragments = list(slab)
        row_ids = _ids(fragments[0]["row_ids"])
        stripes = [_ids(fragment["column_ids"]) for fragment in fragments]
        column_ids = pa.chunked_array(stripes).unique().sort()
        scores = np.zeros(len(row_ids) * len(column_ids))
        has_score = np.zeros(len(scores), bool)
        for fragment, stripe in zip(fragments, stripes, strict=True):
            positions = unpack_numbers(fragment["gaps"], np.int64).cumsum()
            rows, columns = np.divmod(positions, len(stripe))
            indices = (
                rows * len(column_ids)
                + pc.index_in(stripe, column_ids).to_numpy()[columns]
            )
            scores[indices], has_score[indices] = (
                unpack_numbers(fragment["scores"], np.float64),
                True,
            )
        positions = np.flatnonzero(has_score)
        for start in range(0, len(positions), STRIP_CELLS):
            indices = positions[start : start + STRIP_CELLS]
            rows, columns = np.divmod(indices, len(column_ids))
            ids = {"row": row_ids.take(rows), "column": column_ids.take(columns)}
            yield pa.record_batch(ids | {"score": scores[indices]})


def _ids(pack: bytes) -> pa.Array:
    return unpack_rows([pack])["id"].combine_chunks()
