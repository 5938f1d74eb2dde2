"""Kernels for the tiles and vector home partitions of a `TiledMatrix`; see `cotally.plans.grid`.

Ids are always sorted, so a retried task assigns them the same indices.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cotally.kernels.arrays import encode
from cotally.kernels.packs import unpack_shuffled_rows, pack_rows, unpack_rows

CELLS_PER_STEP = 8_192
IDS_PER_PACK = 10_000


def group_by_home_partition(
    ids: pa.Array, n_homes: int
) -> tuple[np.ndarray, dict[int, slice]]:
    """Return the indices that sort ids by home partition, and each partition's slice of them."""
    keys = ids.cast(pa.binary()) if pa.types.is_string(ids.type) else ids
    homes = (
        pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False)
        % n_homes
    )
    order = np.argsort(homes, kind="stable")
    bounds = pairwise(np.searchsorted(homes[order], np.arange(n_homes + 1)))
    return order, {
        home: slice(low, high) for home, (low, high) in enumerate(bounds) if low < high
    }


def assemble(
    number: int, packs: Iterator[tuple], symmetric: bool, n_homes: int
) -> Iterator[tuple]:
    """Build a tile: each side's ids and home partition slices, plus cell indices and values."""
    if not (packs := [pack for _, pack in packs]):
        return
    rows, columns, values = (
        unpack_shuffled_rows(packs).select(["row", "column", "value"]).columns
    )
    ids, slices = [], []
    for side in (
        [pa.chunked_array(rows.chunks + columns.chunks)]
        if symmetric
        else (rows, columns)
    ):
        distinct_ids = pc.unique(side).sort()
        order, home_slices = group_by_home_partition(distinct_ids, n_homes)
        ids.append(distinct_ids.take(order))
        slices.append(home_slices)
    rows = pc.index_in(rows, ids[0]).to_numpy()
    columns = pc.index_in(columns, ids[-1]).to_numpy()
    del packs, side
    pa.default_memory_pool().release_unused()
    cells, cell_idx = np.unique(
        rows.astype(np.int64) << 32 | columns, return_inverse=True
    )
    yield number, (ids, slices, cells, np.bincount(cell_idx, values.to_numpy()))


def requests(numbered_tile: tuple) -> Iterator[tuple]:
    """Yield the ids that a tile requests from each home partition."""
    tile_id, (ids, slices, *_) = numbered_tile
    for side, home_slices in enumerate(slices):
        for home, id_slice in home_slices.items():
            yield home, (
                side,
                tile_id,
                pack_rows(pa.table({"id": ids[side][id_slice]})),
            )


def register(home: int, asked: Iterator[tuple]) -> Iterator[tuple]:
    """Build a home partition's routing table: per side, its ids and the indices each tile needs."""
    requested_ids = defaultdict(dict)
    routing_table = {}
    for _, (side, tile_id, pack) in asked:
        requested_ids[side][tile_id] = unpack_rows([pack])
    for side, by_tile in requested_ids.items():
        ids, idx = encode(pa.concat_tables(by_tile.values())["id"])
        ends = np.cumsum([len(request) for request in by_tile.values()])
        routing_table[side] = ids, dict(
            zip(by_tile, np.split(idx, ends[:-1]), strict=True)
        )
    yield home, routing_table


def send_home(pack: bytes, n_homes: int) -> Iterator[tuple]:
    """Deserialize (`id`, `vector`) rows and split them by home partition."""
    rows = unpack_shuffled_rows([pack]).combine_chunks()
    order, home_slices = group_by_home_partition(rows["id"].chunk(0), n_homes)
    return (
        (home, rows.take(order[id_slice])) for home, id_slice in home_slices.items()
    )


def settle(arrivals: Iterator[tuple], side: int) -> Iterator[tuple]:
    """Build a partition's vector block from its routing table followed by (`id`, `vector`) rows."""
    (_, routing_table), *chunks = arrivals
    if side in routing_table:
        rows = pa.concat_tables(chunk for _, chunk in chunks)
        ids, routes = routing_table[side]
        vectors = rows["vector"].take(pc.index_in(ids, rows["id"])).combine_chunks()
        yield side, ids, routes, vectors.flatten().to_numpy().reshape(len(ids), -1)


def route_vectors_to_tiles(block: tuple, home: int) -> Iterator[tuple]:
    """Select the vectors that each tile needs from a block, keyed by tile id."""
    side, _, routes, vectors = block
    return ((tile_id, (side, home, vectors[idx])) for tile_id, idx in routes.items())


def sum_tile(arrivals: Iterator[tuple], terms: Callable) -> Iterator[tuple]:
    """Yield partial sums of `terms` per home partition, given a tile followed by its vectors."""
    if not (numbered_tile := next(arrivals, None)):
        return
    tile_id, (ids, slices, cells, values) = numbered_tile
    vectors, sums, sides = {}, {}, (0, len(ids) - 1)
    for _, (side, home, home_vectors) in arrivals:
        if side not in vectors:
            vectors[side] = np.empty((len(ids[side]), home_vectors.shape[1]))
        vectors[side][slices[side][home]] = home_vectors
    for start in range(0, len(cells), CELLS_PER_STEP):
        chunk = slice(start, start + CELLS_PER_STEP)
        coords = cells[chunk] >> 32, cells[chunk] & 0xFFFFFFFF
        inputs = (
            vectors[side].take(idx, axis=0)
            for side, idx in zip(sides, coords)
            if vectors
        )
        for side, idx, contribs in zip(
            sides, coords, terms(values[chunk, None], *inputs), strict=True
        ):
            width = contribs.shape[1]
            if side not in sums:
                sums[side] = np.zeros((len(ids[side]), width))
            flat_idx = idx[:, None] * width + np.arange(width)
            np.add.at(sums[side].ravel(), flat_idx.ravel(), contribs.ravel())
    for side, side_sums in sums.items():
        for home, id_slice in slices[side].items():
            yield home, (side, tile_id, side_sums[id_slice])


def sum_home(arrivals: Iterator[tuple]) -> Iterator[tuple]:
    """Build a partition's vector blocks from its routing table followed by tiles' partial sums."""
    (_, routing_table), sums = next(arrivals), {}
    for _, (side, tile_id, partial_sums) in arrivals:
        ids, routes = routing_table[side]
        if side not in sums:
            sums[side] = np.zeros((len(ids), partial_sums.shape[1]))
        sums[side][routes[tile_id]] += partial_sums
    return ((side, *routing_table[side], side_sums) for side, side_sums in sums.items())


def as_packs(block: tuple) -> Iterator[tuple[bytes]]:
    """Serialize a vector block into chunks of (`id`, `vector`) rows."""
    _, ids, _, vectors = block
    for start in range(0, len(ids), IDS_PER_PACK):
        chunk = vectors[start : start + IDS_PER_PACK]
        offsets = np.arange(len(chunk) + 1, dtype=np.int32) * chunk.shape[1]
        list_array = pa.ListArray.from_arrays(offsets, chunk.ravel())
        yield (
            pack_rows(
                pa.table({"id": ids[start : start + len(chunk)], "vector": list_array})
            ),
        )


def as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the binary `pack` column into record batches."""
    for pack in (pack for batch in batches for pack in batch["pack"]):
        yield from unpack_rows([pack.as_buffer()]).to_batches()
