"""Compute the rows of a very sparse matrix product by summing terms; see `cotally.plans.row_sums`.

An entry of the left matrix (`row`, `inner`, `weight`) produces one term per matching cell of the
right matrix (`inner`, `column`, `weight`). Long rows are split into several pieces.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cotally.kernels.arrays import encode, run_starts
from cotally.kernels.packs import (
    unpack_shuffled_rows,
    pack_rows,
    pack_numbers,
    unpack_rows,
    unpack_numbers,
)

Batches = Iterator[pa.RecordBatch]

# Sentinels: the `piece` of an unsplit row, and the `rank` of a partial sum over a single piece.
WHOLE_ROW = -1
UNRANKED = 0


def send_terms(batches: Batches, without: str) -> Batches:
    """Join shuffled entries and cells on `inner` and `tile`, and pack terms by `home` partition.

    Each entry's column ids are delta-encoded. Non-integer ids are dictionary-encoded first, with
    the dictionary stored in `names`.
    """
    packs_by_side = {True: [], False: []}
    for batch in batches:
        for is_left, pack in zip(
            batch["is_left"].to_pylist(), batch["pack"], strict=True
        ):
            packs_by_side[is_left].append(pack.as_buffer())
    if not packs_by_side[True]:
        return
    entries = unpack_shuffled_rows(packs_by_side[True]).combine_chunks().sort_by("home")
    cells, match_starts, lengths = _find_matching_runs(entries, packs_by_side[False])
    partition_ids = entries["home"].to_numpy()
    weights = cells["weight"].to_numpy()
    output_entries = entries.select(["row", "piece", "weight", without])
    output_entries = output_entries.rename_columns(["row", "piece", "weight", "barred"])
    output_entries = output_entries.append_column("n_terms", [lengths.astype(np.int32)])
    dictionary, columns = _encode_ids(cells["column"])

    for start, end in pairwise([*run_starts(partition_ids), len(partition_ids)]):
        sizes = lengths[start:end]
        offsets = sizes.cumsum() - sizes
        indices = np.arange(sizes.sum()) + (match_starts[start:end] - offsets).repeat(
            sizes
        )
        codes, packed_dictionary = columns[indices], None
        if dictionary is not None:
            used_codes, codes = np.unique(codes, return_inverse=True)
            packed_dictionary = pack_rows(
                pa.table({"name": dictionary.take(used_codes)})
            )
        deltas = np.diff(codes, prepend=0)
        offsets = offsets[sizes > 0]
        deltas[offsets] = codes[offsets]
        packs = {
            "entries": pack_rows(output_entries[start:end]),
            "gaps": pack_numbers(deltas),
            "weights": pack_numbers(weights[indices]),
            "names": packed_dictionary,
        }
        packs = {name: pa.array([pack], pa.binary()) for name, pack in packs.items()}
        yield pa.record_batch({"home": partition_ids[start : start + 1]} | packs)
    pa.default_memory_pool().release_unused()


def _find_matching_runs(
    entries: pa.Table, packs: list[pa.Buffer]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the unpacked, sorted cells and the start and length of each entry's matching run."""
    if not packs:
        zeros = np.zeros(len(entries), np.int64)
        return pa.table({"column": zeros[:0], "weight": zeros[:0]}), zeros, zeros
    cells = unpack_shuffled_rows(packs).combine_chunks()
    key_table = pa.concat_tables(
        side.select(["inner", "tile"]) for side in (entries, cells)
    )
    join_keys = (
        encode(key_table["inner"])[1].astype(np.int64) << 32
        | key_table["tile"].to_numpy()
    )
    left_keys = join_keys[: len(entries)]
    right_keys = join_keys[len(entries) :]
    order = np.lexsort((_encode_ids(cells["column"])[1], right_keys))
    starts, ends = (
        np.searchsorted(right_keys[order], left_keys, side)
        for side in ("left", "right")
    )
    return cells.take(order), starts, ends - starts


def _encode_ids(ids: pa.ChunkedArray) -> tuple[pa.Array | None, np.ndarray]:
    """Return a dictionary and order-preserving codes. Integer ids pass through with no dictionary."""
    dictionary, codes = (
        (None, ids.to_numpy()) if pa.types.is_integer(ids.type) else encode(ids)
    )
    return dictionary, codes.astype(np.int64, copy=False)


def _unpack_terms(pack: dict) -> tuple[pa.Table, pa.Array, np.ndarray]:
    """Decode one row from `send_terms` into its entries and their terms' columns and products."""
    entries = unpack_rows([pack["entries"]])
    sizes = entries["n_terms"].to_numpy()
    left_weights = entries["weight"].to_numpy()
    prefix_sums = np.concatenate(([0], unpack_numbers(pack["gaps"], np.int64).cumsum()))
    columns = pa.array(
        prefix_sums[1:] - prefix_sums[sizes.cumsum() - sizes].repeat(sizes)
    )
    if pack["names"]:
        columns = unpack_rows([pack["names"]])["name"].combine_chunks().take(columns)
    products = unpack_numbers(
        pack["weights"], left_weights.dtype
    ) * left_weights.repeat(sizes)
    return entries, columns.cast(entries["barred"].type), products


def sum_terms(batches: Batches, n: int) -> Batches:
    """Sum the terms of one `home` partition, yielding `row`, `column`, `score`, `rank`.

    Unsplit rows keep their top n cells, excluding `barred` columns. Pieces keep all partial sums.
    """
    unpacked = [_unpack_terms(pack) for batch in batches for pack in batch.to_pylist()]
    if not unpacked:
        return
    entries, columns, products = zip(*unpacked, strict=True)
    entries = pa.concat_tables(entries).combine_chunks()
    products = np.concatenate(products)
    id_type = entries["barred"].type
    dictionary, keys = _encode_ids(
        pa.chunked_array([*columns, *entries["barred"].chunks])
    )
    del unpacked, columns
    excluded = keys[len(products) :]
    lengths = entries["n_terms"].to_numpy()
    rows = _encode_ids(entries["row"])[1]
    pieces = entries["piece"].to_numpy()
    order = np.lexsort((pieces, rows))
    ends = lengths.cumsum()

    results = []
    for group in np.split(
        order, np.union1d(run_starts(rows[order]), run_starts(pieces[order]))[1:]
    ):
        sizes = lengths[group]
        indices = np.arange(sizes.sum()) + (ends[group] - sizes.cumsum()).repeat(sizes)
        if not len(indices):
            continue
        indices = indices[keys[indices].argsort(kind="stable")]
        cell_starts = run_starts(keys[indices])
        cells = keys[indices[cell_starts]]
        sums = np.add.reduceat(products[indices], cell_starts)
        if pieces[group[0]] == WHOLE_ROW:
            top_indices = _top_n_indices(
                sums, _non_excluded_indices(cells, excluded[group]), n
            )
            cells = cells[top_indices]
            sums = sums[top_indices]
            ranks = np.arange(1, len(top_indices) + 1)
        else:
            ranks = np.full(len(cells), UNRANKED)
        results.append((group[:1].repeat(len(cells)), cells, sums, ranks))
    if results:
        entry_indices, cells, sums, ranks = map(
            np.concatenate, zip(*results, strict=True)
        )
        columns = (
            pa.array(cells, id_type) if dictionary is None else dictionary.take(cells)
        )
        ids = {
            "row": entries["row"].take(entry_indices).combine_chunks(),
            "column": columns,
        }
        yield pa.record_batch(ids | {"score": sums, "rank": ranks.astype(np.int32)})
    pa.default_memory_pool().release_unused()


def _non_excluded_indices(cells: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Return the indices of the sorted `cells` that are not in `excluded`."""
    positions = np.minimum(cells.searchsorted(excluded), len(cells) - 1)
    is_allowed = np.ones(len(cells), bool)
    is_allowed[positions[cells[positions] == excluded]] = False
    return np.flatnonzero(is_allowed)


def _top_n_indices(values: np.ndarray, indices: np.ndarray, n: int) -> np.ndarray:
    """Return the top n of `indices` by descending value, preserving input order for ties."""
    negated = -values[indices]
    if n < len(indices):
        threshold = np.partition(negated, n)[n]
        candidates = np.flatnonzero(~(negated > threshold))
        indices = indices[candidates]
        negated = negated[candidates]
    return indices[negated.argsort(kind="stable")[:n]]
