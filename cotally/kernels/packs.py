"""Serialize batches of rows into compressed binary values (packs) to reduce shuffle size."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from cotally.kernels.arrays import run_starts

BATCHES_PER_SCATTER = 50


def pack_rows(rows: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize rows to a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(packs: Iterable[bytes | pa.Buffer]) -> pa.Table:
    """Deserialize one or more packs into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(pack, options=options).read_all() for pack in packs
    )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers by byte position, omitting positions that are always zero."""
    bits = np.ascontiguousarray(numbers).view(np.uint64)
    used_positions = np.flatnonzero(
        np.bitwise_or.reduce(bits, initial=1, keepdims=True).view(np.uint8)
    )
    return pack_rows(
        pa.record_batch(
            {str(pos): bits.view(np.uint8)[pos::8].copy() for pos in used_positions}
        )
    )


def unpack_numbers(pack: bytes | pa.Buffer, dtype: np.dtype | type) -> np.ndarray:
    """Deserialize the output of `pack_numbers` into an array of `dtype`."""
    byte_columns = unpack_rows([pack])
    data = np.zeros(8 * len(byte_columns), np.uint8)
    for pos in byte_columns.column_names:
        data[int(pos) :: 8] = byte_columns[pos].to_numpy()
    return data.view(dtype)


def sum_by_key(rows: pa.Table, amounts: list[str]) -> pa.Table:
    """Sum the `amounts` columns, grouping by all other columns."""
    keys = [name for name in rows.column_names if name not in amounts]
    sums = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in amounts]
    )
    return sums.rename_columns({f"{name}_sum": name for name in amounts})


def deal(
    batches: Iterator[pa.RecordBatch], amounts: list[str]
) -> Iterator[pa.RecordBatch]:
    """Pack rows by partition, yielding `part` and `pack`. Any `amounts` are summed by key first."""
    while chunk := list(islice(batches, BATCHES_PER_SCATTER)):
        rows = pa.Table.from_batches(chunk)
        rows = (
            (sum_by_key(rows, amounts) if amounts else rows)
            .combine_chunks()
            .sort_by("part")
        )
        partition_ids, rows = rows["part"].to_numpy(), rows.drop_columns("part")
        starts = run_starts(partition_ids)
        packs = [
            pack_rows(_dictionary_encode(rows[start:end]))
            for start, end in pairwise([*starts, len(rows)])
        ]
        yield pa.record_batch({"part": partition_ids[starts], "pack": packs})
    pa.default_memory_pool().release_unused()


def unpack_shuffled_rows(packs: Iterable[bytes | pa.Buffer]) -> pa.Table:
    """Deserialize one or more packs from `deal` and decode their dictionary columns."""
    rows = unpack_rows(packs)
    dtypes = (
        dtype.value_type if pa.types.is_dictionary(dtype) else dtype
        for dtype in rows.schema.types
    )
    return rows.cast(pa.schema(list(zip(rows.column_names, dtypes, strict=True))))


def _dictionary_encode(rows: pa.Table) -> pa.Table:
    """Dictionary-encode string columns, because the offsets of many short strings compress poorly."""
    encoded = [
        column.dictionary_encode() if column.type == pa.string() else column
        for column in rows.columns
    ]
    return pa.table(encoded, rows.column_names)
