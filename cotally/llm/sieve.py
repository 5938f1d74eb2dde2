"""Detection of rare duplicate hashes at scale, at roughly the cost of shuffling their raw bytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cotally.llm.arrays import (
    binaries,
    flatten_binary_array,
    mix64,
    row_indices_to_offsets,
    run_start_mask,
)
from cotally.llm.corpus import task_count
from cotally.llm.workers import prepare_workers

# Target number of entries per bucket. Each bucket is processed by one task.
BUCKET_ENTRIES = 1_000_000

_SQL_TYPES = {np.int32: "int", np.int64: "long"}

Entries = dict[str, np.ndarray]


def find_duplicate_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    dtypes: dict[str, type],
    key: Sequence[str],
    expected: int,
) -> DataFrame:
    """Extract entries from batches of `df` and return those whose key is not globally unique.

    `dtypes` maps each column to its NumPy type, and the first key column must be a hash. Entries
    are packed into one row per batch and bucket for the shuffle. The bucket count scales with the
    `expected` number of entries, so the work per task stays constant as the data grows.
    """
    prepare_workers()
    n_buckets = max(task_count(df.sparkSession), ceil(expected / BUCKET_ENTRIES))

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in (
            entries for batch in batches for entries in extract_entries(batch)
        ):
            buckets = assign_buckets(entries[key[0]], n_buckets)
            order = np.argsort(buckets, kind="stable")
            offsets = row_indices_to_offsets(buckets, n_buckets)
            packed_columns = {
                name: binaries(entries[name][order].astype(dtype, copy=False), offsets)
                for name, dtype in dtypes.items()
            }
            packed_columns["bucket"] = np.arange(n_buckets, dtype=np.int32)
            yield pa.record_batch(packed_columns).filter(np.diff(offsets) > 0)

    def select_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if packed_batches := list(batches):
            entries = {
                name: np.concatenate(
                    [flatten_binary_array(batch[name])[0] for batch in packed_batches]
                ).view(dtype)
                for name, dtype in dtypes.items()
            }
            keys = pd.DataFrame({name: entries[name] for name in key}, copy=False)
            is_duplicate = keys.duplicated(keep=False).to_numpy()
            yield pa.record_batch(
                {name: values[is_duplicate] for name, values in entries.items()}
            )

    packed_schema = ", ".join([*(f"{name} binary" for name in dtypes), "bucket int"])
    output_schema = ", ".join(
        f"{name} {_SQL_TYPES[dtype]}" for name, dtype in dtypes.items()
    )
    partitioned = df.mapInArrow(pack_entries, packed_schema).repartitionById(
        n_buckets, "bucket"
    )
    return partitioned.mapInArrow(select_duplicates, output_schema)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign a batch's keys to buckets so that every duplicate is co-located with an equal key.

    A key's unsalted bucket gets at most three of its entries per batch. The rest are known
    duplicates and are salted in pairs, so they are still detected in any bucket. This spreads hot
    keys evenly and avoids skew.
    """
    order = np.argsort(keys)
    partition_keys = keys[order].astype(np.uint64)
    positions = np.arange(len(keys))
    is_first = run_start_mask(partition_keys)
    rank_in_key = positions - np.maximum.accumulate(np.where(is_first, positions, 0))
    # If a key has an odd number of entries, the last one is grouped with the preceding pair.
    pair_ids = (rank_in_key - np.roll(is_first, -1)) // 2
    salted_indices = np.flatnonzero(pair_ids > 0)
    partition_keys[salted_indices] += mix64(
        pair_ids[salted_indices].astype(np.uint64) + partition_keys.sum()
    )
    buckets = np.empty(len(keys), np.uint16 if n_buckets <= 2**16 else np.uint32)
    buckets[order] = partition_keys % n_buckets
    return buckets
