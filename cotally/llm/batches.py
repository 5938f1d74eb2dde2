"""Wrap array functions as Arrow UDFs, limiting the amount of text processed per call."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cotally.llm.arrays import lengths_to_offsets, run_start_mask
from cotally.llm.workers import prepare_workers

# A slice's intermediate arrays use tens of times this much memory.
SLICE_BYTES = 2 * 2**20


def to_utf8_bytes(text: Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices. Each may exceed `limit` by less than the size of its last row."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    for start, stop in pairwise([*starts.tolist(), len(sizes)]):
        yield slice(start, stop)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of about `limit` bytes, releasing unused Arrow memory after each."""
    for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), limit):
        yield row_slice
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of whole texts as UTF-8 bytes, returning a column of `return_type`."""
    prepare_workers()

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, limit):
                yield func(texts[row_slice])

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from evaluating
    # it a second time for a filter on its result.
    return map_batches.asNondeterministic()(to_utf8_bytes(text))
