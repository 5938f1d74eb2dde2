"""Small array helpers shared by the kernels."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode(ids: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ids, returning the distinct ids in Spark's sort order and the indices."""
    distinct_ids = pc.unique(ids).sort()
    return distinct_ids, pc.index_in(ids, distinct_ids).to_numpy()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def top_n_per_group(
    group: np.ndarray, score: np.ndarray, tie_break: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the top n scores in each group."""
    order = np.lexsort((tie_break, -score, group))
    group_start = np.searchsorted(group[order], group[order])
    rank = np.arange(1, len(order) + 1) - group_start
    return order[rank <= n], rank[rank <= n].astype(np.int32)


def top_n_per_row(scores: np.ndarray, n: int, floor: float) -> tuple[np.ndarray, ...]:
    """Return (row, column, rank) of each row's top n cells above `floor`, ties broken by column."""
    nth = max(scores.shape[1] - n, 0)
    threshold = np.maximum(
        np.partition(scores, nth)[:, [nth]], np.nextafter(floor, np.inf)
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= threshold), scores.shape[1])
    top_idx, rank = top_n_per_group(rows, scores[rows, columns], columns, n)
    return rows[top_idx], columns[top_idx], rank
