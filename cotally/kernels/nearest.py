"""Nearest-neighbour search between blocks of word vectors; see `cotally.models.embeddings`."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from cotally.kernels.arrays import top_n_per_row, top_n_per_group, encode

# Words per strip, chosen so that their dot products with a block fit in the CPU cache.
STRIP_WORDS = 32


def nearest_in_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top k neighbours of each `word`, ranked by the dot product of their `factors`.

    Each tile holds a query block's id, the query block and one candidate block, both sorted by
    word. Only the best matches so far are retained between tiles of the same query block.
    """
    tiles = (tile for batch in batches for tile in zip(*batch.columns))
    for _, block_tiles in groupby(tiles, key=lambda tile: tile[0].as_py()):
        matches, thresholds = [], None
        for _, query_block, candidate_block in block_tiles:
            matches.append(
                _nearest_in_tile(
                    query_block.values, candidate_block.values, k, thresholds
                )
            )
            if sum(map(len, matches)) > 1.5 * k * len(query_block):
                matches = [_merge_top_k(matches, k)]
                if len(matches[0]) == k * len(query_block):
                    thresholds = matches[0]["similarity"].to_numpy()[k - 1 :: k, None]
        yield _merge_top_k(matches, k).drop_columns("row")


def _nearest_in_tile(
    query_block: pa.StructArray,
    candidate_block: pa.StructArray,
    k: int,
    thresholds: np.ndarray | None,
) -> pa.RecordBatch:
    words = query_block.field("word")
    candidates = candidate_block.field("word")
    vectors = _to_factor_matrix(query_block)
    candidate_vectors = _to_factor_matrix(candidate_block).T.copy()
    matches = []
    is_same_block = words.equals(candidates)
    for start in range(0, len(words), STRIP_WORDS):
        strip = slice(start, start + STRIP_WORDS)
        products = vectors[strip] @ candidate_vectors
        if is_same_block:
            np.fill_diagonal(products[:, strip], -np.inf)
        rows, columns = _select_top_k_candidates(
            products, k, None if thresholds is None else thresholds[strip]
        )
        matches.append((rows + start, columns, products[rows, columns]))
    rows, columns, similarities = map(np.concatenate, zip(*matches, strict=True))
    pairs = {
        "row": rows,
        "word": words.take(rows),
        "neighbour": candidates.take(columns),
    }
    return pa.record_batch(pairs | {"similarity": similarities})


def _select_top_k_candidates(
    products: np.ndarray, k: int, thresholds: np.ndarray | None
) -> tuple:
    """Return the rows and columns of top-k candidates, pruned by each row's k-th best score so far."""
    if thresholds is not None:
        candidate_indices = np.flatnonzero(products >= thresholds)
        if len(candidate_indices) <= 2 * k * len(products):
            return np.divmod(candidate_indices, products.shape[1])
    return top_n_per_row(products, k, -np.inf)[:2]


def _merge_top_k(matches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    pairs = pa.concat_batches(matches)
    rows = pairs["row"].to_numpy()
    similarities = pairs["similarity"].to_numpy()
    top_indices, _ = top_n_per_group(
        rows, similarities, encode(pairs["neighbour"])[1], k
    )
    return pairs.take(top_indices)


def _to_factor_matrix(block: pa.StructArray) -> np.ndarray:
    return block.field("factors").flatten().to_numpy().reshape(len(block), -1)
