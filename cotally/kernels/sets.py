"""Nearest-neighbour search within one block of sets; see `cotally.operators.similarity`."""

import numpy as np
import pyarrow as pa

from cotally.kernels.arrays import top_n_per_row, encode

MEMBERS_PER_SLAB = 1024


def nearest_sets(members: pa.Table, n: int) -> pa.Table:
    """Find the top n neighbours of each `owner` by Jaccard similarity of their `member` sets.

    Returns `owner`, `neighbour`, `similarity`. The block must hold a bounded number of owners.
    """
    owners, owner_codes = encode(members["owner"])
    member_codes = encode(members["member"])[1]
    set_sizes = np.bincount(owner_codes)
    is_shared = np.bincount(member_codes)[member_codes] > 1
    owner_codes = owner_codes[is_shared]
    member_codes = np.unique(member_codes[is_shared], return_inverse=True)[1]

    intersection_sizes = np.zeros((len(owners), len(owners)))
    slabs, positions = np.divmod(member_codes, MEMBERS_PER_SLAB)
    for slab in np.unique(slabs):
        membership = np.zeros((len(owners), MEMBERS_PER_SLAB), np.float32)
        membership[owner_codes[slabs == slab], positions[slabs == slab]] = 1
        intersection_sizes += membership @ membership.T
    np.fill_diagonal(intersection_sizes, 0)
    similarity = intersection_sizes / (
        set_sizes[:, None] + set_sizes - intersection_sizes
    )
    rows, columns, _ = top_n_per_row(similarity, n, 0.0)
    ids = {"owner": owners.take(rows), "neighbour": owners.take(columns)}
    return pa.table(ids | {"similarity": similarity[rows, columns]})
