"""Per-task memory usage of a matrix stripe."""

import numpy as np
import pyarrow as pa

from cotally.kernels import dense


def test_packed_stripe_is_smaller_than_dense_stripe():
    idx = np.random.default_rng(0).permutation(250_000)
    cells = {
        "stripe": 0 * idx,
        "inner": idx // 500,
        "column": idx % 500,
        "weight": idx % 9.0,
    }
    (blocks,) = dense.pack_blocks(iter([pa.record_batch(cells)]))
    tile = dense.Tile(
        pa.table({"row": [0], "inner": [0], "weight": [1.0]}), blocks["block"]
    )
    assert (tile.stripe.ravel() == np.arange(250_000) % 9).all()
    assert blocks["block"].nbytes < tile.stripe.nbytes
