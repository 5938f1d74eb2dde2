"""Running totals for the keys in one partition; see `cotally.operators.backtest`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cotally.kernels.arrays import encode, run_starts
from cotally.kernels.packs import unpack_shuffled_rows


def totals_before(
    batches: Iterator[pa.RecordBatch], key: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the `total` of earlier days for each key and `day` flagged as `asked`.

    Lookups with no earlier values are omitted. The packs must contain all rows for their keys.
    `added` is null for lookup-only rows.
    """
    if not (packs := [pack.as_buffer() for batch in batches for pack in batch["pack"]]):
        return
    rows = unpack_shuffled_rows(packs).combine_chunks()
    group = np.zeros(len(rows), np.int64)
    for name in key:
        distinct, codes = encode(rows[name])
        group = group * len(distinct) + codes
    day = rows["day"].cast(pa.int32()).fill_null(np.iinfo(np.int32).min).to_numpy()
    order = np.lexsort((day, group))
    group, day = group[order], day[order]

    day_starts = np.flatnonzero(
        np.append(True, (group[1:] != group[:-1]) | (day[1:] != day[:-1]))
    )
    window_ends = day_starts[
        np.add.reduceat(rows["asked"].to_numpy()[order], day_starts) > 0
    ]
    key_starts = run_starts(group)
    window_starts = key_starts[np.searchsorted(key_starts, window_ends, "right") - 1]

    def sum_prior_days(amounts: pa.ChunkedArray) -> np.ndarray:
        prefix_sums = np.concatenate(([0], amounts.to_numpy()[order].cumsum()))
        return prefix_sums[window_ends] - prefix_sums[window_starts]

    totals = rows.select([*key, "day"]).take(order[window_ends])
    totals = totals.append_column("total", [sum_prior_days(rows["added"].fill_null(0))])
    yield from totals.filter(sum_prior_days(rows["added"].is_valid()) > 0).to_batches(
        10_000
    )
