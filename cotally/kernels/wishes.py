"""Compute the proposals of a batch of users in one pass of `cotally.operators.allocation`.

`refused` maps each item to its cutoff: the score and user of the best proposal it has rejected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cotally.kernels.packs import pack_rows, unpack_rows

Queue = tuple[np.ndarray, np.ndarray]


def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch into a single `pack` value."""
    return (pa.record_batch({"pack": [pack_rows(batch)]}) for batch in batches)


def unpack_lists(pack: bytes) -> Iterator[tuple]:
    """Deserialize rows of `user_id` and `options` into the flat arrays that `queues` expects."""
    return map(_flatten_preferences, unpack_rows([pack]).to_batches())


def _flatten_preferences(lists: pa.RecordBatch) -> tuple:
    options = lists["options"].flatten()
    users = lists["user_id"].to_numpy(zero_copy_only=False)
    items = options.field("item_id").dictionary_encode()
    scores = options.field("score").to_numpy()
    lengths = lists["options"].value_lengths().to_numpy()
    return (
        users,
        lengths,
        items.dictionary.to_pylist(),
        items.indices.to_numpy(),
        scores,
    )


def _first_eligible_options(
    flat: tuple, refused: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return user and option indices for each user's first option that beats its cutoff, if any."""
    users, lengths, item_ids, item_codes, scores = flat
    cutoff_scores, cutoff_users = zip(
        *(refused.get(item_id, (-np.inf, users[0])) for item_id in item_ids),
        strict=True
    )
    option_cutoffs = np.array(cutoff_scores)[item_codes]
    user_indices = np.arange(len(users)).repeat(lengths)
    is_eligible = scores > option_cutoffs
    tied = np.flatnonzero(scores == option_cutoffs)
    is_eligible[tied] = (
        users[user_indices[tied]]
        < np.array(cutoff_users, users.dtype)[item_codes[tied]]
    )
    option_indices = np.flatnonzero(is_eligible)
    option_indices = option_indices[
        np.diff(user_indices[option_indices], prepend=-1) > 0
    ]
    return user_indices[option_indices], option_indices


def queues(flat: tuple, refused: dict, length: int) -> Iterator[tuple[object, Queue]]:
    """Yield each requested item with the scores and users of its top `length` proposals."""
    users, _, item_ids, item_codes, scores = flat
    user_indices, option_indices = _first_eligible_options(flat, refused)
    requested_codes = item_codes[option_indices]
    for code in np.unique(requested_codes):
        mask = requested_codes == code
        yield item_ids[code], merged(
            (scores[option_indices[mask]], users[user_indices[mask]]), length=length
        )


def merged(*parts: Queue, length: int) -> Queue:
    """Merge queues, keeping the top `length` proposals. A full queue ends with its lowest-ranked."""
    scores, users = map(np.concatenate, zip(*parts, strict=True))
    if len(scores) < length:
        return scores, users
    threshold = np.partition(scores, -length)[-length]
    tied = np.flatnonzero(scores == threshold)
    top_indices = np.concatenate(
        (np.flatnonzero(scores > threshold), tied[users[tied].argsort()])
    )[:length]
    return scores[top_indices], users[top_indices]


def first_wishes(
    batches: Iterator[pa.RecordBatch], refused: dict
) -> Iterator[pa.RecordBatch]:
    """Yield each `user_id` with their first `option` that beats the item's cutoff."""
    for batch in batches:
        user_indices, option_indices = _first_eligible_options(
            _flatten_preferences(batch), refused
        )
        selected_options = batch["options"].flatten().take(option_indices)
        yield pa.record_batch(
            {"user_id": batch["user_id"].take(user_indices), "option": selected_options}
        )
