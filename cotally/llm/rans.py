"""Static range asymmetric numeral systems (Duda, 2013), with interleaved lanes (Giesen, 2014).

Token i belongs to lane i modulo the number of lanes. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so a step encodes one token per lane with a few array operations.
"""

import zlib
from collections.abc import Sequence
from functools import cached_property
from typing import TypedDict

import numpy as np

PRECISION = 22
MAX_LANES = 2048
STEPS_PER_CHECKPOINT = 256

_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum verification."""


class Checkpoint(TypedDict):
    """The state needed to decode `n_tokens` from a position within a block, and their checksum."""

    n_tokens: int
    cursor: int
    states: bytes
    crc32: int


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of `ids` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize positive counts to nonzero integer frequencies that sum to 2 ** PRECISION."""
    remaining_slots = 2**PRECISION - len(counts)
    if remaining_slots < 0:
        raise ValueError(f"at most {2**PRECISION} distinct tokens can be coded")
    cdf = np.cumsum(counts) / max(counts.sum(), 1)
    return 1 + np.diff(np.rint(cdf * remaining_slots).astype(np.int64), prepend=0)


class RansCoder:
    """A block codec for token ids, using one `scaled_frequencies` table for ascending `tokens`."""

    def __init__(self, tokens: np.ndarray, frequencies: np.ndarray):
        self._frequency = np.zeros(tokens.max(initial=0) + 1, np.int64)
        self._frequency[tokens] = frequencies
        self._first_slot = np.cumsum(self._frequency) - self._frequency

    @cached_property
    def _token_of_slot(self) -> np.ndarray:
        n_tokens = len(self._frequency)
        return np.repeat(
            np.arange(n_tokens, dtype=np.min_scalar_type(n_tokens)), self._frequency
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block in reverse token order and return its word stream and checkpoints."""
        n_lanes = min(len(ids) // STEPS_PER_CHECKPOINT + 1, MAX_LANES)
        stride = n_lanes * STEPS_PER_CHECKPOINT
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<i8")
        words, checkpoints, n_words = [], [], 0
        for start in reversed(range(0, len(ids), n_lanes)):
            tokens = ids[start : start + n_lanes].astype(np.intp)
            lanes = states[: len(tokens)]
            frequency = self._frequency[tokens]
            renorm_indices = np.flatnonzero(lanes >> (63 - PRECISION) >= frequency)
            words.append(lanes[renorm_indices].astype("<u4").tobytes())
            n_words += len(renorm_indices)
            lanes[renorm_indices] >>= 32
            quotient, remainder = np.divmod(lanes, frequency)
            lanes[:] = (quotient << PRECISION) + remainder + self._first_slot[tokens]
            if start % stride == 0:
                segment = ids[start : start + stride]
                checkpoints.append(
                    (len(segment), n_words, states.tobytes(), checksum(segment))
                )
        return b"".join(reversed(words)), [
            Checkpoint(
                n_tokens=n_tokens,
                cursor=n_words - words_left,
                states=snapshot,
                crc32=crc32,
            )
            for n_tokens, words_left, snapshot, crc32 in reversed(checkpoints)
        ]

    def decode(self, payload: bytes, checkpoints: Sequence[Checkpoint]) -> np.ndarray:
        """Decode the token ids for some or all of a block's checkpoints, verifying checksums."""
        words = np.frombuffer(payload, "<u4", len(payload) // 4)
        segments = [self._resume(words, checkpoint) for checkpoint in checkpoints]
        return np.concatenate([np.empty(0, "<i4"), *segments])

    def _resume(self, words: np.ndarray, checkpoint: Checkpoint) -> np.ndarray:
        states = np.frombuffer(checkpoint["states"], "<i8").copy()
        cursor = checkpoint["cursor"]
        ids = np.empty(checkpoint["n_tokens"], "<i4")
        for start in range(0, len(ids), len(states)):
            lanes = states[: len(ids) - start]
            slots = lanes & (2**PRECISION - 1)
            tokens = ids[start : start + len(lanes)] = self._token_of_slot[
                slots
            ].astype(np.intp)
            slot_offsets = slots - self._first_slot[tokens]
            lanes[:] = self._frequency[tokens] * (lanes >> PRECISION) + slot_offsets
            renorm_indices = np.flatnonzero(lanes < _STATE_LOWER_BOUND)
            if cursor + len(renorm_indices) > len(words):
                raise CorruptBlockError("a block of tokens ends too early")
            lanes[renorm_indices] = (
                lanes[renorm_indices] << 32
                | words[cursor : cursor + len(renorm_indices)]
            )
            cursor += len(renorm_indices)
        if checksum(ids) != checkpoint["crc32"]:
            raise CorruptBlockError("a block of tokens fails its checksum")
        return ids
