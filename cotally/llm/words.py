"""Vectorized word splitting and dictionary encoding for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotally.llm.arrays import (
    binaries,
    flatten_binary_array,
    hash_strings,
    lengths_to_offsets,
)

# Word separator bytes. Non-ASCII bytes are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Word i is `vocabulary[codes[i]]`, and the words of text t start at index `offsets[t]`. `starts`
    and `stops` are each word's byte offsets within its own text.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashed(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def lookup_word_codes(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if it is not found."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def is_one_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that belong to `byte_set`."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = True
) -> TokenizedTexts:
    """Split texts into words on separator bytes, lowercasing ASCII letters if `lower` is true."""
    data, text_offsets = flatten_binary_array(texts)
    in_word = ~is_one_of(data, separators)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1

    word_bytes = data.tobytes().translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    words = binaries(
        np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(stops - starts)
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    codes = encoded.indices.to_numpy()
    return TokenizedTexts(
        codes, encoded.dictionary, offsets, starts - text_starts, stops - text_starts
    )
