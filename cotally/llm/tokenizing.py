"""Tokenize texts using a per-worker cache to avoid re-encoding repeated words."""

import json
import os
import string
from abc import ABC, abstractmethod
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cotally.llm.arrays import (
    binaries,
    flatten_binary_array,
    flatten_list_array,
    hash_strings,
    lists,
)
from cotally.llm.words import WHITE_SPACE, is_one_of

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# UTF-8 lead bytes of all characters that a regex engine may treat as whitespace.
_WHITESPACE_LEAD_BYTES = WHITE_SPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_LETTERS = string.ascii_letters.encode()
_TRAILING_PUNCTUATION = b'.,:;!?)"'

_PROBE_TEXT = "One,  two's.\n\n3 , \tfour  (five):six\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, since tokenizers reject them."""
    return F.make_valid_utf8(text.cast("string"))


def concat_id_lists(id_lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate token id lists into one list per row, using `offsets` as row boundaries."""
    ids, list_offsets = flatten_list_array(id_lists)
    return lists(ids, list_offsets[offsets])


class WordCache:
    """Direct-mapped cache from words to token ids, backed by Arrow arrays.

    The cache is cleared when the stored words and ids exceed `max_bytes`.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._slots = np.zeros(self._max_bytes // 12, np.int32)
        self._words, self._ids = pa.array([b""]), pa.array([[]], TOKEN_IDS_TYPE)

    def ids(self, words: pa.Array, encoder: "WordEncoder") -> pa.Array:
        """Return the token ids of distinct words, calling the encoder only for cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        slots = hash_strings(words) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        if len(misses := words.filter(is_miss)):
            new_ids = encoder.encode_words(
                misses.cast(pa.string()).to_numpy(False).tolist()
            )
            entries[is_miss] = self._slots[slots[is_miss]] = len(
                self._words
            ) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, misses])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(entries)


class WordEncoder(ABC):
    """Base encoder for a tokenizer file whose tokens never cross word boundaries.

    Each worker keeps a cache of `cache_bytes` for the lifetime of the encoder's broadcast variable.
    """

    def __init__(self, path: str, cache_bytes: int = 48 * 2**20):
        self.definition = Path(path).read_text("utf-8")
        self._cache_bytes = cache_bytes
        tokenizer = self._load()
        added_tokens = json.loads(self.definition)["added_tokens"]
        self.added = {token["content"]: token["id"] for token in added_tokens}
        probe = _PROBE_TEXT + " ".join(self.added)
        words = (
            _pre_tokenize(pa.array([probe.encode()]))[0].cast(pa.string()).to_pylist()
        )
        probe_ids, *ids_per_word = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [probe, *words]
        )
        strips_whitespace = any(
            token["lstrip"] or token["rstrip"] for token in added_tokens
        )
        if strips_whitespace or probe_ids != [
            token for ids in ids_per_word for token in ids
        ]:
            raise ValueError(f"the tokens of {path} depend on more than single words")

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The Hugging Face tokenizer, single-threaded by default since Spark uses all cores."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._cache_bytes)

    @abstractmethod
    def encode_words(self, words: list[str]) -> pa.Array:
        """Return the token ids of each word. Words may include punctuation and whitespace."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 byte string as token ids, without adding special tokens."""
        words, offsets = _pre_tokenize(texts)
        words = words.dictionary_encode()
        return concat_id_lists(
            self._cache.ids(words.dictionary, self).take(words.indices), offsets
        )


class LibraryEncoder(WordEncoder):
    """Word encoder backed by the Hugging Face `tokenizers` library."""

    _WORDS_PER_CALL = 256

    def encode_words(self, words: list[str]) -> pa.Array:
        batch_size = self._WORDS_PER_CALL
        batches = (
            words[start : start + batch_size]
            for start in range(0, len(words), batch_size)
        )
        return pa.concat_arrays([self._encode_together(batch) for batch in batches])

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode the words as one string delimited by an added token, to reduce overhead."""
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        for separator, separator_id in self.added.items():
            ids = np.array(encode([separator.join([*words, ""])])[0].ids, np.int32)
            if len(ends := np.flatnonzero(ids == separator_id)) == len(words):
                return lists(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(words)))
                )
        return pa.array([encoding.ids for encoding in encode(words)], TOKEN_IDS_TYPE)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with per-text offsets.

    Splits occur before each word's leading whitespace character and its trailing punctuation.
    """
    data, bounds = flatten_binary_array(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_one_of(data[:-1], WHITE_SPACE) & ~is_one_of(
        data[1:], _WHITESPACE_LEAD_BYTES
    )
    is_split[1:-1] |= is_one_of(data[:-1], _LETTERS) & is_one_of(
        data[1:], _TRAILING_PUNCTUATION
    )
    is_split[bounds] = True
    split_offsets = np.flatnonzero(is_split)
    return binaries(data, split_offsets), np.searchsorted(split_offsets, bounds)
