"""Byte-level BPE encoding and decoding of a corpus, matching the tokenizers library's output.

The library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
`MergeTable` computes the tokens. There is no shuffle, and only the vocabulary is broadcast.
"""

import json
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.llm.arrays import lists, lengths_to_offsets, row_sums
from cotally.llm.batches import bounded_slices, map_texts
from cotally.llm.merges import MergeTable
from cotally.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    WordEncoder,
    concat_id_lists,
    sanitize_utf8,
)
from cotally.llm.workers import prepare_workers

# Token ids and decoded text are several times the input size, so slices are smaller than usual.
SLICE_BYTES = 2**20

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table, mapping non-visible bytes to code points from 256 up."""
    extra_code_points = count(256)
    visible_flags = (
        chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
    )
    return [
        chr(byte if is_visible else next(extra_code_points))
        for byte, is_visible in enumerate(visible_flags)
    ]


class SpeculativeEncoder(WordEncoder):
    """Encoder for a byte-level BPE tokenizer file, with an optional end-of-word suffix."""

    def __init__(self, path: str, cache_bytes: int = 20 * 2**20):
        super().__init__(path, cache_bytes)
        config = json.loads(self.definition)
        model = config["model"]
        decoder = config["decoder"] and config["decoder"]["type"]
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or decoder not in (None, "ByteLevel")
            or any(
                token["normalized"] or token["single_word"]
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).reshape(-1, 3)

        # Token ids indexed by code point: row 0 within a word, row 1 at the end of a word.
        characters = _byte_characters()
        self._symbols = np.full((2, ord(max(characters)) + 1), -1, np.int32)
        for character in characters:
            self._symbols[:, ord(character)] = (
                vocab[character],
                vocab[character + suffix],
            )

        # Without a decoder, the library joins the raw tokens with spaces.
        self._joins_bytes = decoder is not None
        unicode_to_byte = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        id_to_bytes = {
            token_id: (
                token.translate(unicode_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
            if token not in self.added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

        alphabet = self._symbols[self._symbols >= 0].tolist()
        self.table = MergeTable(merges, alphabet, len(self._spellings))
        # Workers use the library only to normalize and pre-tokenize, so drop its vocab and merges.
        self.definition = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )

    def encode_words(self, words: list[str]) -> pa.Array:
        normalizer = self.tokenizer.normalizer
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer else str
        added_tokens = sorted(self.added, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        ).split

        # Added tokens take the first indices, followed by the distinct pieces.
        piece_to_index, indices, offsets = {}, [], [0]
        for word in words:
            for position, part in enumerate(split_on_added_tokens(word)):
                if position % 2:
                    indices.append(added_tokens.index(part))
                    continue
                for piece, _ in pre_tokenize(normalize(part)):
                    indices.append(
                        piece_to_index.setdefault(
                            piece, len(added_tokens) + len(piece_to_index)
                        )
                    )
            offsets.append(len(indices))
        added_ids = pa.array(
            [[self.added[token]] for token in added_tokens], TOKEN_IDS_TYPE
        )
        ids = pa.concat_arrays([added_ids, self._encode_pieces(list(piece_to_index))])
        return concat_id_lists(ids.take(np.array(indices, np.int64)), np.array(offsets))

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        symbols = self._symbols[0][code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._symbols[1][code_points[last_indices]]
        return lists(*self.table.encode(symbols, offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text, keeping special tokens and skipping null or unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            lengths = row_sums(
                tokens.is_valid().to_numpy(False), lengths_to_offsets(lengths)
            )
        tokens = lists(tokens.drop_null(), lengths_to_offsets(lengths))
        if not self._joins_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class BpeCodec:
    """BPE encoding and decoding as Spark column expressions."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        prepare_workers()
        self._shared = spark.sparkContext.broadcast(SpeculativeEncoder(tokenizer_path))

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, recognising special tokens. Null gives an empty array."""
        broadcast_encoder = self._shared
        return map_texts(
            sanitize_utf8(text),
            lambda texts: broadcast_encoder.value.encode(texts),
            "array<int>",
            SLICE_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. Null gives an empty string."""
        broadcast_encoder = self._shared

        @F.arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                lengths = batch.value_lengths().fill_null(0).to_numpy()
                for row_slice in bounded_slices(lengths, SLICE_BYTES):
                    yield broadcast_encoder.value.decode(batch[row_slice])

        return decode_batches(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single UDF, returning a struct of `ids` and `decoded`."""
        broadcast_encoder = self._shared

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_encoder.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_encoder.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            sanitize_utf8(text),
            encode_and_decode,
            "ids array<int>, decoded string",
            SLICE_BYTES,
        )


def round_trip_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `ids` and `decoded` for each row, showing the text as a model receives it.

    Null or empty text produces no ids and decodes to an empty string.
    """
    round_trip_col = BpeCodec(docs.sparkSession, tokenizer_path).round_trip(
        F.col("text")
    )
    return docs.select("doc_id", round_trip_col.alias("both")).select(
        "doc_id", "both.*"
    )
