"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's exemplar text. The
cross-entropy estimate is the number of phrases per byte times log2 of the exemplar's length, and
the language with the lowest estimate is predicted. A suffix automaton of the exemplar finds the
phrases with one table lookup per byte.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    row_sums,
)
from cotally.llm.batches import map_texts
from cotally.llm.words import is_one_of
from cotally.plans.ordering import top_k_per_group
from cotally.plans.scratch import materialize

UNDETERMINED = "und"

# Model size limits: bytes per exemplar, bytes across all exemplars, and the number of labelled
# documents sampled for each exemplar.
EXEMPLAR_BYTES = 64 * 2**10
ALL_EXEMPLARS_BYTES = 512 * 2**10
DOCUMENTS_PER_LANGUAGE = 1000

# Parsing is vectorized over chunks of this length, so a long text costs no more per byte.
LANE_BYTES = 512

_PASSAGE_CHARACTERS = 200
_PADDING = 0
_NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NORMALIZATION_TABLE = bytes(
    32 if byte in _NOT_LETTERS else byte for byte in range(256)
).lower()


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A to Z, collapse ASCII non-letter runs to a space, and return bytes and offsets."""
    data, offsets = flatten_binary_array(texts)
    is_separator = is_one_of(data, _NOT_LETTERS)
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[offsets[offsets < len(data)]] = True
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    return normalized[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))


def build_suffix_automaton(exemplar: bytes) -> list[dict[int, int]]:
    """Build the transitions of the automaton that accepts all substrings (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in exemplar:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """A suffix automaton's transition table, in which a failed transition starts a new phrase.

    Each entry is twice the next state's row offset, plus 1 if the transition starts a phrase.
    """

    def __init__(self, exemplar: bytes):
        transitions = build_suffix_automaton(exemplar)
        self.bits_per_phrase = np.log2(len(exemplar) + 1)
        # Column 0 is for padding, and column 1 for bytes missing from the exemplar.
        self._columns = np.ones(256, np.uint8)
        self._columns[[_PADDING, *transitions[0]]] = [
            0,
            *range(2, len(transitions[0]) + 2),
        ]
        width = len(transitions[0]) + 2
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        sources, symbols, targets = np.array(edges).T
        table = np.zeros((len(transitions), width), np.int32)
        table[sources, self._columns[symbols]] = 2 * width * targets
        table[0, 1:] += 1
        self._table = np.where(table == 0, table[0], table).ravel()

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        entries, n_phrases = np.zeros((2, byte_matrix.shape[1]), np.int32)
        columns = np.frombuffer(
            byte_matrix.tobytes().translate(self._columns.tobytes()), np.uint8
        )
        for column_idx in columns.reshape(byte_matrix.shape):
            entries = self._table.take((entries >> 1) + column_idx)
            n_phrases += entries & 1
        return n_phrases


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one cross-parser per language, sorted by language name."""

    parsers: dict[str, CrossParser]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        exemplar_bytes: int = EXEMPLAR_BYTES,
        all_exemplars_bytes: int = ALL_EXEMPLARS_BYTES,
    ) -> "LanguageModel":
        """Fit a model on `text` and `lang`, skipping rows with no language or no letters.

        Each exemplar consists of distinct passages sampled by hash from a language's documents. To
        bound model size, it is capped at both `exemplar_bytes` and an equal share of
        `all_exemplars_bytes`.
        """
        texts = labelled.selectExpr(
            "CAST(lang AS string)", "make_valid_utf8(text) AS text"
        )
        texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        texts = texts.withColumn("lot", F.xxhash64("text"))
        hashes = materialize(texts.select("lang", "lot").distinct())
        lang_counts = materialize(
            hashes.groupBy("lang").agg(F.count("*").alias("n_texts"))
        )
        n_languages = lang_counts.count()
        max_bytes = min(exemplar_bytes, all_exemplars_bytes // max(n_languages, 1))
        if max_bytes < _PASSAGE_CHARACTERS:
            raise ValueError(
                f"{n_languages} languages need more room for their exemplars"
            )

        def sample_per_language(df: DataFrame, n: int) -> DataFrame:
            return top_k_per_group(df, ["lang"], ["lot"], n).drop("rank")

        # Rank only low hashes to avoid sorting text and to prevent skew from common languages.
        # Duplicate texts count once, so they cannot dominate the sample.
        is_low_hash = F.col(
            "lot"
        ) / 2.0**64 + 0.5 <= 4 * DOCUMENTS_PER_LANGUAGE / F.col("n_texts")
        hashes = (
            hashes.join(F.broadcast(lang_counts), "lang")
            .filter(is_low_hash)
            .select("lang", "lot")
        )
        hashes = sample_per_language(hashes, DOCUMENTS_PER_LANGUAGE)
        pattern = F.lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARACTERS - 1}}}")
        passages = texts.join(F.broadcast(hashes), ["lang", "lot"]).select(
            "lang", F.explode(F.regexp_extract_all("text", pattern, 0)).alias("text")
        )
        passages = passages.distinct().withColumn("lot", F.xxhash64("text"))
        passages = sample_per_language(passages, 2 * max_bytes // _PASSAGE_CHARACTERS)
        sorted_passages = F.sort_array(F.collect_list(F.struct("lot", "text")))["text"]
        exemplars_df = passages.groupBy("lang").agg(
            F.array_join(sorted_passages, " ").cast("binary")
        )
        exemplars = {
            lang: normalize_letters(pa.array([text]))[0][:max_bytes].tobytes()
            for lang, text in sorted(exemplars_df.collect())
        }
        return cls(
            {lang: CrossParser(exemplar) for lang, exemplar in exemplars.items()}
        )

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Estimate the bits per byte of each text (rows) under each language (columns)."""
        data, offsets = normalize_letters(texts)
        lengths = np.diff(offsets)
        chunk_offsets = lengths_to_offsets(-(-lengths // LANE_BYTES))
        padded = np.full(chunk_offsets[-1] * LANE_BYTES, _PADDING, np.uint8)
        padded[concat_ranges(chunk_offsets[:-1] * LANE_BYTES, lengths)] = data
        byte_matrix = padded.reshape(-1, LANE_BYTES).T.copy()
        bits = np.empty((len(texts), len(self.parsers)))
        for column, parser in enumerate(self.parsers.values()):
            bits[:, column] = (
                row_sums(parser.count_phrases(byte_matrix), chunk_offsets)
                * parser.bits_per_phrase
            )
        return bits / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred` and `score` for each text."""
        bits = np.pad(
            self.cross_entropies(texts), ((0, 0), (0, 2)), constant_values=np.inf
        )
        has_letter = pc.match_substring_regex(
            texts.cast(pa.binary()).view(pa.string()), r"\pL"
        )
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(self.parsers)
        label_idx = np.where(is_classifiable, bits.argmin(axis=1), len(self.parsers))
        scores = np.zeros(len(texts))
        sorted_bits = np.sort(bits[is_classifiable], axis=1)
        scores[is_classifiable] = 1 - sorted_bits[:, 0] / sorted_bits[:, 1]
        labels = pa.array([*self.parsers, UNDETERMINED])
        return to_struct_array(lang_pred=labels.take(label_idx), score=scores)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning `doc_id`, `lang_pred` and `score`.

    The score, from 0 to 1, is the relative cross-entropy reduction over the second-best language.
    Ties resolve to the first language by name, with score 0. Null texts and texts without letters
    are labelled `und` with score 0, as is every text if the model has no languages.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        F.col("text"),
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")
