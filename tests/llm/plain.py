"""Naive reference implementations that compute expected results for the exact reports."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from tests.llm.support import Row, sort_rows, expected_per_text

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def alphanumeric_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def windows(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def round_trip(tokenizer: Tokenizer, text: str) -> tuple[list[int], str]:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def build_token_index(
    tokenizer: Tokenizer, rows: list[Row], eos_id: int
) -> list[tuple]:
    index, offset = [], 0
    for doc_id, text in sorted(rows):
        ids = [*round_trip(tokenizer, text or "")[0], eos_id]
        index.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    return index


def license_names(text: str) -> tuple:
    words = alphanumeric_words(text)
    matches = [
        (pos, label)
        for phrase, label in LICENSE_FAMILIES.items()
        for pos, ngram in enumerate(windows(words, len(phrase.split())))
        if ngram == tuple(phrase.split())
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def measure_contamination(
    rows: list[Row], items: list[tuple], width: int = 13
) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := alphanumeric_words(text or ""):
            for ngram in windows(words, min(width, len(words))):
                items_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))

    def measure_overlap(text: str) -> tuple:
        words = alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for pos, ngram in enumerate(windows(words, size)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(pos, pos + size))
                    matched_ids |= items_by_ngram[ngram] - {None}
        return (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids)),
            20 * len(hit_positions) >= max(len(words), 1),
        )

    return expected_per_text(rows, measure_overlap)


def remove_repeated_substrings(rows: list[Row], length: int) -> list[tuple]:
    def hash_substrings(data: bytes) -> list[int]:
        return [hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)]

    counts = Counter(
        hash_value
        for _, text in rows
        for hash_value in hash_substrings((text or "").encode())
    )

    def remove_repeats(text: str) -> tuple:
        data = text.encode()
        removed = np.zeros(len(data), bool)
        for pos, hash_value in enumerate(hash_substrings(data)):
            if counts[hash_value] > 1:
                removed[pos : pos + length] = True
        n_spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        return (
            len(data),
            int(removed.sum()),
            n_spans,
            bytes(np.frombuffer(data, "u1")[~removed]),
        )

    return expected_per_text(rows, remove_repeats)


def find_shared_passages(rows: list[Row], length: int) -> dict[str, tuple]:
    """Map each text to the word count and byte spans covered by n-grams shared with other rows."""
    ngram_sets = (
        set(windows(split_on_whitespace(text or ""), length)) for _, text in rows
    )
    doc_frequency = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)

    def find_spans(text: str) -> tuple:
        word_spans = [word.span() for word in re.finditer(rb"\S+", text.encode())]
        shared = np.zeros(len(word_spans), int)
        for pos, ngram in enumerate(windows(split_on_whitespace(text), length)):
            if doc_frequency[ngram] > 1:
                shared[pos : pos + length] = 1
        runs = np.flatnonzero(np.diff(shared, prepend=0, append=0)).reshape(-1, 2)
        return int(shared.sum()), [
            (word_spans[start][0], word_spans[stop - 1][1]) for start, stop in runs
        ]

    return {text or "": find_spans(text or "") for _, text in rows}


def quality_counts(text: str) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    counts = Counter(trigrams := windows(words, 3))
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        failed,
    )


def find_base_secrets(text: str) -> list[tuple[str, int, int]]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, kind_matches in matches.items()
        for match in kind_matches
    ]
    return sorted(spans, key=lambda span: span[1])


def shingle_set(text: str, width: int) -> set[tuple]:
    words = split_on_whitespace(text.encode().lower().decode())
    return set(windows(words, min(width, len(words)))) if words else set()


def near_duplicate_groups(
    rows: list[Row], width: int = 5, min_jaccard_pct: int = 80
) -> list[tuple]:
    shingle_sets = [set(map(hash, shingle_set(text or "", width))) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and 100 * min_size >= min_jaccard_pct * max_size
            and groups[a] is not groups[b]
        ):
            n_common = len(shingle_sets[a] & shingle_sets[b])
            if 100 * n_common >= min_jaccard_pct * (min_size + max_size - n_common):
                for idx in (merged := groups[a] | groups[b]):
                    groups[idx] = merged
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min({rows[idx][0] for idx in group} - {None}, default=None),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    )
