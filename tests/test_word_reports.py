"""Test word reports against pure Python reference implementations on edge-case input."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import log

import pytest

from cotally.queries import corpora, words
from tests.odd_tables import START, make_edge_case_tables, write_table
from tests.support import assert_rows

STOP_WORD_ROWS = make_edge_case_tables()["stop_words"]
STOP_WORDS = {word for _, word in STOP_WORD_ROWS}
# The extra lines give one corpus an exclusive word and an overrepresented phrase.
LINES = make_edge_case_tables()["corpus_lines"] + [
    (10**6 + n, "a", "a/notes.txt", "otter the cat otter", START, START)
    for n in range(30)
]
CORPUS, FILE = 1, 2


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("lines")
    write_table(path, "corpus_lines", LINES)
    write_table(path, "stop_words", STOP_WORD_ROWS)
    return str(path)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", text or "")


def count_words_by(column_index: int, without=()) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for line in LINES:
        counts[line[column_index]].update(
            word for word in split(line[3]) if word not in without
        )
    return {
        group: group_counts for group, group_counts in counts.items() if group_counts
    }


def merge_counts(counts: dict[str, Counter]) -> Counter:
    return sum(counts.values(), Counter())


def sort_by_value_desc(values: dict) -> list[tuple]:
    return sorted(values.items(), key=lambda entry: (-round(entry[1], 9), entry[0]))


def test_word_positions(spark, folder):
    expected = [
        (line[0], *entry) for line in LINES for entry in enumerate(split(line[3]), 1)
    ]
    assert_rows(words.tokenize_lines(spark, folder), expected)


def test_normalized_word_counts(spark, folder):
    forms_by_term = defaultdict(dict)
    for word, n in merge_counts(count_words_by(FILE)).items():
        punctuation = "".join(
            char for char in word if unicodedata.category(char).startswith("P")
        )
        if term := word.strip(punctuation).lower():
            forms_by_term[term][word] = n
    expected = [
        (term, sum(forms.values()), len(forms), sort_by_value_desc(forms)[0][0])
        for term, forms in forms_by_term.items()
    ]
    assert_rows(words.folded_word_count(spark, folder), expected)


def test_coverage_by_rank(spark, folder):
    counts = merge_counts(count_words_by(FILE))
    ranking = sort_by_value_desc(counts)
    running_totals = accumulate(n for _, n in ranking)
    expected = [
        (rank, *entry, total, total / counts.total())
        for rank, (entry, total) in enumerate(zip(ranking, running_totals), 1)
    ]
    assert_rows(words.word_rank_coverage(spark, folder), expected)


def test_file_word_stats(spark, folder):
    expected = []
    for file_name in {line[FILE] for line in LINES}:
        texts = [line[3] or "" for line in LINES if line[FILE] == file_name]
        tokens = split(" ".join(texts))
        n_blank = sum(not split(text) for text in texts)
        stats = sum(map(len, texts)), len(tokens), len(set(tokens))
        expected.append((file_name, len(texts), n_blank, *stats))
    assert_rows(words.file_word_stats(spark, folder), expected)


def test_strip_stop_words(spark, folder):
    expected = []
    for line_id, _, _, text, *_ in LINES:
        filtered = [word for word in split(text) if word not in STOP_WORDS]
        expected.append(
            (
                line_id,
                text and " ".join(filtered),
                len(filtered),
                len(split(text)) - len(filtered),
            )
        )
    assert_rows(words.strip_stop_words(spark, folder), expected)


def test_stop_list_audit(spark, folder):
    entry_counts = Counter(word for _, word in STOP_WORD_ROWS if word is not None)
    expected = []
    for word, n_entries in entry_counts.items():
        hits = [
            counts[word] for counts in count_words_by(FILE).values() if word in counts
        ]
        expected.append((word, n_entries, split(word) == [word], sum(hits), len(hits)))
    assert_rows(words.stop_list_audit(spark, folder), expected)


def test_stop_word_candidates(spark, folder):
    counts_by_file = count_words_by(FILE)
    totals = merge_counts(counts_by_file)
    doc_freq = Counter(word for counts in counts_by_file.values() for word in counts)
    expected = [
        (word, n_files, totals[word], n_files / len(counts_by_file))
        for word, n_files in doc_freq.items()
        if word not in STOP_WORDS and 2 * n_files >= len(counts_by_file)
    ]
    assert_rows(words.stop_word_candidates(spark, folder), expected)


def test_word_cooccurrence(spark, folder):
    pair_counts = Counter(
        tuple(sorted((word, context_word)))
        for tokens in (split(line[3]) for line in LINES)
        for i, word in enumerate(tokens)
        for context_word in tokens[i + 1 : i + 6]
        if word != context_word and STOP_WORDS.isdisjoint((word, context_word))
    )
    expected = [(*pair, n) for pair, n in pair_counts.items() if n >= 5]
    assert_rows(words.word_cooccurrence(spark, folder), expected)


def test_file_keywords_are_ranked_by_tf_idf(spark, folder):
    counts_by_file = count_words_by(FILE, STOP_WORDS)
    expected = []
    doc_freq = Counter(word for counts in counts_by_file.values() for word in counts)
    for file_name, counts in counts_by_file.items():
        tf_idf = {
            word: n * log(len(counts_by_file) / doc_freq[word])
            for word, n in counts.items()
        }
        for rank, (word, weight) in enumerate(sort_by_value_desc(tf_idf)[:5], 1):
            expected.append(
                (file_name, rank, word, counts[word], doc_freq[word], weight)
            )
    assert_rows(words.file_keywords(spark, folder), expected)


def test_corpus_exclusive_words(spark, folder):
    counts_by_corpus = count_words_by(CORPUS, STOP_WORDS)
    expected = [
        (word, corpus, n)
        for corpus, other_corpus in ("ab", "ba")
        for word, n in counts_by_corpus[corpus].items()
        if word not in counts_by_corpus[other_corpus]
    ]
    assert_rows(corpora.corpus_exclusive_words(spark, folder), expected)


def test_no_common_words_when_any_corpus_is_empty(spark, tmp_path):
    texts = {"a": "x x y z the", "b": "x y y the", "c": "x x x y the z"}
    lines = [
        (ord(name), name, name, text, START, START) for name, text in texts.items()
    ]
    write_table(tmp_path, "corpus_lines", lines)
    write_table(tmp_path, "stop_words", STOP_WORD_ROWS)
    common = corpora.common_words_all_corpora(spark, str(tmp_path))
    assert_rows(common, [("x", 1, 6, "b"), ("y", 1, 4, "a")])
    write_table(tmp_path, "corpus_lines", [(0, "d", "d", None, START, START)])
    assert corpora.common_words_all_corpora(spark, str(tmp_path)).isEmpty()


def test_common_words_per_source_pair(spark, tmp_path):
    documents = [
        ("x x y the", "a"),
        ("y y", "a"),
        ("x y y the", "A"),
        ("z", "b"),
        ("x z", None),
    ]
    write_table(
        tmp_path, "documents", [(doc_id, *doc) for doc_id, doc in enumerate(documents)]
    )
    common = corpora.source_pair_common_words(spark, str(tmp_path))
    assert_rows(common, [("A", "a", 1, "y", 2), ("A", "a", 2, "x", 1)])


def test_pairwise_corpus_overlap(spark, folder):
    expected = []
    for (a, counts_a), (b, counts_b) in combinations(
        sorted(count_words_by(CORPUS, STOP_WORDS).items()), 2
    ):
        intersection = counts_a & counts_b
        union = counts_a | counts_b
        jaccard_scores = (
            len(intersection) / len(union),
            intersection.total() / union.total(),
        )
        expected.append(
            (a, b, len(intersection), intersection.total(), *jaccard_scores)
        )
    assert_rows(corpora.corpus_overlap_matrix(spark, folder), expected)


def test_corpus_keywords(spark, folder):
    counts_by_corpus = count_words_by(CORPUS, STOP_WORDS)
    expected = []
    totals = merge_counts(counts_by_corpus)
    for corpus, target_counts in counts_by_corpus.items():
        reference_counts = totals - target_counts
        for word, n in target_counts.items():
            rate = totals[word] / totals.total()
            observed = (
                counts for counts in (target_counts, reference_counts) if word in counts
            )
            keyness = 2 * sum(
                counts[word] * log(counts[word] / counts.total() / rate)
                for counts in observed
            )
            if n / target_counts.total() > rate and keyness >= 10.83:
                expected.append((corpus, word, n, reference_counts[word], keyness))
    assert_rows(corpora.corpus_keywords(spark, folder), expected)
