"""Tests for cross-parsing against naive substring search and for language ID on held-out texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cotally.llm.language import CrossParser, LanguageModel, identify_language
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows

# Two synthetic languages that share an alphabet, and one in a different script.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [a[0] + b[1] for a, b in zip(SYLLABLES, SYLLABLES[1:])],
    "cc": "да не по ли ру".split(),
}


def make_labelled_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "lang string, text string")


@settings(max_examples=200, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=60)
)
def test_cross_parser_phrase_count_matches_greedy_parse(reference_text, text):
    n_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            n for n in range(len(remaining) + 1) if remaining[:n] in reference_text
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(match_length, 1) :]
    padded_bytes = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert CrossParser(reference_text.encode()).count_phrases(
        padded_bytes
    ).tolist() == [n_phrases]


def test_identifies_language_of_held_out_texts_and_edge_cases(spark):
    training = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(20)
    ]
    model = LanguageModel.fit(
        make_labelled_df(spark, [*training, (None, "no"), ("xx", None), ("yy", "1")])
    )
    assert list(model.parsers) == list(LANGUAGES)

    lang_codes = list(LANGUAGES)
    input_rows = [
        (n, generate_text(100 + n, 12, LANGUAGES[lang_codes[n % 3]])) for n in range(60)
    ]
    # This text starts in another language, so it cannot be classified from its prefix alone.
    input_rows.append(
        (61, generate_text(1, 900) + " " + generate_text(2, 3000, LANGUAGES["bb"]))
    )
    predictions = rows(
        identify_language(
            make_documents_df(spark, [*input_rows, *make_edge_case_rows()]), model
        )
    )
    assert len(predictions) == len(input_rows) + len(make_edge_case_rows())
    for doc_id, lang, score in predictions:
        if doc_id in (9001, 9002, 9003, -(2**62)):
            assert (lang, score) == ("und", 0)
        else:
            assert lang in lang_codes and 0 <= score <= 1
            assert doc_id not in range(100) or lang == lang_codes[doc_id % 3]
    assert rows(identify_language(make_documents_df(spark, []), model)) == []


def test_heavy_duplication_does_not_affect_low_resource_languages(spark):
    training = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(20)
    ]
    duplicate_text = generate_text(99, 3, LANGUAGES["bb"])
    unique_docs = make_labelled_df(spark, [*training, ("bb", duplicate_text)])
    duplicates = spark.range(1_000_000).selectExpr("'bb'", f"'{duplicate_text}'")
    baseline_model = LanguageModel.fit(unique_docs)
    skewed_model = LanguageModel.fit(unique_docs.union(duplicates))
    assert list(skewed_model.parsers) == list(LANGUAGES)
    texts = pa.array(
        [generate_text(100, 40, syllables) for syllables in LANGUAGES.values()]
    )
    assert skewed_model.predict(texts).field("lang_pred").to_pylist() == list(LANGUAGES)
    np.testing.assert_array_equal(
        skewed_model.cross_entropies(texts), baseline_model.cross_entropies(texts)
    )


def test_handles_ties_single_language_and_empty_training_set(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    for training, expected in [
        ([("b", "same text"), ("a", "same text")], ("a", 0.0)),
        ([("b", "a text")], ("b", 1.0)),
        ([], ("und", 0.0)),
    ]:
        model = LanguageModel.fit(make_labelled_df(spark, training))
        assert rows(identify_language(docs, model)) == [(1, *expected)]
