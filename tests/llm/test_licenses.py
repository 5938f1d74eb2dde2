"""Tests comparing license scanning with brute-force template matching."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cotally.llm.license_templates import TEMPLATES
from cotally.llm.licenses import (
    TemplateCatalog,
    RareWordIndex,
    inverse_document_frequencies,
    scan_licenses,
)
from tests.llm.plain import alphanumeric_words, windows
from tests.llm.support import make_documents_df, make_edge_case_rows, expected_per_text
from tests.support import rows

MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software '
    "without restriction"
)


def find_reference_matches(text: str) -> list[tuple[int, int]]:
    words, matches = alphanumeric_words(text), []
    for template_id, template in enumerate(TEMPLATES):
        parts = enumerate(re.split(r"[\[\]]", template.text))
        template_words = [
            (word, n % 2) for n, part in parts for word in alphanumeric_words(part)
        ]
        if {word for word, is_key in template_words if is_key} <= set(words):
            for pos, ngram in enumerate(windows(words, len(template_words))):
                mismatches = [
                    is_key
                    for (word, is_key), actual in zip(template_words, ngram)
                    if word != actual
                ]
                if not any(mismatches) and 5 * len(mismatches) <= len(template_words):
                    matches.append((pos, template_id))
    return sorted(matches)


@pytest.mark.parametrize("seed", range(3))
def test_index_matches_reference_regardless_of_idf(seed):
    # Generate synthetic license notices with random word substitutions and truncation.
    rng, texts = random.Random(seed), []
    for _ in range(150):
        words = alphanumeric_words(
            " ".join(template.text for template in rng.sample(TEMPLATES, 3))
        )
        words = words[rng.randrange(3) : len(words) - rng.randrange(3)]
        texts.append(" ".join("the" if rng.random() < 0.08 else word for word in words))
    catalog = TemplateCatalog(TEMPLATES, 80)
    index = RareWordIndex(
        catalog, 1 + np.random.default_rng(seed).random(len(catalog.vocabulary))
    )
    scanned = index.scan(pa.array(texts, pa.binary())).field("matches").to_pylist()
    actual = [
        [(match["start"], match["template"]) for match in matches]
        for matches in scanned
    ]
    assert actual == [find_reference_matches(text) for text in texts]


def test_reworded_notice_matches_unless_key_phrase_changes(spark):
    texts = [
        MIT_GRANT_TEXT,
        MIT_GRANT_TEXT.replace("person", "party"),
        MIT_GRANT_TEXT.replace("free of", "for a"),
        "cc BY-nc",
    ]
    scanned = scan_licenses(make_documents_df(spark, enumerate(texts)))
    scanned = scanned.select("doc_id", "matches.label", "matches.score")
    exact, reworded, key_phrase_changed, short_notice = rows(scanned)
    assert exact == (0, ["mit"], [1.0])
    assert reworded[1] == ["mit"] and 0.9 < reworded[2][0] < 1
    assert key_phrase_changed == (2, [], [])
    assert short_notice[1] == ["cc-by", "cc-by-nc"]


def test_idf_counts_documents_not_occurrences(spark):
    catalog = TemplateCatalog(TEMPLATES, 80)
    docs = make_documents_df(spark, [(1, "the the MIT"), (2, "The"), (3, None)])
    idf = dict(
        zip(catalog.vocabulary.to_pylist(), inverse_document_frequencies(docs, catalog))
    )
    assert [idf[b"the"], idf[b"mit"], idf[b"gnu"]] == pytest.approx(
        1 + np.log([4 / 3, 2, 4])
    )


def test_handles_edge_cases_and_empty_input(spark):
    input_rows = [
        (1, "ends with MIT"),
        (2, "License; cc by CC BY apache\nlicense"),
        *make_edge_case_rows(),
    ]
    actual = scan_licenses(make_documents_df(spark, input_rows))
    actual = actual.selectExpr(
        "doc_id", "n_words", "arrays_zip(matches.start, matches.template)"
    )
    expected = expected_per_text(
        input_rows,
        lambda text: (len(alphanumeric_words(text)), find_reference_matches(text)),
    )
    assert rows(actual) == expected
    assert rows(scan_licenses(make_documents_df(spark, []))) == []
