"""Tests for trigram queries and secret scanning, using Python regexes as the reference."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cotally.llm.secrets import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from cotally.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_trigram_postings,
    build_trigram_query,
)
from tests.llm import plain
from tests.llm.support import make_documents_df, make_edge_case_rows, expected_per_text
from tests.support import get_executed_plan, rows

# All credentials in this file are fake test values.
ACCESS, HEX = "AKIA" + "X7" * 8, "0a" * 12
ROWS = [
    (1, f'é😀 Token = "{HEX}" and {ACCESS}, API_KEY:abcdef'),
    (2, "secret: token: abcdefgh, passwd=short, ſecret=abcdefgh"),
    (3, f"{ACCESS[:-1]} {HEX[:-1]} AKIAAKIA{'9' * 30}"),
    (4, " ".join(f"password={n:06} é" for n in range(700))),
    *((5, f"{'.' * pad}token=abcdef") for pad in range(1018, 1026)),
    (None, f"\ufeff{HEX}\ufeff!"),
    *make_edge_case_rows(),
]


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in RULES if "(?<" not in rule.pattern]
    + [
        "ab(cd|e)*fg",
        "(abc|d)ef?g+h",
        "a[^b]cde|xy{2,5}z",
        "(?:ab){2,}é.cd",
        "[a-c]{3}(x|y.*z)",
    ],
)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(build_trigram_query(pattern), text)


def test_queries_use_required_trigrams_or_match_all():
    assign_query, access_query, hex_query = (
        build_trigram_query(rule.pattern) for rule in BASE_RULES
    )
    assert access_query == Query(True, frozenset({"aki", "kia"}))
    assert hex_query == MATCH_ALL
    assert matches_query(assign_query, "an api_key") and not matches_query(
        assign_query, "pass the word, a key"
    )


def test_postings_ignore_case(spark):
    docs = make_documents_df(spark, [(1, "aKIa akia"), (2, "éki"), (3, "kia")])
    postings = build_trigram_postings(docs, F.col("doc_id"), ["aki", "kia"])
    assert rows(postings) == [("aki", 1), ("kia", 1), ("kia", 3)]


def test_spans_match_reference_regexes_without_python_udfs(spark):
    findings = find_secrets(make_documents_df(spark, ROWS), BASE_RULES)
    assert rows(findings) == expected_per_text(
        ROWS, lambda text: (plain.find_base_secrets(text),)
    )
    assert not re.search("EvalPython|Arrow|Pandas", get_executed_plan(findings))


def test_extended_rules_detect_additional_secret_types(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 12,
        "stripe": "sk_live_" + "Z" * 24,
        "google": "AIza" + "Z" * 35,
        "jwt": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZ",
        "bearer": "Bearer " + "Z" * 30,
        "url_login": "://name:ZZZZ@",
    }
    docs = make_documents_df(
        spark, enumerate(f"< {text} >" for text in samples.values())
    )
    expected = [[(kind, 2, 2 + len(text))] for kind, text in samples.items()]
    assert rows(find_secrets(docs)) == list(enumerate(expected))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = make_documents_df(spark, ROWS).withColumn("n_chars", F.lit(-1))
    redacted = redact_secrets(docs, placeholder="#", length_column="n_chars")
    assert redacted.dtypes == docs.dtypes

    def compute_expected(text: str) -> tuple:
        secret_offsets = {
            i
            for _, start, stop in plain.find_base_secrets(text)
            for i in range(start, stop)
        }
        redacted_text = re.sub(
            "#+",
            "#",
            "".join("#" if i in secret_offsets else c for i, c in enumerate(text)),
        )
        return redacted_text, len(redacted_text) if secret_offsets else -1

    results = redacted.select("doc_id", F.coalesce("text", F.lit("")), "n_chars")
    assert rows(results) == expected_per_text(ROWS, compute_expected)
    assert redacted.where("text IS NULL").count() == 1


def test_empty_input_unindexed_rules_and_rule_validation(spark):
    assert rows(find_secrets(make_documents_df(spark, []))) == []
    findings = find_secrets(make_documents_df(spark, [(1, HEX)]), BASE_RULES[2:])
    assert rows(findings) == [(1, [("hex", 0, 24)])]
    with pytest.raises(ValueError, match="empty text"):
        SecretRule("loose", "a*")
