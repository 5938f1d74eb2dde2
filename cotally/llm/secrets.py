"""Credential detection and redaction using only DataFrame expressions.

A trigram query is derived from each rule's regex, and the regex runs only on the documents whose
postings satisfy it. A rule without mandatory trigrams runs on all documents.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm import trigrams
from cotally.llm.spans import merged, evaluate_once, split_around_spans, running_totals
from cotally.plans.joins import materialize_lookup_table

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost, non-overlapping matches of a regex.

    The pattern must behave the same in Python and Java. Matches whose `group` is shorter than
    `min_length` characters are filtered out afterwards, so they still suppress overlapping matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self):
        if trigrams.can_match_empty(self.pattern):
            raise ValueError(f"the pattern of {self.kind} can match an empty text")


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_login", r"://[^\x00-\x20/:@]{1,64}:[^\x00-\x20/@]{3,128}@"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`: structs of `kind`, `start` and `stop`.

    Offsets are zero-based code point positions, and `stop` is exclusive. Spans are ordered by
    start, then by rule, and spans from different rules may overlap. A null or empty text has no
    spans. Rows with duplicate or null ids are scanned independently.
    """
    scanned, spans_col = _with_spans(docs.select("doc_id", "text"), rules)
    return scanned.select("doc_id", F.col(spans_col).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each merged secret span with `placeholder`. Rows without secrets are unchanged.

    For redacted rows, `length_column` is updated to the new character count.
    """
    scanned, spans_col = _with_spans(docs, rules)
    # UTF-32 is fixed-width, so an offset can be located without scanning the preceding text.
    utf32_text = F.encode(F.make_valid_utf8(F.col("text").cast("string")), "UTF-32")
    # The decoder strips a leading byte order mark, so prepend one to keep each segment intact.
    bom = F.lit(codecs.BOM_UTF32_BE)
    segments = evaluate_once(
        merged(F.col(spans_col)),
        lambda spans: split_around_spans(utf32_text, spans, width=4),
    )
    segments = F.transform(
        segments, lambda segment: F.decode(F.concat(bom, segment), "UTF-32")
    )
    updates = {"text": F.array_join(segments, placeholder)}
    if length_column:
        updates[length_column] = F.length("text").cast(
            docs.schema[length_column].dataType
        )
    for name, value in updates.items():
        scanned = scanned.withColumn(
            name, F.when(F.size(spans_col) > 0, value).otherwise(F.col(name))
        )
    return scanned.drop(spans_col)


def _with_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> tuple[DataFrame, str]:
    """Add a uniquely named column of all rules' spans. Return the DataFrame and the column name."""
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give at least one rule, and each its own kind")
    prefilters = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    query_trigrams = set().union(*(query.trigrams() for query in prefilters.values()))

    # Rows with the same key share postings, which can add candidates but never drop a match.
    doc_key = F.xxhash64("doc_id")
    postings = trigrams.build_trigram_postings(docs, doc_key, query_trigrams)
    key_col, kinds_col, spans_col = (
        f"{name}_{uuid4().hex}" for name in ("key", "kinds", "spans")
    )
    candidates = materialize_lookup_table(
        trigrams.match_queries(postings, prefilters).toDF(key_col, kinds_col)
    )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains(kinds_col, rule.kind)
            if rule.kind in prefilters
            else F.lit(True)
        )
        return F.when(
            is_candidate,
            _find_rule_spans(F.col("text").cast("string"), rule, rule_index),
        )

    spans = F.array_compact(
        F.array(*(apply_rule(*entry) for entry in enumerate(rules)))
    )
    spans = F.transform(
        F.sort_array(F.flatten(spans)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "stop"))
        ),
    )
    joined = docs.join(candidates, doc_key == F.col(key_col), "left")
    return joined.withColumn(spans_col, spans).drop(key_col, kinds_col), spans_col


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return one rule's spans, or null. Offsets are cumulative sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.array(F.length(gap), F.length(match))
        )
        return F.when(
            F.size(matches) > 0,
            evaluate_once(running_totals(F.flatten(lengths)), build_valid_spans),
        )

    def build_valid_spans(offsets: Column) -> Column:
        def build_span(value: Column, index: Column) -> Column:
            fields = F.struct(
                offsets[2 * index].alias("start"),
                F.lit(rule_index).alias("place"),
                offsets[2 * index + 1].alias("stop"),
                F.lit(rule.kind).alias("kind"),
            )
            return F.when(F.length(value) >= rule.min_length, fields)

        return F.array_compact(
            F.transform(F.regexp_extract_all(text, pattern, rule.group), build_span)
        )

    return evaluate_once(F.regexp_extract_all(text, pattern, 0), locate_matches)
