"""Trigram inverted index for prefiltering the documents that a regex can match (Cox, 2012).

All document processing uses DataFrame expressions. Queries use case-insensitive ASCII trigrams,
which can add false positives but never false negatives.
"""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.batches import to_utf8_bytes
from cotally.llm.spans import evaluate_once

# A regex fragment that expands to more strings than this is treated as a wildcard.
MAX_EXPANSIONS = 16

_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR over trigrams and subqueries. An empty AND matches everything."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds_for(self, trigrams: Column) -> Column:
        """Build a predicate that checks whether an array of trigrams satisfies the query."""
        predicates = (
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, F.lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def all_of(terms: Iterable[Query | str]) -> Query:
    """Build an AND query that requires every term."""
    return _simplify_query(True, frozenset(terms) - {MATCH_ALL})


def any_of(terms: Iterable[Query | str]) -> Query:
    """Build an OR query that requires at least one term."""
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else _simplify_query(False, terms)


def _simplify_query(needs_all: bool, terms: frozenset) -> Query:
    if len(terms) == 1 and isinstance(term := next(iter(terms)), Query):
        return term
    return Query(needs_all, terms)


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    return _query_for_sequence(syntax.parse(pattern))


def can_match_empty(pattern: str) -> bool:
    """Return whether the pattern may produce a zero-length match."""
    return syntax.parse(pattern).getwidth()[0] == 0


def _query_for_sequence(nodes: Iterable[tuple]) -> Query:
    """Split a sequence into fragments within the expansion limit; require one expansion of each."""
    terms, fragment_expansions = [], {""}
    for node in nodes:
        node_expansions = _spellings(*node)
        if extended := _concat_expansions(fragment_expansions, node_expansions):
            fragment_expansions = extended
            continue
        terms.append(_query_for_expansions(fragment_expansions))
        fragment_expansions = node_expansions or {""}
        if node_expansions is None:
            terms.append(_query_for_node(*node))
    return all_of([*terms, _query_for_expansions(fragment_expansions)])


def _query_for_node(opcode, value) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _query_for_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return any_of(map(_query_for_sequence, value[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
        min_count, _, body = value
        return _query_for_sequence(list(body) * min(min_count, 3))
    return MATCH_ALL


def _query_for_expansions(expansions: set[str]) -> Query:
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in expansions
    )


def _spellings(opcode, value) -> set[str] | None:
    """Expand a node into the lowercase strings it can match; None if unknown or over the limit."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.RANGE and value[1] < 128:
        return _union_expansions(
            {chr(code).lower()} for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_spellings(*member) for member in value)
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] <= MAX_EXPANSIONS:
        min_count, max_count, body = value
        return _union_expansions(
            _expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_spellings(*node) for node in nodes), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None:
        return None
    return _union_expansions({head + tail} for head in heads for tail in tails)


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if (
        None in alternatives
        or len(union := set().union(*alternatives)) > MAX_EXPANSIONS
    ):
        return None
    return union


def build_trigram_postings(
    docs: DataFrame, key: Column, trigrams: Iterable[str]
) -> DataFrame:
    """Build an inverted index of the given lowercase trigrams as distinct (`trigram`, `key`) rows.

    Texts are first split into overlapping byte chunks, so the cost per position does not grow with
    text length.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_CHUNK_BYTES)
        )
        return F.transform(
            starts, lambda start: data.substr(start, F.lit(_CHUNK_BYTES + 2))
        )

    case_variants = {
        "".join(chars)
        for text in trigrams
        for chars in product(*zip(text, text.upper()))
    }
    chunks = F.explode(evaluate_once(to_utf8_bytes(F.col("text")), split_into_chunks))
    return (
        docs.select(key.alias("key"), chunks.alias("piece"))
        .filter("length(piece) >= 3")
        .selectExpr("key", "piece", "explode(sequence(1, length(piece) - 2)) AS at")
        .selectExpr("CAST(substring(piece, at, 3) AS string) AS trigram", "key")
        .filter(F.col("trigram").isin(sorted(case_variants)))
        .select(F.lower("trigram").alias("trigram"), "key")
        .distinct()
    )


def match_queries(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `key` that satisfies at least one query, with the matching query `names`.

    Postings are grouped by document rather than by trigram, so common trigrams do not become hot
    keys and group size is bounded by the number of indexed trigrams.
    """
    trigrams_by_key = postings.groupBy("key").agg(
        F.collect_set("trigram").alias("present")
    )
    names = (
        F.when(query.holds_for(F.col("present")), name)
        for name, query in queries.items()
    )
    names = F.array_compact(F.array(*names).cast("array<string>"))
    return trigrams_by_key.select("key", names.alias("names")).filter("size(names) > 0")
