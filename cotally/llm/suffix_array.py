"""Distributed suffix array construction over many strings, implemented with sorts and joins.

This is DC3 (Kärkkäinen, Sanders and Burkhardt, 2006) in the distributed form of Kulla and Sanders
(2007). The `symbols` DataFrame has one row per zero-based position `at` of each string, with a
non-negative `symbol`. Strings are keyed by `text_id` and `strand`. Every sort uses range
partitioning with position as the tiebreaker, so heavily repeated strings do not cause skew.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.plans.joins import lookup
from cotally.plans.ordering import with_row_number, with_running_totals
from cotally.plans.scratch import materialize

POSITION_KEY = ["text_id", "strand", "at"]

# Number of suffixes per window partition when comparing adjacent suffixes.
BLOCK_SUFFIXES = 256

_TRIPLE = ["symbol", "second", "third"]


def _position_window() -> Window:
    return Window.partitionBy("text_id", "strand").orderBy("at")


def _lead(col_name: str, offset: int) -> Column:
    """Return the value `offset` positions ahead, or -1 (sorts first) past the end of the string."""
    return F.lead(col_name, offset, -1).over(_position_window())


def suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    """Rank every suffix by its first `depth` symbols.

    Returns the `POSITION_KEY` columns and a zero-based `rank`. Suffixes that tie on those symbols
    get ranks from the same range, which are not necessarily distinct. Each recursion level triples
    the compared length, so `depth` determines the number of levels.
    """
    triples = symbols.select(
        *POSITION_KEY,
        "symbol",
        _lead("symbol", 1).alias("second"),
        _lead("symbol", 2).alias("third"),
    )
    triples = materialize(triples)
    if depth <= 3:
        ranked = with_row_number(triples, "place", [*_TRIPLE, *POSITION_KEY])
        return ranked.selectExpr(*POSITION_KEY, "place - 1 AS rank")
    return _merge_suffix_ranks(triples, _rank_sample_suffixes(triples, depth))


def _rank_sample_suffixes(triples: DataFrame, depth: int) -> DataFrame:
    """Rank suffixes at positions 1 and 2 mod 3 by recursing on their triples' lexicographic ids."""
    sample = triples.filter("at % 3 != 0")
    sorted_triples = sample.select(*_TRIPLE).distinct().orderBy(*_TRIPLE)
    encoded = lookup(
        sample,
        sorted_triples.withColumn("name", F.monotonically_increasing_id()),
        _TRIPLE,
    )
    reduced_symbols = encoded.selectExpr(
        "text_id", "3L * strand + at % 3 AS strand", "at DIV 3 AS at", "name AS symbol"
    )
    return suffix_ranks(reduced_symbols, ceil(depth / 3)).selectExpr(
        "text_id", "strand DIV 3 AS strand", "3 * at + strand % 3 AS at", "rank"
    )


def _merge_suffix_ranks(triples: DataFrame, sample_ranks: DataFrame) -> DataFrame:
    """Merge the suffixes at positions 0 mod 3 with the ranked sample suffixes.

    Residues 0 and 1 both fall in the sample when shifted by one position, as do residues 0 and 2
    when shifted by two. This gives two lists that a regular sort can order, each combining residue
    0 with one other. A suffix's rank is the total number of smaller suffixes of each residue,
    computed from running counts over its lists.
    """
    ranked = triples.join(sample_ranks, POSITION_KEY, "left").withColumns(
        {"next_rank": _lead("rank", 1), "later_rank": _lead("rank", 2)}
    )
    side_expr = (
        "explode(IF(at % 3 = 0, array(1, 2), array(CAST(at % 3 AS int)))) AS side"
    )
    sort_keys = ranked.selectExpr("*", side_expr).selectExpr(
        *POSITION_KEY,
        "rank",
        "side",
        "symbol",
        "IF(side = 1, next_rank, second) AS follower",
        "IF(side = 1, 0, later_rank) AS last",
    )
    running_counts = with_running_totals(
        materialize(sort_keys),
        ["symbol", "follower", "last", *POSITION_KEY],
        {
            "n_sampled": F.expr("IF(at % 3 = 0, 0, 1)"),
            "n_others": F.expr("IF(at % 3 = 0, 1, 0)"),
        },
        group=["side"],
    )
    n_smaller_expr = (
        "IF(at % 3 = 0, n_sampled + IF(side = 1, n_others - 1, 0), rank + n_others)"
    )
    return running_counts.groupBy(*POSITION_KEY).agg(
        F.sum(F.expr(n_smaller_expr)).alias("rank")
    )


def longest_repeats(symbols: DataFrame, depth: int) -> DataFrame:
    """Compute the length of the longest repeated substring starting at each position.

    Returns the `POSITION_KEY` columns and the length as `shared`, capped at `depth`. A suffix has
    its longest common prefix (LCP) with one of its two neighbours in the suffix array, so the array
    is split into blocks that overlap by one suffix and adjacent prefixes are compared per block.
    """
    prefix = F.collect_list("symbol").over(_position_window().rowsBetween(0, depth - 1))
    prefixes = symbols.select(*POSITION_KEY, prefix.alias("prefix"))
    ranks = materialize(suffix_ranks(symbols, depth))
    sorted_suffixes = with_row_number(ranks, "place", ["rank", *POSITION_KEY]).join(
        prefixes, POSITION_KEY
    )
    block_ids_expr = (
        f"sequence((place - 1) DIV {BLOCK_SUFFIXES}, place DIV {BLOCK_SUFFIXES})"
    )
    block_window = Window.partitionBy("block").orderBy("place")
    prev_lcp, next_lcp = (
        _common_prefix_length(fn("prefix").over(block_window)) for fn in (F.lag, F.lead)
    )
    lcp_df = sorted_suffixes.withColumn("block", F.explode(F.expr(block_ids_expr)))
    lcp_df = lcp_df.select(
        *POSITION_KEY, F.greatest(prev_lcp, next_lcp, F.lit(0)).alias("shared")
    )
    return lcp_df.groupBy(*POSITION_KEY).agg(
        F.max("shared").cast("int").alias("shared")
    )


def _common_prefix_length(other_prefix: Column) -> Column:
    matches = F.zip_with(
        "prefix", other_prefix, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.concat(matches, F.array(F.lit(False))), False) - 1
