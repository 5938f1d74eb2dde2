"""Approximate aggregations using bounded-size sketches, for inputs too large to count exactly.

Each task builds a sketch of its own rows, and only the sketches are shuffled and merged. `tokens`
is the output of `tokenize`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.operators.corpora import find_common_words
from cotally.operators.ranking import TOP_WORDS, top_k
from cotally.operators.words import count_words
from cotally.plans.joins import pair_group_summaries
from cotally.plans.scratch import materialize

SKETCHES_PER_MERGE = 1024

# 2**14 HyperLogLog registers give a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
# A sample of 2**13 words gives overlap estimates a standard error of at most 0.006.
OVERLAP_SKETCH_BITS = 13
# A count-min sketch overestimates by more than 1/100,000 of the total word count with probability
# at most (100,000 / WIDTH) ** DEPTH, about 0.1% (Cormode and Muthukrishnan, 2005).
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 2**19


def _aggregate_sketches(
    tokens: DataFrame, group_cols: Sequence[str], build_sql: str, merge_sql: str
) -> DataFrame:
    """Compute `n_words` and a `sketch` per group, using the given SQL build and merge aggregates.

    Sketches are merged in two stages. With a single stage, each group's reducer would receive a
    sketch from every scan task.
    """
    merge_bucket = F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE} AS lane")
    buckets = tokens.select(*group_cols, "word", merge_bucket).groupBy(
        *group_cols, "lane"
    )
    partial_sketches = buckets.agg(
        F.count("*").alias("n_words"), F.expr(build_sql).alias("sketch")
    )
    # Group by a constant so that empty input returns no rows instead of merging zero sketches.
    groups = partial_sketches.groupBy(*group_cols, F.lit(True).alias("any"))
    return groups.agg(
        F.sum("n_words").alias("n_words"), F.expr(merge_sql).alias("sketch")
    ).drop("any")


def build_vocabulary_sketches(tokens: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `n_words` and a mergeable HyperLogLog `sketch` of the vocabulary per group."""
    build_sql = f"hll_sketch_agg(word, {DISTINCT_SKETCH_BITS})"
    return _aggregate_sketches(tokens, group_cols, build_sql, "hll_union_agg(sketch)")


def estimate_vocabulary_sizes(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Return total and estimated distinct word counts per group, plus subtotals with null keys."""
    return sketches.cube(*group_cols).agg(
        F.sum("n_words").alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def estimate_vocabulary_overlaps(tokens: DataFrame, group_col: str) -> DataFrame:
    """Estimate vocabulary Jaccard similarity per pair of groups, `<group_col>_a` < `<group_col>_b`."""
    build_sql = f"theta_sketch_agg(word, {OVERLAP_SKETCH_BITS})"
    merge_sql = f"theta_union_agg(sketch, {OVERLAP_SKETCH_BITS})"
    sketches = materialize(
        _aggregate_sketches(tokens, [group_col], build_sql, merge_sql).drop("n_words")
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    # A union sized to hold both samples preserves their theta threshold, so its error is correlated
    # with the intersection's and largely cancels in the ratio.
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", OVERLAP_SKETCH_BITS + 2)
    )
    overlap = F.least(intersection_size / union_size, F.lit(1.0)).alias(
        "overlap_estimate"
    )
    return pair_group_summaries(sketches, tile_edge=16).select(
        f"{group_col}_a", f"{group_col}_b", overlap
    )


def find_heavy_hitters(
    tokens: DataFrame, *group_cols: str, one_in: int = 1000
) -> DataFrame:
    """Return all words above 1 / `one_in` of their group's `n_words`, with a few false positives.

    The error in `cnt_estimate` is at most half that threshold, regardless of row order. Uses a
    Misra-Gries sketch, whose error is at most 3.5 / slots of the total word count.
    """
    build_sql = f"approx_top_k_accumulate(word, {7 * one_in})"
    sketches = _aggregate_sketches(
        tokens, group_cols, build_sql, f"approx_top_k_combine(sketch, {7 * one_in})"
    )
    top_words = F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})")
    words = sketches.select(
        *group_cols, F.inline(top_words).alias("word", "cnt_estimate"), "n_words"
    )
    return words.filter(F.col("cnt_estimate") > F.col("n_words") / one_in)


def estimate_top_common_words(
    tokens_a: DataFrame, tokens_b: DataFrame, k: int = TOP_WORDS, one_in: int = 10_000
) -> DataFrame:
    """Estimate the top k common words and their counts, among those above 1 / `one_in` of both texts."""
    heavy_hitters_a, heavy_hitters_b = (
        find_heavy_hitters(tokens, one_in=one_in).withColumnRenamed(
            "cnt_estimate", "cnt"
        )
        for tokens in (tokens_a, tokens_b)
    )
    top_words = top_k(find_common_words(heavy_hitters_a, heavy_hitters_b), k)
    return top_words.selectExpr("rank", "word", "cnt AS cnt_estimate")


def _explode_count_min_counters() -> Column:
    counters = (
        F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(COUNT_MIN_WIDTH))
        + row * COUNT_MIN_WIDTH
        for row in range(COUNT_MIN_DEPTH)
    )
    return F.explode(F.array(*counters)).alias("counter")


def build_count_min_sketch(tokens: DataFrame) -> DataFrame:
    """Build a count-min sketch as a table of at most DEPTH * WIDTH rows: `counter`, `cnt`."""
    # Pre-aggregating hashes each word once and shuffles fewer rows than per-task counters would.
    counters = count_words(tokens).select(_explode_count_min_counters(), "cnt")
    return counters.groupBy("counter").agg(F.sum("cnt").alias("cnt"))


def estimate_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Look up each distinct `word` in a count-min sketch. `cnt_estimate` never underestimates."""
    probes = (
        words.select("word").distinct().select("word", _explode_count_min_counters())
    )
    counter_values = probes.join(sketch, "counter", "left").fillna({"cnt": 0})
    return counter_values.groupBy("word").agg(F.min("cnt").alias("cnt_estimate"))


def estimate_group_size_quantiles(
    ratings: DataFrame,
    group_col: str,
    permilles: Sequence[int] = (250, 500, 750, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of the row count per `group_col` value, with rank error at most 0.0001."""
    probabilities = [permille / 1000 for permille in permilles]
    summary = (
        ratings.groupBy(group_col)
        .count()
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("count", probabilities, 10_000).alias("sizes"),
        )
    )
    return summary.select(
        "n", F.posexplode("sizes").alias("at", "size_estimate")
    ).select(
        F.lit(list(permilles))[F.col("at")].alias("permille"), "n", "size_estimate"
    )
