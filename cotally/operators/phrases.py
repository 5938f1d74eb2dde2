"""Word co-occurrence within a line: collocations, nearby word pairs and word graphs.

`masked_lines` is the output of `mask_stop_words`. Neighbouring words are looked up by array index,
so extracting pairs is linear in the line length and needs no self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.operators.graphs import compute_textrank
from cotally.plans.joins import lookup, total
from cotally.plans.scratch import materialize


def _extract_word_pairs(
    lines: DataFrame, words: Column, max_distance: int, *keep: str
) -> DataFrame:
    """Return non-null (`first_word`, `second_word`) pairs at most `max_distance` positions apart."""
    next_words = F.array(
        *(
            F.get("words", F.col("pos") + offset)
            for offset in range(1, max_distance + 1)
        )
    )
    # With an inner explode, the optimizer would tokenize every line again to filter out empty ones.
    return (
        lines.select(*keep, words.alias("words"))
        .select("*", F.posexplode_outer("words").alias("pos", "first_word"))
        .select(*keep, "first_word", F.explode(next_words).alias("second_word"))
        .filter(F.col("first_word").isNotNull() & F.col("second_word").isNotNull())
    )


def _canonicalize_pairs(pairs: DataFrame, *keep: str) -> DataFrame:
    return pairs.filter(F.col("first_word") != F.col("second_word")).select(
        *keep,
        F.least("first_word", "second_word").alias("word_a"),
        F.greatest("first_word", "second_word").alias("word_b"),
    )


def find_collocations(masked_lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return frequent bigrams and their `lift` over chance. Bigrams never span a stop word."""
    bigram_cols = ["first_word", "second_word"]
    pairs = _extract_word_pairs(masked_lines, F.col("words"), 1)
    bigrams = materialize(pairs.groupBy(*bigram_cols).agg(F.count("*").alias("cnt")))
    frequent = bigrams.filter(F.col("cnt") >= min_count)
    for word_col, count_col in zip(
        bigram_cols, ("n_starting", "n_ending"), strict=True
    ):
        frequent = lookup(
            frequent,
            bigrams.groupBy(word_col).agg(F.sum("cnt").alias(count_col)),
            word_col,
        )
    observed = F.col("cnt").cast("double") * total(bigrams, F.sum("cnt"))
    expected = F.col("n_starting").cast("double") * F.col("n_ending")
    return frequent.select(*bigram_cols, "cnt", (observed / expected).alias("lift"))


def extract_nearby_word_pairs(
    masked_lines: DataFrame, max_distance: int = 5
) -> DataFrame:
    """Return one row per co-occurrence of two words within `max_distance`, with `word_a` < `word_b`."""
    return _canonicalize_pairs(
        _extract_word_pairs(masked_lines, F.col("words"), max_distance)
    )


def count_word_cooccurrences(
    masked_lines: DataFrame, max_distance: int = 5, min_count: int = 5
) -> DataFrame:
    """Count co-occurrences of distinct words within `max_distance`. Stop words add to the distance."""
    return (
        extract_nearby_word_pairs(masked_lines, max_distance)
        .groupBy("word_a", "word_b")
        .agg(F.count("*").alias("co"))
        .filter(F.col("co") >= min_count)
    )


def build_word_edges(masked_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return one edge per occurrence of two distinct adjacent words, after removing stop words."""
    return _canonicalize_pairs(
        _extract_word_pairs(masked_lines, F.array_compact("words"), 1, *group_cols),
        *group_cols,
    )


def compute_word_centrality(masked_lines: DataFrame, steps: int = 10) -> DataFrame:
    """Compute each word's `n_links` and `centrality` in the `build_word_edges` graph, per `corpus`."""
    # Words never contain spaces, so the first space in a node id separates the word from the corpus.
    node_ids = (
        F.concat(word_col, F.lit(" "), "corpus") for word_col in ("word_a", "word_b")
    )
    ranked = compute_textrank(
        build_word_edges(masked_lines, "corpus")
        .select(*node_ids)
        .toDF("source", "target"),
        steps,
    )
    word, corpus = (F.split("node", " ", 2)[index] for index in range(2))
    corpus = corpus.cast(masked_lines.schema["corpus"].dataType)
    return ranked.select(
        corpus.alias("corpus"), word.alias("word"), "n_links", "centrality"
    )
