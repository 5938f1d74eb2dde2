"""Detect likely misspellings: words that are one edit away from a much more frequent word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.plans.joins import grid_join, lookup, total
from cotally.plans.scratch import materialize

_DELETION_EXPR = "concat(left(word, at - 1), substr(word, at + 1))"
_TRANSPOSITION_EXPR = (
    "concat(left(word, at - 1), reverse(substr(word, at, 2)), substr(word, at + 2))"
)


def suggest_spelling_corrections(counts: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Suggest corrections that are one edit away and at least `min_ratio` times as frequent.

    An edit inserts, deletes or replaces a code point, or transposes two adjacent ones. Returns each
    `word` that has a correction, with `cnt`, the most frequent correction as `suggestion` (ties are
    broken lexicographically), `suggestion_cnt` and `n_corrections`.

    Words are joined on hashes of their edit variants. Distinct words match only if they are one
    edit apart, so no verification is needed, and the join key stays short for any word length.
    """
    counts = materialize(counts.selectExpr("word", "cnt", "unhex(md5(word)) AS id"))
    frequent = counts.filter(F.col("cnt") >= min_ratio)
    candidates = counts.filter(
        F.length("word") <= total(frequent, F.max(F.length("word"))) + 1
    )
    source_variants = _generate_edit_variants(
        candidates, longer=_DELETION_EXPR, shorter="word", swapped=_TRANSPOSITION_EXPR
    )
    target_variants = _generate_edit_variants(
        frequent, longer="word", shorter=_DELETION_EXPR, swapped="word"
    )
    matches = grid_join(
        source_variants,
        target_variants.toDF("meant_id", "suggestion_cnt", "variant"),
        ["variant"],
    )
    matches = matches.filter(
        f"suggestion_cnt DIV {min_ratio} >= cnt AND id != meant_id"
    ).drop("variant")
    suggestion_lookup = frequent.selectExpr("id AS meant_id", "word AS suggestion")
    corrections = lookup(matches, suggestion_lookup, "meant_id").distinct()
    best_correction = F.min(
        F.struct((-F.col("suggestion_cnt")).alias("deficit"), "suggestion")
    )
    suggestions = corrections.groupBy("id").agg(
        best_correction.suggestion.alias("suggestion"),
        (-best_correction.deficit).alias("suggestion_cnt"),
        F.count("*").alias("n_corrections"),
    )
    return counts.join(suggestions, "id").drop("id")


def _generate_edit_variants(counts: DataFrame, **edit_exprs: str) -> DataFrame:
    """Return `id`, `cnt` and a hashed `variant` for each position and edit type of each word."""
    variant_exprs = [
        f"concat('{edit_type}:', {expr})" for edit_type, expr in edit_exprs.items()
    ]
    variant_exprs.append(f"concat(at, ':', {_DELETION_EXPR})")
    digests = ", ".join(f"unhex(md5({expr}))" for expr in variant_exprs)
    variants = f"flatten(transform(sequence(1, length(word)), at -> array({digests})))"
    return materialize(
        counts.selectExpr(
            "id", "cnt", f"explode(array_distinct({variants})) AS variant"
        )
    )
