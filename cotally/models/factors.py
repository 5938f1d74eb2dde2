"""Latent factor models, trained by alternating least squares (ALS).

Each half-step joins the matrix entries to one side's factors and sums the other side's normal
equations with a partial aggregate. This spreads a skewed item, even one rated by half of all users,
across all tasks; only its small linear system is solved in a single task. The entries stay
partitioned by row, so joining the row factors shuffles neither the entries nor the row equations.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.functions.vectors import (
    dot,
    gram_matrix,
    map_vectors,
    build_array_expr,
    random_vector,
)
from cotally.models.base import TableModel
from cotally.operators.ratings import USER_ITEM_KEY
from cotally.operators.scoring import LIST_LENGTH
from cotally.plans.joins import materialize_lookup_table, total
from cotally.plans.partitions import kept_by
from cotally.plans.scratch import materialize
from cotally.plans.tiles import TiledProduct


def factorize(
    entries: DataFrame, rank: int, steps: int, damping: float, implicit: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Factorise a sparse matrix given as (row id, column id, value) entries.

    Returns a DataFrame of row ids and one of column ids, each with an array of `factors`. The ids
    may have any type, and initialisation depends only on them. `damping` is the ridge penalty per
    entry. If `implicit`, every observed entry is a 1 with confidence 1 + value; all others are 0.
    """
    row_key, column_key, _ = entries.columns
    entries = entries.toDF(row_key, column_key, "value")
    column_factors = (
        entries.select(column_key)
        .distinct()
        .withColumn("factors", random_vector(column_key, rank))
    )
    column_factors = materialize_lookup_table(column_factors)
    with kept_by(entries, row_key) as partitioned:
        for _ in range(steps):
            row_factors = materialize_lookup_table(
                _solve_least_squares(
                    partitioned, column_factors, row_key, rank, damping, implicit
                )
            )
            column_factors = materialize_lookup_table(
                _solve_least_squares(
                    partitioned, row_factors, column_key, rank, damping, implicit
                )
            )
    return row_factors, column_factors


def _solve_least_squares(
    entries: DataFrame,
    fixed_factors: DataFrame,
    side: str,
    rank: int,
    damping: float,
    implicit: bool,
) -> DataFrame:
    """Solve for one side's least-squares `factors`, holding the other side's fixed."""
    weight, target = ("value", "1 + value") if implicit else ("1", "value")
    gram = gram_matrix(fixed_factors, "factors", rank) if implicit else 0
    upper_triangle = (
        f"sum({weight} * factors[{i}] * factors[{j}] + {damping if i == j else 0})"
        for i, j in combinations_with_replacement(range(rank), 2)
    )
    rhs = build_array_expr(f"sum(({target}) * factors[{{i}}])", rank)
    equations = F.concat(rhs, F.expr(f"array({', '.join(upper_triangle)})"))

    def solve(sums: np.ndarray) -> np.ndarray:
        systems, (i, j) = np.empty((len(sums), rank, rank)), np.triu_indices(rank)
        systems[:, i, j] = systems[:, j, i] = sums[:, rank:]
        return np.linalg.solve(systems + gram, sums[:, :rank, None])[..., 0]

    aggregated = (
        entries.join(fixed_factors, fixed_factors.columns[0])
        .groupBy(side)
        .agg(equations.alias("sums"))
    )
    return aggregated.select(side, map_vectors(F.col("sums"), solve).alias("factors"))


def top_dot_products(
    row_factors: DataFrame, column_factors: DataFrame, excluded: DataFrame, n: int
) -> DataFrame:
    """Return, for each row id, the n column ids with the largest dot product of `factors`.

    `excluded` holds the (row id, column id) pairs to omit. The result has the same id columns, plus
    `score` and `rank`. Each factor is an inner key of a tiled product, which masks the excluded
    columns without multiplying anything for them.
    """
    row_key, column_key = excluded.columns

    def build_key(prefix: str, col_name: str) -> Column:
        return F.concat(F.lit(prefix), F.col(col_name).cast("string")).alias("key")

    def explode_factors(vectors: DataFrame, id_col: str) -> DataFrame:
        return vectors.select(id_col, F.posexplode("factors").alias("factor", "weight"))

    left = explode_factors(row_factors, row_key).select(
        row_key, build_key("f", "factor"), "weight"
    )
    left = left.union(excluded.select(row_key, build_key("c", column_key), F.lit(0.0)))
    right = explode_factors(column_factors, column_key).select(
        build_key("f", "factor"), build_key("c", column_key), "weight"
    )
    top_n = TiledProduct(left, right).best_per_row(n, floor=float("-inf"))
    column_id = F.substr("key", F.lit(2)).cast(excluded.schema[column_key].dataType)
    return top_n.select(row_key, "rank", column_id.alias(column_key), "score")


@dataclass(frozen=True)
class RatingFactorModel(TableModel):
    """Predicts ratings as global `mean` + user and item biases + the dot product of `factors`."""

    overall: DataFrame
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls, pairs: DataFrame, rank: int = 8, steps: int = 6, shrinkage: float = 5.0
    ) -> Self:
        """Fit the mean and regularised item and user biases, then factorise `score` residuals."""
        global_mean = materialize(pairs.agg(F.avg("score").alias("mean")))
        residuals = pairs.withColumn("rest", F.col("score") - global_mean.first().mean)
        biases = []
        for side in ("item_id", "user_id"):
            damped_mean = F.sum("rest") / (F.count("*") + shrinkage)
            biases.append(
                materialize(residuals.groupBy(side).agg(damped_mean.alias("bias")))
            )
            residuals = residuals.join(biases[-1], side).selectExpr(
                *USER_ITEM_KEY, "rest - bias AS rest"
            )
        item_biases, user_biases = biases
        users, items = factorize(materialize(residuals), rank, steps, damping=0.12)
        return cls(
            global_mean,
            users.join(user_biases, "user_id"),
            items.join(item_biases, "item_id"),
        )

    def predict(self, candidates: DataFrame) -> DataFrame:
        """Add `prediction` to rows with `user_id` and `item_id`. Unknown ids contribute zero."""
        users = self.users.selectExpr(
            "user_id", "bias AS generosity", "factors AS tastes"
        )
        items = self.items.selectExpr("item_id", "bias AS quality", "factors AS traits")
        terms = (F.col("generosity"), F.col("quality"), dot("tastes", "traits"))
        prediction = sum(F.coalesce(term, F.lit(0.0)) for term in terms)
        prediction += total(self.overall, F.max("mean"))
        joined = candidates.join(users, "user_id", "left").join(
            items, "item_id", "left"
        )
        return joined.select(*candidates.columns, prediction.alias("prediction"))


@dataclass(frozen=True)
class ChoiceFactorModel(TableModel):
    """Implicit-feedback ALS model that ignores rating values (Hu, Koren and Volinsky, 2008)."""

    users: DataFrame
    items: DataFrame
    seen: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame, rank: int = 8, steps: int = 5) -> Self:
        """Train on distinct pairs of `user_id` and `item_id`."""
        seen = pairs.select(*USER_ITEM_KEY)
        interactions = seen.withColumn("chosen", F.lit(1.0))
        return cls(
            *factorize(interactions, rank, steps, damping=0.1, implicit=True), seen
        )

    def top_items(self, n: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top n unseen items: `user_id`, `rank`, `item_id`."""
        return top_dot_products(self.users, self.items, self.seen, n).drop("score")
