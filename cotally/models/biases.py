"""Baseline rating model: global mean + user bias + item bias."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.models.base import TableModel
from cotally.operators.graphs import symmetrize_edges
from cotally.plans.joins import total
from cotally.plans.scratch import materialize
from cotally.plans.solver import solve_symmetric


def _node(side: str) -> Column:
    return F.concat(F.lit(f"{side}:"), F.col(f"{side}_id").cast("string"))


@dataclass(frozen=True)
class BiasModel(TableModel):
    """Predicts ratings from the global mean and per-user and per-item biases.

    `overall` holds the `mean`; `biases` has `side` (user or item), `id`, `n_pairs` and `bias`.
    """

    overall: DataFrame
    biases: DataFrame

    @classmethod
    def fit(
        cls, pairs: DataFrame, penalty: float = 5.0, tolerance: float = 0.005
    ) -> Self:
        """Fit the biases by least squares with L2 regularization of strength `penalty`.

        The normal equations are diagonally dominant by a margin of `penalty`, so residuals of at
        most `penalty * tolerance` guarantee that every bias is within `tolerance` of the optimum.
        """
        ratings = materialize(
            pairs.select(
                _node("user").alias("source"), _node("item").alias("target"), "score"
            )
        )
        edges = symmetrize_edges(ratings).withColumn("weight", F.lit(1.0))
        nodes = edges.groupBy(F.col("source").alias("node")).agg(
            F.count("*").alias("n_pairs"), F.sum("score").alias("scores")
        )
        deviation_sum = F.col("scores") - F.col("n_pairs") * total(
            ratings, F.avg("score")
        )
        nodes = materialize(
            nodes.withColumns(
                {"diagonal": F.col("n_pairs") + penalty, "target": deviation_sum}
            )
        )
        solution = solve_symmetric(nodes, edges, penalty * tolerance).join(
            nodes, "node"
        )
        side, entity_id = (F.split("node", ":", 2)[index] for index in range(2))
        biases = solution.select(side, entity_id, "n_pairs", "solution")
        global_mean = ratings.agg(F.avg("score").alias("mean"))
        return cls(global_mean, biases.toDF("side", "id", "n_pairs", "bias"))

    def predict(self, candidates: DataFrame) -> DataFrame:
        """Add `prediction` to rows with `user_id` and `item_id`. Unknown ids get a bias of zero."""
        predictions = candidates.withColumn(
            "prediction", total(self.overall, F.max("mean"))
        )
        node_biases = self.biases.selectExpr("concat(side, ':', id) AS node", "bias")
        for side in ("user", "item"):
            predictions = predictions.join(
                node_biases, _node(side) == F.col("node"), "left"
            ).select(
                *candidates.columns,
                F.expr("prediction + coalesce(bias, 0) AS prediction"),
            )
        return predictions
