"""User segmentation by k-means, with each user an L2-normalised binary vector of their items.

Centroids are stored as a table with one row per item. The assignment and update steps are each a
join and a partial aggregate over all pairs. Only a few values per segment reach the driver.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.functions.vectors import build_array_expr
from cotally.models.base import TableModel
from cotally.operators.ratings import count_items_per_user
from cotally.plans.partitions import hash_bucket
from cotally.plans.scratch import LoopState

# The fit has converged when an iteration reassigns at most this fraction of users.
CONVERGENCE_THRESHOLD = 0.02


@dataclass(frozen=True)
class SegmentModel(TableModel):
    """K-means model. `centres` holds a `weights` array per `item_id`, one entry per segment."""

    centres: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame, n_segments: int = 8, max_steps: int = 30) -> Self:
        """Fit the centroids on distinct pairs of `user_id` and `item_id`.

        Initial segments are assigned by hashing the user id. An empty segment is reseeded with the
        user farthest from their centroid, so there are fewer than `n_segments` centroids only if
        there are fewer distinct item sets.
        """
        users = count_items_per_user(pairs).withColumn(
            "segment", hash_bucket(["user_id"], n_segments)
        )
        sizes = dict(users.groupBy("segment").count().collect())
        assignment_state = LoopState(
            n_moved=F.expr("count_if(segment != earlier)"),
            sizes=build_array_expr("count_if(segment = {i})", n_segments),
        )
        centroid_state = LoopState(lengths=_squared_norms(n_segments))
        centroids = centroid_state.advance(_compute_centroids(pairs, users, sizes))
        for _ in range(max_steps if sizes else 0):
            squared_norms = dict(zip(sorted(sizes), centroid_state.measured["lengths"]))
            previous = users.selectExpr("user_id", "segment AS earlier")
            users = assignment_state.advance(
                _assign_nearest_segment(pairs, centroids, squared_norms).join(
                    previous, "user_id"
                )
            )
            sizes = {
                segment: size
                for segment, size in enumerate(assignment_state.measured["sizes"])
                if size
            }
            converged = assignment_state.measured[
                "n_moved"
            ] <= CONVERGENCE_THRESHOLD * sum(sizes.values())
            if reseeded := _reseed_empty_segments(
                users, sorted(set(range(n_segments)) - sizes.keys())
            ):
                users, converged = reseeded, False
                sizes = dict(users.groupBy("segment").count().collect())
            centroids = centroid_state.advance(_compute_centroids(pairs, users, sizes))
            if converged:
                break
        return cls(centroids)

    def assign(self, pairs: DataFrame) -> DataFrame:
        """Return each user's `n_items` and the `segment` with the nearest centroid."""
        n_segments = self.centres.agg(F.max(F.size("weights"))).first()[0] or 1
        (squared_norms,) = self.centres.agg(_squared_norms(n_segments)).first()
        return _assign_nearest_segment(
            pairs, self.centres, dict(enumerate(squared_norms))
        ).drop("distance")


def _squared_norms(n_segments: int) -> Column:
    return build_array_expr("coalesce(sum(pow(get(weights, {i}), 2)), 0)", n_segments)


def _compute_centroids(
    pairs: DataFrame, users: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Compute the centroids of the non-empty segments, ordered by segment id."""
    means = (
        F.expr(f"sum(IF(segment = {segment}, 1 / sqrt(n_items), 0)) / {size}")
        for segment, size in sorted(sizes.items())
    )
    by_item = pairs.join(users, "user_id").groupBy("item_id")
    return by_item.agg(F.array(*means).cast("array<double>").alias("weights"))


def _assign_nearest_segment(
    pairs: DataFrame, centroids: DataFrame, squared_norms: dict[int, float]
) -> DataFrame:
    """Return each user's `n_items`, nearest `segment` and squared `distance` to its centroid."""
    dot_product_sql = "sum(coalesce(weights[{}], 0)) / sqrt(count(*))"
    distances = (
        F.struct(
            (1 + squared_norm - 2 * F.expr(dot_product_sql.format(index))).alias(
                "distance"
            ),
            F.lit(segment).alias("segment"),
        )
        for index, (segment, squared_norm) in enumerate(squared_norms.items())
    )
    users = pairs.join(centroids, "item_id", "left").groupBy("user_id")
    users = users.agg(
        F.count("*").alias("n_items"), F.array_min(F.array(*distances)).alias("best")
    )
    return users.select("user_id", "n_items", "best.segment", "best.distance")


def _reseed_empty_segments(
    users: DataFrame, empty_segments: list[int]
) -> DataFrame | None:
    """Reassign the users farthest from their centroids to empty segments; None if no user moves."""
    if not empty_segments:
        return None
    candidates = users.groupBy(F.round("distance", 9).alias("distance")).agg(
        F.min("user_id")
    )
    seeds = (
        candidates.filter("distance > 0")
        .orderBy(F.desc("distance"))
        .take(len(empty_segments))
    )
    segment = F.col("segment")
    for segment_id, (_, user_id) in zip(empty_segments, seeds):
        segment = F.when(F.col("user_id") == user_id, segment_id).otherwise(segment)
    return users.withColumn("segment", segment) if seeds else None
