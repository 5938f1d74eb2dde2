"""Solve large sparse linear systems with one join and one aggregation per iteration.

Implements the conjugate gradient method with a Jacobi (diagonal) preconditioner. It uses the
Chronopoulos and Gear (1989) variant, which allows an iteration's inner products to be computed
while its state is written. The state has one row per node, with its entry of each of these vectors:

- `solution`: the current x;
- `residual`: b - A x;
- `direction`: the previous search direction, and `direction_image`: A times that direction;
- `image`: A times the preconditioned residual.

Each node's edges are salted and packed once into `n_pieces` rows of bounded size, and each
iteration replicates the node's value to every piece. This spreads high-degree nodes over many tasks
regardless of the join strategy. The packed edges keep their partitioning, so an iteration shuffles
only values, never edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.plans.joins import with_salt
from cotally.plans.partitions import explode_buckets, kept_by, repartition_by_keys
from cotally.plans.scratch import LoopState

MAX_STEPS = 500
EDGES_PER_PIECE = 1_000

_VECTORS = ("diagonal", "solution", "residual", "direction", "direction_image")
_STATE = ("n_pieces", *_VECTORS)
_PIECE = ["source", "piece"]


def solve_symmetric(
    nodes: DataFrame, edges: DataFrame, max_residual: float
) -> DataFrame:
    """Solve A x = b for a symmetric positive definite A, returning `node` and `solution`.

    `nodes` has `node`, `diagonal` (of A) and `target` (b). `edges` holds the off-diagonal entries
    of A as `source`, `target` and `weight`, in both directions, and is read twice. Iteration stops
    when the largest absolute residual is at most `max_residual`.
    """
    state = LoopState(
        progress=F.expr("sum(residual * residual / diagonal)"),
        curvature=F.expr("sum(image * residual / diagonal)"),
        worst=F.expr("coalesce(max(abs(residual)), 0)"),
    )
    with kept_by(_pack_edges(edges), *_PIECE) as packed_edges:
        vectors = _init_state(nodes, packed_edges)
        prev_gamma, alpha = float("inf"), 1.0
        for _ in range(MAX_STEPS):
            vectors = state.advance(_with_matvec_product(vectors, packed_edges))
            if state.measured["worst"] <= max_residual:
                return vectors.select("node", "solution")
            gamma = state.measured["progress"]
            beta = gamma / prev_gamma
            alpha = gamma / (state.measured["curvature"] - beta * gamma / alpha)
            vectors, prev_gamma = _update_vectors(vectors, beta, alpha), gamma
    raise ArithmeticError(f"no solution within {max_residual} after {MAX_STEPS} steps")


def _pack_edges(edges: DataFrame) -> DataFrame:
    """Collect edges into a `cells` array per `source` and `piece`, with the source's `n_pieces`."""
    salted_edges = with_salt(
        edges.select("source", "target", "weight"), "source", EDGES_PER_PIECE
    )
    cells = F.collect_list(F.struct("target", "weight")).alias("cells")
    return (
        repartition_by_keys(salted_edges, *_PIECE)
        .groupBy(*_PIECE, "n_pieces")
        .agg(cells)
    )


def _init_state(nodes: DataFrame, packed_edges: DataFrame) -> DataFrame:
    """Build the initial solver state for x = 0."""
    hubs = (
        packed_edges.filter("n_pieces > 1")
        .selectExpr("source AS node", "n_pieces")
        .distinct()
    )
    nodes_with_pieces = nodes.join(hubs, "node", "left").fillna({"n_pieces": 1})
    vector_exprs = "double(diagonal)", "0D", "double(target)", "0D", "0D"
    return nodes_with_pieces.selectExpr("node", "n_pieces", *vector_exprs).toDF(
        "node", *_STATE
    )


def _compute_edge_messages(vectors: DataFrame, packed_edges: DataFrame) -> DataFrame:
    """Compute each edge's contribution to the `image` of its target `node`."""
    scaled_residuals = vectors.select(
        F.col("node").alias("source"),
        explode_buckets(F.col("n_pieces").cast("int")).alias("piece"),
        F.expr("residual / diagonal AS scaled"),
    )
    terms = packed_edges.join(scaled_residuals, _PIECE).select(
        "scaled", F.inline("cells")
    )
    return terms.selectExpr("target AS node", "weight * scaled AS image")


def _with_matvec_product(vectors: DataFrame, packed_edges: DataFrame) -> DataFrame:
    """Add `image`, the product of A and the preconditioned residual."""
    diagonal_terms = vectors.withColumn("image", F.col("residual"))
    grouped = diagonal_terms.unionByName(
        _compute_edge_messages(vectors, packed_edges), allowMissingColumns=True
    ).groupBy("node")
    return grouped.sum(*_STATE, "image").toDF("node", *_STATE, "image")


def _update_vectors(vectors: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = F.expr("residual / diagonal") + F.col("direction") * beta
    direction_image = F.col("image") + F.col("direction_image") * beta
    solution = F.col("solution") + direction * alpha
    residual = F.col("residual") - direction_image * alpha
    updated_cols = "diagonal", solution, residual, direction, direction_image
    return vectors.select("node", "n_pieces", *updated_cols).toDF("node", *_STATE)
