"""Graph algorithms as joins and aggregations. `edges` has the columns `source` and `target`."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.plans.grid import ROWS, TiledMatrix
from cotally.plans.joins import lookup, materialize_lookup_table, total
from cotally.plans.partitions import repartition_by_keys
from cotally.plans.scratch import LoopState, materialize
from cotally.plans.solver import solve_symmetric

DAMPING = 0.85
RESTART_PROBABILITY = 0.15

_EDGE_COLUMNS = ("source", "target")


def symmetrize_edges(
    edges: DataFrame, src_col: str = "source", dst_col: str = "target"
) -> DataFrame:
    """Return every edge together with its reverse, in a single pass."""
    reversed_edge = F.struct(
        F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col)
    )
    value_cols = [name for name in edges.columns if name not in (src_col, dst_col)]
    return edges.select(
        F.inline(F.array(F.struct(src_col, dst_col), reversed_edge)), *value_cols
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated `node` a `label` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash until no edges remain. The graph shrinks by a constant factor
    per step regardless of its shape, so even a long chain takes a logarithmic number of steps.
    """
    state = LoopState(n_edges=F.count("*"))
    contractions = []
    for step in count():
        endpoints = F.least(*_EDGE_COLUMNS).alias("source"), F.greatest(
            *_EDGE_COLUMNS
        ).alias("target")
        edges = state.advance(
            edges.filter("source != target").select(*endpoints).distinct()
        )
        if state.measured["n_edges"] == 0:
            break
        src_priority = _random_priority("source", step)
        dst_priority = _random_priority("target", step)
        parents = (
            symmetrize_edges(edges)
            .groupBy("source")
            .agg(F.least(src_priority, F.min(dst_priority))["id"])
        )
        contractions.append(materialize(parents.toDF("node", "label")))
        for endpoint in _EDGE_COLUMNS:
            labelled_edges = edges.join(
                contractions[-1].toDF(endpoint, "label"), endpoint
            )
            edges = labelled_edges.drop(endpoint).withColumnRenamed("label", endpoint)

    labels = edges.toDF("node", "label")
    for contraction in reversed(contractions):
        joined = contraction.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _random_priority(node_col: str, step: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(step), node_col).alias("lot"), F.col(node_col).alias("id")
    )


def propagate_labels(nodes: DataFrame, edges: DataFrame, n_steps: int) -> DataFrame:
    """Detect communities by synchronous label propagation over undirected edges: `node`, `label`.

    In each step, every node adopts the most frequent label among itself and its neighbours. Ties go
    to the smallest label.
    """
    adjacency = symmetrize_edges(edges.select(*_EDGE_COLUMNS)).union(
        nodes.select("node", "node")
    )
    adjacency = materialize(adjacency.distinct())
    labels = nodes.selectExpr("node", "node AS label")
    for _ in range(n_steps):
        messages = lookup(adjacency, labels.toDF("source", "label"), "source")
        label_counts = messages.groupBy(F.col("target").alias("node"), "label").count()
        labels = label_counts.groupBy("node").agg(
            F.expr("min(struct(-count, label)).label AS label")
        )
    return labels


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank over symmetric edges with a `weight`, to within a relative `tolerance`.

    Returns `node` and `share`. With D the weighted degree matrix and W the edge weights, the shares
    are proportional to D y, where y solves (D - DAMPING * W) y = 1. This system is symmetric, so
    solving it takes far fewer passes over the edges than power iteration.
    """
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("diagonal")
    )
    degrees = materialize(nodes.join(degrees, "node", "left").fillna({"diagonal": 1}))
    damped_edges = edges.withColumn("weight", -DAMPING * F.col("weight"))
    solution = solve_symmetric(
        degrees.withColumn("target", F.lit(1.0)), damped_edges, tolerance
    )
    raw_scores = solution.join(degrees, "node").selectExpr(
        "node", "solution * diagonal AS visits"
    )
    return raw_scores.select(
        "node", (F.col("visits") / total(raw_scores, F.sum("visits"))).alias("share")
    )


def compute_textrank(edges: DataFrame, n_steps: int) -> DataFrame:
    """Run `n_steps` iterations of TextRank (Mihalcea and Tarau, 2004) from initial scores of 1.

    Returns `node`, `n_links` and `centrality`. Edges are treated as undirected and deduplicated.
    They are shuffled once, and each iteration transfers only the node values.
    """

    def build_degree_terms(edge_values: np.ndarray) -> tuple[np.ndarray, ...]:
        return np.ones_like(edge_values), np.ones_like(edge_values)

    def build_messages(
        edge_values: np.ndarray, *contribs: np.ndarray
    ) -> list[np.ndarray]:
        return [
            np.hstack((np.ones_like(edge_values), contrib))
            for contrib in reversed(contribs)
        ]

    # Each node's vector is [degree, centrality].
    with TiledMatrix(edges.select(*_EDGE_COLUMNS, F.lit(1)), symmetric=True) as matrix:
        nodes = matrix.sums(build_degree_terms).map(
            lambda degrees: np.hstack((degrees, np.ones_like(degrees)))
        )
        for _ in range(n_steps):
            message_sums = matrix.sums(
                build_messages,
                nodes.map(lambda vectors: vectors[:, 1:] / vectors[:, :1]),
            )
            nodes = message_sums.map(
                lambda sums: sums * [1, DAMPING] + [0, RESTART_PROBABILITY]
            )
        output_exprs = (
            "id AS node",
            "bigint(vector[0]) AS n_links",
            "vector[1] AS centrality",
        )
        return materialize(matrix.table(ROWS, nodes).selectExpr(*output_exprs))


def random_walk_with_restart(
    origins: DataFrame, edges: DataFrame, n_steps: int
) -> DataFrame:
    """Run a random walk with restart from each `origin` and return the `mass` at each `node`.

    Each origin starts with unit mass. In each step, a node distributes `DAMPING` of its mass evenly
    over its outgoing edges and discards the rest; the origin then gains `RESTART_PROBABILITY`.
    Nodes must have bounded out-degree.
    """
    adjacency = materialize_lookup_table(
        edges.groupBy("source").agg(F.collect_list("target")).toDF("node", "exits")
    )
    partitioned_origins = repartition_by_keys(origins, "origin")
    masses = partitioned_origins.selectExpr("origin", "origin AS node", "1D AS mass")

    # Encode the restart as a null target so that each step reads the previous result only once.
    is_origin = F.col("node") == F.col("origin")
    targets = F.coalesce("exits", F.array())
    targets = F.when(is_origin, F.array_append(targets, F.lit(None))).otherwise(targets)
    mass_per_edge = (F.col("mass") * DAMPING / F.size("exits")).alias("passed")
    for _ in range(n_steps):
        transitions = masses.join(adjacency, "node", "left")
        transitions = transitions.select(
            "origin", mass_per_edge, F.explode(targets).alias("exit")
        )
        incoming_mass = F.when(F.col("exit").isNull(), RESTART_PROBABILITY).otherwise(
            F.col("passed")
        )
        masses = transitions.groupBy(
            "origin", F.coalesce("exit", "origin").alias("node")
        )
        masses = masses.agg(F.sum(incoming_mass).alias("mass"))
    return masses
