"""Iterative aggregation over the cells of a large sparse matrix, without reshuffling the cells.

A join would shuffle every cell in every iteration, with a copy of its row and column vectors.
Instead, the cells are shuffled once into tiles of bounded size and persisted on the executors. Each
id's vector has a home partition. An iteration sends the vector once to each tile containing the id
and receives one partial sum. The loop uses RDDs, which preserve their partitioning across jobs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.kernels import grid
from cotally.kernels.packs import deal
from cotally.plans.partitions import hash_bucket, choose_partition_count
from cotally.plans.scratch import materialize

ROWS, COLUMNS = 0, 1

TILE_CELLS = 4_000_000
# Number of highest-degree ids used to assign cells to partitions. Does not affect results.
RANKED_IDS = 250_000


@dataclass(frozen=True)
class Vectors:
    """One vector per id of a `TiledMatrix`, stored as `blocks` of (side, ids, routes, matrix)."""

    blocks: RDD

    def map(self, func: Callable[[np.ndarray], np.ndarray]) -> "Vectors":
        """Apply `func` to each block's matrix, which has one row per id."""
        return Vectors(self.blocks.map(lambda block: (*block[:-1], func(block[-1]))))

    def total(self, side: int, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the small results of `func` over one side's matrices. Returns 0 if there are none."""
        return self.blocks.map(
            lambda block: func(block[-1]) if block[0] == side else 0
        ).sum()

    def release(self) -> None:
        """Clean up these vectors' shuffle files. Call after downstream vectors are computed."""
        self.blocks.cleanShuffleDependencies()


class TiledMatrix:
    """A sparse matrix persisted as tiles for the duration of a `with` block.

    `cells` has the positional columns (row id, column id, value) and is read twice. Duplicate cells
    are summed, and cells with a null id are dropped. If `symmetric`, the order of a cell's two ids
    is ignored and all ids are on the `ROWS` side.
    """

    def __init__(self, cells: DataFrame, symmetric: bool = False):
        cells = cells.toDF("row", "column", "value").dropna(subset=["row", "column"])
        self._cells = cells.withColumn("value", F.col("value").cast("double"))
        tiled_cells, self._size = (
            _partition_by_degree_hash if symmetric else _partition_by_grid
        )(self._cells)
        batches = tiled_cells.mapInArrow(
            partial(deal, amounts=["value"]), "part int, pack binary"
        )
        assemble = partial(grid.assemble, symmetric=symmetric, n_homes=self._size)
        self._tiles = self._kept(batches.rdd, assemble)
        self._homes = self._kept(self._tiles.flatMap(grid.requests), grid.register)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._tiles.unpersist()
        self._homes.unpersist()

    def load(self, side: int, df: DataFrame) -> Vectors:
        """Load vectors from rows of (id, array of doubles), which must cover all ids on `side`."""
        rows = df.toDF("id", "vector").withColumn("part", F.lit(0))
        batches = rows.mapInArrow(
            partial(deal, amounts=[]), "part int, pack binary"
        ).rdd.values()
        messages = batches.flatMap(partial(grid.send_home, n_homes=self._size))
        return Vectors(
            self._meet(self._homes, messages, partial(grid.settle, side=side))
        )

    def sums(self, terms: Callable, *vectors: Vectors) -> Vectors:
        """Sum the cell contributions for each id.

        `terms` receives matrices with one row per cell: the values and, if `vectors` are given, the
        row and column vectors. It returns the row and column contributions in the same layout.
        """

        def route_blocks(partition_id: int, blocks):
            return (
                message
                for block in blocks
                for message in grid.route_vectors_to_tiles(block, partition_id)
            )

        sc = self._tiles.context
        message_rdds = [
            vector_set.blocks.mapPartitionsWithIndex(route_blocks)
            for vector_set in vectors
        ]
        sum_tile = partial(grid.sum_tile, terms=terms)
        if message_rdds:
            partial_sums = self._meet(self._tiles, sc.union(message_rdds), sum_tile)
        else:
            partial_sums = self._tiles.mapPartitions(sum_tile)
        return Vectors(self._meet(self._homes, partial_sums, grid.sum_home))

    def table(self, side: int, vectors: Vectors) -> DataFrame:
        """Return one side's `id` and `vector`. Materialize it for use after the `with` block."""
        batches = vectors.blocks.filter(lambda block: block[0] == side).flatMap(
            grid.as_packs
        )
        rows = self._cells.sparkSession.createDataFrame(batches, "pack binary")
        _, id_type = self._cells.dtypes[side]
        return rows.mapInArrow(grid.as_rows, f"id {id_type}, vector array<double>")

    def _kept(self, messages: RDD, build_partition: Callable) -> RDD:
        partitioned_rdd = messages.partitionBy(self._size, int).mapPartitionsWithIndex(
            build_partition, True
        )
        return partitioned_rdd.persist(StorageLevel.DISK_ONLY)

    def _meet(self, persisted_rdd: RDD, messages: RDD, func: Callable) -> RDD:
        """Apply `func` to each partition and its messages. A co-partitioned union adds no shuffle."""
        return persisted_rdd.union(messages.partitionBy(self._size, int)).mapPartitions(
            func
        )


def _partition_by_grid(cells: DataFrame) -> tuple[DataFrame, int]:
    """Add each cell's tile id as `part` and return the tile count. The longer axis is split more."""
    id_counts = (F.approx_count_distinct(side, 0.1) + 1 for side in ("row", "column"))
    n_cells, n_rows, n_columns = cells.agg(F.count("*"), *id_counts).first()
    n_tiles = choose_partition_count(cells.sparkSession, n_cells, TILE_CELLS)
    n_row_buckets = min(ceil(sqrt(n_tiles * n_rows / n_columns)), n_tiles)
    n_col_buckets = ceil(n_tiles / n_row_buckets)
    tile_id = hash_bucket(["row"], n_row_buckets) * n_col_buckets + hash_bucket(
        ["column"], n_col_buckets
    )
    return cells.withColumn("part", tile_id), n_row_buckets * n_col_buckets


def _partition_by_degree_hash(cells: DataFrame) -> tuple[DataFrame, int]:
    """Like `_partition_by_grid`, but use degree-based hashing (Xie et al., 2014).

    Each cell is assigned to the tile of its lower-degree id. The many low-degree ids each appear in
    about one tile, while high-degree ids are spread across all tiles.
    """
    keys = cells.select(
        F.explode(F.array(F.xxhash64("row"), F.xxhash64("column"))).alias("key")
    )
    degrees = materialize(keys.groupBy("key").count())
    (total_degree,) = degrees.agg(F.sum("count")).first()
    n_tiles = choose_partition_count(
        cells.sparkSession, (total_degree or 0) // 2, TILE_CELLS
    )
    top_degrees = materialize(degrees.orderBy(F.desc("count"), "key").limit(RANKED_IDS))
    for side in ("row", "column"):
        degree_lookup = F.broadcast(top_degrees.toDF(f"{side}_key", f"{side}_degree"))
        cells = cells.join(
            degree_lookup, F.xxhash64(side) == F.col(f"{side}_key"), "left"
        )
    degree_diff = F.coalesce("column_degree", F.lit(0)) - F.coalesce(
        "row_degree", F.lit(0)
    )
    is_ordered = (degree_diff > 0) | (
        (degree_diff == 0) & (F.col("row") < F.col("column"))
    )
    low_degree_id = F.when(is_ordered, F.col("row")).otherwise(F.col("column"))
    high_degree_id = F.when(is_ordered, F.col("column")).otherwise(F.col("row"))
    oriented = cells.select(
        low_degree_id.alias("row"), high_degree_id.alias("column"), "value"
    )
    return oriented.withColumn("part", hash_bucket(["row"], n_tiles)), n_tiles
