"""Tiled multiplication of two sparse matrices whose product is nearly dense.

A join would create, hash and aggregate one row per scalar product. Instead, the left matrix is
partitioned into row blocks (bands) and the right into column blocks (stripes). Each task multiplies
one band by one stripe as arrays and emits only the requested cells, so the full product is never
shuffled. Tile size is bounded, the tile count grows with both matrices, and nothing is broadcast.
"""

from collections.abc import Callable
from functools import cached_property, partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StructType

from cotally.kernels import dense, slabs
from cotally.plans.joins import cross_join_blocks
from cotally.plans.ordering import top_k_per_group
from cotally.plans.partitions import hash_bucket

# These two limits bound task memory: 128 MB for the stripe and less for the band.
MAX_STRIPE_CELLS = 16_000_000
MAX_BAND_ENTRIES = 200_000
# These two bound task runtime by capping multiplications and output cells.
MAX_TILE_PRODUCTS = 20_000_000_000
MAX_TILE_OUTPUT = 16_000_000
# A smaller band does not justify the cost of reading its stripe.
MIN_BAND_ENTRIES = 5_000
# Number of cells in a band that are sorted at a time.
SLAB_CELLS = 2_000_000

# Approximate costs, relative to one in-tile multiplication, of replicating one left entry to an
# additional stripe and of one multiplication outside a tile.
COPIED_ENTRY_COST = 750
SPARSE_CELL_COST = 200

# Above this stripe count, replicating the left matrix to every stripe to compute a few requested
# cells costs more than joining those cells' terms.
MAX_STRIPES_FOR_CHOSEN_CELLS = 16


class TiledProduct:
    """Matrix product of `left` (row, inner key, weight) and `right` (inner key, column, weight).

    Columns are resolved by position. Cells must be unique and ids non-null. Both DataFrames are
    read twice, first to collect size statistics. Each row's results exclude columns matching its
    own inner keys, so a user is not scored for an item they have rated. The output columns are
    named after the row and inner key of `left`, followed by `score`.
    """

    def __init__(self, left: DataFrame, right: DataFrame):
        self._row_name, self._column_name, _ = left.columns
        weight_col = F.col("weight").cast("double")
        self._left = left.toDF("row", "inner", "weight").withColumn(
            "weight", weight_col
        )
        self._right = right.toDF("inner", "column", "weight").withColumn(
            "weight", weight_col
        )

        combined = self._right.unionByName(
            self._left.select("row"), allowMissingColumns=True
        )
        self._size = combined.selectExpr(
            "count(row) AS left_entries",
            "approx_count_distinct(row, 0.1) AS left_rows",
            "count(column) AS right_cells",
            "approx_count_distinct(inner, 0.1) AS right_rows",
            "approx_count_distinct(column, 0.1) AS width",
        ).first()
        self._stripes = max(
            ceil(self._size.right_rows * self.width / MAX_STRIPE_CELLS), 1
        )

    @property
    def width(self) -> int:
        """Approximate number of columns in the product."""
        return self._size.width

    @cached_property
    def terms_per_entry(self) -> float:
        """Average join fan-out from an entry of `left` to cells of `right`. Scans both inputs.

        In a long-tailed catalog this far exceeds the average number of cells per row, because most
        entries belong to a few popular items whose rows are nearly dense.
        """
        keys = self._left.select("inner", F.lit(True).alias("is_left"))
        keys = keys.union(self._right.select("inner", F.lit(False)))
        terms = F.count_if("is_left").cast("double") * F.count_if(~F.col("is_left"))
        (n_terms,) = (
            keys.groupBy("inner").agg(terms.alias("terms")).agg(F.sum("terms")).first()
        )
        return (n_terms or 0.0) / max(self._size.left_entries, 1)

    @property
    def too_sparse(self) -> bool:
        """Whether tiles would mostly multiply zeros, making sparse multiplication cheaper."""
        tile_cost = self.width + COPIED_ENTRY_COST * self._stripes
        cells_per_row = self._size.right_cells / max(self._size.right_rows, 1)
        if SPARSE_CELL_COST * cells_per_row >= tile_cost:
            return False
        return SPARSE_CELL_COST * self.terms_per_entry < tile_cost

    @property
    def too_wide(self) -> bool:
        """Whether `chosen_cells` would cost more than a join."""
        return self._stripes > MAX_STRIPES_FOR_CHOSEN_CELLS

    def cells(self, reached_only: bool, in_order: bool = False) -> DataFrame:
        """Return the product's cells, including zeros.

        `reached_only` keeps only those with a term from a non-zero cell of `right`.

        `in_order` sorts by row and column. Bands are then contiguous row ranges, so the product
        never has to be sampled for range partitioning. Each tile's output is already sorted; a
        band's tiles are packed, shuffled and merged only when there are multiple stripes.
        """
        keep = partial(dense.every_cell, reached_only=reached_only)
        n_cells = self._size.left_rows * self.width
        if self._stripes == 1 or not in_order:
            tiles = self._tiles(self._left, self._band_count(n_cells), ranges=in_order)
            return self._multiply(tiles, keep)
        # One task merges a whole band, so bands must be tile-sized and numerous enough for all cores.
        n_cores = self._left.sparkSession.sparkContext.defaultParallelism
        n_bands = max(self._band_count(n_cells * self._stripes), n_cores)
        pack = partial(
            slabs.pack_shares, keep=keep, height=ceil(SLAB_CELLS / self.width)
        )
        tiles = self._tiles(self._left, n_bands, ranges=True)
        chunks = tiles.mapInArrow(partial(dense.multiply_tile, keep=pack), slabs.SCHEMA)
        banded = chunks.withColumn(
            "_band", (F.spark_partition_id() / self._stripes).cast("int")
        )
        repartitioned = banded.repartitionById(n_bands, "_band").drop("_band")
        return self._emit(
            repartitioned.sortWithinPartitions("slab"), slabs.merge_shares
        )

    def best_per_row(
        self, n: int, floor: float = 0.0, decimals: int | None = None
    ) -> DataFrame:
        """Return each row's top n scores above `floor`, with `rank`; break ties by smaller column."""
        keep = partial(dense.best_per_row, n=n, floor=floor, decimals=decimals)
        top_n = self._multiply(
            self._tiles(self._left, self._band_count()), keep, rank=IntegerType()
        )
        if self._stripes == 1:
            return top_n
        order_by = [highest_score(decimals), self._column_name]
        return top_k_per_group(top_n, [self._row_name], order_by, n)

    def best_per_column(self, n: int, floor: float = 0.0) -> DataFrame:
        """Return each column's top n scores above `floor`, with `rank`; break ties by smaller row."""
        keep = partial(dense.best_per_column, n=n, floor=floor)
        top_n = self._multiply(
            self._tiles(self._left, self._band_count()), keep, rank=IntegerType()
        )
        return top_k_per_group(
            top_n, [self._column_name], [highest_score(), self._row_name], n
        )

    def chosen_cells(self, requested_cells: DataFrame) -> DataFrame:
        """Compute the requested cells that have a term from a non-zero cell of `right`.

        `requested_cells` must hold distinct (row, column) pairs. Along with `score`, returns the
        sum of the contributing `right` cells (`right_sum`), their count (`n_terms`), the largest
        product (`top_term`) and its inner key (`top_inner`), using the smallest key on a tie.
        """
        entries = self._left.union(requested_cells.select("*", F.lit(None)))
        return self._multiply(
            self._tiles(entries, self._band_count()),
            dense.chosen_cells,
            right_sum=DoubleType(),
            n_terms=LongType(),
            top_term=DoubleType(),
            top_inner=self._left.schema["inner"].dataType,
        )

    def _band_count(self, output_cells: int = 0) -> int:
        """Choose a band count that keeps tiles within limits and uses all cores when worthwhile."""
        n_entries = self._size.left_entries
        n_cores = self._left.sparkSession.sparkContext.defaultParallelism
        return ceil(
            max(
                n_entries / MAX_BAND_ENTRIES,
                n_entries * self.width / self._stripes / MAX_TILE_PRODUCTS,
                output_cells / self._stripes / MAX_TILE_OUTPUT,
                min(n_cores // self._stripes, n_entries / MIN_BAND_ENTRIES),
                1,
            )
        )

    def _tiles(self, left: DataFrame, n_bands: int, ranges: bool = False) -> DataFrame:
        """Build one row and partition per tile, with its band as `left` and stripe as `right`."""
        if ranges:
            left = left.repartitionByRange(n_bands, "row")
            band_id = F.spark_partition_id()
        else:
            band_id = hash_bucket(["row"], n_bands)
        right = self._right.withColumn("stripe", hash_bucket(["column"], self._stripes))
        right = right.mapInArrow(dense.pack_blocks, "stripe int, block binary")
        left = left.withColumn("part", band_id)
        right = right.toDF("part", "block")
        return cross_join_blocks(left, n_bands, right, self._stripes)

    def _multiply(
        self, tiles: DataFrame, keep: Callable, **extra_fields: DataType
    ) -> DataFrame:
        return self._emit(
            tiles, partial(dense.multiply_tile, keep=keep), **extra_fields
        )

    def _emit(
        self, df: DataFrame, kernel: Callable, **extra_fields: DataType
    ) -> DataFrame:
        schema = StructType([self._left.schema["row"], self._right.schema["column"]])
        for name, data_type in {"score": DoubleType(), **extra_fields}.items():
            schema.add(name, data_type)
        product = df.mapInArrow(kernel, schema.toNullable())
        return product.toDF(self._row_name, self._column_name, *schema.names[2:])


def highest_score(decimals: int | None = None) -> Column:
    """Return a descending sort expression for `score`, rounded to `decimals` places if given."""
    if decimals is None:
        return F.desc("score")
    return F.round(F.round("score", decimals + dense.GUARD_DIGITS), decimals).desc()
