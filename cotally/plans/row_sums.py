"""Compute the top cells of each row in the product of two very sparse matrices.

Such a product has about as many cells as product terms, so partial aggregation saves nothing and a
join would shuffle and sort every term. Instead, the matrices are co-partitioned by inner key, and
the terms are sent in compressed batches to their row's home partition, which sums them and emits
only the top cells. Partition counts are derived from the data sizes so that no stage has to spill.
"""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cotally.kernels import sparse
from cotally.kernels.packs import deal
from cotally.plans.joins import materialize_lookup_table
from cotally.plans.ordering import top_k_per_group
from cotally.plans.partitions import (
    hash_bucket,
    explode_buckets,
    choose_partition_count,
)
from cotally.plans.scratch import materialize

ENTRIES_PER_PIECE = 2_000
# An inner key with more entries or cells than this is split into tiles of about this many per side.
CELLS_PER_PACK = 1_000

# Per-task targets: input rows joined, product terms sent, and terms received by a home partition.
MATCHED_ROWS = 2_000_000
SENT_TERMS = 100_000_000
HOME_TERMS = 4_000_000


def multiply_top_n(
    left: DataFrame, right: DataFrame, n: int, without: str
) -> DataFrame:
    """Return the top n cells per row of `left` times `right` as `row`, `column`, `score`, `rank`.

    The inputs have the positional columns (row, inner key, weight) and (inner key, column, weight),
    and are read more than once. Each row excludes columns equal to its own id if `without` is
    "row", or to one of its inner keys if it is "inner". Ties go to the smaller column. Rows with
    very many entries are salted and summed across several tasks.
    """
    column_type = right.schema[1].dataType
    left, right = _cast_to_common_types(left, right, without)
    n_salts = F.ceil(F.count("*") / ENTRIES_PER_PIECE).cast("int").alias("n_pieces")
    hot_rows = materialize_lookup_table(
        left.groupBy("row").agg(n_salts).filter("n_pieces > 1")
    )
    salt = F.coalesce(
        hash_bucket(["inner"], F.col("n_pieces")), F.lit(sparse.WHOLE_ROW)
    )
    entries = left.join(hot_rows, "row", "left").select(
        *left.columns, salt.alias("piece")
    )

    schema = left.selectExpr(
        "row", f"`{without}` AS column", "weight AS score", "0 AS rank"
    ).schema
    sum_terms = partial(sparse.sum_terms, n=max(n, 0))
    cells = _partition_terms(entries, right, without).mapInArrow(
        sum_terms, schema.toNullable()
    )
    if not hot_rows.isEmpty():
        cells = materialize(cells)
        is_partial = F.col("rank") == sparse.UNRANKED
        sums = (
            cells.filter(is_partial)
            .groupBy("row", "column")
            .agg(F.sum("score").alias("score"))
        )
        excluded_cells = left.join(hot_rows, "row").select(
            "row", F.col(without).alias("column")
        )
        sums = sums.join(excluded_cells.distinct(), ["row", "column"], "left_anti")
        top_cells = top_k_per_group(sums, ["row"], [F.desc("score"), "column"], n)
        cells = cells.filter(~is_partial).unionByName(top_cells)
    return cells.withColumn("column", F.col("column").cast(column_type))


def _cast_to_common_types(
    left: DataFrame, right: DataFrame, without: str
) -> list[DataFrame]:
    """Cast both inputs so that compared ids share a type and weights use a 64-bit type."""
    left = left.toDF("row", "inner", "weight")
    right = right.toDF("inner", "column", "weight")
    combined = left.select("inner", without, "weight").union(right)
    inner_type, column_type, weight_type = (field.dataType for field in combined.schema)
    types = {"inner": inner_type, "column": column_type, without: column_type}
    types["weight"] = "long" if isinstance(weight_type, IntegralType) else "double"

    def cast_columns(df: DataFrame) -> DataFrame:
        casts = {
            name: F.col(name).cast(types[name]) for name in df.columns if name in types
        }
        return df.dropna(subset="inner").withColumns(casts)

    return [cast_columns(left), cast_columns(right)]


def _partition_terms(entries: DataFrame, cells: DataFrame, without: str) -> DataFrame:
    """Compute the product terms with `sparse.send_terms` and repartition them by `home`."""
    spark = entries.sparkSession
    keys = entries.select("inner", F.lit(True).alias("is_left"))
    keys = keys.union(cells.select("inner", F.lit(False))).groupBy("inner")
    key_counts = keys.agg(
        F.expr("count_if(is_left) AS high"), F.expr("count_if(NOT is_left) AS wide")
    )
    key_counts = materialize(key_counts)
    n_rows, n_terms = key_counts.selectExpr(
        "sum(high + wide)", "sum(high * (wide + 1D))"
    ).first()
    n_rows, n_terms = n_rows or 0, int(n_terms or 0)
    n_join_partitions = max(
        choose_partition_count(spark, n_rows, MATCHED_ROWS), ceil(n_terms / SENT_TERMS)
    )
    n_home_partitions = choose_partition_count(spark, n_terms, HOME_TERMS)
    hot_keys = materialize_lookup_table(
        key_counts.filter(F.greatest("high", "wide") > CELLS_PER_PACK)
    )

    def count_salts(size_col: str) -> Column:
        return F.greatest(F.ceil(F.col(size_col) / CELLS_PER_PACK), F.lit(1)).cast(
            "int"
        )

    def salt_and_serialize(df: DataFrame, is_left: bool) -> DataFrame:
        size_col, other_size_col = ("high", "wide") if is_left else ("wide", "high")
        salt_cols = {
            f"{size_col}_cut": hash_bucket(
                ["row" if is_left else "column"], count_salts(size_col)
            ),
            f"{other_size_col}_cut": explode_buckets(count_salts(other_size_col)),
        }
        tile_id = F.col("high_cut") * count_salts("wide") + F.col("wide_cut")
        replicated = df.join(hot_keys, "inner", "left").withColumns(salt_cols)
        replicated = replicated.select(*df.columns, tile_id.alias("tile"))
        replicated = replicated.withColumn(
            "part", hash_bucket(["inner", "tile"], n_join_partitions)
        )
        batches = replicated.mapInArrow(
            partial(deal, amounts=[]), "part int, pack binary"
        )
        return batches.withColumn("is_left", F.lit(is_left))

    entries = entries.withColumn(
        "home", hash_bucket(["row", "piece"], n_home_partitions)
    )
    copartitioned = (
        salt_and_serialize(entries, True)
        .union(salt_and_serialize(cells, False))
        .repartitionById(n_join_partitions, "part")
    )
    schema = "home int, entries binary, gaps binary, weights binary, names binary"
    terms = copartitioned.mapInArrow(
        partial(sparse.send_terms, without=without), schema
    )
    return terms.repartitionById(n_home_partitions, "home")
