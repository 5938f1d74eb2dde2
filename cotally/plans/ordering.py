"""Rankings and running totals that never sort a whole table, or a whole group, in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.plans.joins import materialize_lookup_table
from cotally.plans.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top k rows with a 1-based `rank`. Each task emits only its local top k."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top k rows of each group with a 1-based `rank`.

    Spark plans this as a window group limit on both sides of the shuffle, so even the largest group
    shuffles at most k rows per task. This applies for k up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    totals: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum per entry of `totals`, within each group or over the whole DataFrame.

    The rows are range-partitioned and each partition is summed independently. Its first group is
    then offset by that group's total from preceding partitions. There is at most one offset row per
    partition, so the offsets are safe to broadcast. The order must have no ties within a group.
    """
    ranges = df.repartitionByRange(*group, *order)
    ranges = materialize(
        ranges.withColumns({"_range": F.spark_partition_id(), "_all": F.lit(0)})
    )
    group = list(group) or ["_all"]
    range_keys = [*group, "_range"]

    preceding_window = Window.partitionBy(*group).orderBy("_range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy(*range_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
        .dropna("all", subset=[f"_before_{name}" for name in totals])
    )

    running_window = Window.partitionBy(*range_keys).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = [
        (
            F.sum(value).over(running_window) + F.coalesce(f"_before_{name}", F.lit(0))
        ).alias(name)
        for name, value in totals.items()
    ]
    return ranges.join(F.broadcast(offsets), range_keys, "left").select(
        *df.columns, *running_sums
    )


def with_row_number(
    df: DataFrame, name: str, order: SortOrder, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each non-null group or over the whole DataFrame.

    The rows are globally sorted and materialized with consecutive ids per partition. One offset per
    partition and group converts the ids to row numbers, so reading the result does not reshuffle.
    """
    id_cols = {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    ranges = materialize(
        df.orderBy(*group, *order).withColumns(id_cols | {"_all": F.lit(0)})
    )
    range_keys = ["_all", *group, "_range"]
    last_row_number = F.sum(F.count("*")).over(
        Window.partitionBy("_all", *group).orderBy("_range")
    )
    offsets = ranges.groupBy(*range_keys).agg(
        (last_row_number - F.max("_id")).alias("_offset")
    )
    offsets = materialize_lookup_table(offsets) if group else F.broadcast(offsets)
    return ranges.join(offsets, range_keys).select(
        *df.columns, F.expr("_id + _offset").alias(name)
    )
