"""Split arbitrarily large groups into sorted arrays of bounded length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotally.plans.joins import materialize_lookup_table
from cotally.plans.ordering import with_row_number
from cotally.plans.scratch import materialize

MAX_ROWS_PER_SORT = 1_000_000


def split_into_sorted_blocks(rows: DataFrame, key: str, block_size: int) -> DataFrame:
    """Sort each key's rows by the remaining columns and split them into consecutive blocks.

    Rows must be distinct. Returns the key, a 1-based `block_no`, the key's `n_rows` across all
    blocks, and the block's `entries`. A key is normally sorted and collected by one task. Hot keys
    with more than `MAX_ROWS_PER_SORT` rows are numbered across multiple tasks.
    """
    rows = materialize(rows)
    value_cols = [name for name in rows.columns if name != key]
    key_counts = rows.groupBy(key).agg(F.count("*").alias("n_rows"))
    hot_keys = materialize_lookup_table(
        key_counts.filter(F.col("n_rows") > MAX_ROWS_PER_SORT)
    )

    def collect_blocks(numbered_rows: DataFrame) -> DataFrame:
        block_no = F.ceil(F.col("place") / block_size).cast("int").alias("block_no")
        entries = F.sort_array(F.collect_list(F.struct(*value_cols)))
        return numbered_rows.groupBy(key, block_no).agg(entries.alias("entries"))

    key_window = Window.partitionBy(key)
    cold_rows = rows.join(hot_keys, key, "left_anti")
    blocks = collect_blocks(
        cold_rows.withColumn(
            "place", F.row_number().over(key_window.orderBy(*value_cols))
        )
    )
    blocks = blocks.withColumn("n_rows", F.sum(F.size("entries")).over(key_window))
    if not hot_keys.isEmpty():
        hot_rows = with_row_number(
            rows.join(hot_keys, key, "left_semi"), "place", value_cols, [key]
        )
        blocks = blocks.unionByName(collect_blocks(hot_rows).join(hot_keys, key))
    return blocks.select(key, "block_no", "n_rows", "entries")
