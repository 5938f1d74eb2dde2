"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.plans.partitions import hash_bucket, explode_buckets, repartition_by_keys
from cotally.plans.scratch import new_scratch_path, write_and_scan
from cotally.sources.files import size_in_bytes

MAX_BROADCAST_BYTES = 8 * 2**20

# A key with more rows than this is split into tiles of about this many rows per side.
TILE_EDGE = 256

# Approximate row count at which a key is considered hot and is not processed by a single task.
HOT_KEY_ROWS = 500
_HOT_KEY_DRAWS = 8


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a lookup table with one row per key, for joining to possibly skewed rows.

    The table is broadcast if its files total at most `MAX_BROADCAST_BYTES`. Otherwise a sort-merge
    join is used, and adaptive query execution (AQE) splits the other side's skewed partitions,
    which it cannot do when the join reads directly from an aggregation.
    """
    table, strategy = materialize_with_join_hint(df)
    return table.hint(strategy)


def materialize_with_join_hint(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialize the DataFrame and return its scan with a join hint based on its size on disk."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    table = write_and_scan(df, path)
    return table, (
        "broadcast" if size_in_bytes(spark, path) <= MAX_BROADCAST_BYTES else "merge"
    )


def lookup(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to `summary` (one row per key) using `materialize_lookup_table`."""
    return rows.join(materialize_lookup_table(summary), on, how)


def with_aggregate(
    rows: DataFrame, key: str, name: str, aggregate: Column
) -> DataFrame:
    """Add a per-key aggregate to each row. Keys must be non-null, and most should be rare.

    With such keys the aggregated table is nearly as large as the input, so a `lookup` would shuffle
    three times. Instead, rare keys use a window with one shuffle and only hot keys use a `lookup`.
    Hot keys are found by sampling, which does not affect results. The input is read several times.
    """
    sample_counts = (
        rows.select(key)
        .sample(_HOT_KEY_DRAWS / HOT_KEY_ROWS, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = materialize_lookup_table(
        sample_counts.filter(F.col("count") >= _HOT_KEY_DRAWS).select(key)
    )
    window_agg = aggregate.over(Window.partitionBy(key))
    if hot_keys.isEmpty():
        return rows.withColumn(name, window_agg)
    hot_rows, cold_rows = (
        rows.join(hot_keys, key, how) for how in ("left_semi", "left_anti")
    )
    hot_rows = lookup(rows, hot_rows.groupBy(key).agg(aggregate.alias(name)), key)
    return (
        cold_rows.withColumn(name, window_agg)
        .unionByName(hot_rows)
        .select(*rows.columns, name)
    )


def total(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in any other DataFrame."""
    return df.agg(aggregate).scalar()


def with_salt(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Salt each key's distinct rows into buckets of about `size`, adding `n_pieces` and `piece`."""
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / size).cast("int").alias("n_pieces")
    )
    joined = lookup(rows, salt_counts.filter("n_pieces > 1"), key, "left").fillna(
        {"n_pieces": 1}
    )
    salt = hash_bucket(rows.columns, F.col("n_pieces"))
    return joined.select(*rows.columns, "n_pieces", salt.alias("piece"))


def self_join_by_key(
    rows: DataFrame, key: str, tile_edge: int = TILE_EDGE
) -> DataFrame:
    """Return every unordered pair of rows that share a key, for immediate aggregation.

    Each non-key column is returned as `<name>_a` and `<name>_b`. The first non-key column must be
    unique within a key, and side a holds its smaller value.

    Only the input rows are shuffled. They are collected into arrays of bounded length, and the
    pairs are streamed into the caller's partial aggregation. A hot key is salted, and each pair of
    salt buckets forms its own tile, which spreads the key across all tasks.
    """
    value_cols = [name for name in rows.columns if name != key]
    replicated = with_salt(rows, key, tile_edge).withColumn(
        "other", explode_buckets(F.col("n_pieces"))
    )
    replicated = replicated.select(
        key,
        F.least("piece", "other").alias("low"),
        F.greatest("piece", "other").alias("high"),
        F.struct(*value_cols, "piece").alias("entry"),
    )
    tile_keys = [key, "low", "high"]
    entries = F.sort_array(F.collect_list("entry")).alias("entries")
    later_entries = F.slice("entries", F.col("at") + 2, F.size("entries"))
    pair_cols = (
        F.col(side)[name].alias(f"{name}_{side}")
        for name in value_cols
        for side in "ab"
    )
    return (
        repartition_by_keys(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .agg(entries)
        .select("*", F.posexplode_outer("entries").alias("at", "a"))
        .withColumn("b", F.explode(later_entries))
        .filter("low = high OR a.piece != b.piece")
        .select(key, *pair_cols)
    )


def pair_group_summaries(summaries: DataFrame, tile_edge: int = TILE_EDGE) -> DataFrame:
    """Pair per-group summaries using `self_join_by_key`, returning one row per pair of groups."""
    with_constant_key = summaries.withColumn("_report", F.lit(0))
    return self_join_by_key(with_constant_key, "_report", tile_edge).drop("_report")


def cross_join_blocks(
    left: DataFrame, n_left: int, right: DataFrame, n_right: int
) -> DataFrame:
    """Cross join the blocks of both inputs, returning each pair as row arrays `left` and `right`.

    `part` is a row's block id, and blocks must be of bounded size. Each pair is its own partition,
    ordered by left and then right block. A block is shuffled once and read by all of its tasks.
    """

    def collect_blocks(rows: DataFrame, n_blocks: int, name: str) -> DataFrame:
        row_array = F.collect_list(F.struct(*rows.drop("part").columns)).alias(name)
        return (
            rows.repartitionById(n_blocks, "part")
            .groupBy("part")
            .agg(row_array)
            .drop("part")
        )

    right_blocks = collect_blocks(right, n_right, "right").hint("shuffle_replicate_nl")
    return collect_blocks(left, n_left, "left").crossJoin(right_blocks)


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_edge: int = TILE_EDGE
) -> DataFrame:
    """Perform a many-to-many inner join, splitting the output of hot keys into evenly sized tiles.

    A hot key is salted on both sides (`_band` on the left, `_stripe` on the right), and each pair
    of salt buckets forms its own tile. AQE cannot do this, because it sees only the size of a
    join's input and not that of its output.

    Both inputs are read twice and should be pre-aggregated. Their non-key columns must not share
    names.
    """
    splits = materialize_lookup_table(
        _compute_skewed_key_splits(left, right, on, tile_edge)
    )
    tile_keys = [*on, "_band", "_stripe"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        n_salts, n_other_salts = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, other_salt_col)
        )
        replicated = df.join(splits, list(on), "left").select(
            *df.columns,
            hash_bucket(df.columns, n_salts).alias(salt_col),
            explode_buckets(n_other_salts).alias(other_salt_col),
        )
        return repartition_by_keys(replicated, *tile_keys)

    salted_left = salt_and_replicate(left, "_band", "_stripe")
    salted_right = salt_and_replicate(right, "_stripe", "_band")
    return salted_left.join(salted_right.hint("merge"), tile_keys).drop(
        "_band", "_stripe"
    )


def _compute_skewed_key_splits(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_edge: int
) -> DataFrame:
    """Return the salt counts `_bands` and `_stripes` for each key whose output exceeds one tile."""
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    left_splits = F.count_if("_is_left") / tile_edge
    right_splits = F.count_if(~F.col("_is_left")) / tile_edge
    return (
        tagged_keys.groupBy(*on)
        .agg(
            F.ceil(left_splits).cast("int").alias("_bands"),
            F.ceil(right_splits).cast("int").alias("_stripes"),
            (left_splits * right_splits).alias("_tiles"),
        )
        .filter("_tiles > 1")
        .drop("_tiles")
    )
