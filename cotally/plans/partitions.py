"""Partitioning helpers that control how rows are distributed across tasks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Partitions with fewer rows than this are not worth the task startup overhead.
MIN_PARTITION_ROWS = 50_000


def choose_partition_count(spark: SparkSession, n_rows: int, max_rows: int) -> int:
    """Return enough partitions to keep each within `max_rows` and, if worthwhile, use all cores."""
    cores = spark.sparkContext.defaultParallelism
    return max(ceil(n_rows / max_rows), min(cores, n_rows // MIN_PARTITION_ROWS), 1)


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` for a stage that is expensive relative to its input size.

    The partition count is explicit, because adaptive query execution sizes partitions by input
    bytes and would coalesce such a stage into too few tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def kept_by(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache the rows partitioned and sorted by `keys`, so repeated joins shuffle them only once."""
    cached = repartition_by_keys(rows, *keys).sortWithinPartitions(*keys).persist()
    try:
        # The planner only knows a cache's partitioning once it is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def repartition_small_scan(scan: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small scan of a few files, which may have fewer row groups than cores.

    A scan with at least one file per core, or with more splits than cores, is not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if len(scan.inputFiles()) >= cores or scan.rdd.getNumPartitions() > cores:
        return scan
    return scan.repartition(cores, unique_key)


def dedupe_skewed_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `key` when a single row may have a very large number of duplicates.

    On a stream, `dropDuplicates` alone would shuffle every duplicate to the one task that holds the
    key's state. To avoid this, each task first deduplicates within the Arrow batches it reads.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(dedupe_batches, stream.schema).dropDuplicates(list(key))


def hash_bucket(cols: Sequence[str], n_buckets: Column | int) -> Column:
    """Hash `cols` to a bucket id in [0, `n_buckets`). The id is deterministic across retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate a row once for each bucket id in [0, `n_buckets`)."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets) - 1))
