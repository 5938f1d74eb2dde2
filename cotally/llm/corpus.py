"""Document table readers and shared helpers for the deduplication operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.llm.batches import to_utf8_bytes
from cotally.plans.partitions import repartition_small_scan
from cotally.plans.scratch import new_scratch_path, scratch_scope, write_and_scan

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning across all cores if it consists of a few small files."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def text_key(text: Column) -> Column:
    """Return a SHA-256 join key for the text. Null and empty texts share the same key."""
    return F.unhex(F.sha2(to_utf8_bytes(text), 256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning `text_key`, `text` (bytes), `copies`, `first_doc`, `text_id`.

    Duplicates are combined map-side, before the shuffle. `text_id` is nondeterministic, so the
    result must be written out before it is reused.
    """
    return (
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
        .groupBy("text_key")
        .agg(
            F.first(to_utf8_bytes(F.col("text"))).alias("text"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_doc"),
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def run_with_shuffle_cleanup(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Run `pipeline`, materialize its result, and delete its intermediate tables and shuffle files."""
    path = new_scratch_path(spark)
    with releasing_shuffles(spark), scratch_scope(spark):
        return write_and_scan(pipeline(), path)
