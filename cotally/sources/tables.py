"""Schemas and readers for the input tables, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from cotally.plans.partitions import repartition_small_scan
from cotally.sources import files

SCHEMAS = {
    "corpus_lines": (
        "line_id long, corpus string, file_name string, text string, "
        "written_at timestamp, arrived_at timestamp"
    ),
    "stop_words": "line_id long, word string",
    "count_lines": "line_id long, corpus string, file_name string, text string",
    "rating_lines": "line_id long, file_name string, text string",
    "ratings": (
        "user_id long, item_id string, score double, rated_at timestamp, arrived_at timestamp"
    ),
    "rating_changes": (
        "change_id long, user_id long, item_id string, score double, "
        "withdrawn boolean, changed_at timestamp"
    ),
    "score_requests": (
        "request_id long, user_id long, candidates array<string>, requested_at timestamp"
    ),
    "documents": "doc_id long, text string, source string",
    "benchmark": "item_id long, text string",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long, l_quantity double",
}

MATRIX_SCHEMA = "item_a string, item_b string, co long"

# Split a large backlog into micro-batches of this size, so an interruption loses only one batch.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Tokenizing text is far more expensive than reading it, so repartition these scans across all cores.
_TEXT_TABLE_KEYS = {
    "corpus_lines": "line_id",
    "rating_lines": "line_id",
    "documents": "doc_id",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        repartition_small_scan(df, _TEXT_TABLE_KEYS[name])
        if name in _TEXT_TABLE_KEYS
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up Parquet files as they are added."""
    if not files.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
