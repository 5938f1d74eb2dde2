"""Parallel reader and writer for a corpus stored as one compressed stream of token ids.

A token file directory contains two Parquet tables. Parquet serves only as a container, so that
Spark can commit the files on any file system and failed tasks leave no partial output.

- `frequencies`: `token` and `frequency`, the coding table shared by all blocks.
- `blocks`: one row per independently decodable block of whole documents. Each row has the block's
  `first_doc` and `last_doc`, its `start` offset in the stream, its `doc_ids` and their `lengths`,
  an `index_crc32` over those last three columns, and the rANS `payload` with its `checkpoints`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotally.llm.arrays import binaries, flatten_list_array, lists, lengths_to_offsets
from cotally.llm.batches import text_slices, to_utf8_bytes
from cotally.llm.corpus import releasing_shuffles, task_count
from cotally.llm.rans import RansCoder, scaled_frequencies
from cotally.llm.tokenizing import WordEncoder, sanitize_utf8
from cotally.llm.workers import prepare_workers
from cotally.plans.scratch import materialize, scratch_scope
from cotally.sources.files import publishing

BLOCK_TEXT_BYTES = 4 * 2**20

_DOCUMENTS_SCHEMA = "doc_ids array<long>, lengths array<long>"
_RAW_BLOCK_SCHEMA = (
    f"shard int, before long, n_tokens long, {_DOCUMENTS_SCHEMA}, ids binary, "
    "tokens array<long>, counts array<long>"
)
_BLOCK_SCHEMA = (
    f"start long, {_DOCUMENTS_SCHEMA}, payload binary, "
    "checkpoints array<struct<n_tokens: int, cursor: int, states: binary, crc32: long>>"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: WordEncoder,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    Null or empty text produces only `end_id`. Null document ids sort last, and rows with duplicate
    ids are all written, ordered by text hash. The output directory must not already exist and is
    published only once the write is complete.

    Texts are shuffled once and tokenized once. Frequencies are computed over all tokens. Only the
    frequencies (one row per vocabulary entry) and one total per task are collected to the driver.
    """
    prepare_workers()
    spark = docs.sparkSession
    with publishing(spark, path) as staging_dir, releasing_shuffles(
        spark
    ), scratch_scope(spark):
        raw_blocks = materialize(
            _build_raw_blocks(docs, encoder, end_id, block_text_bytes)
        )
        counts = raw_blocks.select(F.inline(F.arrays_zip("tokens", "counts"))).groupBy(
            "tokens"
        )
        counts = counts.agg(F.sum("counts").alias("counts")).toArrow().sort_by("tokens")
        tokens = counts["tokens"].to_numpy()
        frequencies = scaled_frequencies(counts["counts"].to_numpy())
        frequency_df = spark.createDataFrame(
            pa.table({"token": tokens, "frequency": frequencies})
        )
        frequency_df.coalesce(1).write.parquet(f"{staging_dir}/frequencies")

        blocks = _compress_blocks(
            _with_start_offsets(raw_blocks), RansCoder(tokens, frequencies)
        ).select(
            F.array_min("doc_ids").alias("first_doc"),
            F.array_max("doc_ids").alias("last_doc"),
            _index_checksum().alias("index_crc32"),
            "*",
        )
        blocks.write.parquet(f"{staging_dir}/blocks")


def read_token_files(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    The columns are `doc_id`, the `start` offset in the stream, `n_tokens` and `ids`, including the
    end id. `between` filters to an inclusive `doc_id` range: blocks outside it are skipped, and
    decoding starts at the nearest checkpoint. If `packed` is true, `ids` is a byte string of
    little-endian 32-bit integers instead of an array. A corrupt block fails the read.
    """
    prepare_workers()
    frequency_table = spark.read.parquet(f"{path}/frequencies").toArrow()
    coder = RansCoder(
        frequency_table["token"].to_numpy(), frequency_table["frequency"].to_numpy()
    )
    coder_bc = spark.sparkContext.broadcast(coder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            yield from _decode_documents(block, coder_bc.value, between, packed)

    blocks = _scan_blocks(spark.read.parquet(f"{path}/blocks"), between)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return blocks.mapInArrow(decode, schema)


def _build_raw_blocks(
    docs: DataFrame, encoder: WordEncoder, end_id: int, text_bytes: int
) -> DataFrame:
    """Build uncompressed id blocks with token counts. Each task produces one sorted `shard`."""
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(encoder)
    schema = _arrow_schema(_RAW_BLOCK_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset_in_shard = 0
        for batch in batches:
            for row_slice in text_slices(batch["text"], text_bytes):
                ids, offsets = flatten_list_array(
                    encoder_bc.value.encode(batch["text"][row_slice])
                )
                ids = np.insert(ids, offsets[1:], end_id)
                counts = np.bincount(ids)
                block = {
                    "shard": batch["shard"][0].as_py(),
                    "before": offset_in_shard,
                    "n_tokens": len(ids),
                    "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                    "lengths": np.diff(offsets) + 1,
                    "ids": ids.astype(
                        "<u2" if len(counts) <= 2**16 else "<u4"
                    ).tobytes(),
                    "tokens": np.flatnonzero(counts),
                    "counts": counts[counts > 0],
                }
                offset_in_shard += len(ids)
                yield pa.RecordBatch.from_pylist([block], schema)

    # The source partition id acts as a salt, so even identical rows can spread across shards.
    sort_cols = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
        to_utf8_bytes(sanitize_utf8(F.col("text"))).alias("text"),
    )
    shards = keyed_docs.repartitionByRange(
        task_count(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    shards = shards.select("doc_id", "text", F.spark_partition_id().alias("shard"))
    return shards.mapInArrow(tokenize, _RAW_BLOCK_SCHEMA)


def _with_start_offsets(raw_blocks: DataFrame) -> DataFrame:
    """Compute each block's global start offset from the per-shard token totals."""
    shard_total = F.sum("n_tokens")
    shard_offset = (
        F.sum(shard_total).over(Window.orderBy("shard")) - shard_total
    ).alias("earlier")
    joined = raw_blocks.join(
        F.broadcast(raw_blocks.groupBy("shard").agg(shard_offset)), "shard"
    )
    return joined.selectExpr("earlier + before AS start", "doc_ids", "lengths", "ids")


def _compress_blocks(raw_blocks: DataFrame, coder: RansCoder) -> DataFrame:
    coder_bc = raw_blocks.sparkSession.sparkContext.broadcast(coder)
    schema = _arrow_schema(_BLOCK_SCHEMA)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            ids = np.frombuffer(
                block["ids"], f"<u{len(block['ids']) // sum(block['lengths'])}"
            )
            block["payload"], block["checkpoints"] = coder_bc.value.encode(ids)
            yield pa.RecordBatch.from_pylist([block], schema)

    return raw_blocks.mapInArrow(compress, _BLOCK_SCHEMA)


def _index_checksum() -> Column:
    return F.crc32(F.to_json(F.struct("start", "doc_ids", "lengths")))


def _scan_blocks(blocks: DataFrame, between: tuple[int, int] | None) -> DataFrame:
    if between:
        min_id, max_id = between
        blocks = blocks.where(
            (F.col("last_doc") >= min_id) & (F.col("first_doc") <= max_id)
        )
    crc_error = F.raise_error("the index of a block of tokens fails its checksum")
    start = F.when(_index_checksum() == F.col("index_crc32"), F.col("start")).otherwise(
        crc_error
    )
    return blocks.select(
        start.alias("start"), "doc_ids", "lengths", "payload", "checkpoints"
    )


def _decode_documents(
    block: dict, coder: RansCoder, between: tuple[int, int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    doc_indices = [
        index
        for index, doc_id in enumerate(block["doc_ids"])
        if between is None
        or (doc_id is not None and between[0] <= doc_id <= between[1])
    ]
    if not doc_indices:
        return
    offsets = lengths_to_offsets(block["lengths"])[doc_indices[0] : doc_indices[-1] + 2]
    checkpoint_offsets = lengths_to_offsets(
        [checkpoint["n_tokens"] for checkpoint in block["checkpoints"]]
    )
    start, stop = np.searchsorted(checkpoint_offsets, [offsets[0] + 1, offsets[-1]]) - [
        1,
        0,
    ]
    ids = coder.decode(block["payload"], block["checkpoints"][start:stop])
    ids = ids[
        offsets[0] - checkpoint_offsets[start] : offsets[-1] - checkpoint_offsets[start]
    ]
    yield pa.record_batch(
        {
            "doc_id": pa.array(
                block["doc_ids"][doc_indices[0] : doc_indices[-1] + 1], pa.int64()
            ),
            "start": block["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": (binaries if packed else lists)(ids, offsets - offsets[0]),
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
