"""Shared streaming job support: storage layout, exactly-once batches and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cotally.plans.ordering import SortOrder, top_k_per_group
from cotally.plans.scratch import new_scratch_path, scratch_scope
from cotally.session import enable_rocksdb_state_store
from cotally.sources.stored import StoredTable

BatchHandler = Callable[[DataFrame, str], None]


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoints under one directory.

    Restarting on the same directory resumes from the checkpoint. Spark may replay the last batch,
    which the stored tables deduplicate by batch name. Without `every`, the job processes all
    available input and stops; with a trigger interval such as "1 minute", it keeps running.

    Jobs set no watermark, because late rows must never be dropped. State therefore grows with the
    number of keys, so it is kept in RocksDB unless the session configures another state store.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @abstractmethod
    def start(self, *inputs) -> list[StreamingQuery]:
        """Start the job's streaming queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for the input processed so far."""

    def run(self, *inputs) -> DataFrame:
        """Start the job, block until all queries finish or one fails, and return the result."""
        queries = self.start(*inputs)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _table(
        self, name: str, schema: str, key: Sequence[str] = (), **options
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key, **options)

    def _for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call `handler` with the DataFrame and name of each micro-batch of a stateless stream."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, f"stream-{batch_id}")

        return self._launch(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            "main",
        )

    def _for_each_update(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like `_for_each_batch`, but pass `handler` the updated rows of a stateful stream.

        Each micro-batch is materialized first. State advances only if the batch is evaluated, even
        when `handler` has already processed it, and evaluating it twice would repeat all its work.
        """

        def process_batch(batch_df: DataFrame, batch: str) -> None:
            scratch_path = new_scratch_path(self.spark)
            batch_df.write.parquet(scratch_path)
            # A stateful stream's own session has AQE disabled and would not split skewed partitions.
            handler(
                self.spark.read.schema(batch_df.schema).parquet(scratch_path), batch
            )

        return self._for_each_batch(stream_df, process_batch)

    def _set_aside(self, stream_df: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to the Parquet table `name` in the job's directory."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._launch(writer, name)

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        enable_rocksdb_state_store(self.spark)
        checkpoint_path = f"{self.folder}/_checkpoints/{name}"
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**self._trigger)
            .start()
        )


def update_top_k(
    top_k_df: DataFrame,
    updates_df: DataFrame,
    group_col: str,
    item_col: str,
    order: SortOrder,
    k: int,
) -> DataFrame:
    """Recompute the top k for each group that has updated counts.

    Counts never decrease, so the only candidates are updated items and those already in the top k.
    """
    retained_df = top_k_df.join(
        updates_df.select(group_col).distinct(), group_col, "left_semi"
    )
    retained_df = retained_df.join(updates_df, [group_col, item_col], "left_anti").drop(
        "rank"
    )
    return top_k_per_group(retained_df.unionByName(updates_df), [group_col], order, k)
