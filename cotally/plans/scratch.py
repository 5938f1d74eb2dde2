"""Materialize intermediate results as Parquet in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the optimizer accurate size statistics, so that only tables known to be small are broadcast.
"""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cotally.sources.files import TemporaryFolder

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri(), "cotally-")
    folder.remove_at_exit()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> str:
    if scoped_folder := _scope_folder.get():
        return scoped_folder
    parent = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        folder = TemporaryFolder(spark, parent, "cotally-")
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing `scratch_scope` or the application ends."""
    return f"{_get_scratch_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written inside the `with` block when it exits."""
    with TemporaryFolder(spark, get_checkpoint_folder(spark), "cotally-") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def write_and_scan(frame: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet folder and return a scan of it.

    Dictionary encoding is disabled because it slows down writes and can compress millions of rows
    enough for the table to be mistakenly broadcast.
    """
    frame.write.option("parquet.enable.dictionary", False).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute the DataFrame once and return a scan of the written result."""
    return write_and_scan(frame, new_scratch_path(frame.sparkSession))


class LoopState:
    """The checkpointed state of an iterative job. Only the latest checkpoint is kept on disk."""

    def __init__(self, **metrics: Column):
        self._measures = [column.alias(name) for name, column in metrics.items()]
        self._copy: TemporaryFolder | None = None
        self.measured: dict = {}

    def advance(self, frame: DataFrame) -> DataFrame:
        """Checkpoint the next state, collecting the aggregate metrics in the same pass."""
        spark = frame.sparkSession
        previous_checkpoint = self._copy
        observation = Observation()
        self._copy = TemporaryFolder(spark, _get_scratch_folder(spark), "state-")
        state = write_and_scan(
            frame.observe(observation, *self._measures), self._copy.path
        )
        self.measured = observation.get
        log.info("step done: %s", self.measured)
        if previous_checkpoint:
            previous_checkpoint.remove()
        return state
