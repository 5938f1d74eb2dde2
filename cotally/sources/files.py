"""Utilities for any file system Spark can access: local, HDFS or an object store."""

import logging
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if the path already exists."""
    create_file(spark, path, b"")


def rename_single_part_file(spark: SparkSession, folder: str, name: str) -> None:
    """Rename the single part file in a Spark output directory to `name`."""
    (part_file,) = (
        entry for entry in list_names(spark, folder) if entry.startswith("part-")
    )
    fs, source = _resolve_path(spark, f"{folder}/{part_file}")
    if not fs.rename(source, _resolve_path(spark, f"{folder}/{name}")[1]):
        raise OSError(f"could not name the file in {folder}")


class TemporaryFolder:
    """A uniquely named temporary directory under `parent`. This library deletes no other paths.

    As a context manager, it returns the path on entry and deletes it on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}{uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path and rename it to `output` when the block completes successfully.

    Fails before any work is done if `output` already exists. A failed or killed run never creates
    `output`, so it is safe to retry.
    """
    fs, target = _resolve_path(spark, output)
    if fs.exists(target):
        raise FileExistsError(f"output folder already exists: {output}")
    parent = target.getParent().toString()
    staging_prefix = f".{target.getName()}.incomplete-"
    with TemporaryFolder(spark, parent, staging_prefix) as staging_path:
        yield staging_path
        if fs.exists(target):
            raise FileExistsError(f"another run has published {output}")
        if not fs.rename(_resolve_path(spark, staging_path)[1], target):
            raise OSError(f"could not publish {output}")
    log.info("published %s", output)
