"""Python worker setup: ship this library to the executors and limit the Arrow batch size."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import cotally
from cotally.plans.scratch import get_checkpoint_folder
from cotally.sources import files

# Spark's 64 MB default is too large: each running task buffers several times that amount off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def prepare_workers() -> None:
    """Ship the library and set the Arrow batch size if unset. Call before defining a UDF."""
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark.sparkContext.applicationId)


@cache
def _ship_library(application: str) -> None:
    """Zip and ship the library source to executors, unless it was submitted as an archive."""
    spark = SparkSession.active()
    package_dir = Path(cotally.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    temp_dir = files.TemporaryFolder(spark, get_checkpoint_folder(spark), "cotally-")
    temp_dir.remove_at_exit()
    path = f"{temp_dir.path}/cotally-{application}.zip"
    files.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
