"""Base class for model persistence."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

from cotally.sources.files import publishing


@dataclass(frozen=True)
class TableModel:
    """A model whose fields are all DataFrames, so that no part of it has to fit on one machine."""

    def save(self, path: str) -> Self:
        """Write one Parquet table per field to a new directory and return the reloaded model."""
        tables = {field.name: getattr(self, field.name) for field in fields(self)}
        spark = next(iter(tables.values())).sparkSession
        with publishing(spark, path) as staging_dir:
            for name, table in tables.items():
                table.write.parquet(f"{staging_dir}/{name}")
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )
