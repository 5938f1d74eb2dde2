"""Operations on small dense vectors stored as arrays of doubles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length arrays, or null if either is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def build_array_expr(template: str, size: int) -> Column:
    """Build an array by expanding a SQL template for each `{i}` in `range(size)`.

    Unrolling enables code generation for the elements, and partial aggregation before the shuffle
    for any that are aggregates.
    """
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(size))})")


def random_vector(seed_col: str, size: int) -> Column:
    """Generate values between -1 and 1 that depend only on `seed_col`, not on the cluster."""
    return build_array_expr(f"xxhash64(`{seed_col}`, {{i}}) / pow(2, 63)", size)


def map_vectors(
    vectors: Column, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function to batches of equal-length vectors."""

    @F.arrow_udf("array<double>")
    def transform_batch(batch: pa.Array) -> pa.Array:
        result = transform(batch.flatten().to_numpy().reshape(len(batch), -1))
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return transform_batch(vectors)


def gram_matrix(df: DataFrame, vector_col: str, size: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each vector's outer product with itself."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            vectors = batch[0].flatten().to_numpy().reshape(-1, size)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partial_sums = df.select(vector_col).mapInArrow(
        sum_partition, "cell long, part double"
    )
    gram = np.zeros((size, size))
    for cell, value in partial_sums.groupBy("cell").sum("part").collect():
        gram.flat[cell] = value
    return gram
