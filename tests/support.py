"""Helpers to build DataFrames, inspect plans, and compare Spark's results with DuckDB's."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from glob import glob
from pathlib import Path
from threading import Event, Thread

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cotally.queries.inputs_sql import RATINGS_CTES
from cotally.sources import files
from cotally.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
    return connection


def fetch(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def load_rating_matrix(data_dir: str) -> tuple[dict, dict, np.ndarray, np.ndarray]:
    """Return user-to-row and item-to-column maps, plus the max-score and rating-count matrices."""
    pairs = fetch(
        f"WITH {RATINGS_CTES} SELECT user_id, item_id, r, m FROM pairs", data_dir
    )
    users, items = (
        {key: index for index, key in enumerate(sorted({pair[axis] for pair in pairs}))}
        for axis in (0, 1)
    )
    matrices = np.zeros((2, len(users), len(items)))
    for user, item, *values in pairs:
        matrices[:, users[user], items[item]] = values
    return users, items, *matrices


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match DuckDB's (any row order, rtol=1e-8 for doubles)."""
    with connect(data_dir) as connection:
        relations = connection.from_arrow(df.toArrow()), connection.sql(sql)
        assert relations[0].columns == relations[1].columns
        assert relations[0].types == relations[1].types
        is_double = {name: dtype == "double" for name, dtype in df.dtypes}
        order_by = ", ".join(
            f'"{name}"' for name in sorted(df.columns, key=is_double.get)
        )
        actual, expected = (
            relation.order(order_by).to_arrow_table() for relation in relations
        )
    assert actual.num_rows == expected.num_rows
    for name in df.columns:
        if is_double[name]:
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-8, 1e-11, err_msg=name
            )
        elif actual[name] != expected[name]:
            raise AssertionError(_describe_first_difference(actual, expected, name))


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    index = next(
        i for i in range(actual.num_rows) if actual[column][i] != expected[column][i]
    )
    return f"{actual.slice(index, 2).to_pylist()} != {expected.slice(index, 2).to_pylist()}"


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_nulls_first_key)


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match a non-empty expected list (any order, rtol=1e-9 for doubles)."""
    assert expected
    assert rows(df) == [
        tuple(
            pytest.approx(value, 1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected, key=_nulls_first_key)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def measuring_shuffles(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that, on exit, maps each shuffle file written in the block to its byte size."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_manager.localDirsString())
    sizes = {}
    done = Event()

    def list_shuffle_files() -> set[str]:
        return {
            file
            for local_dir in local_dirs
            for file in glob(f"{local_dir}/*/shuffle_*.data")
        }

    def record_sizes() -> None:
        for file in list_shuffle_files() - existing_files - sizes.keys():
            with suppress(FileNotFoundError):
                sizes[file] = Path(file).stat().st_size

    def poll() -> None:
        while not done.wait(0.2):
            record_sizes()

    existing_files = list_shuffle_files()
    poller = Thread(target=poll)
    poller.start()
    try:
        yield sizes
    finally:
        done.set()
        poller.join()
        record_sizes()


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in an output directory, in filename order."""
    content = b"".join(file.read_bytes() for file in sorted(output_dir.glob("part-*")))
    return content.decode().split("\n")[:-1]


@contextmanager
def stop_before_commit(table: str, batch: str) -> Iterator[None]:
    """Inject a failure between writing a batch of the given table and committing it."""
    create_marker = files.create_marker

    def create_marker_or_fail(spark, path: str) -> None:
        if f"/{table}/" in path and path.endswith(batch):
            raise OSError("stopped by the test")
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_marker", create_marker_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
