"""Parquet tables updated in named batches, each applied exactly once.

Each batch is written to its own directory and becomes visible when its empty commit marker is
created. A partial write leaves no marker, so readers still see the previous snapshot, and a
committed batch is never reapplied. Committed data is never renamed, overwritten or deleted, which
also makes this safe on object stores. Concurrent writers to a table are not supported.

The cost of a batch scales with the batch size rather than the table size. Large directories are
hash-partitioned so that filtered reads scan only the matching buckets, and compaction is
size-tiered: a directory is compacted only with newer ones of comparable size.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotally.plans.joins import materialize_lookup_table, materialize_with_join_hint
from cotally.plans.partitions import hash_bucket
from cotally.sources import files

log = logging.getLogger(__name__)

MERGES_BETWEEN_REWRITES = 16
BUCKET_BYTES = 128 * 2**20

_ROWS, _CHANGES = "rows", "changes"


class _Commit(NamedTuple):
    """Metadata for a committed directory covering batches `since` through `number`."""

    number: int
    since: int
    n_buckets: int
    kind: str
    folder: str
    batch: str

    def marker(self) -> str:
        return ".".join(
            [f"{self.number:012d}", *map(str, self[1:-1]), quote(self.batch, safe="")]
        )

    @classmethod
    def parse(cls, marker: str) -> "_Commit":
        *numeric_fields, kind, folder, batch = marker.split(".", 5)
        return cls(*map(int, numeric_fields), kind, folder, unquote(batch))


@dataclass(frozen=True)
class StoredTable:
    """A table at `path` with a DDL schema. Supports merges if it has a `key`, otherwise appends.

    `bucket_by` is the column used for bucket pruning and defaults to the first key column.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits()]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches.

        `only` filters rows with a semi-join and must use key columns if the table has a key. It is
        applied before pending changes are merged, so a small lookup never shuffles the whole table.
        """
        live_commits = self._live(self._commits())
        return self._rows(
            live_commits,
            (
                materialize_lookup_table(only.distinct())
                if live_commits and only is not None
                else None
            ),
        )

    def stored_beside(self, df: DataFrame) -> DataFrame:
        """Left join `df`, which must have one row per key, to the stored rows on the table key."""
        key_cols = list(self.key)
        live_commits = self._live(self._commits())
        filter_df = None
        if live_commits:
            df, join_hint = materialize_with_join_hint(df)
            filter_df = df.select(*key_cols).hint(join_hint)
        return df.join(self._rows(live_commits, filter_df), key_cols, "left")

    def replace(self, df: DataFrame, batch: str) -> None:
        """Replace the entire contents of the table with `df`."""
        self._commit(_ROWS, self._conform(df), batch, self._live(self._commits()))

    def append(self, df: DataFrame, batch: str) -> None:
        """Append rows to a table that has no key."""
        if self.key:
            raise ValueError("a table with a key is changed with merge()")
        df = self._conform(df)
        to_compact = self._to_fold(self._live(self._commits()))
        if to_compact:
            df = df.union(self._rows(to_compact)).hint("rebalance")
        self._commit(_ROWS, df, batch, to_compact)

    def merge(self, df: DataFrame, batch: str, delete_when: str = "false") -> None:
        """Upsert rows by key, deleting keys whose row matches the SQL condition `delete_when`.

        `df` must have at most one row per key.
        """
        if not self.key:
            raise ValueError("a table without a key is changed with append()")
        is_deleted = F.expr(f"({delete_when}) IS TRUE")
        changes_df = self._conform(df.withColumn("_deleted", is_deleted), "_deleted")
        live_commits = self._live(self._commits())
        to_compact = self._to_fold(live_commits)
        if not live_commits:
            self.replace(changes_df.filter(~F.col("_deleted")), batch)
        elif to_compact == live_commits:
            self.replace(
                self._with_changes(self._rows(live_commits), changes_df), batch
            )
        else:
            self._commit(
                _CHANGES,
                self._newest([*map(self._scan, to_compact), changes_df]),
                batch,
                to_compact,
            )

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded commits, safe to delete once no reader uses them."""
        commits = self._commits()
        return [
            self._folder(commit)
            for commit in sorted(set(commits) - set(self._live(commits)))
        ]

    def _commits(self) -> list[_Commit]:
        return list(
            map(_Commit.parse, files.list_names(self.spark, f"{self.path}/_commits"))
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder}"

    @staticmethod
    def _live(commits: list[_Commit]) -> list[_Commit]:
        live_commits = []
        for commit in commits:
            live_commits = [
                *(prev for prev in live_commits if prev.number < commit.since),
                commit,
            ]
        return live_commits

    def _to_fold(self, live_commits: list[_Commit]) -> list[_Commit]:
        """Select the commits to compact once the number of live commits exceeds the threshold.

        Returns the first commit that is no larger than all newer commits combined, along with those
        newer commits. Falls back to the latest commit alone.
        """
        if len(live_commits) <= MERGES_BETWEEN_REWRITES:
            return []
        sizes = [
            files.size_in_bytes(self.spark, self._folder(commit))
            for commit in live_commits
        ]
        return live_commits[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -1
            ) :
        ]

    def _commit(
        self, kind: str, df: DataFrame, batch: str, superseded: list[_Commit]
    ) -> None:
        applied_batches = self.batches()
        if batch in applied_batches:
            log.info("%s already holds batch %s", self.path, batch)
            return
        version, (folder, n_buckets) = len(applied_batches) + 1, self._write(df)
        start_version = superseded[0].since if superseded else version
        commit = _Commit(
            version, start_version, n_buckets, kind, folder.rpartition("/")[2], batch
        )
        files.create_marker(self.spark, f"{self.path}/_commits/{commit.marker()}")
        log.info("%s: committed batch %s", self.path, batch)

    def _write(self, df: DataFrame) -> tuple[str, int]:
        """Write `df` to a new directory and return its path and bucket count.

        The bucket count is a power of two derived from the data size.
        """
        staging = files.TemporaryFolder(self.spark, self.path, "")
        df.write.partitionBy(*self.partition_by).parquet(staging.path)
        n_buckets = (
            2
            ** (
                files.size_in_bytes(self.spark, staging.path) // BUCKET_BYTES
            ).bit_length()
        )
        if n_buckets == 1 or self.partition_by or not self._bucket_column:
            return staging.path, 1
        with staging:
            df = self.spark.read.schema(df.schema).parquet(staging.path)
            df = df.withColumn("_bucket", self._bucket(n_buckets)).hint(
                "rebalance", "_bucket"
            )
            df.write.partitionBy("_bucket").parquet(
                folder := f"{self.path}/{uuid4().hex}"
            )
        return folder, n_buckets

    @property
    def _bucket_column(self) -> str | None:
        return self.bucket_by or next(iter(self.key), None)

    def _bucket(self, n_buckets: int) -> Column:
        field = StructType.fromDDL(self.schema)[self._bucket_column]
        return hash_bucket([F.col(field.name).cast(field.dataType)], n_buckets)

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        fields = StructType.fromDDL(self.schema).fields
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in fields), *extra_cols
        )

    def _rows(
        self, commits: list[_Commit], filter_df: DataFrame | None = None
    ) -> DataFrame:
        max_buckets = max((commit.n_buckets for commit in commits), default=1)
        buckets = None
        if (
            max_buckets > 1
            and filter_df is not None
            and self._bucket_column in filter_df.columns
        ):
            buckets_df = filter_df.select(self._bucket(max_buckets)).distinct()
            buckets = [bucket for (bucket,) in buckets_df.collect()]
        scans = {_ROWS: [], _CHANGES: []}
        for commit in commits:
            df = self._scan(commit, buckets)
            if filter_df is not None:
                df = df.join(filter_df, filter_df.columns, "left_semi").select(
                    *df.columns
                )
            scans[commit.kind].append(df)
        df = reduce(DataFrame.union, scans[_ROWS] or [self._parquet(self.schema, [])])
        return (
            self._with_changes(df, self._newest(scans[_CHANGES]))
            if scans[_CHANGES]
            else df
        )

    def _scan(self, commit: _Commit, buckets: list[int] | None = None) -> DataFrame:
        paths = [folder := self._folder(commit)]
        if buckets is not None and commit.n_buckets > 1:
            bucket_dirs = {f"_bucket={bucket % commit.n_buckets}" for bucket in buckets}
            existing_dirs = bucket_dirs.intersection(
                files.list_names(self.spark, folder)
            )
            paths = [f"{folder}/{name}" for name in existing_dirs]
        return self._parquet(
            self.schema + ", _deleted boolean" * (commit.kind == _CHANGES), paths
        )

    def _parquet(self, schema: str, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.select(*StructType.fromDDL(schema).names)

    def _newest(self, change_dfs: list[DataFrame]) -> DataFrame:
        """Return the latest change for each key. `change_dfs` must be ordered oldest first."""
        if len(change_dfs) == 1:
            return change_dfs[0]
        versioned_dfs = (
            df.select(
                *self.key, F.struct("*").alias("_row"), F.lit(version).alias("_number")
            )
            for version, df in enumerate(change_dfs)
        )
        by_key = reduce(DataFrame.union, versioned_dfs).groupBy(*self.key)
        return by_key.agg(F.max_by("_row", "_number").alias("_row")).select("_row.*")

    def _with_changes(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = df.join(changes_df, list(self.key), "left_anti").select(
            *df.columns
        )
        return unchanged_df.union(
            changes_df.filter(~F.col("_deleted")).select(*df.columns)
        )
