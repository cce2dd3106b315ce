"""Versioned tables that commit numbered Parquet directories, so a crash cannot corrupt them.

Plain Parquet supports neither MERGE nor atomic overwrite; these two classes emulate them.
A version is only deleted by the run that wrote it; all others are left to retention policies.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit

from touchline.errors import MissingInputError
from touchline.operators.picking import keep_last_per_key
from touchline.operators.sizing import reorder_sort_keys
from touchline.schemas import SEASON_KEYS, ColumnTypes, to_ddl
from touchline.sources import files
from touchline.sources.files import Commit
from touchline.sources.scopes import Scope
from touchline.sources.tables import create_empty_df
from touchline.workspace import materialize

# Commit kinds: a full snapshot, one merge's delta, or all deltas since the last snapshot, compacted.
_FULL = "full"
_CHANGES = "changes"
_FOLDED = "folded"
# A keyed table is rewritten once its deltas reach this fraction of its snapshot's size.
_COMPACTION_THRESHOLD_RATIO = 0.25
# Number of buckets per season in a bucketed table. Existing tables depend on this value.
_LEAGUE_BUCKETS = 64


@dataclass(frozen=True)
class ResultTable:
    """A small table that is always rewritten in full. Readers see the latest committed version."""

    spark: SparkSession
    path: str
    scope: Scope = Scope()

    def write(self, df: DataFrame) -> DataFrame:
        """Commit `df` as the next version and return its rows as read back from storage.

        If `df` has league and season columns, only the scope is replaced; other seasons are kept.
        """
        scope = self.scope if set(SEASON_KEYS) <= set(df.columns) else Scope()
        latest = files.get_latest_commit(self.spark, self.path)
        if latest and scope != Scope():
            df = df.union(
                scope.outside(self.spark.read.schema(df.schema).parquet(latest.path))
            )
        commit = files.write_commit(
            df, self.path, latest.number + 1 if latest else 0, _FULL
        )
        return scope.of(self.spark.read.schema(df.schema).parquet(commit.path))

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        latest = files.get_latest_commit(self.spark, self.path)
        if latest is None:
            raise MissingInputError(f"Nothing has been stored at {self.path}.")
        return self.spark.read.parquet(latest.path)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with unique, non-null `keys` that supports upserts and deletes.

    Each merge writes only a delta, which readers apply to the latest full snapshot. Deltas are
    compacted after `max_changes` merges to keep reads cheap. The snapshot is only rewritten once
    the deltas are large relative to it, so small merges stay cheap on a huge table.
    Snapshots are sorted by `clustered_by`, which enables data skipping in `matching`. A
    `bucketed` table is also partitioned by season and league bucket, so `matching` lists
    and reads only the requested partitions.

    If `own_versions` is given, the table records its commits there and deletes each one once
    neither the current nor the previous table state depends on it.
    """

    spark: SparkSession
    path: str
    columns: ColumnTypes
    keys: Sequence[str]
    clustered_by: Sequence[str] = ()
    max_changes: int = 8
    bucketed: bool = False
    own_versions: list[Commit] | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return files.get_latest_commit(self.spark, self.path) is not None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version `before`."""
        return self._read(before)

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match any row of `keys_df`, which contains integer key columns."""
        if not self.exists():
            return create_empty_df(self.spark, self.columns)
        join_keys = keys_df.columns
        key_ranges = {name: array(F.min(name), F.max(name)) for name in join_keys}
        affected_buckets = collect_set(_bucket_column()) if self.bucketed else lit(None)
        materialized_keys = materialize(
            keys_df.distinct(), **key_ranges, buckets=affected_buckets
        )
        df = self._read(before, materialized_keys.metrics["buckets"])
        for name in join_keys:
            df = df.where(col(name).between(*materialized_keys.metrics[name]))
        return df.join(materialized_keys.for_join(), join_keys, "semi")

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply `upserts` and delete the keys in `deletes`. Upserts take precedence over deletes.

        Streaming jobs pass their batch ID as `version` to make replays idempotent.
        """
        next_version = files.next_commit_number(self.spark, self.path)
        if version is None:
            version = next_version
        elif version < next_version:
            return

        snapshot, deltas = self._versions()
        upserts = upserts.select(*self.columns)
        changes_df = self._as_changes(upserts, deletes, version)
        if snapshot is None:
            kind, df = _FULL, upserts
        elif len(deltas) < self.max_changes:
            kind, df = _CHANGES, changes_df
        elif self._bytes(*deltas) < _COMPACTION_THRESHOLD_RATIO * self._bytes(snapshot):
            kind = _FOLDED
            df = self._newest(self._changes(deltas).unionByName(changes_df))
        else:
            changes_df = self._changes(deltas).unionByName(changes_df)
            kind = _FULL
            df = self._overlay(self._scan([snapshot], self.columns), changes_df)
        self._write(df, version, kind)
        self._expire(needed=[snapshot, *deltas])

    def _read(self, before: int | None, buckets: list[str] | None = None) -> DataFrame:
        snapshot, deltas = self._versions(before)
        snapshot_df = self._scan([snapshot] if snapshot else [], self.columns, buckets)
        return (
            self._overlay(snapshot_df, self._changes(deltas, buckets))
            if deltas
            else snapshot_df
        )

    def _versions(
        self, before: int | None = None
    ) -> tuple[Commit | None, list[Commit]]:
        """Return the latest full snapshot and the delta commits to apply to it."""

        def iter_commits_descending(kind: str):
            commits = files.iter_commits(self.spark, self.path, kind)
            return (
                commit for commit in commits if before is None or commit.number < before
            )

        deltas = []
        for commit in iter_commits_descending("*"):
            if commit.kind == _FULL:
                return commit, deltas
            deltas.append(commit)
            if commit.kind == _FOLDED:
                return next(iter_commits_descending(_FULL)), deltas
        return None, []

    def _as_changes(
        self, upserts: DataFrame, deletes: DataFrame | None, version: int
    ) -> DataFrame:
        changes_df = upserts.withColumn("_present", lit(True))
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, lit(False).alias("_present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return changes_df.withColumn("_version", lit(version).cast("bigint"))

    def _scan(
        self,
        commits: list[Commit],
        columns: ColumnTypes,
        buckets: list[str] | None = None,
    ) -> DataFrame:
        paths = [commit.path for commit in commits]
        if buckets is not None:
            patterns = (f"{path}/bucket={{{','.join(buckets)}}}" for path in paths)
            paths = [
                path for pattern in patterns for path in files.glob(self.spark, pattern)
            ]
        if not paths:
            return create_empty_df(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _changes(
        self, commits: list[Commit], buckets: list[str] | None = None
    ) -> DataFrame:
        columns = {**self.columns, "_present": "boolean", "_version": "bigint"}
        return self._scan(commits, columns, buckets)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return keep_last_per_key(changes_df, self.keys, ["_version", "_present"])

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = snapshot_df.join(
            changes_df, reorder_sort_keys(self.keys), "anti"
        )
        upserted_df = self._newest(changes_df).where("_present")
        return unchanged_df.select(*self.columns).union(
            upserted_df.select(*self.columns)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        partition_columns = ["bucket"] if self.bucketed else []
        if self.bucketed:
            df = df.withColumn("bucket", _bucket_column()).hint("rebalance", "bucket")
        if kind == _FULL and self.clustered_by:
            df = df.sortWithinPartitions(*partition_columns, *self.clustered_by)
        commit = files.write_commit(df, self.path, version, kind, *partition_columns)
        if self.own_versions is not None:
            self.own_versions.append(commit)

    def _expire(self, needed: list[Commit | None]) -> None:
        retained_versions = {commit.number for commit in needed if commit}
        for own_commit in (self.own_versions or [])[:-1]:
            if own_commit.number not in retained_versions:
                files.delete_commit(self.spark, own_commit)
                self.own_versions.remove(own_commit)

    def _bytes(self, *commits: Commit) -> int:
        return sum(files.size(self.spark, commit.path) for commit in commits)


def _bucket_column() -> Column:
    return expr(
        f"concat(season, '_', pmod(xxhash64(bigint(league)), {_LEAGUE_BUCKETS}))"
    )
