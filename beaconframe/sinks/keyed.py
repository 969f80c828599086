"""A Parquet table that supports upserts and deletes by key."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.operators.skew import Lookup
from beaconframe.runtime import as_struct, create_empty_df
from beaconframe.sources import folders

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_COMMIT_DIR_PATTERN = re.compile(rf"([0-9]{{8}})-(change|snapshot)-({_LABEL_PATTERN})")


class _Commit(NamedTuple):
    number: int
    is_snapshot: bool
    label: str
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts write changed rows to a new directory, and reads take the latest per key.

    Upsert cost scales with the size of the change, not the table. A commit is visible only once Spark
    writes its ``_SUCCESS`` marker, so readers never see partial writes and a crash loses no committed data.
    After ``max_changes`` upserts the table is compacted into a snapshot, which bounds the number of
    versions a read must merge per key. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    max_changes: int = 16

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return any(
            commit.label == label and self._is_complete(commit)
            for commit in self._commits()
        )

    def upsert(self, label: str, df: DataFrame, deleted: Column | bool = False) -> bool:
        """Upsert ``df``, which must have unique keys. Keys of rows where ``deleted`` is true are deleted instead.

        ``label`` is the idempotency key. If it is already committed, the write is skipped and False
        is returned, so retries are safe.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label consists of letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        if self.has(label):
            return False
        changes = df.withColumn("_deleted", F.lit(deleted)).to(
            as_struct(f"{self.schema}, _deleted boolean")
        )
        self._commit("change", label, changes)
        if len(self._current()) > self.max_changes:
            self._commit(
                "snapshot", label, self.read().withColumn("_deleted", F.lit(False))
            )
        return True

    def read(self, only: Lookup | None = None) -> DataFrame:
        """Read the current version of the table. Later upserts don't affect the returned DataFrame.

        ``only`` filters on the values of one key column before row versions are merged.
        """
        commits = self._current()
        if not commits:
            return create_empty_df(self.spark, self.schema)
        column_names = as_struct(self.schema).names
        reader = self.spark.read.schema(f"{self.schema}, _deleted boolean, _commit int")
        df = reader.parquet(*(commit.path for commit in commits))
        if only is not None:
            df = only.join(df, "left_semi")
        if len(commits) > 1:
            value_struct = F.struct(
                "_deleted", *(name for name in column_names if name not in self.keys)
            )
            latest_versions = df.groupBy(*self.keys).agg(
                F.max_by(value_struct, "_commit").alias("_latest")
            )
            df = latest_versions.select(*self.keys, "_latest.*")
        return df.filter(~F.col("_deleted")).select(column_names)

    def _commit(self, commit_type: str, label: str, df: DataFrame) -> None:
        commit_number = (
            max((commit.number for commit in self._commits()), default=0) + 1
        )
        writer = df.withColumn("_commit", F.lit(commit_number)).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/{commit_number:08d}-{commit_type}-{label}")

    def _commits(self) -> list[_Commit]:
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch, folders.list_dir(self.spark, self.path)
        )
        return [
            _Commit(
                int(match[1]),
                match[2] == "snapshot",
                match[3],
                f"{self.path}/{match[0]}",
            )
            for match in matches
            if match
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        return folders.exists(self.spark, f"{commit.path}/_SUCCESS")

    def _current(self) -> list[_Commit]:
        """Return the completed commits, newest first, up to and including the latest snapshot."""
        active_commits = []
        for commit in filter(self._is_complete, reversed(self._commits())):
            active_commits.append(commit)
            if commit.is_snapshot:
                break
        return active_commits
