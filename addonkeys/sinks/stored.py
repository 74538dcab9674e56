"""Parquet tables with atomic replace and append, so readers never see a partial write."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from addonkeys.functions.times import utc_date
from addonkeys.runtime.files import exists, get_fs_and_path, list_dir
from addonkeys.runtime.skew import salted_lookup_join

_COMMIT_FOLDER = re.compile(
    r"(?P<number>\d+)-(?:added|(?P<whole>whole)|tier(?P<tier>\d+)from(?P<first>\d+))-[0-9a-f]+"
)


class _Commit(NamedTuple):
    """A directory that covers the commits from ``first`` to ``number``."""

    number: int
    # Compaction tier: 0 for appended rows, incremented by each compaction, infinite for a full snapshot.
    tier: float
    first: int
    path: str


class StoredTable:
    """A directory of numbered commits, each holding a full snapshot or a delta of appended rows.

    A commit is one Spark write to a new directory and becomes visible once Spark writes its
    ``_SUCCESS`` marker, so an interrupted job needs no recovery. Concurrent writers are not supported.

    ``merge_fn`` turns appends into upserts by reducing any number of rows to the current records. It
    is applied within a commit on write and across commits on read. If it only combines rows with
    equal ``key`` columns, reads merge only the keys that appear in the deltas.

    If ``dated_by`` names a timestamp column, each commit is partitioned by its UTC date.

    Appends never rewrite the table. When a tier has more than ``most_commits`` recent directories,
    only those are compacted into one directory of the next tier. Read and write amplification
    therefore grow logarithmically with the number of commits. Directories that this instance wrote
    and compacted are deleted at its next tiered compaction, giving active readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        most_commits: int = 16,
        key: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge_fn or (lambda df: df)
        self._most_commits = most_commits
        self._key = key
        self._dated_by = dated_by
        self._written: set[str] = set()
        self._retiring: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.next_commit() > 0

    def next_commit(self) -> int:
        """Return the next commit number, which is 0 for a new table."""
        return next((commit.number + 1 for commit in self._current()), 0)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, or only the ``days`` of a date-partitioned one. Later commits do not affect the result."""
        return self._read(list(self._current()), days)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, self.next_commit(), "whole")

    def add(self, df: DataFrame, commit_number: int | None = None) -> None:
        """Append rows. Do nothing if the table has already reached ``commit_number``.

        Streams derive commit numbers from batch IDs, which makes replaying a batch idempotent.
        """
        next_number = self.next_commit()
        commit_number = next_number if commit_number is None else commit_number
        if commit_number < next_number:
            return
        self._write(self._merge(df), commit_number, "added")
        if compacted_paths := self._merge_full_tiers():
            self._retire(compacted_paths)

    def compact(self) -> None:
        """Rewrite the table as one full snapshot to avoid merging on read. Reuses the latest commit number."""
        if len(commits := list(self._current())) > 1:
            self._write(self._read(commits), commits[0].number, "whole")

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention policy to remove."""
        current = list(self._current())
        return [
            commit.path
            for commit in self._begun()
            if current and commit < current[0] and commit not in current
        ]

    def _merge_full_tiers(self) -> set[str]:
        compacted_paths: set[str] = set()
        tier = 0
        while (
            len(
                recent := list(
                    takewhile(lambda commit: commit.tier <= tier, self._current())
                )
            )
            > self._most_commits
        ):
            tier += 1
            self._write(
                self._read(recent),
                recent[0].number,
                f"tier{tier}from{recent[-1].first}",
            )
            compacted_paths.update(commit.path for commit in recent)
        return compacted_paths

    def _retire(self, compacted_paths: set[str]) -> None:
        for path in self._retiring:
            file_system, hadoop_path = get_fs_and_path(self.spark, path)
            file_system.delete(hadoop_path, True)
        self._retiring, self._written = (
            self._written & compacted_paths,
            self._written - compacted_paths,
        )

    def _read(
        self, commits: list[_Commit], days: Collection[date] | None = None
    ) -> DataFrame:
        if len(commits) <= 1:
            return self._scan(commits, days)
        if not self._key or commits[-1].tier < math.inf:
            return self._merge(self._scan(commits, days))
        delta_df = self._scan(commits[:-1], days)
        base_df = self._scan(commits[-1:], days)
        keys = delta_df.select(*self._key).distinct()
        matched_df, unmatched_df = (
            salted_lookup_join(base_df, keys, self._key, how)
            for how in ("left_semi", "left_anti")
        )
        return self._merge(delta_df.unionByName(matched_df)).unionByName(unmatched_df)

    def _scan(self, commits: list[_Commit], days: Collection[date] | None) -> DataFrame:
        paths = [commit.path for commit in commits]
        if days is not None:
            paths = [
                day_dir
                for path in paths
                for day in days
                if exists(self.spark, day_dir := f"{path}/day={day}")
            ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, commit_number: int, commit_type: str) -> None:
        commit_dir = (
            f"{self.path}/{commit_number:010d}-{commit_type}-{uuid.uuid4().hex}"
        )
        df = df.select(*self.schema.names)
        if self._dated_by:
            writer = (
                df.withColumn("day", utc_date(self._dated_by))
                .hint("rebalance", "day")
                .write.partitionBy("day")
            )
        else:
            writer = df.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            commit_dir
        )
        self._written.add(commit_dir)

    def _begun(self) -> list[_Commit]:
        """List all commits, including incomplete ones, newest first."""
        commits = []
        for match in filter(
            None, map(_COMMIT_FOLDER.fullmatch, list_dir(self.spark, self.path))
        ):
            number = int(match["number"])
            tier, first = (
                (math.inf, 0)
                if match["whole"]
                else (int(match["tier"] or 0), int(match["first"] or number))
            )
            commits.append(_Commit(number, tier, first, f"{self.path}/{match[0]}"))
        return sorted(commits, reverse=True)

    def _current(self) -> Iterator[_Commit]:
        """Yield the completed commits that have not been superseded, newest first."""
        covered_from = math.inf
        for commit in self._begun():
            if commit.number < covered_from and exists(
                self.spark, f"{commit.path}/_SUCCESS"
            ):
                covered_from = commit.first
                yield commit
