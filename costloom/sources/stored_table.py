"""Parquet tables with atomic commits.

Plain Parquet has no transactions: an overwrite that fails midway has already lost the old rows. So every
write goes to a new folder, and becomes visible only once a marker of the same name exists in ``_commits``.
Nothing is overwritten, which also lets a job read a table while it writes the next version.
Only one writer per table is supported at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from costloom.session import tuned_for_small_files
from costloom.sources import filesystem

Check = Callable[[DataFrame], None]
Derivation = Callable[[DataFrame], DataFrame]

WRITES_PER_FOLD = 32
# Markers are paged into folders of this size, so finding the latest commits does not list the entire history.
MARKERS_PER_PAGE = 100

_REPLACE = "replace"
_APPEND = "append"
_REPLACE_DAYS = "days"
_REARRANGE = "rearrange"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Progress(NamedTuple):
    """A job's input offset as of a write, for example ``Progress("batch", 17)``.

    It is committed atomically with the rows, so a restarted job can tell what the table already contains.
    """

    unit: str
    position: int


class _Commit(NamedTuple):
    number: int
    kind: str
    progress: Progress
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        number, kind, unit, position, attempt = name.split(".")
        return cls(int(number), kind, Progress(unit, int(position)), attempt)

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.kind}.{self.progress.unit}.{self.progress.position}.{self.attempt}"


class StoredTable:
    """A table stored under ``path``, optionally partitioned by ``day_column``.

    Without a ``schema`` the table can be read only after its first write. Disable ``rebalances`` if the input is
    always grouped by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        day_column: str | None = None,
        rebalances: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day_column = day_column
        self.rebalances = rebalances

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        check: Check | None = None,
    ) -> None:
        """Overwrite the table with ``df``. If ``check`` raises on the written rows, nothing is committed."""
        self._commit(df, _REPLACE, progress, check)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(df, _APPEND, progress)

    def replace_days(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        also_days: Iterable[date | None] = (),
    ) -> None:
        """Overwrite the day partitions in ``df`` or ``also_days``. ``progress`` defaults to the latest commit's."""
        self._commit(df, _REPLACE_DAYS, progress or self._progress(), days=also_days)

    def rearrange_days(
        self, df: DataFrame, days: Iterable[date | None], check: Check
    ) -> None:
        """Rewrite the file and folder layout of these days without changing data. ``follow`` skips such commits."""
        self._commit(df, _REARRANGE, self._progress(), check, days)

    def fold(self) -> None:
        """Compact a small table into a single commit, if a read would otherwise have to open many folders."""
        if (
            len(
                list(takewhile(lambda commit: commit.kind != _REPLACE, self._commits()))
            )
            >= WRITES_PER_FOLD
        ):
            self.replace(self.read().hint("rebalance"), self._progress())

    def follow(self, source: "StoredTable", transform: Derivation) -> None:
        """Refresh incrementally: apply ``transform`` to rows appended to ``source`` since the last call and append them.

        If either table has been overwritten in the meantime, run a full refresh instead.
        """
        kind, pending = self._unseen(source)
        if pending:
            self._commit(
                transform(source._read(pending)),
                kind,
                Progress("source", pending[0].number),
            )

    def read_as_follower(
        self, source: "StoredTable", transform: Derivation
    ) -> DataFrame:
        """Return the rows that the table would contain after ``follow``, without writing anything."""
        kind, pending = self._unseen(source)
        if not pending:
            return self.read()
        transformed_df = transform(source._read(pending))
        return (
            transformed_df
            if kind == _REPLACE
            else self.read().unionByName(transformed_df)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self._read(self._commits())

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        return self._read(islice(self._commits(), 1))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._progress() is not None

    def position(self, unit: str) -> int | None:
        """Return the position recorded by the latest commit, or None if it recorded none in this unit."""
        progress = self._progress()
        return progress.position if progress and progress.unit == unit else None

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes, which are safe to delete once no job uses them."""
        live_folders = list(self._live_folders(self._commits()))
        names = filesystem.list_names(self.spark, self.path)
        commit_folders = [
            f"{self.path}/{name}" for name in names if name.startswith("commit=")
        ]
        return [
            folder
            for folder in commit_folders
            if not any(path.startswith(folder) for path in live_folders)
        ]

    def _commits(self) -> Iterator[_Commit]:
        """Yield commits newest first, listing marker pages lazily."""
        for page in reversed(
            filesystem.list_names(self.spark, f"{self.path}/_commits")
        ):
            yield from map(
                _Commit.parse,
                reversed(
                    filesystem.list_names(self.spark, f"{self.path}/_commits/{page}")
                ),
            )

    def _progress(self) -> Progress | None:
        return next((commit.progress for commit in self._commits()), None)

    def _unseen(self, source: "StoredTable") -> tuple[str, list[_Commit]]:
        """Return the write mode needed to catch up with ``source``, and the source commits to process."""
        last_processed = self.position("source")
        if last_processed is not None:
            newer_commits = takewhile(
                lambda commit: commit.number > last_processed, source._commits()
            )
            pending = [commit for commit in newer_commits if commit.kind != _REARRANGE]
            if all(commit.kind == _APPEND for commit in pending):
                return _APPEND, pending
        return _REPLACE, list(source._commits())

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        progress: Progress | None,
        check: Check | None = None,
        days: Iterable[date | None] = (),
    ) -> None:
        if self.day_column is None and kind in (_REPLACE_DAYS, _REARRANGE):
            raise ValueError(f"{self.path} is not laid out by day")
        number = next((commit.number for commit in self._commits()), 0) + 1
        commit = _Commit(
            number, kind, progress or Progress("none", 0), uuid.uuid4().hex[:8]
        )
        if self.day_column is None:
            df.write.parquet(self._folder(commit))
        else:
            # Rebalancing avoids small files, while still splitting a skewed day partition across many tasks.
            partitioned_df = (
                df.hint("rebalance", self.day_column)
                if self.rebalances
                else self._with_day(df)
            )
            with tuned_for_small_files(df.sparkSession):
                partitioned_df.write.partitionBy(self.day_column).parquet(
                    self._folder(commit), compression="zstd"
                )
        for day in days:
            # Even an empty partition folder supersedes that day's data from earlier commits.
            filesystem.make_folder(
                self.spark,
                f"{self._folder(commit)}/{self.day_column}={day or _NULL_PARTITION}",
            )
        self.schema = self.schema or df.schema
        if check is not None:
            check(self._read([commit]))
        page = f"page-{number // MARKERS_PER_PAGE:06d}"
        filesystem.write_marker(
            self.spark, f"{self.path}/_commits/{page}/{commit.name}"
        )

    def _read(self, commits: Iterable[_Commit]) -> DataFrame:
        folders = list(self._live_folders(commits))
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return reader.parquet(*folders).drop("commit")
        if not folders:
            columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*columns)
        with tuned_for_small_files(self.spark):
            return (
                reader.schema(self.schema).parquet(*folders).select(*self.schema.names)
            )

    def _live_folders(self, commits: Iterable[_Commit]) -> Iterator[str]:
        replaced_days: set[str] = set()
        for commit in commits:
            folder, replaces_days = self._folder(commit), commit.kind in (
                _REPLACE_DAYS,
                _REARRANGE,
            )
            if replaced_days or replaces_days:
                days = self._day_folders(folder)
                yield from (f"{folder}/{day}" for day in sorted(days - replaced_days))
                if replaces_days:
                    replaced_days |= days
            else:
                yield folder
            if commit.kind == _REPLACE:
                return

    def _day_folders(self, folder: str) -> set[str]:
        prefix = f"{self.day_column}="
        return {
            name
            for name in filesystem.list_names(self.spark, folder)
            if name.startswith(prefix)
        }
