"""A streaming source of staged file names that distributes folder listing across tasks.

Spark's built-in file source collects the status of every file on each trigger and tracks every path it has seen.
This source tracks one checksum per folder and emits the files in folders whose checksum has changed.
"""

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from costloom.sources.task_files import resolve_filesystem

_FILE_LISTING_SCHEMA = pa.schema(
    {"name": pa.utf8(), "length": pa.int64(), "modified_ms": pa.int64()}
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StageArrivals(DataSource):
    """Emits each non-empty file under the ``stage`` option at least once, using up to ``tasks`` tasks per batch."""

    def schema(self) -> str:
        return "name string, length long, modified_ms long"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ChangedFolderReader(self.options["stage"], int(self.options["tasks"]))


class _ChangedFolderReader(DataSourceStreamReader):
    def __init__(self, stage: str, tasks: int):
        self._stage = stage
        self._tasks = tasks
        self._latest = None

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        (fs, root), checksums, pending_folders = (
            resolve_filesystem(self._stage),
            {},
            [""],
        )
        while pending_folders:
            folder = pending_folders.pop()
            checksum = hashlib.blake2b(digest_size=12)
            for entry in _list_visible_entries(fs, f"{root}{folder}"):
                if entry.type == FileType.Directory:
                    pending_folders.append(f"{folder}/{entry.base_name}")
                elif entry.size:
                    checksum.update(
                        f"{entry.base_name}/{entry.size}/{entry.mtime_ns}/".encode()
                    )
            checksums[folder] = checksum.hexdigest()
        self._latest = checksums
        return checksums

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        # A batch replayed after a restart may be the run's only batch, so include files that have arrived since.
        latest = self._latest or self.latestOffset()
        changed = [
            folder
            for folder in latest
            if not start.get(folder) == end.get(folder) == latest[folder]
        ]
        return [
            InputPartition(changed[task :: self._tasks])
            for task in range(min(self._tasks, len(changed) or 1))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(self._stage)
        for folder in partition.value:
            files = (
                entry
                for entry in _list_visible_entries(fs, f"{root}{folder}")
                if entry.is_file and entry.size
            )
            if rows := [
                (f"{folder}/{file.base_name}", file.size, file.mtime_ns // 1_000_000)
                for file in files
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=_FILE_LISTING_SCHEMA)


def _list_visible_entries(fs: FileSystem, folder: str) -> list[FileInfo]:
    """List a folder's direct children sorted by name, excluding those that Spark's readers treat as hidden."""
    entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
    return sorted(
        (entry for entry in entries if not _is_hidden(entry.base_name)),
        key=lambda entry: entry.path,
    )


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
