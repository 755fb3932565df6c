"""Whole files written from inside a task, to a mounted disk, HDFS or an object store alike."""

import sys
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """The file system that holds a path or URI, and the path in it."""
    if ":/" not in uri or uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri)


def can_reach(folder: str) -> bool:
    """Whether Arrow has a file system that sees this existing folder."""
    try:
        files, path = resolve_filesystem(folder)
        return files.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def write_atomic(files: FileSystem, path: str, content: bytes | pa.Buffer) -> None:
    """Give the file its name only when it is complete, so that neither a reader nor a retry sees a part of it."""
    write_chunks_atomic(files, path, [content])


def write_chunks_atomic(
    files: FileSystem, path: str, pieces: Iterable[bytes | pa.Buffer]
) -> None:
    """``write_whole`` for content that comes in pieces, of which only one is held at a time."""
    unfinished = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished, compression=None) as file:
        for piece in pieces:
            file.write(piece)
    files.move(unfinished, path)
