"""Write files from the executors to the staging folder, byte for byte and each under its own name."""

import re
import sys
from collections import deque
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import cloudpickle

from costloom.sources.task_files import resolve_filesystem, write_chunks_atomic

# The suffix records whether the file is a single document, and marks the rest of the name as percent-encoded.
SUFFIXES = {False: "@lines", True: "@document", None: "@any"}
# Splits names that exceed the filesystem's length limit.
NAME_SEGMENT_SEPARATOR = "@/@"
_MAX_NAME_LENGTH = 200

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_filename(filename: str, multiline: bool | None) -> str:
    """Reversibly encode a filename so that it cannot escape the folder or be skipped by Spark as hidden."""
    name = quote(filename, safe="/=")
    name = re.sub(r"(?:\A|(?<=/))[._/]", lambda match: f"%{ord(match[0]):02X}", name)
    name = re.sub(
        rf"[^/]{{{_MAX_NAME_LENGTH}}}", rf"\g<0>{NAME_SEGMENT_SEPARATOR}", name
    )
    return name + SUFFIXES[multiline]


def write_files(
    stage: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one task's files in chunks under the existing ``stage`` folder, and yield the file count."""
    fs, root = resolve_filesystem(stage)
    if fs.get_file_info(root).type != FileType.Directory:
        raise FileNotFoundError(
            f"an executor cannot see {stage}; a stage must lie on shared storage"
        )
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )

    def iter_chunks(chunk: bytes, is_last: bool) -> Iterator[bytes]:
        yield chunk
        while not is_last:
            *_, chunk, is_last = next(rows)
            yield chunk

    count = 0
    for count, (filename, multiline, *first_chunk) in enumerate(rows, 1):
        target = f"{root}/{encode_filename(filename, multiline)}"
        chunks = iter_chunks(*first_chunk)
        if fs.get_file_info(target).type == FileType.NotFound:
            fs.create_dir(target.rpartition("/")[0])
            write_chunks_atomic(fs, target, chunks)
        else:
            deque(chunks, maxlen=0)
    yield pa.record_batch({"files": [count]})
