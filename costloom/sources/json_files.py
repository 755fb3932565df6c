"""Split a JSON file into the raw text of its records, inside a Spark task.

Spark's JSON reader cannot return array elements verbatim, so Python's parser finds the record boundaries. The
text is decompressed and parsed as a stream: a task buffers a few megabytes and one record, never the whole text.
Records from a large array spill to a temporary file until the entire array has been validated.
"""

import codecs
import gzip
import io
import json
import pickle
import re
import sys
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, groupby, islice
from tempfile import NamedTemporaryFile, SpooledTemporaryFile
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyspark import cloudpickle

from costloom.sources.task_files import resolve_filesystem

# Opens a new binary stream over the file on every call.
Opener = Callable[[], BinaryIO]

FILE_RECORDS = pa.schema(
    {
        "filename": pa.utf8(),
        "file_row": pa.int64(),
        "fault": pa.utf8(),
        "raw_json": pa.utf8(),
    }
)
BLOCK_RECORDS = FILE_RECORDS.insert(1, pa.field("block_start", pa.int64()))

BAD_GZIP = "damaged_gzip"
BAD_UTF8 = "invalid_utf8"
NOT_JSON = "not_json"
TOO_DEEP = "nested_too_deeply"

_WHITESPACE = " \t\r\n"
_WHITESPACE_RE = re.compile(f"[{_WHITESPACE}]*")
_CHARS_AT_ONCE = 1 << 20

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnreadableFile(Exception):
    """Raised when a file cannot be loaded at all. The message is the ``fault`` code."""


def read_records(
    content: bytes | Opener, multiline: bool | None = None
) -> Iterator[str]:
    """Return a file's records. ``UnreadableFile`` is raised eagerly, so a file is never partially loaded.

    If the layout is unknown, gzip is detected by its magic bytes, and text that is not a single JSON value is
    parsed as JSON Lines, provided that its first line is valid JSON.
    """
    opener = content if callable(content) else partial(io.BytesIO, content)
    try:
        if multiline is not None:
            return _read_records_with_layout(opener, multiline)
        with suppress(json.JSONDecodeError):
            return _materialize_records(_value_records(_open_text(opener())))
        text = _open_text(opener())
        first_line = next((line for line in text if line.strip(_WHITESPACE)), None)
        _read_to_end(text)
        if first_line is not None and not _is_single_json_value(
            io.StringIO(first_line)
        ):
            raise UnreadableFile(NOT_JSON)
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise UnreadableFile(BAD_GZIP) from error
    except UnicodeError as error:
        raise UnreadableFile(BAD_UTF8) from error
    except RecursionError as error:
        raise UnreadableFile(TOO_DEEP) from error
    return _parse_json_lines(_open_text(opener()))


def looks_like_gzip_json_lines(head: bytes) -> bool:
    """Return whether a file's leading bytes are gzip data with a complete first line of valid JSON."""
    try:
        sample = zlib.decompressobj(wbits=31).decompress(head, 16 * _CHARS_AT_ONCE)
        first_line, newline, _ = (
            sample.removeprefix(codecs.BOM_UTF8)
            .lstrip(_WHITESPACE.encode())
            .partition(b"\n")
        )
        return bool(newline) and _is_single_json_value(io.StringIO(first_line.decode()))
    except (zlib.error, UnicodeError, RecursionError):
        return False


def split_file_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse file chunks into one row per record. An unreadable file yields a single row with its ``fault``."""
    return _rows_to_batches(
        _iter_file_rows(_reassemble_files(_batches_to_rows(batches))), FILE_RECORDS
    )


def split_stored_batches(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like ``split_file_batches``, but open the files under ``folder`` from ``filename, multiline, name`` rows."""
    fs, root = resolve_filesystem(folder)

    def get_content(path: str) -> bytes | Opener:
        with fs.open_input_file(path) as file:
            if file.size() <= _CHARS_AT_ONCE:
                return file.read()
        return lambda: io.BufferedReader(fs.open_input_file(path), _CHARS_AT_ONCE)

    files = (
        (filename, multiline, get_content(f"{root}/{name}"))
        for filename, multiline, name in _batches_to_rows(batches)
    )
    return _rows_to_batches(_iter_file_rows(files), FILE_RECORDS)


def split_line_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse ``filename, block_start, line`` rows into records numbered within each block.

    A block's first record gets a ``fault`` if its line would be an invalid first line of a file.
    Invalid UTF-8 ends the block.
    """

    def iter_rows() -> Iterator[tuple]:
        for block_key, lines in groupby(_batches_to_rows(batches), lambda row: row[:2]):
            row_number = 0
            try:
                for document in (line.decode() for *_, line in lines):
                    for row_number, text in enumerate(
                        _parse_document(document), row_number + 1
                    ):
                        is_invalid_start = (
                            row_number == 1
                            and not _is_single_json_value(io.StringIO(document))
                        )
                        yield *block_key, row_number, (
                            NOT_JSON if is_invalid_start else None
                        ), text
            except (UnicodeError, RecursionError):
                yield *block_key, 0, BAD_UTF8, None

    return _rows_to_batches(iter_rows(), BLOCK_RECORDS)


def _reassemble_files(
    chunks: Iterator[tuple],
) -> Iterator[tuple[str, bool | None, bytes | Opener]]:
    """Reassemble files from ``filename, multiline, piece, is_last`` rows, spilling multi-chunk files to disk."""
    for filename, multiline, chunk, is_last in chunks:
        if is_last:
            yield filename, multiline, chunk
            continue
        with NamedTemporaryFile() as spool:
            spool.write(chunk)
            while not is_last:
                *_, chunk, is_last = next(chunks)
                spool.write(chunk)
            spool.flush()
            yield filename, multiline, partial(open, spool.name, "rb")


def _iter_file_rows(
    files: Iterable[tuple[str, bool | None, bytes | Opener]],
) -> Iterator[tuple]:
    for filename, multiline, content in files:
        try:
            records = read_records(content, multiline)
        except UnreadableFile as error:
            yield filename, 0, str(error), None
        else:
            yield from (
                (filename, row_number, None, text)
                for row_number, text in enumerate(records, 1)
            )


def _read_records_with_layout(opener: Opener, multiline: bool) -> Iterator[str]:
    def open_stream() -> TextIO:
        return io.TextIOWrapper(opener(), "utf-8", newline="\n")

    _read_to_end(open_stream())
    if not multiline:
        return _parse_json_lines(open_stream())
    if _JsonValueReader(open_stream()).take("["):
        with suppress(json.JSONDecodeError, RecursionError):
            return _materialize_records(_value_records(open_stream()))
    return iter(_parse_document(open_stream().read()))


def _parse_json_lines(text: TextIO) -> Iterator[str]:
    return (
        record for line in text for record in _parse_document(line.removesuffix("\n"))
    )


def _read_to_end(text: TextIO) -> None:
    deque(iter(lambda: text.read(_CHARS_AT_ONCE), ""), maxlen=0)


def _open_text(raw_stream: BinaryIO) -> TextIO:
    is_gzip = raw_stream.read(2) == b"\x1f\x8b"
    raw_stream.seek(0)
    stream = gzip.open(raw_stream) if is_gzip else raw_stream
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    return io.TextIOWrapper(stream, "utf-8", newline="\n")


def _materialize_records(records: Iterable[str]) -> Iterator[str]:
    """Buffer all records eagerly, so any error is raised before the first record is returned."""

    def spool_and_replay() -> Iterator[str]:
        with SpooledTemporaryFile(16 * _CHARS_AT_ONCE) as spool:
            count = 0
            for count, record in enumerate(records, 1):
                pickle.dump(record, spool)
            spool.seek(0)
            yield from (pickle.load(spool) for _ in range(count))

    spooled_records = spool_and_replay()
    return chain(list(islice(spooled_records, 1)), spooled_records)


def _parse_document(document: str) -> list[str]:
    first_char = document.lstrip(_WHITESPACE)[:1]
    if first_char != "[":
        return [document] if first_char else []
    try:
        return list(_value_records(io.StringIO(document)))
    except (json.JSONDecodeError, RecursionError):
        return [document]


def _is_single_json_value(text: TextIO) -> bool:
    try:
        deque(_value_records(text), maxlen=0)
    except json.JSONDecodeError:
        return False
    return True


def _value_records(text: TextIO) -> Iterator[str]:
    """Parse the text as a single JSON value. Yield its elements if it is an array, otherwise the value itself."""
    reader = _JsonValueReader(text)
    if not reader.take("["):
        yield reader.value()
    elif not reader.take("]"):
        yield reader.value()
        while reader.take(","):
            yield reader.value()
        if not reader.take("]"):
            _raise_decode_error("unclosed array")
    if not reader.take(""):
        _raise_decode_error("text after the value")


class _JsonValueReader:
    """Reads JSON values and single-character tokens from a stream, refilling its buffer as needed."""

    def __init__(self, text: TextIO):
        self._text, self._held, self._at = text, "", 0
        # Only value boundaries matter, so skip building the parsed objects.
        self._parser = json.JSONDecoder(
            object_pairs_hook=len,
            parse_int=len,
            parse_float=len,
            parse_constant=_raise_decode_error,
        )

    def take(self, token: str) -> bool:
        """Consume ``token`` if it comes next, and return whether it did. An empty token matches the end of input."""
        self._skip_spaces()
        matched = self._held[self._at : self._at + 1] == token
        self._at += matched
        return matched

    def value(self) -> str:
        """Consume the next JSON value and return its raw text."""
        self._skip_spaces()
        while True:
            # Near the end of the buffer, a number may be incomplete and an error may just be a truncated token.
            tail_start = len(self._held) - 16
            try:
                _, end = self._parser.raw_decode(self._held, self._at)
                if end < tail_start or not self._read_on():
                    start, self._at = self._at, end
                    return self._held[start:end]
            except json.JSONDecodeError as error:
                if not (
                    (error.pos >= tail_start or error.msg.startswith("Unterminated"))
                    and self._read_on()
                ):
                    raise

    def _skip_spaces(self) -> None:
        self._at = _WHITESPACE_RE.match(self._held, self._at).end()
        while self._at == len(self._held) and self._read_on():
            self._at = _WHITESPACE_RE.match(self._held).end()

    def _read_on(self) -> bool:
        chunk = self._text.read(max(_CHARS_AT_ONCE, len(self._held) - self._at))
        if chunk:
            self._held, self._at = self._held[self._at :] + chunk, 0
        return bool(chunk)


def _raise_decode_error(message: str) -> None:
    raise json.JSONDecodeError(message, "", 0)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[0]) + len(row[-1] or "")
        if size > 4 * _CHARS_AT_ONCE:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
