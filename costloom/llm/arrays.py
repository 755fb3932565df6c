"""Executor-side Arrow and NumPy helpers. A batch of texts is stored as a flat array plus start ``offsets``."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    values = texts.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_arrow_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a zero-copy Arrow array from a byte buffer and its offsets."""
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def balanced_ranges(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges of similar total size, each at most one item over ``target_size``."""
    total_size = int(offsets[-1])
    num_items = len(offsets) - 1
    num_ranges = max(1, -(-total_size // target_size))
    split_points = np.searchsorted(
        offsets, np.arange(1, num_ranges) * total_size // num_ranges
    )
    return pairwise(sorted({0, *split_points.tolist(), num_items}))


def text_batches(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split texts into batches of similar byte size, preserving order."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        texts[start:end]
        for start, end in balanced_ranges(lengths_to_offsets(lengths), target_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, payload: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables with about ``target_bytes`` of payload, never splitting a group."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        if table.num_rows:
            group_offsets = run_offsets(table[key].to_numpy())
            byte_offsets = lengths_to_offsets(
                pc.binary_length(table[payload]).to_numpy()
            )
            *complete_ranges, (first_pending_group, _) = balanced_ranges(
                byte_offsets[group_offsets], target_bytes
            )
            yield from (
                table[group_offsets[start] : group_offsets[end]]
                for start, end in complete_ranges
            )
            pending_batches = table[group_offsets[first_pending_group] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the word dictionary, each word's index in it, and per-text word offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[nonempty],
        lengths_to_offsets(nonempty)[word_lists.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
