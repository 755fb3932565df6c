"""Split texts at boundaries no token can span: before a space or line feed that follows a visible character."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from costloom.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    bytes_to_arrow_array,
)


class PieceBatch(NamedTuple):
    """A batch of roughly word-sized pieces. Identical pieces yield the same tokens, so only ``distinct`` is tokenized."""

    distinct: pa.Array
    order: np.ndarray
    text_offsets: np.ndarray

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Given one value per distinct piece, sum the values over each text's pieces in this batch."""
        return np.diff(lengths_to_offsets(values[self.order])[self.text_offsets])


def piece_batches(texts: pa.Array, batch_bytes: int) -> Iterator[PieceBatch]:
    """Yield all pieces in order, in batches of roughly equal byte size. A long text spans multiple batches."""
    data, offsets = flatten_to_bytes(texts)
    n_batches, start = -(-len(data) // batch_bytes), 0
    for batch_index in range(n_batches):
        ends = _piece_ends(
            data,
            offsets,
            len(data) * batch_index // n_batches + 1,
            len(data) * (batch_index + 1) // n_batches + 1,
        )
        if len(ends):
            encoded = bytes_to_arrow_array(
                data, np.concatenate(([start], ends))
            ).dictionary_encode()
            yield PieceBatch(
                encoded.dictionary,
                encoded.indices.to_numpy(),
                np.searchsorted(ends, offsets, "right"),
            )
            start = ends[-1]


def _piece_ends(
    data: np.ndarray, offsets: np.ndarray, low: int, high: int
) -> np.ndarray:
    chunk = data[low:high]
    separator_positions = (
        np.flatnonzero((chunk == ord(" ")) | (chunk == ord("\n"))) + low
    )
    last, second_last, third_last = (
        data.take(separator_positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three bytes starting with E1, E2 or E3.
    follows_visible = (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_end = np.zeros(high - low, bool)
    is_end[separator_positions[follows_visible] - low] = True
    is_end[offsets[(offsets >= low) & (offsets < high)] - low] = True
    return np.flatnonzero(is_end) + low
