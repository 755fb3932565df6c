"""A run-length encoded Burrows-Wheeler transform (BWT) with the suffix array sampled at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2020). Its size is proportional to the number of runs, which
barely grows when a text is repeated.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from costloom.llm.arrays import run_offsets

# Terminates every text. UTF-8 never uses this byte. Terminators are treated as distinct, so no match crosses one.
TERMINATOR = 0xFF

_BATCH_SIZE = 1 << 18


class _LcpSamples(NamedTuple):
    """Longest common prefix (LCP) lengths between sampled suffixes and their neighbours on one side in suffix order."""

    positions: np.ndarray
    lengths: np.ndarray

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the LCP length for every text position in ``[start, end)``.

        Suffixes that are adjacent within a run remain adjacent one byte earlier in the text. So between samples,
        both suffixes advance together and the LCP length decreases by one at each position.
        """
        first, last = np.searchsorted(self.positions, [start, end - 1], "right")
        positions = self.positions[first - 1 : last]
        span_lengths = np.diff(np.maximum(positions, start), append=end)
        return np.repeat(
            positions + self.lengths[first - 1 : last], span_lengths
        ) - np.arange(start, end)


class RunLengthIndex(NamedTuple):
    """One entry per BWT run: its byte, its length, and the start positions of its first and last suffixes."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> "RunLengthIndex":
        """Index texts that each end with ``TERMINATOR``. The full suffix array is needed only while building."""
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        runs = run_offsets(np.where(bwt == TERMINATOR, -1 - suffixes, bwt))
        return cls(
            bwt[runs[:-1]], np.diff(runs), suffixes[runs[:-1]], suffixes[runs[1:] - 1]
        )

    def matching_statistics(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the length of the longest repeated substring starting at each position, batched in text order.

        The longest match is with the previous or next suffix in sorted order. Bytes are compared only at run boundaries.
        """
        boundary_lcp = _common_prefix_lengths(
            text, self.last_suffixes[:-1], self.first_suffixes[1:]
        )
        prev_lcp = _build_lcp_samples(self.first_suffixes, np.append(0, boundary_lcp))
        next_lcp = _build_lcp_samples(self.last_suffixes, np.append(boundary_lcp, 0))
        for start in range(0, len(text), _BATCH_SIZE):
            end = min(start + _BATCH_SIZE, len(text))
            yield np.maximum(prev_lcp.between(start, end), next_lcp.between(start, end))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes by prefix doubling, excluding each from later rounds once its rank is final."""
    size = len(text)
    rank = np.zeros(size, np.int32)
    unresolved = positions = np.arange(size, dtype=np.int32)
    keys, prefix_length = _pack_prefixes(text)
    while len(unresolved):
        keys, order = _sort_with_indices(keys)
        unresolved = unresolved[order]
        group_offsets = run_offsets(keys)
        counts = np.diff(group_offsets)
        rank[unresolved] = np.repeat(positions[group_offsets[:-1]], counts)
        is_tied = np.repeat(counts > 1, counts)
        unresolved = unresolved[is_tied]
        positions = positions[is_tied]
        counts = counts[counts > 1]
        keys = (
            np.repeat(np.arange(len(counts)) * size, counts)
            + rank[unresolved + prefix_length]
        )
        prefix_length *= 2
    suffixes = np.empty(size, np.int32)
    suffixes[rank] = np.arange(size, dtype=np.int32)
    return suffixes


def _pack_prefixes(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack the leading symbols of each suffix into an integer sort key, giving each terminator a unique symbol."""
    symbols = text.astype(np.int64)
    terminator_positions = np.flatnonzero(text == TERMINATOR)
    symbols[terminator_positions] += np.arange(len(terminator_positions))
    alphabet_size = TERMINATOR + len(terminator_positions)
    prefix_length = max(1, (63 - len(text).bit_length()) // alphabet_size.bit_length())
    keys = symbols.copy()
    for offset in range(1, prefix_length):
        keys *= alphabet_size
        keys[:-offset] += symbols[offset:]
    return keys, prefix_length


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    A plain sort is several times faster than ``argsort``, so indices are packed into the low bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _build_lcp_samples(positions: np.ndarray, lengths: np.ndarray) -> _LcpSamples:
    sorted_positions, order = _sort_with_indices(positions.astype(np.int64))
    return _LcpSamples(sorted_positions, lengths[order])


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, step: int = 16
) -> np.ndarray:
    windows = sliding_window_view(
        np.append(text, np.full(step, TERMINATOR, np.uint8)), step
    )
    lengths = np.zeros(len(left), np.int64)
    for start in range(0, len(left), _BATCH_SIZE):
        pairs = np.arange(start, min(start + _BATCH_SIZE, len(left)))
        offset = 0
        while len(pairs):
            left_windows = windows[left[pairs] + offset]
            mismatches = (left_windows != windows[right[pairs] + offset]) | (
                left_windows == TERMINATOR
            )
            first_mismatch = mismatches.argmax(axis=1)
            lengths[pairs] = offset + first_mismatch
            pairs = pairs[(first_mismatch == 0) & ~mismatches[:, 0]]
            offset = offset + step
    return lengths
