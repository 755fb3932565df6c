"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf ``p`` packs the rank of the pair starting at ``p`` into its high bits and ``p`` into its low bits. Each internal
node holds the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates three
leaves, each in logarithmic time, and a word is fully merged when its root is ``_NO_MERGE``.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

from costloom.llm.arrays import expand_ranges

_TOMBSTONE = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_MERGE = np.iinfo(np.int64).max
# Words below this length are merged in vectorized batches. Longer ones are too rare to batch and are merged individually.
_LONG_WORD_THRESHOLD = 256
_LEAF_BATCH_SIZE = 1 << 16


class MergeRules:
    """A vocabulary's merge rules in rank order, given as rows of left, right and merged token id."""

    def __init__(self, merges: np.ndarray):
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each word. A token is stored at its first symbol's position; other entries are negative."""
        tokens = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        for word_index in np.flatnonzero(lengths >= _LONG_WORD_THRESHOLD):
            word_slice = slice(offsets[word_index], offsets[word_index + 1])
            tokens[word_slice] = self._merge_one(tokens[word_slice].tolist())
        for height in range(2, _LONG_WORD_THRESHOLD.bit_length()):
            width = 1 << height
            length_bucket = np.flatnonzero((lengths >= width // 2) & (lengths < width))
            for batch_start in range(0, len(length_bucket), _LEAF_BATCH_SIZE // width):
                word_indices = length_bucket[
                    batch_start : batch_start + _LEAF_BATCH_SIZE // width
                ]
                positions = expand_ranges(offsets[word_indices], lengths[word_indices])
                leaf_indices = expand_ranges(
                    np.arange(len(word_indices)) * width, lengths[word_indices]
                )
                padded = np.full(len(word_indices) * width, _TOMBSTONE)
                padded[leaf_indices] = tokens[positions]
                tokens[positions] = self._merge_many(padded, height)[leaf_indices]
        return tokens

    def _merge_many(self, symbols: np.ndarray, height: int) -> np.ndarray:
        """Merge a batch of words, using one tree per word and applying one merge per tree at each step.

        Consecutive words must be separated by at least one empty leaf.
        """
        positions = np.arange(len(symbols))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def compute_leaf_values(indices: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                symbols.take(indices) << 32 | symbols.take(next_pos.take(indices))
            )
            return np.where(ranks < 0, _NO_MERGE, ranks << _POSITION_BITS | indices)

        levels = [np.full(len(symbols), _NO_MERGE)]
        pair_starts = np.flatnonzero(symbols[1:] != _TOMBSTONE)
        levels[0][pair_starts] = compute_leaf_values(pair_starts)
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] != _NO_MERGE]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self._merged[roots >> _POSITION_BITS],
                _TOMBSTONE,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            nodes = np.concatenate((prev_pos[left], left))
            levels[0][nodes], levels[0][right] = compute_leaf_values(nodes), _NO_MERGE
            nodes = np.concatenate((nodes, right))
            for children, parents in pairwise(levels):
                min_values = np.minimum(children.take(nodes), children.take(nodes ^ 1))
                nodes >>= 1
                parents[nodes] = min_values
        return symbols

    def _merge_one(self, word: list[int]) -> list[int]:
        """Merge a single word using a list-backed tree, where node ``n`` has children ``2n`` and ``2n + 1``."""
        symbols = [*word, _TOMBSTONE]
        width = 1 << len(word).bit_length()
        prev_pos = [len(word), *range(len(word))]
        next_pos = [*range(1, len(symbols)), 0]
        tree = [_NO_MERGE] * (2 * width)

        def update_leaf(index: int) -> None:
            pair = symbols[index] << 32 | symbols[next_pos[index]]
            node = width + index
            value = (
                self._pairs.get_loc(pair) << _POSITION_BITS | index
                if pair in self._pairs
                else _NO_MERGE
            )
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1

        for position in range(len(word)):
            update_leaf(position)
        while tree[1] != _NO_MERGE:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                int(self._merged[tree[1] >> _POSITION_BITS]),
                _TOMBSTONE,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for position in (prev_pos[left], left, right):
                update_leaf(position)
        return symbols[:-1]
