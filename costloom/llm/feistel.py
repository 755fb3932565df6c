"""A keyed permutation of ``range(size)`` for any size, computed per index without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

from costloom.llm.arrays import mix64

_NUM_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway 2002).

    The bit width is rounded up to an even number, so the network's domain is up to four times ``size``. The network
    is reapplied to out-of-range results until they are in range, which terminates because every cycle returns to
    its starting value. Suitable for shuffling, but not for cryptographic use.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half) - 1
        self._keys = np.frombuffer(
            hashlib.blake2b(key.encode(), digest_size=8 * _NUM_ROUNDS).digest(), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, lambda values: self._network(values, self._keys))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & self._mask)
        return right << self._half | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} have a place")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
