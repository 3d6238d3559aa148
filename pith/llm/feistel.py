"""A keyed permutation of an arbitrary integer range, computed without a lookup table."""

import hashlib

import numpy as np

from pith.llm.arrays import mix64


class FeistelPermutation:
    """Permutes 0 to ``size - 1`` using an eight-round balanced Feistel network.

    The network's domain is rounded up to a power of four. Out-of-range outputs are permuted again
    until they are in range (cycle-walking), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to ``values``."""
        return self._walk(values, self._round_keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to ``values``."""
        return self._walk(values, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"only values from 0 to {self._size - 1} are permuted")
        mask = np.uint64((1 << self._half_bits) - 1)
        pending_idx = np.arange(len(values))
        while pending_idx.size:
            left = values[pending_idx] >> self._half_bits
            right = values[pending_idx] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending_idx] = right << self._half_bits | left
            pending_idx = pending_idx[values[pending_idx] >= self._size]
        return values.astype(np.int64)
