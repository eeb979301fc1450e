"""A keyed pseudo-random permutation that needs no lookup table (Black and Rogaway, CT-RSA 2002)."""

import hashlib
from collections.abc import Sequence

import numpy as np

_NUM_ROUNDS = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values. Every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class FeistelPermutation:
    """A permutation of ``range(size)`` that any task can evaluate independently at any index.

    A Feistel network permutes the integers below the next power of four. Out-of-range results are permuted again until
    they fall in range (cycle-walking), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._subkeys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse of :meth:`forward`."""
        return self._walk(indices, self._subkeys[::-1])

    def _walk(self, indices: np.ndarray, subkeys: Sequence[np.uint64]) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self._size - 1} are permuted"
            )
        mask = (1 << self._half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right ^ subkey) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
