"""A keyed pseudorandom permutation of an integer range, computed independently for each index."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from roadair.llm.arrays import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of `range(size)` determined by `key`.

    An eight-round Feistel network permutes a domain rounded up to a power of four. Outputs outside
    `range(size)` are permuted again until they are in range, which takes at most four iterations
    on average (cycle-walking; Black and Rogaway, 2002).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._pass_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Invert the permutation, returning the original index for each position."""
        return self._walk(positions, self._pass_keys()[::-1])

    def _pass_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.blake2b(self.key.encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie in range({self.size})")
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        low_mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & low_mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & low_mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
