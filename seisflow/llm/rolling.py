"""Hashes of stretches of bytes, all at once: polynomials modulo 2**64 over random byte values."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Rolling:
    """Stretch hashes for up to ``room`` bytes; longer data make it grow."""

    def __init__(self, seed: int = 1, room: int = 1 << 16):
        self.values = np.random.default_rng(seed).integers(0, 2**64, 256, np.uint64)
        self.base = BASE + 2 * seed
        self._grow(room)

    def _grow(self, room: int) -> None:
        self.up, self.down = powers(self.base, room + 1), powers(pow(self.base, -1, 2**64), room + 1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``stretches`` takes its hashes."""
        if len(data) >= len(self.up):
            self._grow(2 * len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=out[1:])
        return out

    def stretches(self, sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each data[begin:end], the same wherever the bytes stand."""
        return mixed((sums[ends] - sums[begins]) * self.down[begins])
