"""A read-only hash table from 64-bit keys to positions, searched for whole arrays at once."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Lookup:
    """Distinct keys are placed in a table at most a quarter full; those that collide go to a further, smaller table."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self.levels = []
        rest = np.arange(len(keys), dtype=np.int32)
        while len(rest):
            bits = max(int(np.ceil(np.log2(len(rest) * 4))), 4)
            slot = self._slot(self.keys[rest], len(self.levels), bits)
            table = np.full(1 << bits, -1, np.int32)
            table[slot] = rest
            self.levels.append((bits, table))
            rest = rest[table[slot] != rest]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        spread = (keys ^ np.uint64(level * 0x5851F42D4C957F2D & (2**64 - 1))) * _MULTIPLIER
        return ((spread ^ (spread >> np.uint64(29))) * _MULTIPLIER) >> np.uint64(64 - bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        todo = None
        for level, (bits, table) in enumerate(self.levels):
            wanted = keys if todo is None else keys[todo]
            at = table[self._slot(wanted, level, bits)]
            hit = (self.keys[at] == wanted) & (at >= 0)
            if todo is None:
                out[hit] = at[hit]
                todo = np.flatnonzero(~hit & (at >= 0))
            else:
                out[todo[hit]] = at[hit]
                todo = todo[~hit & (at >= 0)]
            if not len(todo):
                break
        return out
