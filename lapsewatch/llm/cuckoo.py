"""A cuckoo filter over 128-bit keys: a compact set that also forgets.

Each key leaves a 16-bit fingerprint in one of two buckets of four. The
filter may report a key it does not hold (about one in 8,000), never the
reverse, and a held key can be removed again.
"""

from __future__ import annotations

import numpy as np

_SLOTS = 4
_LONGEST_CHAIN = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    def __init__(self, table: np.ndarray) -> None:
        self.table = table  # buckets x 4 fingerprints; 0 is free
        self.mask = np.uint64(len(table) - 1)

    @classmethod
    def of_size(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` keys."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, n) / (_SLOTS * 0.85)))))
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of keys given as rows of two 64-bit words."""
        mark = (keys[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        mark[mark == 0] = 1
        first = keys[:, 0] & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.uint64) * _MIX >> np.uint64(32)) & self.mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._homes(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys not held yet. False when there is no room, with the filter then unusable."""
        for mark, first, second in zip(*(x.tolist() for x in self._homes(keys))):
            bucket = first if (self.table[first] == 0).any() else second
            for step in range(_LONGEST_CHAIN):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = (mark + step) % _SLOTS
                mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                bucket = int(self._other(np.array([bucket], np.uint64), np.array([mark], np.uint16))[0])
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that are held."""
        for mark, first, second in zip(*(x.tolist() for x in self._homes(keys))):
            for bucket in (first, second):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def build(keys: np.ndarray) -> CuckooFilter:
    """A filter of the given distinct keys, as large as they need."""
    size = len(keys)
    while not (made := CuckooFilter.of_size(size)).insert(keys):
        size = max(8, 2 * size)
    return made
