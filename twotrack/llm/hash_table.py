"""A read-only hash table from 64-bit keys to numbers that is cheap to broadcast and supports vectorized lookups."""

import numpy as np

# Fibonacci hashing: multiplying by 2^64 divided by the golden ratio distributes keys evenly over the high bits.
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FLAG_BITS = 3


def hash_to_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash each key to a bucket index below 2^``bits``."""
    hashes = keys * _FIBONACCI_MULTIPLIER
    return np.right_shift(hashes, np.uint64(64 - bits), out=hashes).view(np.int64)


class HashTable:
    """Linear-probing hash table backed by two flat arrays, with a load factor of at most 0.5.

    Keys must be distinct, and key 0 is never found. A finer-grained bitmap rejects most missing keys without probing.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = len(keys).bit_length() + 1
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.zeros(1 << self._bits, values.dtype)
        self._may_hold = np.zeros(1 << self._bits + _FLAG_BITS, bool)
        pending = np.flatnonzero(keys)
        self._may_hold[hash_to_buckets(keys[pending], self._bits + _FLAG_BITS)] = True
        while len(pending):
            slots = self._probe(keys[pending])
            self._keys[slots] = keys[pending]
            inserted = self._keys[slots] == keys[pending]
            self._values[slots[inserted]] = values[pending[inserted]]
            pending = pending[~inserted]

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each key, or ``default`` if the key is missing."""
        values = np.full(len(keys), default, self._values.dtype)
        candidates = np.flatnonzero(
            self._may_hold.take(hash_to_buckets(keys, self._bits + _FLAG_BITS))
        )
        slots = self._probe(keys[candidates])
        values[candidates] = np.where(
            self._keys[slots] != 0, self._values[slots], default
        )
        return values

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys and values as parallel arrays."""
        occupied = self._keys != 0
        return self._keys[occupied], self._values[occupied]

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot containing each key, or the empty slot where it would be inserted."""
        slots = hash_to_buckets(keys, self._bits)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != 0) & (stored_keys != keys))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & (len(self._keys) - 1)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != 0) & (stored_keys != keys[collisions])
            ]
        return slots
