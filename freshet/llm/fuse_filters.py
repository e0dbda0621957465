"""Static three-way binary fuse filters over 64-bit keys.

A filter answers whether a key may be in a fixed set.  It never misses a key,
takes about 9.5 bits for each and errs on one foreign key in 256.  Each key
owns three places in neighbouring segments of a byte table, and the bytes
there xor to the key's fingerprint.  The table is filled by peeling: keys that
are alone at some place are taken off, round by round, and written back in
reverse order.
"""

from __future__ import annotations

import math

import numpy as np

from freshet.llm.tokens import mix

#: Seeds tried before the keys are taken to repeat; each attempt succeeds far more often than not.
ATTEMPTS = 100


def _sizes(n: int) -> tuple[int, int]:
    """Length of a segment (a power of two) and the number of segments in which a key's first place may lie."""
    if n < 2:
        return 4, 1
    length = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 1 << 18)
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    return length, max(1, math.ceil(room / length) - 2)


def _places(keys: np.ndarray, seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The three places (one row each) and the fingerprint of every key in a filter over ``n`` keys."""
    length, starts = _sizes(n)
    one = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    other = mix(one ^ np.uint64(0xC2B2AE3D27D4EB4F))
    segment = ((one >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    inside = [(other >> np.uint64(shift)) & np.uint64(length - 1) for shift in (0, 20, 40)]
    places = np.stack([(segment + np.uint64(k)) * np.uint64(length) + inside[k] for k in range(3)])
    return places.astype(np.int64), one.astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, bytes]:
    """The seed and the byte table of a filter over distinct unsigned 64-bit ``keys``."""
    n = len(keys)
    length, starts = _sizes(n)
    for seed in range(ATTEMPTS):
        places, marks = _places(keys, seed, n)
        size = (starts + 2) * length
        held = np.bincount(places.ravel(), minlength=size)
        # Where one key is left, the sum of key numbers names it.
        names = np.bincount(places.ravel(), np.tile(np.arange(n), 3), size).astype(np.int64)
        peeled, left, alone = [], n, np.flatnonzero(held == 1)
        while len(alone):
            key, at = np.unique(names[alone], return_index=True)
            peeled.append((key, alone[at]))
            left -= len(key)
            touched = places[:, key].ravel()
            np.subtract.at(held, touched, 1)
            np.subtract.at(names, touched, np.tile(key, 3))
            touched = np.unique(touched)
            alone = touched[held[touched] == 1]
        if left == 0:
            table = np.zeros(size, np.uint8)
            for key, at in reversed(peeled):
                table[at] = marks[key] ^ np.bitwise_xor.reduce(table[places[:, key]], axis=0)
            return seed, table.tobytes()
    raise ValueError("a filter needs keys without repeats")


def may_hold(n: int, seed: int, table: bytes, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` the filter over ``n`` keys lets pass."""
    places, marks = _places(keys, seed, n)
    return np.bitwise_xor.reduce(np.frombuffer(table, np.uint8)[places], axis=0) == marks
