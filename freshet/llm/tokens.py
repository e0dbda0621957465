"""Words, lines and n-grams of whole texts as numpy arrays, for use inside Arrow tasks.

Texts arrive in Arrow batches.  They are taken in slabs of about a megabyte,
and every word of a slab is located and hashed at once on the UTF-8 bytes,
so the cost per word is a few array operations instead of a Python call.
Memory follows the slab, or the longest single text if that is larger.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Byte table that lower-cases A-Z.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20260109).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLAB_BYTES + 1)
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def running(x: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... elements."""
    out = np.zeros(len(x) + 1, x.dtype if x.dtype == np.uint64 else np.int64)
    np.cumsum(x, out=out[1:])
    return out


class SpanHasher:
    """Hashes any span of a sequence from running sums of its weighted codes."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _powers(len(codes) + 1)
        self._sums = running(codes * up[:-1])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Slab:
    """Some whole texts: their bytes, and the place and hash of each word.

    ``offsets`` bounds the bytes of each text, ``bounds`` its words;
    ``starts`` and ``ends`` are byte positions of words.  ``table`` maps every
    byte to the one to read in its place.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        if table is not None:
            self.data = table[self.data]
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        before = np.r_[False, inside[:-1]]
        after = np.r_[inside[1:], False]
        self.starts = np.flatnonzero(inside & (edge[:-1] | ~before))
        self.ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.span_hash = SpanHasher(_BYTE_CODES[self.data])
        self.words = self.span_hash(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_owner(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """How many bytes flagged in ``wanted`` each text has."""
        sums = running(wanted)
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def word_lengths(self) -> np.ndarray:
        """Code points in each word."""
        sums = running((self.data & 0xC0) != 0x80)
        return sums[self.ends] - sums[self.starts]

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        """Sums of a per-word figure over each text."""
        sums = running(of_words)
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def slabs(texts: pa.Array, table: np.ndarray | None = None) -> Iterator[tuple[int, Slab]]:
    """Cut a column of texts into slabs of whole texts; yields the first row's number with each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLAB_BYTES, side="right")))
        yield first, Slab(texts.slice(first, last - first), table)
        first = last


def repeats(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another item, and which an earlier item, of the same owner.

    Items must come in their order.
    """
    keys = mix(hashes + owners.astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return any_other | earlier, earlier
