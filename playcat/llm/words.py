"""Words of whole texts as numpy arrays: where each word lies and a 64-bit hash of it.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts come as Arrow columns inside Spark tasks and
are worked on in slices of a megabyte, so a task's memory follows the
slice (or its longest text), not its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, as long as the longest slice so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * SLICE_BYTES)

            def powers(base: int) -> np.ndarray:
                out = np.full(size, np.uint64(base))
                out[0] = 1
                return np.multiply.accumulate(out)

            cls.up, cls.down = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each word: no two words of up to eight bytes share one; SipHash tells longer words apart.

    A running hash modulo 2^64 would be cheaper for long words, but texts can be made that break it.
    """
    size = end - start
    at = np.ndarray(len(data), dtype="<u8", buffer=data.tobytes() + bytes(8), strides=(1,))[start]
    spare = np.uint64(8) * (8 - np.minimum(size, 8)).astype(np.uint64)
    hashed = mix(at << spare >> spare)
    # A zero byte at a word's end would be lost among those that fill it up.
    long = np.flatnonzero((size > 8) | (data[end - 1] == 0))
    if len(long):
        text = data.tobytes()
        found = np.empty(len(long), dtype=object)
        found[:] = [text[a:b] for a, b in zip(start[long].tolist(), end[long].tolist(), strict=True)]
        hashed[long] = hash_array(found, categorize=False)
    return hashed


@dataclass
class Words:
    """The words of some consecutive rows of a text column."""

    first_row: int  # of these texts in the column
    data: np.ndarray  # bytes of all texts, each followed by one space
    row_start: np.ndarray  # first byte of each text, and the end of the last
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    word_at: np.ndarray  # first word of each text, and the number of words
    hash: np.ndarray  # 64-bit hash of each word

    @property
    def rows(self) -> int:
        return len(self.row_start) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive rows of a text column as bytes, ``limit`` bytes at a time or one longer text; null is empty."""
    found: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        value = text.as_py() or b""
        if found and size + len(value) > limit:
            yield first, found
            found, first, size = [], i, 0
        found.append(value)
        size += len(value)
    if found:
        yield first, found


def _totals(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hash before each byte, and what makes a difference of two the same wherever it lies."""
    up, down = _Powers.to(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return total, down


def prefix_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on; shorter than the data by length - 1."""
    total, down = _totals(data)
    n = max(0, len(data) - length + 1)
    return mix((total[length : length + n] - total[:n]) * down[:n])


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of every text, slice by slice; ``lower`` turns A-Z into a-z first."""
    for first, found in slices(texts):
        data = np.frombuffer(b" ".join(found) + b" ", dtype=np.uint8)
        if lower:
            data = _LOWER[data]
        row_start = np.zeros(len(found) + 1, dtype=np.int64)
        np.cumsum([len(x) + 1 for x in found], out=row_start[1:])
        inside = ~_IS_SPACE[data]
        edge = np.flatnonzero(np.diff(inside, prepend=False))  # the last byte is a space, so edges come in pairs
        start, end = edge[::2], edge[1::2]
        yield Words(first, data, row_start, start, end, np.searchsorted(start, row_start), _word_hashes(data, start, end))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each position on, built by doubling; shorter than the input by length - 1."""
    if length == 1:
        return hashes
    half = length // 2
    part = runs(hashes, half)
    left, right = part[: max(0, len(hashes) - length + 1)], part[length - half :]
    out = mix(left * np.uint64(_BASE) + right + np.uint64(length))
    if length % 2:  # the halves leave out the middle value
        out = mix(out * np.uint64(_BASE) + hashes[half : half + len(out)])
    return out


def lowest(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of the ``length`` values from each position on."""
    width = 1
    while 2 * width <= length:
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2
    rest = length - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if len(values) > rest else values[:0]
