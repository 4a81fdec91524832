"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Arrow hands each task its texts as one buffer of bytes with offsets.  These
helpers find words and hash them across all texts of a slice with vectorised
steps, so no Python code runs per word.  Slices are bounded in bytes, so the
working memory does not depend on the number or length of a batch's texts
(one text longer than a slice is processed alone).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes outside all the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


#: Bytes of words that white space separates (space and tab to carriage return).
NOT_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of lower-case letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Texts:
    """Texts ``first`` to ``first + count`` of a batch; ``data`` ends with 8 spare bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """The same texts with A-Z in lower case."""
        return Texts(self.first, _LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Byte range of every word, and the first word of every text (one entry more than texts)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``max_bytes``; a null counts as an empty text."""
    if not len(column):
        return
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(values):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        low, high = int(offsets[at]), int(offsets[to])
        own = np.zeros(high - low + 8, dtype=np.uint8)
        own[:-8] = data[low:high]
        yield Texts(at, own, offsets[at:to + 1] - low)
        at = to


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    inside = word_bytes[texts.data]
    inside[-8:] = False
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = np.zeros_like(inside)
    closes[1:] = inside[:-1] & ~inside[1:]
    # A text that begins with a word byte begins a word, whatever stands before it in the buffer.
    heads = texts.offsets[1:-1]
    heads = heads[heads < len(inside) - 8]
    heads = heads[inside[heads]]
    opens[heads] = True
    closes[heads[(heads > 0) & inside[heads - 1]]] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(start, end, np.searchsorted(start, texts.offsets))


_MIX_1, _MIX_2, _SEED = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte range, read eight bytes at a time (``data`` has 8 spare bytes)."""
    lanes = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    length = (end - start).astype(np.uint64)
    out = mix(length * _SEED + np.uint64(1))
    left = np.arange(len(start))
    at = start
    while len(left):
        rest = np.minimum(end[left] - at, 8).astype(np.uint64)
        lane = lanes[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * rest))
        out[left] = mix((out[left] ^ lane) * _SEED)
        more = end[left] - at > 8
        left, at = left[more], at[more] + 8
    return out


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class RollingHash:
    """Hash of any stretch of a value sequence in constant time, from prefix sums modulo 2**64."""

    BASE = 0xD6E8FEB86659FD93
    _up = _powers(BASE, 1)
    _down = _powers(pow(BASE, -1, 1 << 64), 1)

    def __init__(self, values: np.ndarray):
        if len(self._up) <= len(values):
            RollingHash._up = _powers(self.BASE, 2 * len(values) + 1)
            RollingHash._down = _powers(pow(self.BASE, -1, 1 << 64), 2 * len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._up[:len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._down[start] + (end - start).astype(np.uint64) * _SEED)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i:i + width]`` for every i that has so many values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1:width - 1 + n])
