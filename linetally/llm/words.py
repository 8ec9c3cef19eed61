"""Words and word hashes of whole Arrow text columns, computed for all rows at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Those bytes never occur inside a longer UTF-8
character, so splitting the bytes splits the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CASELESS = _BYTE.copy()
_BYTE_CASELESS[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows of at most ``max_bytes``; a longer text stands alone.

    A null text counts as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """Where the words of some texts lie, and a 64-bit hash of each.

    ``start`` and ``end`` are byte positions; the words of text ``i`` are
    ``bounds[i]`` to ``bounds[i + 1]``. ``between`` marks the bytes that part words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, caseless: bool = False, between: np.ndarray = SPACE):
        inside = ~between[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        edge[1:-1] |= inside[1:] != inside[:-1]
        cuts = np.flatnonzero(edge)
        word = inside[cuts[:-1]] if len(cuts) > 1 else np.zeros(0, bool)
        self.start, self.end = cuts[:-1][word], cuts[1:][word]
        self.bounds = np.searchsorted(self.start, offsets)
        self.data, self.caseless = data, caseless

    def __len__(self) -> int:
        return len(self.start)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Equal words have equal hashes; with ``caseless``, A-Z count as a-z."""
        if not len(self):
            return np.zeros(0, np.uint64)
        n = len(self.data)
        power = np.full(n + 1, _BASE)
        power[0] = 1
        np.cumprod(power, out=power)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((_BYTE_CASELESS if self.caseless else _BYTE)[self.data] * power[:n], out=total[1:])
        power[1:] = _BASE_INVERSE
        np.cumprod(power, out=power)
        return mix((total[self.end] - total[self.start]) * power[self.start])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values starting at each position that has so many after it."""
    size = max(len(words) - n + 1, 0)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = out * _BASE + words[i:i + size]
    return mix(out)


def ngrams_inside(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n-grams that end in the text they start in."""
    last = np.repeat(bounds[1:], np.diff(bounds)) - n
    return np.flatnonzero(np.arange(len(last)) <= last)


def hash_texts(texts: pa.Array | pa.ChunkedArray, caseless: bool = False, slice_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all rows end to end, and where each row begins in them."""
    hashes, bounds, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for _, data, offsets in text_slices(part, slice_bytes):
            words = Words(data, offsets, caseless)
            hashes.append(words.hashes())
            bounds.append(words.bounds[1:] + total)
            total += len(words)
    return np.concatenate(hashes), np.concatenate(bounds)
