"""Texts cut into marked words: a word together with the white space before it.

Subword vocabularies join a word with the space before it, but nothing across
the end of a word. So a text's tokens are those of its marked words, one after
the other, and each distinct marked word has to be worked on only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose marked words are looked up together.
SLICE_BYTES = 2 << 20
#: Bytes of words that a worker remembers, about; beyond them it starts anew.
MEMORY_BYTES = 2 << 20
WORDS_AT_ONCE = 1 << 14


def row_slices(rows: pa.Array, most: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows of about ``most`` bytes of text, or list entries; a longer row stands alone or ends its slice."""
    length = pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    size = np.cumsum(length(rows).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [*np.flatnonzero(np.diff(size // most, prepend=-1)).tolist(), len(rows)]
    return map(slice, cuts, cuts[1:])


def after_white(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the UTF-8 character that ends right before each position is Unicode white space."""
    one, two, three = (data[np.maximum(at - i, 0)].astype(np.int32) for i in (1, 2, 3))
    tail = two << 8 | one
    return ((one == 0x20) | (one >= 0x09) & (one <= 0x0D) | (tail == 0xC285) | (tail == 0xC2A0) | (three == 0xE1) & (tail == 0x9A80)
            | (three == 0xE2) & ((tail >= 0x8080) & (tail <= 0x808A) | np.isin(tail, [0x80A8, 0x80A9, 0x80AF, 0x819F])) | (three == 0xE3) & (tail == 0x8080))


class MarkedWords:
    """The marked words of some texts, by default each with a space put before the text.

    Null and empty texts have none, nor have those marked in ``skip``.

    ``distinct`` holds the different ones, ``which`` of them stands at each
    place, and text ``i`` has the places ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, skip: pa.Array | None = None, before: str = " "):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        space, nothing = pa.scalar(before, pa.large_string()), pa.scalar("", pa.large_string())
        none = pc.equal(texts, nothing)
        texts = pc.if_else(none if skip is None else pc.or_(none, skip), nothing, pc.binary_join_element_wise(space, texts, nothing))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = cut[spaces[~after_white(data, spaces)]] = True
        edge = np.flatnonzero(cut)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edge) - 1, [None, pa.py_buffer(edge), pa.py_buffer(data)]).dictionary_encode()
        self.distinct: list[bytes] = words.dictionary.to_pylist()
        self.which = words.indices.to_numpy()
        self.bounds = np.searchsorted(edge, offsets)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text of a value that every distinct word has."""
        total = np.append(0, np.cumsum(values[self.which], dtype=np.int64))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class Remembered(dict):
    """What ``work`` finds for words; new ones are worked on many at a time."""

    def __init__(self, work: Callable[[list[bytes]], list], memory_bytes: int | None = None):
        super().__init__()
        self.work, self.size, self.room = work, 0, memory_bytes or MEMORY_BYTES

    def look_up(self, words: list[bytes]) -> list:
        if self.size > self.room:
            self.clear()
            self.size = 0
        new = [word for word in words if word not in self]
        for first in range(0, len(new), WORDS_AT_ONCE):
            part = new[first:first + WORDS_AT_ONCE]
            self.update(zip(part, self.work(part)))
            self.size += sum(map(len, part))
        return [self[word] for word in words]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; by sorting, as hashing them takes several times as long."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def places(size: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Where to copy from when values of the given sizes, laid end to end, are repeated in the order ``which``."""
    length = size[which]
    begin = np.cumsum(length) - length
    return np.repeat((np.cumsum(size) - size)[which] - begin, length) + np.arange(length.sum())
