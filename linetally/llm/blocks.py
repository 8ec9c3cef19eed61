"""Documents dealt into blocks of bounded size, and questions about hashes put to all other blocks.

What documents share is found in three steps that move no text: every block
sends its distinct hashes to buckets by their leading bits, a bucket sees all
blocks' hashes of its range, and its answers go back to the blocks. A hash that
occurs a million times in a block is sent once, so frequent ones do not pile up
in a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, about; a longer document makes a longer block.
BLOCK_BYTES = 8 << 20


def deal(docs: DataFrame, *more: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """block, doc_id, text and the columns ``more``, with the number of blocks; null texts become empty."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
                       "doc_id", F.coalesce("text", F.lit("")).alias("text"), *more), blocks


def ranges(hashes: np.ndarray, buckets: int, empty: bool = False) -> Iterator[tuple[int, slice]]:
    """Each bucket and where its range of the ascending ``hashes`` lies; with ``empty``, also buckets that get none."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64)).tolist()
    for i, (first, last) in enumerate(zip(cuts, cuts[1:])):
        if empty or first < last:
            yield i, slice(first, last)


def pack(values: np.ndarray) -> bytes:
    """The values byte plane by byte plane; planes of equal bytes take next to no room when compressed."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def squeeze(*columns: np.ndarray) -> bytes:
    """The columns as ``pack`` lays them out, compressed together, after the bytes that each one fills."""
    data = [pack(column) for column in columns]
    return np.array([len(x) for x in data], np.uint32).tobytes() + pa.compress(b"".join(data), "zstd", asbytes=True)


def expand(data: bytes, *kinds: type) -> list[np.ndarray]:
    ends = np.append(0, np.cumsum(np.frombuffer(data, np.uint32, len(kinds)), dtype=np.int64)).tolist()
    flat = pa.decompress(data[4 * len(kinds):], ends[-1], "zstd", asbytes=True)
    return [unpack(flat[first:last], kind) for kind, first, last in zip(kinds, ends, ends[1:])]


def smallest(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, the smallest owner of each, and which of them each input is."""
    distinct, which = np.unique(values, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, which, owner)
    return distinct, least, which


def as_table(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of integers and byte strings as an Arrow table."""
    columns = list(zip(*rows)) or [()] * len(names)
    binary = {"hashes", "several", "docs"}
    return pa.table({name: pa.array(column, pa.binary() if name in binary else pa.int32()) for name, column in zip(names, columns)})


def all_hashes(answer: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(unpack(x.as_py(), np.uint64) for x in answer["hashes"])])


def met_twice(table: pa.Table) -> pa.Table:
    """Answers each block with those of its ``hashes`` that another block asks for too, or that are marked as ``several``."""
    hashes = [unpack(x.as_py(), np.uint64) for x in table["hashes"]]
    several = np.concatenate([unpack(x.as_py(), np.uint8) for x in table["several"]])
    distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
    shared = np.bincount(which, 1 + several) > 1
    rows, first = [], 0
    for block, own in zip(table["block"].to_pylist(), hashes):
        rows.append((block, pack(own[shared[which[first:first + len(own)]]])))
        first += len(own)
    return as_table(rows, ["block", "hashes"])
