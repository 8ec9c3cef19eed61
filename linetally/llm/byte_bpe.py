"""Byte-level BPE: texts to token ids by a rank file, and ids back to bytes.

A text is split by the vocabulary's pattern and each match is merged by itself.
Words and matches met most often are kept with their ids, so a merge runs once
per distinct match of a task, not once per occurrence. New matches are laid end
to end and merged by one queue of ranks, held as a two-level bitmap: the first
set bit names the next rank, its bucket holds the positions where a pair of that
rank starts, and entries whose pair has changed since are skipped. Matches of n
bytes take about n log n steps, also where one is megabytes long.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from linetally.llm.marked_words import MarkedWords, Remembered, places, row_slices

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Unicode white space, as \\s of the split pattern means it.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The split pattern of the vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^WHITE\p{L}\p{N}]+|[WHITE]+(?![^WHITE])|[WHITE]+"
           .replace("WHITE", WHITE))
#: Matches that a worker remembers, in bytes; merging costs more than looking them up.
MATCH_BYTES = 6 << 20
#: Ids decoded together.
IDS_AT_ONCE = 1 << 19
#: Ranks that share a word of the lower bitmap: 2 to the power SHIFT.
SHIFT = 8
MASK = (1 << SHIFT) - 1


class ByteBPE:
    """Encoder and decoder of one rank file."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        tokens: list[bytes | None] = [None] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.split = regex.compile(PATTERN).findall
        self.matches, self.words = Remembered(self.merge, MATCH_BYTES), Remembered(self.segment)

    def segment(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as 32-bit integers."""
        parts = [self.split(word.decode()) for word in words]
        found = iter(self.matches.look_up([part.encode() for own in parts for part in own]))
        return [b"".join([next(found) for _ in own]) for own in parts]

    def merge(self, matches: list[bytes]) -> list[bytes]:
        """Ids of each match of the split pattern, merging its lowest-ranked leftmost pair first."""
        ranks = self.ranks
        whole = [ranks.get(match) for match in matches]
        ids = iter(self.merge_parts([match for match, rank in zip(matches, whole) if rank is None]))
        return [next(ids) if rank is None else array("i", [rank]).tobytes() for rank in whole]

    def merge_parts(self, matches: list[bytes]) -> list[bytes]:
        data, ranks = b"".join(matches), self.ranks
        find, end = ranks.get, len(data)
        # Marks where a match begins and the one before it ends: no pair crosses these places.
        edge = bytearray(end + 1)
        edge[0] = 1
        ends = np.cumsum([len(match) for match in matches]).tolist()
        for at in ends:
            edge[at] = 1
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pair = [None if edge[at + 1] else find(data[at:at + 2]) for at in range(end)]
        buckets: dict[int, list[int]] = {}
        for at, rank in enumerate(pair):
            if rank in buckets:
                buckets[rank].append(at)
            elif rank is not None:
                buckets[rank] = [at]
        bits: dict[int, int] = {}
        top = 0  # bit i is set where bits[i] has any
        for rank in buckets:
            word = rank >> SHIFT
            bits[word] = bits.get(word, 0) | 1 << (rank & MASK)
            top |= 1 << word
        while top:
            word = (top & -top).bit_length() - 1
            lowest = bits[word] & -bits[word]
            best = (word << SHIFT) + lowest.bit_length() - 1
            bits[word] ^= lowest
            if not bits[word]:
                top ^= 1 << word
            bucket = sorted(buckets.pop(best))
            for place, at in enumerate(bucket):
                if pair[at] != best:
                    continue
                gone = after[at]
                after[at] = right = after[gone]
                pair[gone] = pair[at] = None
                sooner = False
                if not edge[at]:
                    left = before[at]
                    pair[left] = rank = find(data[left:right])
                    if rank in buckets:
                        buckets[rank].append(left)
                    elif rank is not None:
                        buckets[rank] = [left]
                        word = rank >> SHIFT
                        bits[word] = bits.get(word, 0) | 1 << (rank & MASK)
                        top |= 1 << word
                    sooner = rank is not None and rank < best
                if not edge[right]:
                    before[right] = at
                    pair[at] = rank = find(data[at:after[right]])
                    if rank in buckets:
                        buckets[rank].append(at)
                    elif rank is not None:
                        buckets[rank] = [at]
                        word = rank >> SHIFT
                        bits[word] = bits.get(word, 0) | 1 << (rank & MASK)
                        top |= 1 << word
                    sooner = sooner or rank is not None and rank < best
                if sooner and place + 1 < len(bucket):
                    # The new pair comes before the rest of the bucket, which waits for its turn again.
                    buckets[best] = bucket[place + 1:]
                    word = best >> SHIFT
                    bits[word] = bits.get(word, 0) | 1 << (best & MASK)
                    top |= 1 << word
                    break
        found, at = [], 0
        for last in ends:
            ids = array("i")
            while at < last:
                ids.append(ranks[data[at:after[at]]])
                at = after[at]
            found.append(ids.tobytes())
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text is empty."""
        words = MarkedWords(texts, before="")
        found = self.words.look_up(words.distinct)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), np.int32)[places(size, words.which)]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(words.per_text(size))).astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; null gives none."""
        size = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        tokens = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(size, dtype=np.int64))), self.tokens.take(ids.flatten()))
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))


@lru_cache(2)
def coder(rank_file: bytes) -> ByteBPE:
    return ByteBPE(rank_file)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """doc_id and ids of rows with a doc_id and a text."""
    for batch in batches:
        for rows in row_slices(batch["text"]):
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": coder(ranks).encode(batch["text"][rows])})


def decoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """The rows with the bytes that their ids stand for."""
    for batch in batches:
        for rows in row_slices(batch["ids"], IDS_AT_ONCE):
            ids = batch["ids"][rows]
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids, "data": coder(ranks).decode(ids).cast(pa.binary())})


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of ids and digests of the ids and the bytes of each row."""
    sha256 = lambda values: pa.array([hashlib.sha256(value.as_buffer() or b"").hexdigest() for value in values], pa.string())
    for batch in batches:
        ids = batch["ids"]
        size = pc.list_value_length(ids)
        offsets = pa.array(np.append(0, np.cumsum(size.to_numpy(), dtype=np.int64)))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, ids.flatten().cast(pa.large_string())), pa.scalar(" ", pa.large_string()))
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": size.cast(pa.int64()), "ids_sha256": sha256(joined), "decoded_sha256": sha256(batch["data"])})


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and the token ids of each whole text; a null text is empty and has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: encoded(batches, shared.value), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of ``tokens``, which have the columns doc_id and ids, with the bytes that the ids stand for as ``data``."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    return tokens.select("doc_id", "ids").mapInArrow(
        lambda batches: decoded(batches, shared.value), f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, data binary")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document, its number of tokens and digests of its ids and of what they decode to.

    ``decoded_sha256`` equals the SHA-256 of the text's UTF-8 bytes exactly if
    the round trip lost nothing. Every row gives one row, repeated ids too; a
    null text is empty; columns other than doc_id and text are not looked at.

    Texts are encoded, decoded and digested in one pass, so a task needs one
    Python worker and one table of remembered words, and no ids go through the JVM.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: digests(decoded(encoded(batches, shared.value), shared.value)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token digests of the documents table, by the rank file in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), read_ranks())
