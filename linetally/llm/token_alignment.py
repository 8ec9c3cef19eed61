"""How the tokens of two tokenizers line up in the same texts, and which pairs of them belong together.

A text's tokens by a byte-level tokenizer (A) and by a SentencePiece model (B)
cover the same bytes. Tokens of both, in order of their starts, form a group
until a start reaches the furthest end so far; there both end together. Inside
a group, tokens that share bytes are linked. Both vocabularies cut texts into
marked words in the same way, so each distinct word of a task is aligned once.

How many documents hold a pair is counted over the whole collection. Documents
are dealt into blocks; a block tells its distinct pairs, Spark adds them up,
and each block gets the totals of its own pairs back.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.blocks import BLOCK_BYTES, deal
from linetally.llm.marked_words import MarkedWords, Remembered, distinct, places
from linetally.llm.sentence_pieces import MARKER, coder, read_model
from linetally.session import fresh_work_dir

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words encoded as one text.
WORDS_AT_ONCE = 100


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


def overlaps(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(A token, B token) for all pairs that share bytes; each side covers the same bytes without gaps."""
    start_a, start_b = np.append(0, end_a[:-1]), np.append(0, end_b[:-1])
    first, last = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a, "left")
    fan = last - first
    a = np.repeat(np.arange(len(end_a)), fan)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(fan) + fan, fan)


def groups(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens as (side, index), group by group with A's first, and the group of each."""
    start = np.concatenate([np.append(0, end_a[:-1]), np.append(0, end_b[:-1])])
    end = np.concatenate([end_a, end_b])
    side = np.repeat([0, 1], [len(end_a), len(end_b)])
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    group = np.cumsum(np.append(False, start[order][1:] >= reach[:-1])) if len(order) else order
    order, group = order[by := np.lexsort((side[order], group))], group[by]
    return side[order], order - side[order] * len(end_a), group


class Aligner:
    """Aligns texts by a tokenizer file (A) and a SentencePiece model (B)."""

    def __init__(self, tokenizer: str, model: bytes):
        from tokenizers import Tokenizer

        self.tokenizer, self.pieces = Tokenizer.from_str(tokenizer), coder(model)
        if not self.pieces.by_word:
            raise ValueError("pieces of the model cross the ends of words")
        self.tokenizer.encode_special_tokens = True
        values, vocabulary = byte_values(), self.tokenizer.get_vocab(with_added_tokens=False)
        self.size_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size_a[list(vocabulary.values())] = [len(token) if all(c in values for c in token) else 0 for token in vocabulary]
        self.size_b = pc.binary_length(self.pieces.pieces).to_numpy()
        self.decimal = pa.array(map(str, range(max(len(self.size_a), len(self.size_b)))), pa.large_string())
        self.words = Remembered(self.align)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The A ids of the words, end to end, and the number of each word's."""
        texts, ends = [word.decode() for word in words], np.cumsum([len(word) for word in words])
        # No token crosses the start of a marked word, so many are encoded as one text; white space at the end of one would join the next.
        cuts = [0, *(i for i in range(1, len(texts)) if i % WORDS_AT_ONCE == 0 or texts[i - 1][-1:].isspace()), len(texts)]
        found = self.tokenizer.encode_batch_fast(["".join(texts[i:j]) for i, j in pairwise(cuts)], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(own.ids for own in found), np.int64)
        reach = np.cumsum(self.size_a[ids])
        last = np.searchsorted(reach, ends)
        if len(reach) and reach[-1] == ends[-1] and (reach[last] == ends).all():
            return ids, np.diff(last, prepend=-1)
        # Tokens that do not cover the words byte for byte tell nothing about where a word ends.
        of_word = [own.ids for own in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(of_word), np.int64), np.array([len(own) for own in of_word])

    def align(self, words: list[bytes]) -> list[tuple[int, int, int, bytes, bytes]]:
        """For each word: its A tokens, B tokens and groups, its links as 64-bit pairs of ids, and its groups as text."""
        a, n_a = self.encode(words)
        of_b = self.pieces.segment(words)
        n_b, b = np.array([len(own) // 4 for own in of_b]), np.frombuffer(b"".join(of_b), np.int32).astype(np.int64)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # All words lie end to end; both sides end where a word does.
        left, right = overlaps(end_a, end_b)
        link = a[left] << 32 | b[right]
        edge_a, edge_b = np.cumsum(n_a), np.cumsum(n_b)
        cut = np.append(0, np.searchsorted(left, edge_a)).tolist()
        side, at, group = groups(end_a, end_b)
        ids = np.concatenate([a, b])[at + side * len(a)]
        token_cut = np.append(0, edge_a + edge_b)
        # What follows a token: its neighbour of the same side, the other side, the next group, or another word.
        follows = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0) != 0)
        follows[token_cut[1:] - 1] = 3
        signs = pa.array([",", "|", ";", ""], pa.large_string()).take(pa.array(follows))
        written = pc.binary_join_element_wise(self.decimal.take(pa.array(ids)), signs, pa.scalar("", pa.large_string()))
        text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(token_cut), written), pa.scalar("", pa.large_string()))
        n_groups = group[token_cut[1:] - 1] - group[token_cut[:-1]] + 1
        return list(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), (link[i:j].tobytes() for i, j in zip(cut, cut[1:])),
                        text.cast(pa.large_binary()).to_pylist()))


@lru_cache(1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(tokenizer, model)


class AlignedTexts:
    """The aligned words of some texts. ``pairs`` holds their distinct links in order, ``pair`` the one of each word's links."""

    def __init__(self, texts: pa.ChunkedArray, own: Aligner):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        # Decoding makes a space of the marker, so these texts do not come back as they were.
        self.words = MarkedWords(texts, pc.match_substring(texts, MARKER).fill_null(True))
        found = own.words.look_up(self.words.distinct)
        self.n_a, self.n_b, self.n_groups = (np.fromiter((row[i] for row in found), np.int64, len(found)) for i in range(3))
        self.n_links = np.fromiter((len(row[3]) for row in found), np.int64, len(found)) // 8
        self.text = [row[4] for row in found]
        self.pairs, self.pair = np.unique(np.frombuffer(b"".join(row[3] for row in found), np.int64), return_inverse=True)

    def document_counts(self) -> np.ndarray:
        """In how many texts each distinct pair is linked."""
        text = np.repeat(np.arange(len(self.words.bounds) - 1), np.diff(self.words.bounds))
        held = distinct(text << 32 | self.words.which)
        text, which = held >> 32, held & 0xFFFFFFFF
        pair = self.pair[places(self.n_links, which)]
        linked = distinct(np.repeat(text, self.n_links[which]) << 32 | pair)
        return np.bincount(linked & 0xFFFFFFFF, minlength=len(self.pairs))

    def per_text_links(self, values: np.ndarray) -> np.ndarray:
        """Sum over the links of each text of a value that every distinct pair has."""
        total, cut = np.append(0, np.cumsum(values[self.pair])), np.append(0, np.cumsum(self.n_links))
        return self.words.per_text(total[cut[1:]] - total[cut[:-1]])

    def groups(self) -> pa.Array:
        """The groups of each text."""
        every = pa.array(self.text, pa.large_string()).take(pa.array(self.words.which))
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(self.words.bounds), every), pa.scalar(";", pa.large_string()))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The byte-level tokenizer's file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, block_bytes: int = BLOCK_BYTES // 2) -> DataFrame:
    """Align the tokens of each whole text, with a space put before it, and weigh its links.

    Gives doc_id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups`` as
    text, ``a1,a2|b1;a3|b2`` for two groups of ids; ``count_sum``, the sum over
    links of the number of documents that link the same two ids; and
    ``n_best``, the links whose number is the highest of any with their A id.

    Null and empty texts, and texts that do not come back from their pieces byte
    for byte, have no tokens. Every row gives one row and counts as a document,
    rows that share a doc_id too; other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, model))
    blocks, _ = deal(docs, block_bytes=block_bytes)
    by_block = blocks.groupBy("block")

    def tell(key: tuple, table: pa.Table) -> pa.Table:
        found = AlignedTexts(table["text"], aligner(*shared.value))
        return pa.table({"block": pa.array(np.full(len(found.pairs), key[0].as_py(), np.int32)), "a": pa.array((found.pairs >> 32).astype(np.int32)),
                         "b": pa.array(found.pairs.astype(np.int32)), "n": pa.array(found.document_counts().astype(np.int64))})

    # Read twice below, so that blocks are aligned once for it.
    path = fresh_work_dir(docs.sparkSession, "token_pairs")
    by_block.applyInArrow(tell, "block int, a int, b int, n long").write.parquet(path)
    told = docs.sparkSession.read.schema("block int, a int, b int, n long").parquet(path)
    counts = told.groupBy("a", "b").agg(F.sum("n").alias("docs"))
    # An A id meets no more B ids than the other vocabulary has.
    counts = counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))
    totals = told.select("block", "a", "b").join(counts, ["a", "b"]).select("block", "a", "b", "docs", "best")

    def weigh(key: tuple, table: pa.Table, totals: pa.Table) -> pa.Table:
        found = AlignedTexts(table["text"], aligner(*shared.value))
        order = np.argsort(totals["a"].to_numpy().astype(np.int64) << 32 | totals["b"].to_numpy())
        docs, best = totals["docs"].to_numpy()[order], totals["best"].to_numpy()[order].astype(np.int64)
        n = [found.words.per_text(own) for own in (found.n_a, found.n_b, found.n_groups, found.n_links)]
        return pa.table({"doc_id": table["doc_id"], **dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, n))),
                         "n_best": pa.array(found.per_text_links(best)), "count_sum": pa.array(found.per_text_links(docs)),
                         "groups": found.groups().cast(pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(totals.groupBy("block")).applyInArrow(
        weigh, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned tokens of every document, with the SHA-256 digest of its groups in place of their text."""
    found = align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), read_tokenizer(), read_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
