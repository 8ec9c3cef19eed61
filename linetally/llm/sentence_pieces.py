"""Subword pieces of texts by a SentencePiece model, and pieces back to text.

No piece of such a vocabulary goes on behind a word into the marker of the next
one. So each task keeps a table of the distinct marked words it has met,
segments a word when it enters the table, and joins the ids back by position. A
model whose pieces do cross markers, or that changes or trims texts, segments
every text whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.marked_words import MarkedWords, Remembered, places, row_slices

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a space in pieces.
MARKER = "▁"


class PieceModel:
    """Encoder and decoder of one model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        pieces = self.library.id_to_piece(list(ids))
        self.by_word = (self.library.normalize(" ﬁ  a ") == "  ﬁ  a ".replace(" ", MARKER)
                        and self.library.decode(self.library.encode("\n")) == "\n"
                        and not any(MARKER in piece.lstrip(MARKER) or "\n" in piece for piece in pieces))
        as_bytes = [bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace(MARKER, " ").encode() for i, piece in zip(ids, pieces)]
        self.pieces = pa.array(as_bytes, pa.large_binary())
        # Pieces that stand for more or less than their text are left to the library.
        self.special = np.array([self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) and as_bytes[i] == b" " for i in ids])
        self.words = Remembered(self.segment)

    def segment(self, words: list[bytes]) -> list[bytes]:
        """Ids of each marked word, as 32-bit integers."""
        # A line feed joins nothing: behind one, a word is segmented as it is, white space included.
        found = self.library.encode([b"\n" + word for word in words], num_threads=1)
        return [array("i", ids[2:]).tobytes() for ids in found]

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """The ids of each text; a null text is empty."""
        if not self.by_word:
            return pa.array(self.library.encode(texts.fill_null("").to_pylist(), num_threads=1), pa.large_list(pa.int32()))
        # The marker itself is text like a space.
        words = MarkedWords(pc.replace_substring(texts, MARKER, " "))
        found = self.words.look_up(words.distinct)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), np.int32)[places(size, words.which)]
        return pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(words.per_text(size)))), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text that each list of ids stands for, as the library gives it; null gives an empty text."""
        ids = ids.fill_null([]).cast(pa.large_list(pa.int32()))
        flat = ids.flatten()
        offsets = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False), dtype=np.int64))
        text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), self.pieces.take(flat)), pa.scalar(b"", pa.large_binary()))
        # The first marker is not part of the text.
        text = pc.replace_substring_regex(text, r"\A ", "", max_replacements=1)
        special = np.append(0, np.cumsum(self.special[flat.to_numpy()]))
        try:
            if special[-1] == 0:
                return text.cast(pa.large_string())
        except pa.ArrowInvalid:  # bytes that are not UTF-8
            pass
        return pa.array([self.library.decode(own) for own in ids.to_pylist()], pa.large_string())


@lru_cache(2)
def coder(model: bytes) -> PieceModel:
    return PieceModel(model)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and the ids of each whole text, without begin or end ids.

    A null text is empty and has no ids. Every row gives one row, rows that share
    a doc_id too; columns other than doc_id and text are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch["text"]):
                ids = coder(shared.value).encode(batch["text"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids.cast(pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(tokens: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``tokens``, which have the columns doc_id and ids, with the ``text`` that the ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = coder(shared.value).decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": text.cast(pa.string())})

    return tokens.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of pieces of every document, and SHA-256 digests of its ids, joined by commas, and of the text they decode to."""
    model = read_model()
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
