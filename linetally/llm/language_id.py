"""Language of texts, also of texts that mix languages.

Words are runs of letters. The script of a word leaves only the languages
written in it; each of these scores the word by its letter trigrams. The best
path through the word scores, where every change of language costs a penalty,
labels the words (Viterbi), so a few odd words inside a passage do not break it
up and a real change of language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.words import text_slices

#: First code point of each range and the script it belongs to; a range ends where the next begins.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Other Indic"), (0x0E00, "Thai"), (0x0E80, "Other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
    (0xF900, "Han"), (0xFB00, "Other"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Other"), (0x20000, "Han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
BUCKETS = 1 << 16
#: A language is held to use a script that has at least this share of its letters.
SCRIPT_SHARE = 0.02
#: Cost of changing the language between two words, in nats.
SWITCH_PENALTY = 12.0
#: The model learns from about so many documents of each language at most, chosen by a hash of doc_id.
MAX_DOCUMENTS = 20_000
SLICE_BYTES = 8 << 20


class LanguageModel(NamedTuple):
    """``trigrams[language, bucket]`` are log probabilities; ``scripts[script, language]`` says who uses which."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


@cache
def letters() -> np.ndarray:
    """The lower-case letter of each code point, 0 where it is none."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    return table


class LetterWords:
    """The runs of letters in some texts: trigram bucket of each letter, and where words and texts begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        ends = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=ends[1:])
        self.text_start = ends[offsets]
        code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        low = letters()[code]
        self.at = np.flatnonzero(low)
        here = low[self.at]
        first = np.ones(len(here), bool)
        first[1:] = np.diff(self.at) > 1
        text = np.searchsorted(self.at, self.text_start)
        first[text[text < len(here)]] = True
        last = np.roll(first, -1)
        before = np.where(first, 0, np.roll(here, 1))
        after = np.where(last, 0, np.roll(here, -1))
        key = (before * np.uint32(0x9E3779B1)) ^ (here * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
        self.bucket = (key * np.uint32(0x27D4EB2F)) >> np.uint32(16)
        self.word = np.flatnonzero(first)
        self.size = np.diff(np.append(self.word, len(here)))
        self.bounds = np.searchsorted(self.word, text)
        starts = np.array([start for start, _ in SCRIPT_RANGES], np.uint32)
        names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
        self.script = names[np.searchsorted(starts, here[self.word], "right") - 1]


def fit_languages(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Learn every non-null value of ``lang`` from the texts that carry it.

    The counts are made where the texts lie; what reaches the driver is at most
    one number for each language, bucket and script.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    chosen = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 30)) < F.lit(max_documents * float(1 << 30)) / F.col("size")
    known = known.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                words = LetterWords(data, offsets)
                of_word = np.repeat(languages[first:first + len(offsets) - 1], np.diff(words.bounds))
                for language in set(of_word):
                    own = of_word == language
                    total = found.setdefault(language, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                    total[:BUCKETS] += np.bincount(words.bucket[np.repeat(own, words.size)], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(words.script[own], words.size[own], len(SCRIPTS)).astype(np.int64)
        for language, total in found.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([language] * len(at)), "feature": pa.array(at), "n": pa.array(total[at])})

    counts = known.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    values = counts["lang"].to_pylist()
    languages = sorted(set(values))
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    table[[languages.index(value) for value in values], counts["feature"].to_numpy()] = counts["n"].to_numpy()
    grams, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(1, keepdims=True)).astype(np.float32),
                         (scripts >= SCRIPT_SHARE * scripts.sum(1, keepdims=True)).T)


def best_path(score: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Label of each word on the best path of its text; all texts advance together, word by word."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    order = order[length[order] > 0]
    label = np.zeros(len(score), np.int64)
    if not len(order):
        return label
    first, length = bounds[:-1][order], length[order]
    live = np.searchsorted(-length, -np.arange(length[0]))
    came = np.zeros(score.shape, np.uint16)
    own = np.arange(score.shape[1], dtype=np.uint16)
    best = score[first]
    for step in range(1, length[0]):
        texts = live[step]
        word, old = first[:texts] + step, best[:texts]
        top = old.argmax(1)
        switch = old.max(1) - penalty
        came[word] = np.where(old >= switch[:, None], own, top[:, None])
        best[:texts] = np.maximum(old, switch[:, None]) + score[word]
    now = best.argmax(1)
    for step in range(length[0] - 1, -1, -1):
        word = first[:live[step]] + step
        label[word] = now[:live[step]]
        now[:live[step]] = came[word, label[word]]
    return label


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred, score and spans of each whole text.

    ``spans`` are the passages of one language: code points ``begin`` to
    ``end`` and ``lang``. ``lang_pred`` is the language with most letters and
    ``score`` its share of them; ties go to the first in alphabetical order. A
    text that is null or has no letter gives ``und``, 0 and no span, and so
    does every text if the model knows no language. Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, trigrams, scripts = shared.value
        names = np.array([*languages, "und"], object)
        # A script that no language uses rules none out.
        barred = np.where(scripts | ~scripts.any(1, keepdims=True), 0, -1e4).astype(np.float32)
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                texts = len(offsets) - 1
                words = LetterWords(data, offsets)
                best, share = np.full(texts, len(languages)), np.zeros(texts)
                begins = ends = of_span = np.zeros(0, np.int64)
                spans = np.zeros(texts + 1, np.int32)
                if languages and len(words.word):
                    score = np.column_stack([np.add.reduceat(row[words.bucket], words.word) for row in trigrams])
                    chosen = best_path(score + barred[words.script], words.bounds, penalty)
                    text = np.repeat(np.arange(texts), np.diff(words.bounds))
                    letter = np.bincount(text * len(languages) + chosen, words.size, texts * len(languages)).reshape(texts, -1)
                    some = letter.sum(1) > 0
                    best[some], share[some] = letter[some].argmax(1), letter[some].max(1) / letter[some].sum(1)
                    turn = np.flatnonzero(np.append(True, (np.diff(text) > 0) | (np.diff(chosen) != 0)))
                    final = np.append(turn[1:], len(text)) - 1
                    begins = words.at[words.word[turn]] - words.text_start[text[turn]]
                    ends = words.at[words.word[final] + words.size[final] - 1] + 1 - words.text_start[text[turn]]
                    of_span = chosen[turn]
                    spans = np.searchsorted(text[turn], np.arange(texts + 1)).astype(np.int32)
                passages = pa.StructArray.from_arrays(
                    [pa.array(begins, pa.int64()), pa.array(ends, pa.int64()), pa.array(names[of_span], pa.string())], ["begin", "end", "lang"])
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, texts), "lang_pred": pa.array(names[best], pa.string()),
                                       "score": pa.array(share), "spans": pa.ListArray.from_arrays(pa.array(spans), passages)})

    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
               "spans array<struct<begin: long, end: long, lang: string>>")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = label_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
