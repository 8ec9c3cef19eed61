"""Find documents that contain benchmark items, word for word or reworded.

Passages of documents and items are TF-IDF vectors over the items' words, with
frequencies counted in all documents. Passages that hold enough of an item's
weight are candidates, whatever else they say. A candidate is a leak if
the longest common subsequence of words covers most of the item, or covers half
of it and the item's answer is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.words import Words, hash_texts, text_slices

#: A passage is two neighbouring stretches of so many words.
STRETCH = 32
#: Items that passages are held against at once.
GROUP_ITEMS = 256
#: Weight of a word that every document has.
LEAST_WEIGHT = 0.1
#: Share of an item's squared weights that a passage must hold to be compared word by word.
SHARE = 0.12
#: Share of an item's words, in order, that makes a leak: alone, and together with the answer.
COPIED, REWORDED = 0.7, 0.5
SLICE_BYTES = 2 << 20
#: Stretches that are compared at once.
PART = 1024
#: Marks that may follow a word of an answer.
MARKS = ".,;:!?…\"')]}”’»。，！？"


class ItemGroup(NamedTuple):
    ids: list
    words: list[np.ndarray]
    answers: list[list[str]]
    vocabulary: np.ndarray
    weights: np.ndarray
    products: np.ndarray
    least: np.ndarray


def positions(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` the ascending vocabulary has, and where."""
    at = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
    found = np.flatnonzero(vocabulary[at] == words) if len(vocabulary) else np.zeros(0, np.int64)
    return found, at[found]


def bare_words(text: bytes) -> list[str]:
    """The words without the marks at their ends; A-Z count as a-z."""
    return [word.rstrip(MARKS) or word for word in map(bytes.decode, text.lower().split())]


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(shared.value), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                words = Words(data, offsets, caseless=True)
                found, at = positions(shared.value, words.hashes())
                pairs = np.unique(words.text_of_word()[found] * len(total) + at)
                total += np.bincount(pairs % len(total), minlength=len(total)) if len(total) else 0
        at = np.flatnonzero(total)
        yield pa.record_batch({"word": pa.array(np.append(at, -1)), "n": pa.array(np.append(total[at], rows))})

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(counts["word"].to_pylist(), counts["n"].to_pylist()))
    rows = found.pop(-1, 0)
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[list(found)] = list(found.values())
    return frequency, rows


def prepare_items(docs: DataFrame, items: DataFrame) -> list[ItemGroup]:
    """The benchmark's items as vectors; items without text or id are left out.

    The benchmark is the stated query set. It is read in groups of
    ``GROUP_ITEMS``, and every document is held against every group.
    """
    rows = sorted((row for row in items.where("text is not null and item_id is not null").select("item_id", "text").distinct().toLocalIterator()),
                  key=lambda row: (row["item_id"], row["text"]))
    words, bounds = hash_texts(pa.array([row["text"] for row in rows], pa.string()), caseless=True)
    texts = [words[first:last] for first, last in zip(bounds, bounds[1:])]
    # The answer of an item is its last sentence.
    ends = [row["text"].rstrip(" \t\n.!?") for row in rows]
    answers = [bare_words(end[max(end.rfind(mark) for mark in (". ", "! ", "? ", ".\n", "\n")) + 1:].encode()) for end in ends]
    vocabulary = np.unique(words)
    frequency, documents = document_frequencies(docs, vocabulary)
    # No document can match a word that none has, so such words do not count against an item.
    weight = np.where(frequency > 0, np.log((documents + 1) / (frequency + 1)) + LEAST_WEIGHT, 0.0)
    known = [np.count_nonzero(weight[np.searchsorted(vocabulary, text)]) for text in texts]
    groups = []
    for first in range(0, len(rows), GROUP_ITEMS):
        own = [i for i in range(first, min(first + GROUP_ITEMS, len(rows))) if len(texts[i]) and known[i] >= REWORDED * len(texts[i])]
        if not own:
            continue
        local = np.unique(np.concatenate([texts[i] for i in own]))
        weights = weight[np.searchsorted(vocabulary, local)]
        local, weights = local[weights > 0], weights[weights > 0]
        vectors = np.zeros((len(own), len(local)))
        for row, i in enumerate(own):
            _, at = positions(local, texts[i])
            np.add.at(vectors[row], at, weights[at])
        norms = np.linalg.norm(vectors, axis=1)
        vectors /= norms[:, None]
        # A passage can hold only a part of a longer item.
        least = SHARE * norms * np.minimum(1, [2 * STRETCH / len(texts[i]) for i in own])
        groups.append(ItemGroup([rows[i]["item_id"] for i in own], [texts[i] for i in own], [answers[i] for i in own], local,
                                weights, (vectors * weights).T.astype(np.float32, order="C"), least))
    return groups


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in passage.tolist():
        if word in places:
            hit = row & places[word]
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def candidates(words: np.ndarray, bounds: np.ndarray, group: ItemGroup) -> Iterator[tuple[int, int, int, float]]:
    """(text, first word of the passage, item, cosine) of passages near an item."""
    found, at = positions(group.vocabulary, words)
    if not len(found):
        return
    text = np.searchsorted(bounds, found, "right") - 1
    # Stretches are numbered through; a gap after each text keeps passages inside one.
    base = np.append(0, np.cumsum(np.diff(bounds) // STRETCH + 2))
    stretch = base[text] + (found - bounds[text]) // STRETCH
    cut = np.flatnonzero(np.append(True, np.diff(stretch) > 0))
    number = stretch[cut]
    for first in range(0, len(cut), PART):
        # One stretch more, as the last passage reaches into it.
        part = cut[first:first + PART + 1]
        stop = cut[first + PART + 1] if first + PART + 1 < len(cut) else len(found)
        own = at[part[0]:stop]
        shared = np.add.reduceat(group.products[own], part - part[0])
        length = np.add.reduceat(group.weights[own] ** 2, part - part[0])
        numbers = number[first:first + PART + 1]
        joined = np.flatnonzero(np.diff(numbers) == 1)
        shared[joined] += shared[joined + 1].copy()
        length[joined] += length[joined + 1].copy()
        for row, item in zip(*np.nonzero(shared >= group.least)):
            if row < PART:
                of = int(text[part[row]])
                yield of, int(bounds[of] + (numbers[row] - base[of]) * STRETCH), int(item), min(float(shared[row, item] / np.sqrt(length[row])), 1.0)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item it contains: doc_id, item_id, cosine, coverage, has_answer.

    ``coverage`` is the share of the item's words found in order. Whole texts
    are searched; null texts and texts without words contain nothing. Repeated
    items count once, repeated documents each.
    """
    groups = prepare_items(docs, items)
    shared = docs.sparkSession.sparkContext.broadcast([tuple(group) for group in groups])
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = [ItemGroup(*group) for group in shared.value]
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                found = Words(data, offsets, caseless=True)
                words, best = found.hashes(), {}
                for group in prepared:
                    for text, begin, item, cosine in candidates(words, found.bounds, group):
                        wanted, answer = group.words[item], group.answers[item]
                        near = slice(max(begin - len(wanted), found.bounds[text]), min(begin + 2 * STRETCH + len(wanted), found.bounds[text + 1]))
                        covered = common_subsequence(wanted, words[near]) / len(wanted)
                        if covered < REWORDED:
                            continue
                        passage = iter(bare_words(data[found.start[near.start]:found.end[near.stop - 1]].tobytes()))
                        answered = bool(answer) and all(word in passage for word in answer)
                        if covered >= COPIED or answered:
                            key = first + text, group.ids[item]
                            best[key] = max(best.get(key, (0.0, 0.0, False)), (covered, cosine, answered))
                if best:
                    covered, cosine, answered = zip(*best.values())
                    yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array([key[0] for key in best])),
                                           "item_id": pa.array([key[1] for key in best], batch_type), "cosine": pa.array(cosine, pa.float64()),
                                           "coverage": pa.array(covered, pa.float64()), "has_answer": pa.array(answered, pa.bool_())})

    batch_type = items.select("item_id").limit(0).toArrow().schema.field("item_id").type
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, coverage double, has_answer boolean")


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark table."""
    return find_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
