"""Remove passages that an earlier document already has.

A passage is a run of at least ``WINDOW`` words. Seeds are winnowed anchors:
the smallest hash of ``SEED`` words in each window, so two documents that share
a window share its anchor. Anchors found in more than one document are extended
both ways to the windows around them, and equal windows are matched to the
smallest document that has them. Windows that overlap make up the whole
repeated passage, its maximal extent included.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linetally.llm.blocks import all_hashes, as_table, deal, met_twice, pack, ranges, smallest, unpack
from linetally.llm.words import Words, hash_texts, ngram_hashes, ngrams_inside, text_slices

WINDOW = 13
SEED = 5


class Windows:
    """Hash and anchor of every window of a block, and the row of its document."""

    def __init__(self, texts: pa.ChunkedArray, window: int, seed: int):
        words, self.bounds = hash_texts(texts)
        self.at = ngrams_inside(self.bounds, window)
        self.row = np.searchsorted(self.bounds, self.at, "right") - 1
        self.hash = ngram_hashes(words, window)[self.at]
        grams = ngram_hashes(words, seed)
        anchor = grams[self.at]
        for i in range(1, window - seed + 1):
            np.minimum(anchor, grams[self.at + i], out=anchor)
        self.anchor = anchor


def repeated_windows(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """doc_id, text and ``removed``: the word positions ``begin`` to ``end`` of passages that a smaller doc_id has.

    Words are compared unchanged. A null text has no words. Rows with a null
    doc_id are left out, as they have no place in the order. Rows that share a
    doc_id count as one document and repeat nothing of each other.
    """
    blocks, buckets = deal(docs.where("doc_id is not null"))
    by_block = blocks.groupBy("block")

    def seeds(key: tuple, table: pa.Table) -> pa.Table:
        found = Windows(table["text"], window, seed)
        doc = table["doc_id"].to_numpy()[found.row]
        anchors, least, which = smallest(found.anchor, doc)
        several = np.zeros(len(anchors), np.uint8)
        several[which[doc != least[which]]] = 1
        rows = [(key[0].as_py(), bucket, pack(anchors[at]), pack(several[at])) for bucket, at in ranges(anchors, buckets)]
        return as_table(rows, ["block", "bucket", "hashes", "several"])

    def extend(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        found = Windows(table["text"], window, seed)
        near = np.isin(found.anchor, all_hashes(answer))
        distinct, least, _ = smallest(found.hash[near], table["doc_id"].to_numpy()[found.row[near]])
        rows = [(key[0].as_py(), bucket, pack(distinct[at]), pack(least[at])) for bucket, at in ranges(distinct, buckets)]
        return as_table(rows, ["block", "bucket", "hashes", "docs"])

    def earlier(table: pa.Table) -> pa.Table:
        hashes = [unpack(x.as_py(), np.uint64) for x in table["hashes"]]
        docs = np.concatenate([unpack(x.as_py(), np.int64) for x in table["docs"]])
        _, least, which = smallest(np.concatenate(hashes), docs)
        later = docs > least[which]
        rows, first = [], 0
        for block, own in zip(table["block"].to_pylist(), hashes):
            rows.append((block, pack(own[later[first:first + len(own)]])))
            first += len(own)
        return as_table(rows, ["block", "hashes"])

    def mark(table: pa.Table, answer: pa.Table) -> pa.Table:
        found = Windows(table["text"], window, 1)
        doc = table["doc_id"].to_numpy()[found.row]
        _, least, which = smallest(found.hash, doc)
        again = (doc > least[which]) | np.isin(found.hash, all_hashes(answer))
        at, row = found.at[again], found.row[again]
        # Overlapping or touching windows of a document are one passage.
        new = np.append(True, (np.diff(at) > window) | (np.diff(row) > 0))[:len(at)]
        last = np.append(new[1:], True)[:len(at)]
        begin, end = at[new] - found.bounds[row[new]], at[last] + window - found.bounds[row[new]]
        spans = pa.StructArray.from_arrays([pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["begin", "end"])
        offsets = np.searchsorted(row[new], np.arange(table.num_rows + 1)).astype(np.int32)
        return pa.table({"doc_id": table["doc_id"], "text": table["text"],
                         "removed": pa.ListArray.from_arrays(pa.array(offsets), spans)})

    answer = "block int, hashes binary"
    seeded = by_block.applyInArrow(seeds, "block int, bucket int, hashes binary, several binary")
    shared = seeded.groupBy("bucket").applyInArrow(met_twice, answer)
    extended = by_block.cogroup(shared.groupBy("block")).applyInArrow(extend, "block int, bucket int, hashes binary, docs binary")
    found = extended.groupBy("bucket").applyInArrow(earlier, answer)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        mark, "doc_id long, text string, removed array<struct<begin: int, end: int>>")


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its words, those removed as repeated passages, and the SHA-256 of what is kept."""

    def digest(batches):
        for batch in batches:
            spans = batch["removed"].to_pylist()
            counts, removed, kept = [], [], []
            for first, data, offsets in text_slices(batch["text"], 1 << 20):
                words = Words(data, offsets)
                raw = data.tobytes()
                for row in range(len(offsets) - 1):
                    own = slice(words.bounds[row], words.bounds[row + 1])
                    begin, end = words.start[own], words.end[own]
                    keep = np.ones(len(begin), bool)
                    for span in spans[first + row]:
                        keep[span["begin"]:span["end"]] = False
                    text = b" ".join([raw[a:b] for a, b in zip(begin[keep].tolist(), end[keep].tolist())])
                    counts.append(len(keep))
                    removed.append(len(keep) - int(keep.sum()))
                    kept.append(hashlib.sha256(text).hexdigest())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(kept, pa.string())})

    marked = repeated_windows(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return marked.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
