"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form a class, and one of each class goes on.
MinHash bands bring together the classes that may be similar: two sets at the
threshold share none of ``BANDS`` bands with a probability below 1e-7. Each
neighbourhood then goes through an exact join over a signature tree. A node of
the tree holds the OR of its documents' shingle bitmaps and their range of
sizes; walking two nodes at once, a pair is left as soon as the bits they have
in common cannot make up the overlap that the threshold asks for, or once all
their documents are connected already. What remains is compared shingle by
shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.components import components
from linetally.llm.words import Words, mix, ngram_hashes, text_slices
from linetally.session import checkpoint_root

SHINGLE = 5
#: Similarity, in percent, from which two documents link.
PERCENT = 80
BANDS, BAND_ROWS = 40, 5
BITMAP_BYTES = 512
LEAF = 8
#: Shingles compared in one task; larger neighbourhoods are dealt into parts, and each pair of parts is a task.
TASK_SHINGLES = 4_000_000
#: Bytes of text hashed at once; hashing takes some forty times as much memory.
SLICE_BYTES = 1 << 18

_RNG = np.random.default_rng(11)
_FACTOR = _RNG.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Ascending distinct hashes of each text's 5-word shingles, A-Z as a-z; of fewer words, one for them all."""
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for _, data, offsets in text_slices(part, SLICE_BYTES):
            found = Words(data, offsets, caseless=True)
            words, bounds = found.hashes(), found.bounds.tolist()
            grams = ngram_hashes(words, SHINGLE)
            for first, last in zip(bounds, bounds[1:]):
                if last - first >= SHINGLE:
                    yield np.unique(grams[first:last - SHINGLE + 1])
                elif last > first:
                    yield ngram_hashes(np.append(words[first:last], np.uint64(last - first)), last - first + 1)
                else:
                    yield np.zeros(0, np.uint64)


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the set's MinHash values."""
    least = np.full(len(_FACTOR), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i:i + 4096, None] * _FACTOR).min(0), out=least)
    rows = least.reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mix(key ^ rows[:, i]) + np.uint64(i)
    return key.view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets, null for empty ones) and the band hashes."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                ids.append(np.array([shingles.sum(), mix(shingles).sum()]).tobytes() if len(shingles) else None)
                keys.append(bands(shingles) if len(shingles) else None)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                                   "set_id": pa.array(ids, pa.binary()), "bands": pa.array(keys, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(make, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= PERCENT * (len(both) - shared)


class SignatureTree:
    """Links between shingle sets, as few as keep every connected group connected.

    Sets are ordered so that similar ones are neighbours; leaf i holds
    ``LEAF`` of them, and each node above joins ``LEAF`` nodes.
    """

    def __init__(self, sets: list[np.ndarray], part: np.ndarray):
        self.sets, self.part = sets, part
        bitmap, size = np.zeros((len(sets), BITMAP_BYTES), np.uint8), np.array([len(s) for s in sets])
        for row, shingles in enumerate(sets):
            bit = np.zeros(BITMAP_BYTES * 8, bool)
            bit[(shingles % np.uint64(BITMAP_BYTES * 8)).astype(np.int64)] = True
            bitmap[row] = np.packbits(bit)
        bitmap = bitmap.view(np.uint64)
        spare = size - np.bitwise_count(bitmap).sum(1, dtype=np.int64)
        #: Of each level: bitmaps, smallest and largest size, most shingles without a bit of their own.
        self.levels = [(bitmap, size, size, spare)]
        while len(self.levels[-1][0]) > 1:
            bitmap, low, high, spare = self.levels[-1]
            cut = np.arange(0, len(bitmap), LEAF)
            self.levels.append((np.bitwise_or.reduceat(bitmap, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.maximum.reduceat(spare, cut)))
        self.group = np.arange(len(sets))
        self.members = {i: [i] for i in range(len(sets))}

    def possible(self, level: int, a: int, others: np.ndarray) -> np.ndarray:
        """Which of the nodes ``others`` may hold a set similar to one in node ``a``."""
        bitmap, low, high, spare = self.levels[level]
        overlap = np.bitwise_count(bitmap[others] & bitmap[a]).sum(1, dtype=np.int64) + np.minimum(spare[others], spare[a])
        return ((100 * high[others] >= PERCENT * low[a]) & (100 * high[a] >= PERCENT * low[others])
                & ((100 + PERCENT) * overlap >= PERCENT * (low[others] + low[a])))

    def connected(self, level: int, a: int, b: int) -> bool:
        width = LEAF ** level
        group = self.group[a * width:(a + 1) * width]
        return bool((group == group[0]).all() and (self.group[b * width:(b + 1) * width] == group[0]).all())

    def links(self, cross: bool) -> Iterator[tuple[int, int]]:
        """Linked sets; with ``cross``, only those of different parts are compared."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if self.connected(level, a, b) and (level or a == b):
                continue
            if level:
                count = len(self.levels[level - 1][0])
                below = np.arange(b * LEAF, min((b + 1) * LEAF, count))
                pairs = []
                for child in range(a * LEAF, min((a + 1) * LEAF, count)):
                    others = below[below >= child] if a == b else below
                    pairs += [(level - 1, child, int(other)) for other in others[self.possible(level - 1, child, others)]]
                # A node is joined within itself before it is joined with others.
                stack += sorted(pairs, key=lambda pair: pair[1] == pair[2])
            elif self.group[a] != self.group[b] and (not cross or self.part[a] != self.part[b]) and similar(self.sets[a], self.sets[b]):
                yield a, b
                small, large = sorted((self.group[a], self.group[b]), key=lambda g: len(self.members[g]))
                moved = self.members.pop(small)
                self.group[moved] = large
                self.members[large] += moved


def exact_links(members: DataFrame) -> DataFrame:
    """Links ``a``-``b`` within each neighbourhood of ``members`` (component, doc_id, text, n_shingles, first_band)."""
    size = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = members.join(size, "component").withColumn("part", part).select(
        "component", "doc_id", "text", "first_band", "part",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))

    def join(table: pa.Table) -> pa.Table:
        # The sets are put in order, not the texts, which would be copied.
        order = pc.sort_indices(table, [("first_band", "ascending"), ("doc_id", "ascending")]).to_numpy()
        part, docs = table["part"].to_numpy()[order], table["doc_id"].to_numpy()[order]
        sets = list(shingle_sets(table["text"]))
        found = list(SignatureTree([sets[i] for i in order], part).links(cross=len(set(part.tolist())) > 1))
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": docs[ends[:, 0]], "b": docs[ends[:, 1]]})

    return dealt.groupBy("component", F.least("part", "other"), F.greatest("part", "other")).applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. A text that is null or has no word links with nothing. A row
    without a doc_id has no component; rows that share one are one document if
    their texts are the same.
    """
    checkpoint_root(docs.sparkSession)
    sketches = sketch(docs).checkpoint()
    classes = (sketches.where("set_id is not null and doc_id is not null").groupBy("set_id")
               .agg(F.min_by(F.struct("n_shingles", "bands"), "doc_id").alias("own"), F.min("doc_id").alias("doc_id")))
    keys = classes.select("doc_id", F.explode("own.bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    near = components(keys.join(shared.select("band", "b"), "band").select(F.col("doc_id").alias("a"), "b"))
    near = near.union(near.select("component", "component").distinct()).withColumnsRenamed({"node": "doc_id"})
    members = (near.join(classes.select("doc_id", "own.n_shingles", F.col("own.bands")[0].alias("first_band")), "doc_id")
               .join(docs.select("doc_id", "text"), "doc_id"))
    linked = components(exact_links(members)).withColumnsRenamed({"node": "class_doc"})
    of_class = classes.select("set_id", F.col("doc_id").alias("class_doc")).join(linked, "class_doc", "left")
    return (sketches.join(of_class, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_doc", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
