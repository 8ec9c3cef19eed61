"""The documents that match each search text best, by exact integer scores.

A document is a vector of impacts: what each of its terms would add to the score
of a search that has the term. So a score is the product of that vector with
the search's zeros and ones, at most the product of their lengths. Every task
puts its vectors in buckets by length, longest first. A search skips a bucket
whose longest vector cannot reach its tenth best score so far. In the others,
only documents stay that can reach it given their impacts on the search's
weightiest terms and the bucket's largest ones on the rest. The scores of those
are added up in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.marked_words import distinct
from linetally.llm.words import Words, text_slices
from linetally.session import fresh_work_dir

#: Bytes that part terms: ASCII other than letters and digits.
BETWEEN = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])
BUCKET_DOCUMENTS = 1024
#: Text of the searches that are held against all documents in one run, about.
SEARCH_BYTES = 4 << 20


def term_counts(texts: pa.Array, known: np.ndarray, slice_bytes: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice: terms of each text; and text, place in the ascending hashes ``known`` and count of those terms that are known.

    Terms are hashed with A-Z as a-z. The texts of a slice are numbered from 0.
    """
    for _, data, offsets in text_slices(texts, slice_bytes):
        words = Words(data, offsets, caseless=True, between=BETWEEN)
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1) if len(known) else np.zeros(len(hashes), np.int64)
        met = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        keys = np.sort(words.text_of_word()[met] << 32 | at[met])
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        yield np.diff(words.bounds), keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(np.append(first, len(keys)))


class Searches:
    """Search texts as sets of terms; texts with the same ``item_id`` are one search."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = list(dict.fromkeys(ids))
        place = {item: i for i, item in enumerate(self.ids)}
        terms = [np.zeros(0, np.uint64)]
        owner = [np.zeros(0, np.int64)]
        for item, text in zip(ids, texts):
            for _, data, offsets in text_slices(pa.array([text], pa.string()), 1):
                terms.append(Words(data, offsets, caseless=True, between=BETWEEN).hashes())
                owner.append(np.full(len(terms[-1]), place[item]))
        #: Hashes of all terms, ascending; each search's terms are places in it.
        self.known, which = np.unique(np.concatenate(terms), return_inverse=True)
        pairs = distinct(np.concatenate(owner) << 32 | which)
        self.terms = np.split(pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(1, len(self.ids))))


class Bucket:
    """Documents of similar length of impact vector. ``impact`` is in order of document and term."""

    def __init__(self, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.docs, self.n_terms = docs, n_terms
        self.keys, self.impact = doc * n_terms + term, impact
        by_term = np.argsort(term, kind="stable")
        self.doc, self.value = doc[by_term], impact[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, term, impact)

    def reaching(self, terms: np.ndarray, least: int) -> np.ndarray:
        """Documents that may score ``least`` or more with these terms."""
        terms = terms[np.argsort(-self.most[terms])]
        # rest[i]: no document gets more from the terms from i on.
        rest = np.append(np.cumsum(self.most[terms][::-1])[::-1], 0)
        weighty = int(np.argmax(rest < max(least, 1)))
        if not weighty:
            return np.zeros(0, np.int64)
        own = [slice(self.first[term], self.first[term + 1]) for term in terms[:weighty].tolist()]
        part = np.zeros(len(self.docs), np.int64)
        for at in own:
            part[self.doc[at]] += self.value[at]
        return np.flatnonzero((part > 0) & (part + rest[weighty] >= least))

    def score(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        keys = docs[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.impact[at], 0).sum(1)


class Ranking:
    """The ``k`` best documents of each search among those seen so far."""

    def __init__(self, searches: Searches, k: int):
        self.searches, self.k = searches, k
        self.docs = [np.zeros(0, np.int64)] * len(searches.ids)
        self.scores = [np.zeros(0, np.int64)] * len(searches.ids)
        self.least = np.ones(len(searches.ids), np.int64)
        self.length = np.sqrt([len(terms) for terms in searches.terms])

    def add(self, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Hold documents against all searches; ``doc`` numbers them from 0, in ascending order."""
        length = np.sqrt(np.bincount(doc, impact.astype(float) ** 2, len(docs)))
        order = np.argsort(-length)
        place = np.argsort(order)
        again = np.argsort(place[doc], kind="stable")
        doc, term, impact = place[doc][again], term[again], impact[again]
        for first in range(0, len(docs), BUCKET_DOCUMENTS):
            # One part in a million makes up for rounding.
            open_ = np.flatnonzero(self.length * length[order[first]] * 1.000001 >= self.least)
            if not len(open_):
                break  # later buckets are shorter still
            own = slice(*np.searchsorted(doc, [first, first + BUCKET_DOCUMENTS]))
            bucket = Bucket(docs[order[first:first + BUCKET_DOCUMENTS]], doc[own] - first, term[own], impact[own], len(self.searches.known))
            for search in open_.tolist():
                terms = self.searches.terms[search]
                found = bucket.reaching(terms, int(self.least[search]))
                if len(found):
                    self.keep(search, bucket.docs[found], bucket.score(found, terms))

    def keep(self, search: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs[search], docs), np.append(self.scores[search], scores)
        best = np.lexsort((docs, -scores))[:self.k]
        self.docs[search], self.scores[search] = docs[best], scores[best]
        if len(best) == self.k:
            self.least[search] = max(int(scores[best[-1]]), 1)


def search_block(docs: DataFrame, searches: Searches, item_type: str, k: int) -> DataFrame:
    """item_id, doc_id and score of the ``k`` best documents of every task, for searches that fit in memory."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(searches)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for size, doc, term, n in term_counts(batch["text"], shared.value.known):
                cuts = pa.array(np.searchsorted(doc, np.arange(len(size) + 1)).astype(np.int32))
                yield pa.record_batch({"doc_id": batch["doc_id"][first:first + len(size)], "n_terms": pa.array(size.astype(np.int64)),
                                       "terms": pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                                       "counts": pa.ListArray.from_arrays(cuts, pa.array(n.astype(np.int32)))})
                first += len(size)

    # Weights need the counts of the whole collection; the terms found are kept for the search that follows.
    schema, path = "doc_id long, n_terms long, terms array<int>, counts array<int>", fresh_work_dir(spark, "search_terms")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema).write.parquet(path)
    vectors = spark.read.schema(schema).parquet(path)
    n_docs, n_all = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(searches.known), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term searched for
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        ranking = Ranking(own, k)
        for batch in batches:
            terms, counts = batch["terms"], batch["counts"]
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy())
            term, n = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
            damping = 10 + 90 * batch["n_terms"].to_numpy() * n_docs // max(n_all, 1)
            ranking.add(batch["doc_id"].to_numpy(), doc, term, weight[term] * (1_000_000_000 * n // (1000 * n + 8 * damping[doc])))
        which = np.repeat(np.arange(len(own.ids)), [len(found) for found in ranking.docs])
        yield pa.record_batch({"item": pa.array(which.astype(np.int32)), "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *ranking.docs])),
                               "score": pa.array(np.concatenate([np.zeros(0, np.int64), *ranking.scores]))})

    names = spark.createDataFrame(list(enumerate(searches.ids)), f"item int, item_id {item_type}")
    return vectors.mapInArrow(search, "item int, doc_id long, score long").join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, search_bytes: int = SEARCH_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` highest-scoring documents of each item; equal scores by ascending doc_id.

    Terms are runs of ASCII letters and digits and other characters, with A-Z as
    a-z. Null and empty texts have none, and a document without any of an
    item's terms is not listed. Items that share an item_id are one search for
    the terms of all their texts; rows of documents that share a doc_id are
    ranked each; rows with a null id are left out. Other columns are not looked
    at. Items are taken in blocks of about ``search_bytes`` of text, and every
    block is held against all documents.
    """
    items, docs = items.where("item_id is not null").select("item_id", "text"), docs.where("doc_id is not null")
    item_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / search_bytes))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        own = search_block(docs, Searches([row[0] for row in rows], [row[1] for row in rows]), item_type, k)
        found = own if found is None else found.union(own)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
