"""Log probability of texts under a word n-gram model of the collection.

The model is a trie: contexts of one word and more, and under each context the
words that follow it. Each bucket of contexts is one trie, counted from all
training texts. Contexts and the pointers to their successors are ascending
numbers in Elias-Fano form; every context and successor has one byte of quantised
probability. The levels are written end to end to a file that is mapped into
memory and read as it lies. A word is looked up by finding the context, reading
its pointers, and searching the successor within the context's own range.

A word's probability after a context mixes what followed the context in
training, less an absolute discount, with its probability after the context
that is one word shorter, which takes the discounted share; after no context it
is the word's own frequency. Texts meet the model as hashes: every block of
documents asks for its distinct n-grams and adds up the answers itself, so no
model is held whole in one place. On the way, contexts are sent as the gaps
between them, and frequent words, also those of the texts themselves, as their
place in a list that all blocks share.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.blocks import deal, expand, ranges, squeeze
from linetally.llm.words import hash_texts, mix

#: Words of an n-gram: the scored one and those before it that count.
ORDER = 3
DISCOUNT = 0.75
#: A probability p is stored as 1 + round(-log10(p) * STEPS), up to 255; 0 stands for none.
STEPS = 32.0
#: Stands before the first word and after the last one.
EDGE = mix(np.array([0xED6E], np.uint64))[0]
#: A context is known by the leading 47 bits of its hash and one that says whether it is a single word.
CONTEXT_BITS, SINGLE = np.uint64(0xFFFFFFFFFFFE0000), np.uint64(0x10000)
#: A successor is known by so many leading bits of its hash within its context.
SUCCESSOR_BITS = 32
#: Words that have a place in the list of frequent ones; this number itself stands for any other word.
FREQUENT = (1 << 16) - 1
#: Bytes of text in a block; a text has more n-grams than words, so blocks are smaller than elsewhere.
BLOCK_BYTES = 4 << 20


def quantise(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, 1 + np.minimum(np.rint(-np.log10(np.maximum(p, 1e-30)) * STEPS), 254), 0).astype(np.uint8)


#: The probability that each code stands for.
RESTORED = np.append(0.0, 10 ** (-np.arange(255) / STEPS))


def padded(*parts: np.ndarray) -> list[np.ndarray]:
    """The parts as bytes, each filled up to whole 64-bit words."""
    flat = [np.ascontiguousarray(part).view(np.uint8).ravel() for part in parts]
    return [np.append(part, np.zeros(-len(part) % 8, np.uint8)) for part in flat]


def select(words: np.ndarray, before: np.ndarray, i: np.ndarray) -> np.ndarray:
    """Position of set bit number ``i`` in ``words``, given the number of set bits before each word."""
    at = np.searchsorted(before, i, "right") - 1
    left, word, place = i - before[at], words[at], at * 64
    for half in (32, 16, 8, 4, 2, 1):
        low = word & np.uint64((1 << half) - 1)
        count = np.bitwise_count(low)
        above = left >= count
        left, place = left - count * above, place + half * above
        word = np.where(above, word >> np.uint64(half), low)
    return place


def lower_bound(value: Callable[[np.ndarray], np.ndarray], x: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each x, the first index from ``begin`` on and before ``end`` with an ascending ``value`` >= x, or ``end``."""
    at, top = begin.copy(), end.copy()
    while (open_ := np.flatnonzero(at < top)).size:
        middle = (at[open_] + top[open_]) // 2
        less = value(middle) < x[open_]
        at[open_[less]] = middle[less] + 1
        top[open_[~less]] = middle[~less]
    return at


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order and which of them each one is.

    Sorts the values' leading bits together with their places, which is much
    faster than sorting places by value; only where the bits left out matter is that done.
    """
    bits = np.uint64(len(values).bit_length())
    order = (np.sort(values >> bits << bits | np.arange(len(values), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if (values[order[1:]] < values[order[:-1]]).any():
        order = np.argsort(values)
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which


class EliasFano:
    """Ascending 64-bit numbers: low bytes as they are, high parts as a bitmap with a one for each number after as many zeros as its high part says.

    The bitmap stays as it is stored; counts of the ones and zeros before each
    of its words lead to the place of any of them.
    """

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        top = int(values[-1]) if len(values) else 0
        low = 0
        while low < 7 and top >> 8 * low > 4 * len(values) + 64:
            low += 1
        high = (values >> np.uint64(8 * low)).astype(np.int64)
        bits = np.zeros((int(high[-1]) if len(high) else 0) + len(values) + 1, np.uint8)
        bits[high + np.arange(len(values))] = 1
        bitmap = np.packbits(bits, bitorder="little")
        return padded(np.array([len(values), low, (len(bitmap) + 7) // 8]), np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :low], bitmap)

    def __init__(self, data: np.ndarray, at: int):
        self.size, self.low, words = data[at:at + 24].view(np.int64).tolist()
        at += 24
        # Eight bytes from each number's low part on; those of the next ones are masked away.
        self.lows = np.ndarray(self.size, np.uint64, data, at, (self.low,))
        self.mask = np.uint64((1 << 8 * self.low) - 1)
        at += (self.size * self.low + 7) // 8 * 8
        self.end = at + 8 * words
        self.bits = data[at:self.end].view(np.uint64)
        ones = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        self.ones = np.append(0, ones[:-1]).astype(np.int32)
        self.zeros = np.arange(0, 64 * words, 64, dtype=np.int32) - self.ones
        self.n_zeros = 64 * words - self.size

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (select(self.bits, self.ones, i) - i).astype(np.uint64) << np.uint64(8 * self.low) | self.lows[i] & self.mask

    def first(self, high: np.ndarray) -> np.ndarray:
        """Index of the first number whose high part is at least ``high``."""
        zero = np.clip(high - 1, 0, self.n_zeros - 1)
        return np.where(high > self.n_zeros, self.size, np.where(high > 0, select(~self.bits, self.zeros, zero) - zero, 0))

    def find(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first number >= x among those with x's high part, and whether it is x."""
        high, low = (x >> np.uint64(8 * self.low)).astype(np.int64), x & self.mask
        last = self.first(high + 1)
        at = lower_bound(lambda i: self.lows[i] & self.mask, low, self.first(high), last)
        there = at < last
        there[there] = self.lows[at[there]] & self.mask == low[there]
        return at, there


def build_trie(context: np.ndarray, seen: np.ndarray, pair: np.ndarray, pair_seen: np.ndarray) -> bytes:
    """Levels of one trie: contexts in hash order with their counts; pairs as context index and successor, in order."""
    keep, keep_pair = seen > 0, pair_seen > 0
    place = np.cumsum(keep) - 1
    context, seen, pair, pair_seen = context[keep], seen[keep], pair[keep_pair], pair_seen[keep_pair]
    owner = place[(pair >> np.uint64(SUCCESSOR_BITS)).astype(np.int64)]
    fan = np.bincount(owner, minlength=len(context))
    pointers = np.append(0, np.cumsum(fan)).astype(np.uint64)
    parts = [*EliasFano.encode(context), *EliasFano.encode(pointers), *padded(pair.astype(np.uint32), quantise(DISCOUNT * fan / np.maximum(seen, 1)), quantise((pair_seen - DISCOUNT) / seen[owner]))]
    return b"".join(part.tobytes() for part in parts)


class Trie:
    """A trie as ``build_trie`` writes it, read where it lies."""

    def __init__(self, data: np.ndarray):
        self.contexts = EliasFano(data, 0)
        self.pointers = EliasFano(data, self.contexts.end)
        at, sizes = self.pointers.end, (4 * int(self.pointers[np.array([self.contexts.size])][0]), self.contexts.size)
        successors, self.backoff, self.code = np.split(data[at:], np.cumsum([-(-size // 8) * 8 for size in sizes]))
        self.successors = successors.view(np.uint32)

    def look_up(self, contexts: np.ndarray, fan: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each context's discounted share and of its successors, ``fan`` each; 0 where training never saw them."""
        at, there = self.contexts.find(contexts)
        backoff, code = np.zeros(len(contexts), np.uint8), np.zeros(len(successors), np.uint8)
        at, own = at[there], fan[there]
        backoff[there] = self.backoff[at]
        known = np.flatnonzero(np.repeat(there, fan))
        begin, end = (np.repeat(self.pointers[at + i].astype(np.int64), own) for i in (0, 1))
        asked = successors[known].astype(np.uint32)
        pair = lower_bound(self.successors.__getitem__, asked, begin, end)
        found = np.flatnonzero(pair < end)
        found = found[self.successors[pair[found]] == asked[found]]
        code[known[found]] = self.code[pair[found]]
        return backoff, code


class Ngrams:
    """The distinct contexts of some texts and the distinct words after each, both in hash order.

    ``context[k]`` is, for every token, the context of the ``k + 1`` tokens
    before it, and ``pair[k]`` that context with the token.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray, order: int):
        tokens = np.insert(words, bounds[1:], EDGE)
        self.size = np.diff(bounds) + 1
        self.row = np.repeat(np.arange(len(self.size)), self.size)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        hashes, levels = np.zeros(len(tokens), np.uint64), []
        for k in range(1, order):
            # A text starts as if edges stood before it.
            hashes = mix(hashes + np.where(place >= k, np.roll(tokens, k), EDGE))
            levels.append(hashes & CONTEXT_BITS | (SINGLE if k == 1 else np.uint64(0)))
        self.contexts, which = distinct(np.concatenate(levels))
        self.context = which.reshape(order - 1, -1)
        # The text before ends with the edge that this one starts with, so each token is the next one's context.
        self.token = np.roll(self.context[0], -1)
        # Both as leading bits, so that sorting has room for the places.
        bits = len(self.contexts).bit_length()
        pairs, which = distinct((self.context.ravel() << bits | np.tile(self.token, order - 1)).astype(np.uint64) << np.uint64(64 - 2 * bits))
        pairs = (pairs >> np.uint64(64 - 2 * bits)).astype(np.int64)
        self.pair = which.reshape(order - 1, -1)
        #: The context of each pair and, as the context that it is itself, the word after it.
        self.owner, self.next = pairs >> bits, pairs & (1 << bits) - 1
        self.fan = np.bincount(self.owner, minlength=len(self.contexts))

    def count(self, trains: np.ndarray) -> np.ndarray:
        """How often each pair occurs in the texts marked in ``trains``."""
        return np.bincount(self.pair.ravel(), np.tile(trains[self.row].astype(float), len(self.pair)), len(self.owner)).astype(np.int64)


class FrequentWords:
    """Hashes of words in short: frequent ones as two bytes, their place in a list, and the others in full.

    The list only settles how much room words take, never which they are.
    """

    def __init__(self, listed: np.ndarray):
        self.listed, self.order = listed, np.argsort(listed)
        self.ordered = listed[self.order]

    def places(self, words: np.ndarray) -> np.ndarray:
        """Each one's place in the list, or FREQUENT."""
        if not len(self.listed):
            return np.full(len(words), FREQUENT, np.uint16)
        at = np.minimum(np.searchsorted(self.ordered, words), len(self.ordered) - 1)
        return np.where(self.ordered[at] == words, self.order[at], FREQUENT).astype(np.uint16)

    def restore(self, places: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The words again; ``others`` are those without a place, in their order."""
        found, other = np.zeros(len(places), np.uint64), places == FREQUENT
        found[~other], found[other] = self.listed[places[~other]], others
        return found


def frequent_words(docs: DataFrame, least: float) -> FrequentWords:
    """The words that occur most in all texts, ``least`` times or more; each batch of texts names its own most frequent ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, times = np.unique(hash_texts(batch["text"], caseless=True)[0], return_counts=True)
            most = np.argsort(-times, kind="stable")[:FREQUENT]
            yield pa.record_batch({"word": pa.array(word[most].view(np.int64)), "times": pa.array(times[most])})

    counted = docs.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    return FrequentWords(counted.where(F.col("times") >= least).orderBy(F.desc("times"), "word").limit(FREQUENT).select("word").toArrow()["word"].to_numpy().view(np.uint64))


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two ``bounds``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def from_binary(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows end to end, and where each row begins in them."""
    size = pc.binary_length(column).to_numpy() // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), np.append(0, np.cumsum(size, dtype=np.int64))


def score_texts(docs: DataFrame, trains: Column, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by the model of those rows for which ``trains`` is true.

    Gives doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one word frequencies) and score
    (the model of ``order`` words, two or more), both log10. A null text is
    empty: its one token is the end. Without training texts every token has
    probability 1. Every row gives one row.
    """
    blocks, buckets = deal(docs.withColumn("trains", F.coalesce(trains, F.lit(False))), "trains", block_bytes=block_bytes)
    # Once in two blocks: as many words as a few blocks hold can be that frequent, whatever the size of the collection.
    frequent = frequent_words(docs, buckets / 2)
    successors = FrequentWords(mix(frequent.listed) >> np.uint64(64 - SUCCESSOR_BITS))
    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text as the places of its words and the hashes of those without one."""
        for batch in batches:
            words, bounds = hash_texts(batch["text"], caseless=True)
            places = frequent.places(words)
            other = places == FREQUENT
            yield pa.record_batch({**{name: batch[name] for name in ("block", "doc_id", "trains")}, "places": as_binary(places, bounds),
                                   "others": as_binary(words[other], np.append(0, np.cumsum(other))[bounds])})

    def ngrams(table: pa.Table) -> Ngrams:
        places, bounds = from_binary(table["places"], np.uint16)
        return Ngrams(frequent.restore(places, from_binary(table["others"], np.uint64)[0]), bounds, order)

    by_block = blocks.mapInArrow(shorten, f"block int, {doc_id}, trains boolean, places binary, others binary").groupBy("block")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        found = ngrams(table)
        seen = found.count(table["trains"].to_numpy())
        first = np.append(0, np.cumsum(found.fan))
        word = found.contexts >> np.uint64(64 - SUCCESSOR_BITS)
        places = successors.places(word)
        rows = []
        for bucket, at in ranges(found.contexts, buckets):
            own = slice(first[at.start], first[at.stop])
            follows = found.next[own]
            others = word[follows[places[follows] == FREQUENT]].astype(np.uint32)
            rows.append((bucket, squeeze(np.diff(found.contexts[at], prepend=np.uint64(0)), found.fan[at], places[follows], others, seen[own])))
        bucket, asked = zip(*rows)
        return pa.table({"block": pa.array([key[0].as_py()] * len(rows), pa.int32()), "bucket": pa.array(bucket, pa.int32()), "asked": pa.array(asked, pa.binary())})

    def read(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Of each block: contexts, number of successors of each, successors as places and others, how often training saw them."""
        for asked in table["asked"]:
            gaps, *more = expand(asked.as_py(), np.uint64, np.int64, np.uint16, np.uint32, np.int64)
            yield np.cumsum(gaps, dtype=np.uint64), *more

    def measure(table: pa.Table) -> pa.Table:
        """Tokens and distinct words in training, of the bucket's single words."""
        context, fan, seen = map(np.concatenate, zip(*((context, fan, seen) for context, fan, _, _, seen in read(table))))
        seen = np.add.reduceat(seen, np.cumsum(fan) - fan)
        trained = (context & SINGLE > 0) & (seen > 0)
        return pa.table({"n": pa.array([int(seen[trained].sum())], pa.int64()), "v": pa.array([len(np.unique(context[trained]))], pa.int64())})

    def answer(table: pa.Table) -> pa.Table:
        contexts, fans, places, others, seen = zip(*read(table))
        follows = np.concatenate([successors.restore(*both) for both in zip(places, others)])
        context, which = np.unique(np.concatenate(contexts), return_inverse=True)
        owner = np.repeat(which, np.concatenate(fans)).astype(np.uint64)
        pair, of_pair = np.unique(owner << np.uint64(SUCCESSOR_BITS) | follows, return_inverse=True)
        pair_seen = np.bincount(of_pair, np.concatenate(seen), len(pair)).astype(np.int64)
        owner = (pair >> np.uint64(SUCCESSOR_BITS)).astype(np.int64)
        seen = np.bincount(owner, pair_seen, len(context)).astype(np.int64)
        with tempfile.TemporaryFile() as file:  # gone from the disk once closed
            file.write(build_trie(context, seen, pair, pair_seen))
            file.flush()
            trie = Trie(np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.uint8))
            # Each n-gram is looked up once, however many blocks ask for it.
            backoff, code = trie.look_up(context, np.bincount(owner, minlength=len(context)), pair & np.uint64((1 << SUCCESSOR_BITS) - 1))
        rows, first, first_pair = [], 0, 0
        for block, own, fan in zip(table["block"].to_pylist(), contexts, fans):
            at, pairs = which[first:first + len(own)], of_pair[first_pair:first_pair + int(fan.sum())]
            first, first_pair = first + len(at), first_pair + len(pairs)
            # Only words' own counts are of use to the blocks.
            rows.append((block, squeeze(seen[at[own & SINGLE > 0]], backoff[at], code[pairs])))
        block, answers = zip(*rows)
        return pa.table({"block": pa.array(block, pa.int32()), "bucket": table["bucket"], "answers": pa.array(answers, pa.binary())})

    # Texts and questions are shuffled once each, though both are read twice.
    by_bucket = by_block.applyInArrow(ask, "block int, bucket int, asked binary").groupBy("bucket")
    size = by_bucket.applyInArrow(measure, "n long, v long").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    answered = by_bucket.applyInArrow(answer, "block int, bucket int, answers binary").crossJoin(F.broadcast(size))

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        found = ngrams(table)
        answers = answers.sort_by("bucket")
        n, v = (answers[name][0].as_py() for name in ("n", "v"))
        count, backoff, code = map(np.concatenate, zip(*(expand(x.as_py(), np.int64, np.uint8, np.uint8) for x in answers["answers"])))
        counted = np.zeros(len(found.contexts))
        counted[found.contexts & SINGLE > 0] = count
        counted = counted[found.token] + 1.0
        alone = np.log10(counted) - np.log10(n + v + 1.0)
        p, share, own = 10 ** alone, np.where(backoff > 0, RESTORED[backoff], 1.0), RESTORED[code]
        for context, pair in zip(found.context, found.pair):
            p = np.minimum(own[pair] + share[context] * p, 1.0)
        total = lambda values: pa.array(np.bincount(found.row, values, table.num_rows))
        return pa.table({"doc_id": table["doc_id"], "trains": table["trains"], "n_tokens": pa.array(found.size.astype(np.int64)),
                         "n_known": total(counted > 1).cast(pa.int64()), "train_tokens": pa.array([n] * table.num_rows, pa.int64()),
                         "base_score": total(alone), "score": total(np.log10(p))})

    return by_block.cogroup(answered.groupBy("block")).applyInArrow(
        score, f"{doc_id}, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
