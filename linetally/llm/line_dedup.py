"""Remove lines that an earlier line repeats, word for word or with one word changed, added or left out.

Lines are compared by their deletion neighbourhood: the line itself and every
variant with one word taken out, as hashes. The hash of a variant includes the
length and the place of the missing word, so two lines that share one are at
most one word apart, and equal hashes verify the edit distance. A line whose
halves occur nowhere else has no such neighbour; only the other lines send
their variants.

In lines of fewer than ``MIN_WORDS`` words one word makes a different heading
or list item, so they go only if repeated word for word. Lines without words
stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linetally.llm.blocks import BLOCK_BYTES, all_hashes, as_table, deal, met_twice, pack, ranges, smallest, unpack
from linetally.llm.words import Words, mix, text_slices

MIN_WORDS = 8

_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


class Lines:
    """The lines of some texts that have words; those with ``min_words`` or more are ``long``.

    ``row`` is the text of a line and ``number`` its place among the text's
    lines, from 0; ``first`` to ``last`` are its words in one long sequence.
    """

    def __init__(self, texts: pa.ChunkedArray, min_words: int):
        hashes, rows, numbers, total = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for part in texts.chunks:
            for first, data, offsets in text_slices(part, 1 << 20):
                words, breaks = Words(data, offsets), np.flatnonzero(data == 10)
                row = words.text_of_word()
                hashes.append(words.hashes())
                rows.append(row + first + total)
                numbers.append(np.searchsorted(breaks, words.start) - np.searchsorted(breaks, offsets)[row])
            total += len(part)
        words, row, number = map(np.concatenate, (hashes, rows, numbers))
        first = np.flatnonzero(np.append(True, (np.diff(row) > 0) | (np.diff(number) > 0))[:len(row)])
        last = np.append(first[1:], len(words))[:len(first)]
        self.first, self.last = first, last
        self.row, self.number, self.size = row[first], number[first], last - first
        self.long = self.size >= min_words
        power, self.inverse = np.full(len(words) + 1, _BASE), np.full(len(words) + 2, _INVERSE)
        power[0] = self.inverse[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(self.inverse, out=self.inverse)
        self.sums = np.append(np.uint64(0), np.cumsum(words * power[:-1]))
        whole = self.span(first, last)
        # A short line is not the neighbour of a long one that has one word more.
        self.hash = np.where(self.long, whole, self.salted(whole, 4))

    def span(self, first: np.ndarray, last: np.ndarray, *salt: np.ndarray | int) -> np.ndarray:
        """Hash of the words ``first`` to ``last`` and of the numbers ``salt``."""
        return self.salted((self.sums[last] - self.sums[first]) * self.inverse[first], *salt)

    @staticmethod
    def salted(value: np.ndarray, *salt: np.ndarray | int) -> np.ndarray:
        for extra in salt:
            value = mix(value) + np.asarray(extra).astype(np.uint64)
        return mix(value)

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """(line, hash), four for each long line, of which lines one word apart share one; a short line has its own hash.

        A change leaves the first or the second half as it is. Halves are taken
        at the line's own length and at one word less, for a shorter neighbour.
        """
        long, short = np.flatnonzero(self.long), np.flatnonzero(~self.long)
        first, last, keys = self.first[long], self.last[long], [self.hash[short]]
        for size in (self.size[long], self.size[long] - 1):
            half = size // 2
            keys += [self.span(first, first + half, size, 1), self.span(last - (size - half), last, size, 2)]
        return np.concatenate([short, long, long, long, long]), np.concatenate(keys)

    def neighbourhood(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(line, hash) of the lines ``which`` and of the variants of the long ones.

        Lines with an equal even hash are the same or differ in one word. An
        odd hash stands for a line that is one word longer than the line with
        the even hash next to it.
        """
        long = which[self.long[which]]
        size = self.size[long]
        line = np.repeat(long, size)
        place = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
        first, last = self.first[line], self.last[line]
        out = first + place
        rest = (self.sums[out] - self.sums[first]) * self.inverse[first] + (self.sums[last] - self.sums[out + 1]) * self.inverse[first + 1]
        even = ~np.uint64(1)
        return np.concatenate([which, line, line]), np.concatenate([
            self.hash[which] & even, self.salted(rest, self.size[line], place, 3) & even, mix(rest) | np.uint64(1)])


def nearby(lines: Lines, answer: pa.Table) -> np.ndarray:
    """Lines that may have a neighbour: a half, or a short line, occurs elsewhere, or twice here."""
    line, keys = lines.halves()
    distinct, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared = (count > 1) | np.isin(distinct, all_hashes(answer))
    return np.unique(line[shared[which]])


def matches(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest owner of a neighbour for each hash: of either kind for even ones, of the even kind for odd ones."""
    even = hashes & ~np.uint64(1)
    distinct, which = np.unique(even, return_inverse=True)
    odd = (hashes & np.uint64(1)).astype(bool)
    least = np.full((2, len(distinct)), np.iinfo(np.int64).max)
    np.minimum.at(least[0], which[~odd], owner[~odd])
    np.minimum.at(least[1], which[odd], owner[odd])
    return np.where(odd, least[0][which], least.min(0)[which])


def quoted(name: str) -> str:
    """The column of exactly this name, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, block_bytes: int = BLOCK_BYTES // 2) -> DataFrame:
    """The documents without their repeated lines, with ``n_lines`` and ``n_removed`` added.

    A line goes if a document with a smaller doc_id, or an earlier line of its
    own, has a line at most one word apart, or the same line if it has fewer than
    ``min_words`` words; this is judged on the input, not on
    what is left. Other columns stay as they are; if one has the name of a
    count, an underscore is added to the name of the count. Null texts become empty;
    rows with a null doc_id are left out, as they have no place in the order.
    """
    kept = [name for name in docs.columns if name not in ("doc_id", "text")]
    counts = []
    for name in ("n_lines", "n_removed"):
        while name.lower() in map(str.lower, kept):
            name += "_"
        counts.append(name)
    # Other columns travel as one under the numbers of their places, so their names can be anything.
    others = [F.col(quoted(name)).alias(f"c{i}") for i, name in enumerate(kept)]
    packed = docs.where("doc_id is not null").select("doc_id", "text", F.struct(F.lit(0).alias("none"), *others).alias("more"))
    blocks, buckets = deal(packed, "more", block_bytes=block_bytes)
    by_block = blocks.groupBy("block")

    def seeds(key: tuple, table: pa.Table) -> pa.Table:
        lines = Lines(table["text"], min_words)
        once = np.zeros(len(lines.hash), bool)
        once[np.unique(lines.hash, return_index=True)[1]] = True
        line, keys = lines.halves()
        keys, count = np.unique(keys[once[line]], return_counts=True)
        several = (count > 1).astype(np.uint8)
        return as_table([(key[0].as_py(), bucket, pack(keys[at]), pack(several[at])) for bucket, at in ranges(keys, buckets)],
                        ["block", "bucket", "hashes", "several"])

    def variants(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        lines = Lines(table["text"], min_words)
        line, hashes = lines.neighbourhood(nearby(lines, answer))
        distinct, least, _ = smallest(hashes, table["doc_id"].to_numpy()[lines.row[line]])
        return as_table([(key[0].as_py(), bucket, pack(distinct[at]), pack(least[at])) for bucket, at in ranges(distinct, buckets)],
                        ["block", "bucket", "hashes", "docs"])

    def earlier(table: pa.Table) -> pa.Table:
        hashes = [unpack(x.as_py(), np.uint64) for x in table["hashes"]]
        docs = np.concatenate([unpack(x.as_py(), np.int64) for x in table["docs"]])
        every = np.concatenate(hashes)
        nearest = matches(every, docs)
        # Owners of an odd hash need not be neighbours of each other: each of them is held against the answer.
        again = (nearest < docs) | ((every & np.uint64(1) == 1) & (nearest < np.iinfo(np.int64).max))
        cuts = np.cumsum([0, *map(len, hashes)])
        return as_table([(block, pack(own[again[first:last]]), pack(nearest[first:last][again[first:last]])) for block, own, first, last in
                         zip(table["block"].to_pylist(), hashes, cuts, cuts[1:])], ["block", "hashes", "docs"])

    def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        lines = Lines(table["text"], min_words)
        found = pa.compute.equal(answer["step"], 2)
        line, hashes = lines.neighbourhood(nearby(lines, answer.filter(pa.compute.invert(found))))
        # Rows are in doc_id order and so are lines: the smallest line is the earliest.
        again = matches(hashes, line) < line
        other = answer.filter(found)
        told, least, _ = smallest(all_hashes(other), np.concatenate([np.zeros(0, np.int64), *(unpack(x.as_py(), np.int64) for x in other["docs"])]))
        known = np.flatnonzero(np.isin(hashes, told))
        again[known] |= least[np.searchsorted(told, hashes[known])] < table["doc_id"].to_numpy()[lines.row[line[known]]]
        gone: dict[int, set[int]] = {}
        for at in np.unique(line[again]).tolist():
            gone.setdefault(int(lines.row[at]), set()).add(int(lines.number[at]))
        texts, counts = table["text"].to_pylist(), []
        for row, text in enumerate(texts):
            parts = text.split("\n")
            counts.append(len(parts))
            if row in gone:
                texts[row] = "\n".join([part for i, part in enumerate(parts) if i not in gone[row]])
        return pa.table({"doc_id": table["doc_id"], "text": pa.array(texts, pa.string()), "more": table["more"],
                         "n_lines": pa.array(counts, pa.int64()),
                         "n_removed": pa.array([len(gone.get(row, ())) for row in range(len(texts))], pa.int64())})

    answer = "block int, hashes binary"
    # All three steps read the same shuffled blocks, so the texts move once.
    seeded = by_block.applyInArrow(seeds, "block int, bucket int, hashes binary, several binary")
    shared = seeded.groupBy("bucket").applyInArrow(met_twice, answer)
    sent = by_block.cogroup(shared.groupBy("block")).applyInArrow(variants, "block int, bucket int, hashes binary, docs binary")
    found = sent.groupBy("bucket").applyInArrow(earlier, f"{answer}, docs binary")
    answers = shared.withColumns({"docs": F.lit(None).cast("binary"), "step": F.lit(1)}).union(found.withColumn("step", F.lit(2)))
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), packed.schema["more"],
                         StructField("n_lines", LongType()), StructField("n_removed", LongType())])
    result = by_block.cogroup(answers.groupBy("block")).applyInArrow(remove, schema)
    return result.select("doc_id", "text", *(F.col("more")[f"c{i}"].alias(name) for i, name in enumerate(kept)),
                         *(F.col(name).alias(free) for name, free in zip(("n_lines", "n_removed"), counts)))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, text without repeated lines, n_lines and n_removed of every document."""
    return drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
