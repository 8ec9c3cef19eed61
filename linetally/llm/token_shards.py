"""Token ids of a collection as grammar-compressed shards, in document order.

A shard holds the ids of consecutive documents. Re-Pair compression replaces
frequent pairs of neighbouring ids by new symbols, again and again; the shard
keeps the rules, the length each symbol expands to, and what is left of the
sequence. Sums of those lengths lead to any token, so a part of a shard is
decoded without the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.blocks import pack, unpack
from linetally.llm.marked_words import row_slices
from linetally.session import fresh_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Letters before this one are Latin, and each is a character of its own.
LATIN_END = "\u0250"
#: First id of the grammar's own symbols, above every token id.
FIRST_SYMBOL = 1 << 24
#: Text in a shard, about; a longer document makes a longer shard.
SHARD_BYTES = 3 << 20
TEXT_BYTES_PER_TASK = 16 << 20
#: Text whose words are looked up together, about; several shards, as they share most of their words.
LOOKUP_BYTES = 24 << 20
#: Words encoded as one text.
WORDS_AT_ONCE = 100
#: A pair gets a rule from so many occurrences on; rounds end once one shortens the sequence by less than this share.
MIN_COUNT, MIN_GAIN = 16, 0.03


class Grammar(NamedTuple):
    """``rules[i]`` is the pair that symbol ``FIRST_SYMBOL + i`` stands for, ``lengths[i]`` how many ids it expands to."""

    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def sizes(self) -> np.ndarray:
        """Length of each symbol left in the sequence."""
        own = np.ones(len(self.symbols), np.int64)
        new = self.symbols >= FIRST_SYMBOL
        own[new] = self.lengths[self.symbols[new] - FIRST_SYMBOL]
        return own

    def read(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``begin`` to ``end``; only the symbols that cover them are expanded."""
        edge = np.append(0, np.cumsum(self.sizes()))
        end = int(edge[-1]) if end is None else end
        first, last = int(np.searchsorted(edge, begin, "right")) - 1, int(np.searchsorted(edge, end))
        part, edge = self.symbols[first:last], edge[first:last + 1]
        # Every rule that occurs is expanded once; then all ids are copied to their places together.
        new = part >= FIRST_SYMBOL
        rule = part[new] - np.uint32(FIRST_SYMBOL)
        used = np.flatnonzero(np.bincount(rule, minlength=len(self.rules)))
        expanded = self.expand((used + FIRST_SYMBOL).astype(np.uint32))
        place = np.zeros(len(self.rules), np.int64)
        place[used] = np.cumsum(self.lengths[used]) - self.lengths[used]
        start = np.arange(len(expanded), len(expanded) + len(part))
        start[new] = place[rule]
        ids = np.concatenate([expanded, part])[np.repeat(start - edge[:-1], np.diff(edge)) + np.arange(edge[0], edge[-1])]
        return ids[begin - int(edge[0]):][:max(end - begin, 0)]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for, one after the other."""
        while (new := symbols >= FIRST_SYMBOL).any():
            longer = np.repeat(symbols, 1 + new)
            at = (np.arange(len(symbols)) + np.cumsum(new) - new)[new]
            longer[at], longer[at + 1] = self.rules[symbols[new] - FIRST_SYMBOL].T
            symbols = longer
        return symbols


def slots(pairs: np.ndarray) -> np.ndarray:
    """20 bits of hash for each pair."""
    return pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)


def compress(ids: np.ndarray) -> Grammar:
    """Replace pairs of neighbours that occur ``MIN_COUNT`` times or more by new symbols, until that gains little."""
    sequence = ids.astype(np.uint32)
    rules, lengths, count = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.int64), 0
    while len(sequence) > 1:
        pairs = sequence[:-1].astype(np.uint64) << np.uint64(32) | sequence[1:]
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        often = np.diff(np.append(first, len(ordered))) >= MIN_COUNT
        chosen = ordered[first[often]]
        if not len(chosen):
            break
        # Looked up by hash; of two pairs in one slot, the other waits for the next round.
        slot = np.zeros(1 << 20, np.int32)
        slot[slots(chosen)] = np.arange(len(chosen))
        which = slot[slots(pairs)]
        at = np.flatnonzero(chosen[which] == pairs)
        # Of neighbouring places only every second one can be replaced.
        run = np.flatnonzero(np.append(True, np.diff(at) > 1))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        replaced = np.bincount(which[at], minlength=len(chosen)) > 0
        used, symbol = np.flatnonzero(replaced), (np.cumsum(replaced) - 1)[which[at]]
        new = np.column_stack([chosen[used] >> np.uint64(32), chosen[used] & np.uint64(0xFFFFFFFF)]).astype(np.uint32)
        parts = np.where(new >= FIRST_SYMBOL, np.append(lengths, 0)[np.where(new >= FIRST_SYMBOL, new - np.uint32(FIRST_SYMBOL), 0)], 1)
        rules.append(new)
        lengths = np.append(lengths, parts.sum(1))
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence[at] = FIRST_SYMBOL + count + symbol
        count += len(new)
        before, sequence = len(sequence), sequence[keep]
        if before - len(sequence) < MIN_GAIN * before:
            break
    return Grammar(np.concatenate(rules), lengths, sequence)


class WordEncoder(dict):
    """Ids of texts by a tokenizer that never joins text across a space; as a dict, it holds the ids of recent words."""

    def __init__(self, tokenizer: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer, self.max_words = Tokenizer.from_str(tokenizer), max_words
        self.tokenizer.encode_special_tokens = True
        # Words of small Latin letters have nothing to normalise or split, so many of them are encoded as one text.
        parts = json.loads(tokenizer)
        by_word = {"type": "Sequence", "pretokenizers": [{"type": "CharDelimiterSplit", "delimiter": " "}, parts["pre_tokenizer"]["pretokenizers"][-1]]}
        self.plain = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": by_word, "added_tokens": []}))
        vocabulary, suffix = self.plain.get_vocab(), parts["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def add(self, words: list[str]) -> None:
        """Remember the ids of each word, found one by one."""
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self[word] = array("I", found.ids).tobytes()

    def add_plain(self, words: list[str]) -> None:
        """Remember the ids of words of small Latin letters."""
        parts = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for part, found in zip(parts, self.plain.encode_batch_fast([" ".join(part) for part in parts], add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            # No word has more than one such id, its last one; a word without any leaves the others' places open.
            if len(ends) == len(part):
                data = ids.tobytes()
                self.update(zip(part, [data[first:last] for first, last in pairwise([0, *ends])]))
            else:
                self.add(part)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one sequence, with an end id after each text, and the number of ids of each text."""
        return next(self.encode_parts(texts, [0, len(texts)]))

    def encode_parts(self, texts: pa.Array, cuts: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``encode`` gives for the texts between each two of the ``cuts``; a word of several parts is looked up once."""
        # The tokenizer splits between a letter or digit and a sign anyway, except an apostrophe; a space there leaves fewer different words.
        texts = texts.fill_null("").cast(pa.large_string())
        spaced = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), r"([\p{L}\p{N}])([!-&(-/:-@\[-`{-~])", r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        # Case makes no difference to the tokenizer; words with other letters are left to it.
        lower = pc.if_else(pc.string_is_ascii(words.dictionary), pc.ascii_lower(words.dictionary), words.dictionary).dictionary_encode()
        distinct, which = lower.dictionary.to_pylist(), lower.indices.to_numpy()[words.indices.to_numpy()]
        bounds = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64))
        del spaced, split, words, lower
        if len(self) > self.max_words:
            self.clear()
        new = {word for word in distinct if word not in self}
        plain = {word for word in new if word.isalpha() and (word.isascii() or word.islower() and max(word) < LATIN_END)}
        self.add_plain(list(plain))
        self.add(list(new - plain))
        found = [self[word] for word in distinct]
        ids, size = np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)) // 4
        begin = np.cumsum(size) - size
        for first, last in pairwise(cuts):
            own = which[bounds[first]:bounds[last]]
            length = size[own]
            # Place of every id: where its word begins among the distinct ones, and how far into the word it is.
            edge = np.append(0, np.cumsum(length))
            place = np.repeat(begin[own] - edge[:-1], length) + np.arange(edge[-1])
            ends = edge[bounds[first + 1:last + 1] - bounds[first]]
            yield np.insert(ids[place], ends, END_ID), np.diff(ends, prepend=0) + 1


@lru_cache(2)
def encoder(tokenizer: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(tokenizer)


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def write_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode the texts, each with an end id, in ascending doc_id order and write the shards to the new folder ``path``.

    A null text is empty and leaves its end id. Rows without a doc_id have no
    place in the order and are left out; rows that share one are all kept.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for rows in (batch.slice(own.start, own.stop - own.start) for batch in batches for own in row_slices(batch["text"], LOOKUP_BYTES)):
            cuts = [own.start for own in row_slices(rows["text"], SHARD_BYTES)] + [rows.num_rows]
            for (first, last), (ids, sizes) in zip(pairwise(cuts), encoder(shared.value).encode_parts(rows["text"], cuts)):
                grammar = compress(ids)
                values = {"docs": rows["doc_id"][first:last].to_numpy().astype(np.int64), "sizes": sizes, "rules": grammar.rules.ravel(),
                          "lengths": grammar.lengths, "symbols": grammar.symbols}
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()), "tokens": pa.array([len(ids)], pa.int64()),
                    **{name: pa.array([pack(own)], pa.binary()) for name, own in values.items()}})
                before += len(ids)

    (docs.repartitionByRange(max(1, size // TEXT_BYTES_PER_TASK), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part int, before long, tokens long, docs binary, sizes binary, rules binary, lengths binary, symbols binary")
     .write.option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the shards of ``path``.

    ``start`` is the number of ids before the document; the checksum is over
    its decoded ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # One number for each part of the writing job; a shard knows how many ids of its part come before it.
    totals = sorted(shards.groupBy("part").agg(F.sum("tokens").alias("tokens")).collect())
    begin = dict(zip((row["part"] for row in totals), np.append(0, np.cumsum([row["tokens"] for row in totals])).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = Grammar(unpack(value["rules"], np.uint32).reshape(-1, 2), unpack(value["lengths"], np.int64), unpack(value["symbols"], np.uint32)).read()
                sizes = unpack(value["sizes"], np.int64)
                edge = np.append(0, np.cumsum(sizes))
                data = memoryview(ids.astype("<u4").tobytes())
                yield pa.record_batch({
                    "doc_id": pa.array(unpack(value["docs"], np.int64)), "start": pa.array(edge[:-1] + begin[value["part"]] + value["before"]),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(edge.tolist(), edge[1:].tolist())], pa.int64())})

    return shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents' tokens as shards to a new folder for job state, and list what the shards hold."""
    path = fresh_work_dir(spark, "token_shards")
    write_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), read_tokenizer(), path)
    return read_shards(spark, path)
