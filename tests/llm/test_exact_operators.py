"""Operators with an exact result against plain loops over the same rows."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm import byte_bpe, jaccard_join, language_model, line_dedup, quality_rules, substring_dedup, token_shards
from tests.llm.rows import copies, lowered, odd_texts, prose, table, words


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_texts() + copies()).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return dict(sorted((row["doc_id"], row["text"]) for row in docs.select("doc_id", "text").collect()))


def test_byte_bpe_equals_tiktoken_and_round_trips(docs, texts):
    ranks = byte_bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.ByteBPE(ranks).ranks, special_tokens={})
    tokens = byte_bpe.encode_texts(docs, ranks)
    assert {row["doc_id"]: row["ids"] for row in tokens.collect()} == {i: expected.encode_ordinary(t or "") for i, t in texts.items()}
    assert {row["doc_id"]: bytes(row["data"]) for row in byte_bpe.decode_ids(tokens, ranks).collect()} == {i: (t or "").encode() for i, t in texts.items()}
    for row in byte_bpe.token_digests(docs, ranks).collect():
        ids = expected.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_very_long_piece_merges_like_tiktoken():
    bpe = byte_bpe.ByteBPE(byte_bpe.read_ranks())
    piece = "a" * 5000 + "then" * 5000
    assert bpe.encode(pa.array([piece]))[0].as_py() == tiktoken.Encoding("test", pat_str=r"\p{L}+", mergeable_ranks=bpe.ranks, special_tokens={}).encode_ordinary(piece)


def test_token_shards_hold_every_document_in_order(spark, docs, texts, tmp_path):
    token_shards.write_shards(docs, token_shards.read_tokenizer(), str(tmp_path / "shards"))
    found = {row["doc_id"]: row for row in token_shards.read_shards(spark, str(tmp_path / "shards")).collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER_FILE))
    library.encode_special_tokens = True
    start = 0
    for doc, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_shards.END_ID]
        assert (found[doc]["start"], found[doc]["n_tokens"]) == (start, len(ids))
        assert found[doc]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(found) == len(texts)


def test_grammar_reads_any_range():
    rng = np.random.default_rng(0)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 40), 60), rng.integers(0, 9, 3000), np.full(999, 7)]).astype(np.uint32)
    grammar = token_shards.compress(ids)
    assert len(grammar.symbols) < len(ids) / 3
    assert (grammar.read() == ids).all()
    for begin, end in rng.integers(0, len(ids) + 1, (200, 2)):
        assert (grammar.read(min(begin, end), max(begin, end)) == ids[min(begin, end):max(begin, end)]).all()


def test_passages_of_earlier_documents_are_marked(docs, texts):
    found = {row["doc_id"]: row["removed"] for row in substring_dedup.repeated_windows(docs).collect()}
    seen = {}
    for doc, text in texts.items():
        own = words(text)
        covered = set()
        for i in range(len(own) - 12):
            if seen.setdefault(tuple(own[i:i + 13]), doc) < doc:
                covered |= set(range(i, i + 13))
        assert {i for span in found[doc] for i in range(span["begin"], span["end"])} == covered
    assert any(found.values())


@pytest.mark.parametrize("block_bytes", [line_dedup.BLOCK_BYTES, 5000])
def test_repeated_lines_go(docs, texts, block_bytes):
    result = line_dedup.drop_repeated_lines(docs, block_bytes=block_bytes)
    assert result.columns == ["doc_id", "text", "score", "block", "n_lines", "n_removed"]
    found = {row["doc_id"]: row for row in result.collect()}

    def near(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    earlier = []
    for doc, text in texts.items():
        left = []
        for line in (text or "").split("\n"):
            own = words(line)
            if len(own) >= line_dedup.MIN_WORDS:
                repeated = any(near(own, other) for other in earlier if len(other) >= line_dedup.MIN_WORDS)
            else:
                repeated = bool(own) and own in earlier
            earlier.append(own)
            if not repeated:
                left.append(line)
        assert found[doc]["text"] == "\n".join(left)
    assert sum(row["n_removed"] for row in found.values()) > 12


def test_blocks_of_lines_leave_room_for_their_hashes(docs, monkeypatch):
    """A worker needs about 32 bytes for each byte of a block."""
    sizes, deal = [], line_dedup.deal
    monkeypatch.setattr(line_dedup, "deal", lambda *columns, block_bytes: sizes.append(block_bytes) or deal(*columns, block_bytes=block_bytes))
    line_dedup.drop_repeated_lines(docs)
    assert 32 * max(sizes) <= 128 << 20


def test_word_added_or_left_out_is_a_repeated_line(spark):
    line = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(1, line), (2, "zero " + line), (3, line[4:]), (4, "zero two three four five six seven eight nine ten")], "doc_id long, text string")
    assert {row["doc_id"]: row["n_removed"] for row in line_dedup.drop_repeated_lines(docs).collect()} == {1: 0, 2: 1, 3: 1, 4: 0}


@pytest.mark.parametrize("block_bytes", [line_dedup.BLOCK_BYTES, 500])
def test_neighbours_of_one_line_in_any_block(spark, block_bytes):
    # The first and the third are two words apart, the second is one word from both.
    lines = [f"one{i} two{i} three{i} four five six seven eight" for i in range(100)]
    texts = [text for line in lines for text in (f"zero {line}", line, f"{line} nine")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row["doc_id"]: row["n_removed"] for row in line_dedup.drop_repeated_lines(docs, block_bytes=block_bytes).collect()} == {
        i: int(i % 3 > 0) for i in range(len(texts))}


def test_short_lines_go_if_repeated_word_for_word(spark):
    # Invented boilerplate; the second line has no spaces.
    texts = ["All rights reserved.\n版权所有未经许可不得转载本站内容\n\none two three four five six seven", "All  rights reserved.\n\nAll rights waived.",
             "版权所有未经许可不得转载本站内容\none two three four five six seven eight"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row["doc_id"]: row["text"] for row in line_dedup.drop_repeated_lines(docs).collect()} == {
        0: texts[0], 1: "\nAll rights waived.", 2: "one two three four five six seven eight"}


def test_counts_of_quality_rules(docs, texts):
    for row in quality_rules.judge(quality_rules.document_counts(docs), quality_rules.default_rules()).collect():
        text = texts[row["doc_id"]] or ""
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:]))
        lines = [line for line in text.split("\n") if words(line)]
        twice = len({j for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for j in range(i, i + 3)})
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), sum(text.count(c) for c in quality_rules.SYMBOLS), len(lines) - len(set(lines)), twice)
        assert row["base_failed"] == (len(own) < 50 or 2 * twice > len(own))
        assert not (row["base_failed"] and row["kept"])


def test_order_of_rules_does_not_change_the_verdict(docs):
    counts, rules = quality_rules.document_counts(docs), quality_rules.default_rules()
    verdicts = [{row["doc_id"]: row["kept"] for row in quality_rules.judge(counts, own).collect()}
                for own in (rules, rules[::-1], quality_rules.order_rules(counts, rules, [1.0] * len(rules)))]
    assert verdicts[0] == verdicts[1] == verdicts[2]


def shingles(text):
    own = words(lowered(text))
    return {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()


@pytest.mark.parametrize("task_shingles", [jaccard_join.TASK_SHINGLES, 300])
def test_near_duplicate_groups(docs, texts, monkeypatch, task_shingles):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task_shingles)
    sets = {doc: shingles(text) for doc, text in texts.items()}
    group = {doc: doc for doc in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if own == old else own for doc, own in group.items()}
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in jaccard_join.near_duplicates(docs).collect()}
    assert found == {doc: (len(sets[doc]), group[doc]) for doc in texts}


def test_verdicts_of_quality_rules(spark):
    # Invented documents, most of them bad in one way.
    good = "\n".join(prose(i, 12, 5000) for i in range(8)).translate(str.maketrans("0123456789", "abcdefghij"))
    own = good.split(" ")
    texts = [good, good.upper(), good + " #" * 12, " ".join(word[:1] for word in own), " ".join(word * 6 for word in own), "\n".join([good, *["the same line"] * 9]),
             " ".join(f"{i * i}" for i in range(80)), "short", "again " * 90, None, good.replace("w", "W"), good + "\n" * 40]
    docs = table(spark, texts)
    found = {row["doc_id"]: row["kept"] for row in quality_rules.judge(quality_rules.document_counts(docs), quality_rules.default_rules()).collect()}
    for row in docs.collect():
        text = row["text"] or ""
        own, lines = words(text), [line for line in text.split("\n") if words(line)]
        windows = Counter(zip(own, own[1:], own[2:]))
        again = {i + j for i, window in enumerate(zip(own, own[1:], own[2:])) if windows[window] > 1 for j in range(3)}
        chars = sum(map(len, own))
        bad = (len(own) < 50 or 2 * len(again) > len(own) or 10 * sum(c in quality_rules.SYMBOLS for c in text) > len(own)
               or not 2 * len(own) <= chars <= 15 * len(own) or 10 * (len(lines) - len(set(lines))) > 3 * len(text.split("\n"))
               or 10 * sum("A" <= c <= "Z" for c in text) > 3 * chars or 10 * sum(map(str.isalpha, text)) < 7 * chars)
        assert found[row["doc_id"]] == (not bad), text[:80]
    assert 0 < sum(found.values()) < len(texts)


def test_next_rule_is_judged_by_what_is_left(spark):
    sample = spark.range(1, 11).selectExpr("id", "id as n_words")
    most, same, other, never = (quality_rules.Rule(name, F.expr(rejects)) for name, rejects in
                                [("most", "id <= 6"), ("same", "id <= 5"), ("other", "id in (7, 8)"), ("never", "id > 99")])
    order = lambda *seconds: [rule.name for rule in quality_rules.order_rules(sample, [never, same, other, most], list(seconds))]
    assert order(1, 1, 1, 1) == ["most", "other", "never", "same"]
    assert order(1, 1, 1, 10) == ["same", "other", "most", "never"]
    assert {rule.name for rule in quality_rules.order_rules(sample, [most, never])} == {"most", "never"}


@pytest.mark.parametrize("order, block_bytes", [(2, 1 << 22), (3, 1 << 22), (3, 20_000), (4, 20_000)])
def test_language_model(docs, texts, order, block_bytes):
    found = {row["doc_id"]: row for row in language_model.score_texts(docs, F.col("doc_id") % 3 != 0, order, block_bytes).collect()}
    tokens = {doc: [*words(lowered(text)), None] for doc, text in texts.items()}

    def ngrams(own):
        """Every token with each of its contexts, the shortest first."""
        whole = (None,) * (order - 1) + tuple(own)
        return [[(whole[i - k:i], whole[i]) for k in range(1, order)] for i in range(order - 1, len(whole))]

    count, pairs, seen = Counter(), Counter(), Counter()
    for doc, own in tokens.items():
        if doc % 3:
            count.update(own)
            pairs.update(pair for levels in ngrams(own) for pair in levels)
    fan = Counter(context for context, _ in pairs)
    for (context, _), n in pairs.items():
        seen[context] += n
    total, distinct = sum(count.values()), len(count)
    for doc, own in tokens.items():
        row, alone, model = found[doc], 0.0, 0.0
        for word, levels in zip(own, ngrams(own)):
            p = (count[word] + 1) / (total + distinct + 1)
            alone += math.log10(p)
            for context, _ in levels:
                if seen[context]:
                    p = max(pairs[context, word] - 0.75, 0) / seen[context] + 0.75 * fan[context] / seen[context] * p
            model += math.log10(p)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(count[word] > 0 for word in own), total)
        assert row["base_score"] == pytest.approx(alone)
        # Each stored probability is rounded to a 32nd of a power of ten, up or down by half of it.
        assert abs(row["score"] - model) <= len(own) * (order - 1) / 64


def test_language_model_shuffles_texts_and_ngrams_once(spark):
    # Invented texts of which no word order comes twice, as it takes most room.
    scores = language_model.score_texts(table(spark, [prose(i, 2000, 20_000) for i in range(60)]), F.lit(True), block_bytes=100_000)
    assert len(scores.collect()) == 60
    plan = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") >= 2


def test_frequent_words_take_two_bytes():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for listed in (values[:200], values[:0]):
        words = language_model.FrequentWords(listed)
        places = words.places(values)
        assert places.dtype == np.uint16 and (places != language_model.FREQUENT).sum() == len(listed)
        assert (words.restore(places, values[len(listed):]) == values).all()


def test_numbers_in_compact_form():
    rng = np.random.default_rng(3)
    for top, size in ((1 << 63, 5000), (300, 2000), (1 << 20, 1), (5, 0), (1 << 40, 70)):
        values = np.sort(rng.integers(0, top, size, dtype=np.uint64))
        stored = language_model.EliasFano(np.concatenate(language_model.EliasFano.encode(values)), 0)
        assert (stored[np.arange(size)] == values).all()
        asked = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64), np.array([0, 1 << 63], np.uint64)])
        at, there = stored.find(asked)
        assert (there == np.isin(asked, values)).all()
        assert (at[there] == np.searchsorted(values, asked[there])).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for result in (byte_bpe.token_digests(docs, byte_bpe.read_ranks()), substring_dedup.repeated_windows(docs), line_dedup.drop_repeated_lines(docs),
                   quality_rules.document_counts(docs), jaccard_join.near_duplicates(docs), language_model.score_texts(docs, F.lit(True))):
        assert result.count() == 0
