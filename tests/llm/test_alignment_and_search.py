"""Pieces, aligned tokens and ranked search against the libraries and plain loops."""

import hashlib
import math
import os
import re
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linetally.llm import marked_words, ranked_search, sentence_pieces, token_alignment
from tests.llm.rows import copies, lowered, odd_texts, table

# Invented texts with odd spaces, the marker of the pieces, and strings that look like special tokens.
SPACED = [" ", "  a b  ", "\n", "a\n\n b\n", "x\t y", "▁ a▁", "a　 b  c  d", " \n\t ", "日本 語", "<s> </s> <0x0A> <unk> <|endoftext|>", "a  \n  b \n", "\x00 a\x1c b"]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_texts() + SPACED + copies()).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return dict(sorted((row["doc_id"], row["text"]) for row in docs.select("doc_id", "text").collect()))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_proto=sentence_pieces.read_model())


def test_pieces_equal_the_library(docs, texts, pieces):
    model = sentence_pieces.read_model()
    found = {row["doc_id"]: row for row in sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, model), model).collect()}
    assert len(found) == len(texts)
    for doc, text in texts.items():
        ids = pieces.encode(text or "")
        assert (found[doc]["ids"], found[doc]["text"]) == (ids, pieces.decode(ids))


def test_ids_that_no_text_gives(pieces):
    lists = [[0], [1, 2], [130, 300], [35], [235, 131], [2, 300, 35], [], None]
    assert sentence_pieces.PieceModel(sentence_pieces.read_model()).decode(pa.array(lists)).to_pylist() == [pieces.decode(own or []) for own in lists]


def test_forgotten_words_are_worked_out_again(monkeypatch, texts, pieces):
    monkeypatch.setattr(marked_words, "MEMORY_BYTES", 50)
    model = sentence_pieces.PieceModel(sentence_pieces.read_model())
    for text in texts.values():
        assert model.encode(pa.array([text, text], pa.string())).to_pylist() == [pieces.encode(text or "")] * 2


def spans(sizes):
    """(begin, end) of parts of the given sizes laid end to end."""
    ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends))


def aligned(text, tokenizer, pieces, value):
    """Ids of both sides with the bytes they cover, or none."""
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    as_bytes = [[bytes(value[c] for c in tokenizer.id_to_token(i)) for i in a],
                [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]]
    if not text or any(b"".join(own) != (" " + text).encode() for own in as_bytes):
        return [], []
    return [list(zip(ids, spans(list(map(len, own))))) for ids, own in zip((a, b), as_bytes)]


@pytest.mark.parametrize("block_bytes", [token_alignment.BLOCK_BYTES, 5000])
def test_aligned_tokens(docs, texts, pieces, block_bytes):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    value = token_alignment.byte_values()
    # A text of thousands of words takes the plain loop too long; its length is checked by the others.
    short = {doc: text if len(text or "") < 20_000 else None for doc, text in texts.items()}
    both = {doc: aligned(text or "", tokenizer, pieces, value) for doc, text in short.items()}
    links = {doc: [(x, y) for x, (i, j) in a for y, (k, m) in b if i < m and k < j] for doc, (a, b) in both.items()}
    count = Counter(pair for own in links.values() for pair in set(own))
    best = {x: max(n for (y, _), n in count.items() if y == x) for x, _ in count}
    rows = docs.sparkSession.createDataFrame([(doc, text, "x") for doc, text in short.items()], "doc_id long, text string, a string")
    found = {row["doc_id"]: row for row in token_alignment.align_tokens(rows, token_alignment.read_tokenizer(), sentence_pieces.read_model(), block_bytes).collect()}
    assert len(found) == len(texts)
    for doc, (a, b) in both.items():
        cuts = sorted({j for _, (_, j) in a} & {j for _, (_, j) in b})
        groups = [[[str(x) for x, (i, j) in side if low <= i and j <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        row = found[doc]
        assert row["groups"] == ";".join("|".join(map(",".join, group)) for group in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(groups), len(links[doc]))
        assert row["count_sum"] == sum(count[pair] for pair in links[doc])
        assert row["n_best"] == sum(count[x, y] == best[x] for x, y in links[doc])


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))


def best_documents(texts, items, k):
    held = {doc: Counter(terms(text)) for doc, text in texts.items()}
    size = {doc: sum(own.values()) for doc, own in held.items()}
    n_docs, n_all = sum(map(bool, held.values())), sum(size.values())
    holding = Counter(term for own in held.values() for term in own)
    found = []
    for item, searched in items.items():
        scores = []
        for doc, own in held.items():
            damping = 100 - 90 + 90 * size[doc] * n_docs // n_all
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * damping))
                                for term in searched if term in own), doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(own for own in scores if own[0])[:k], 1)]
    return found


@pytest.mark.parametrize("bucket,search_bytes", [(ranked_search.BUCKET_DOCUMENTS, ranked_search.SEARCH_BYTES), (4, 200)])
def test_best_documents_of_each_item(spark, docs, texts, monkeypatch, bucket, search_bytes):
    monkeypatch.setattr(ranked_search, "BUCKET_DOCUMENTS", bucket)
    # Invented items: passages of the texts, one without terms, one that matches nothing, two rows of one item, a row without an id.
    rows = [(f"item{doc}", " ".join((text or "").split()[5:25])) for doc, text in texts.items() if doc % 4 == 0]
    rows += [("none", " - !"), ("null", None), ("nowhere", "zzzz"), ("both", "Stone river"), ("both", "river LADDER"), (None, "river")]
    items = {}
    for item, text in rows:
        if item:
            items[item] = items.get(item, set()) | set(terms(text))
    table_of_items = spark.createDataFrame([(item, text, 1) for item, text in rows], "item_id string, text string, score int")
    found = ranked_search.rank_documents(docs, table_of_items, 3, search_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(best_documents(texts, items, 3))


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "river")], "item_id string, text string")
    model = sentence_pieces.read_model()
    for result in (sentence_pieces.decode_ids(sentence_pieces.encode_texts(none, model), model), ranked_search.rank_documents(none, items),
                   token_alignment.align_tokens(none, token_alignment.read_tokenizer(), model), ranked_search.rank_documents(docs, items.limit(0))):
        assert result.count() == 0


def test_digests_of_documents(spark, tmp_path, pieces):
    rows = spark.createDataFrame([(1, "ab c"), (2, None)], "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = {row["doc_id"]: row for row in sentence_pieces.document_pieces(spark, str(tmp_path)).collect()}
    for doc, text in (1, "ab c"), (2, ""):
        ids = pieces.encode(text)
        assert found[doc][1:] == (len(ids), *(hashlib.sha256(own.encode()).hexdigest() for own in (",".join(map(str, ids)), text)))
    found = {row["doc_id"]: row for row in token_alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert len(found[1]["groups_sha256"]) == 64
    assert found[2][1:] == (0, 0, 0, 0, 0, 0, "")
