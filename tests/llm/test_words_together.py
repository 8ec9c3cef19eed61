"""Tokenizers get many words in one text, and the ids are those of each word by itself. All words are made up for the test."""

import pyarrow as pa

from linetally.llm import token_alignment, token_shards


class Counted:
    """A tokenizer that notes how many texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_aligned_words_are_encoded_together():
    own = token_alignment.Aligner(token_alignment.read_tokenizer(), token_alignment.read_model())
    odd = [" a", "\n\n  b", " it's", "  ", " é ", " <|endoftext|>", " x's\t", "\n", " 'll", " 12.5", " \U0001F600", " last"]
    words = [word.encode() for word in [*odd, *(f" wo{i}rd" for i in range(500))]]
    want = [own.tokenizer.encode(word.decode(), add_special_tokens=False).ids for word in words]
    own.tokenizer = Counted(own.tokenizer)
    ids, size = own.encode(words)
    assert (ids.tolist(), size.tolist()) == ([i for one in want for i in one], [len(one) for one in want])
    assert own.tokenizer.texts < 20


def test_plain_words_are_encoded_together():
    own = token_shards.WordEncoder(token_shards.read_tokenizer())
    letters = "abcdefghij"
    texts = [" ".join(f"{a}{b}{c}é" for b in letters for c in letters) + f" It's {a}≠b H̱ x%y <|endoftext|>.Z!! don't\n" for a in letters]
    want = [[*own.tokenizer.encode(text, add_special_tokens=False).ids, token_shards.END_ID] for text in texts]
    own.tokenizer, own.plain = Counted(own.tokenizer), Counted(own.plain)
    parts = list(own.encode_parts(pa.array(texts), [0, 3, 10]))
    assert [i for ids, _ in parts for i in ids.tolist()] == [i for one in want for i in one]
    assert [n for _, size in parts for n in size.tolist()] == list(map(len, want))
    assert own.tokenizer.texts + own.plain.texts < 60
