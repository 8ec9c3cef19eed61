"""Rows made up for the tests of the text operators, odd ones included."""

import random
import re

WORDS = "the of and to in is river Stone green ladder orbit maple cannot über naïve 漢字 42 x-ray (note) end. quick,".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, n, vocabulary=500):
    """``n`` invented words; a larger vocabulary repeats fewer of them."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < 0.3 else f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_texts():
    """Null, empty and blank texts, odd spaces, a very long text, a text of one word over and over."""
    return [None, "", " \n\t ", "one", "a b c d", "A B c d e", "a b c d e", "tab\tand\x0bfeed\x0c\r\nend ", " no break \x1c x",
            prose(99, 30_000), "again " * 300, prose(1, 60) + "\n" + prose(1, 60)]


def copies():
    """Texts with exact copies, near copies and shared passages."""
    found = []
    for i in range(12):
        text = prose(i, 120)
        changed = text.split(" ")
        changed[60] = "changed"
        found += [text, text, " ".join(changed), prose(i + 50, 40) + "\n" + " ".join(text.split(" ")[20:50]) + "\n" + prose(i + 80, 30)]
    return found


def table(spark, texts, first=0, **more):
    """Documents with clashing extra columns; ids descend so that order is not given by position."""
    rows = [(first + len(texts) - i, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, block long")
