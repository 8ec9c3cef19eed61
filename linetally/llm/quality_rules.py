"""Quality rules over whole texts, in Spark's own expressions.

Every document gets the counts the rules are stated in. A document that passes
the two base rules runs through a cascade of further rules that stops at the
first one that rejects it. The order is found on a sample: each rule's cost and
what it rejects of the documents left to it decide, most rejection per cost
first. The order changes what is computed, never the verdict.
"""

from __future__ import annotations

import time
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: About so many documents are used to order the rules.
SAMPLE_DOCUMENTS = 1000
#: A rule is timed in so many jobs that judge each sampled document so many times; less than the last figure can't be told from nothing.
TIMED_RUNS, REPEATS, LEAST_SECONDS = 3, 20, 0.005


class Rule(NamedTuple):
    """``rejects`` is true for a bad document; it reads ``text``, ``words`` and the counts."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules against symbol noise, shouting, repeated lines, odd word lengths and texts without sentences."""
    upper = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    letters = F.length("text") - F.length(F.regexp_replace("text", r"\p{L}", ""))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words")),
        Rule("word length", ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
        Rule("repeated lines", F.col("n_dup_lines") * 10 > 3 * F.size(F.split("text", "\n"))),
        Rule("capitals", upper * 10 > 3 * F.col("word_chars")),
        Rule("letters", letters * 10 < 7 * F.col("word_chars")),
    ]


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id, text, words and the counts of each whole text.

    ``n_repeat_words`` counts the words covered by 3-word windows that occur
    twice or more in the text. Windows are sorted by hash and position, so
    equal ones are neighbours; a neighbour counts if its three words are the
    same. Work per text follows n log n. A null text has no words and no
    lines, and every row gives one row.
    """
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words).withColumn("lines", lines)
    # The low bits of a key hold the window's position, as many bits as the text needs.
    found = found.withColumn("bits", F.length(F.bin(F.size("words").cast("long"))))
    window = lambda i: F.call_function("shiftleft", F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)), F.col("bits")).bitwiseOR(i.cast("long"))
    at = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    found = found.withColumn("keys", F.sort_array(F.transform(at, window)))
    position = lambda key: (key - F.call_function("shiftleft", F.call_function("shiftright", key, F.col("bits")), F.col("bits"))).cast("int")

    def same(a: Column, b: Column) -> Column:
        equal = F.call_function("shiftright", a.bitwiseXOR(b), F.col("bits")) == 0
        for i in range(3):
            equal = equal & (F.get("words", position(a) + i) == F.get("words", position(b) + i))
        return equal

    near = lambda key, i: F.when(i > 0, same(key, F.get("keys", i - 1))).otherwise(False) | F.coalesce(same(key, F.get("keys", i + 1)), F.lit(False))
    found = found.withColumn("twice", F.sort_array(F.transform(F.filter("keys", near), position)))
    cover = F.transform("twice", lambda p, i: F.least(F.coalesce(F.get("twice", i + 1) - p, F.lit(3)), F.lit(3)))
    return found.select(
        "doc_id", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(cover, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_seconds(sample: DataFrame, rules: list[Rule]) -> list[float]:
    """Running time of each rule on ``sample``, less that of a condition that costs nothing.

    Every row is judged many times in a job, so that the work outweighs the
    start of the job, and the median of several jobs counts.
    """
    many = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def run(condition: Column) -> float:
        began = time.perf_counter()
        many.agg(F.count_if(condition)).first()
        return time.perf_counter() - began

    nothing = F.col("n_words") < 0
    run(nothing)  # starts the workers and reads the sample
    idle, *own = (median(run(condition) for _ in range(TIMED_RUNS)) for condition in (nothing, *(rule.rejects for rule in rules)))
    return [max(seconds - idle, LEAST_SECONDS) for seconds in own]


def order_rules(sample: DataFrame, rules: list[Rule], seconds: list[float] | None = None) -> list[Rule]:
    """The rules in the order to apply them: next is always the one that rejects most per second of those rows that the earlier ones let through.

    ``seconds`` are the rules' costs, by default measured on ``sample``.
    """
    seconds = seconds or rule_seconds(sample, rules)
    # One row for each combination of rules that reject the same document.
    verdicts = sample.groupBy(*[F.coalesce(rule.rejects, F.lit(False)).alias(f"rule {i}") for i, rule in enumerate(rules)]).agg(F.count(F.lit(1))).collect()
    order, left = [], list(range(len(rules)))
    while left:
        best = max(left, key=lambda i: (sum(row[-1] for row in verdicts if row[i]) / seconds[i], -seconds[i]))
        order.append(rules[best])
        left.remove(best)
        verdicts = [row for row in verdicts if not row[best]]
    return order


def judge(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``base_failed``, ``kept`` and ``rejected_by``, the first rule in the given order that rejects the row."""
    cascade = F.when(base_failed(), F.lit("base"))
    for rule in rules:
        cascade = cascade.when(rule.rejects, F.lit(rule.name))
    return (counts.withColumn("base_failed", base_failed()).withColumn("rejected_by", cascade)
            .withColumn("kept", F.col("rejected_by").isNull()))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document under the default rules."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    share = SAMPLE_DOCUMENTS / max(docs.count(), 1)
    checkpoint_root(spark)
    # Filtered after the checkpoint: a filter moved below the counts would work them out once more per use.
    sample = document_counts(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))).checkpoint().where(~base_failed())
    judged = judge(document_counts(docs), order_rules(sample, default_rules()))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
