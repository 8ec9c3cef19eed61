"""From raw documents to training tokens: filter, remove repeats, remove benchmark leaks, encode.

Each stage takes the rows its predecessor kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import byte_bpe, decontamination, jaccard_join, line_dedup, quality_classifier
from linetally.llm.line_dedup import quoted
from linetally.session import fresh_work_dir


def same_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with the columns of ``docs``, whatever these are called."""
    return rows.select([quoted(name) for name in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have; a document that loses all its text goes."""
    left = line_dedup.drop_repeated_lines(docs)
    n_removed = F.col(quoted(left.columns[-1]))
    left = left.where((n_removed == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return same_columns(left.withColumn("n_chars", F.length("text").cast("long")), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = jaccard_join.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").transform(same_columns, docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").transform(same_columns, docs)


def token_digests(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokens of what is left, checked by decoding them again."""
    return byte_bpe.token_digests(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("byte-level BPE", token_digests),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the folder for job state and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
