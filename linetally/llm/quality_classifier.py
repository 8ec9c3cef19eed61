"""Quality scores from compression: text is good if a dictionary of good text packs it better.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad. Each text is cut into pieces of ``PIECE`` bytes, every piece
is packed with both, and the difference of the two sizes over their sum is
turned into a probability by a logistic curve fitted on labelled rows that the
dictionaries have not seen.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE = 1000
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
#: Training uses at most so many documents of each label, and of each at most so many evenly spaced pieces.
MAX_DOCUMENTS = 4000
MAX_PIECES = 8
#: Texts from this score on are kept.
THRESHOLD = 0.3
#: One fold of the labels in so many is held out from training.
FOLDS = 5


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples end to end where they are too few to train on."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    if len(samples) >= 50 and size >= 1024:
        try:
            return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
        except zstandard.ZstdError:  # samples that share nothing
            pass
    return b"".join(samples)[:DICTIONARY_BYTES]


@lru_cache(4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if shared:
        shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)


def size_difference(parts: list[bytes], good: bytes, bad: bytes) -> float:
    """From -1 to 1: how much smaller the pieces get with the good dictionary; 0 for no text."""
    by_good = sum(len(compressor(good).compress(part)) for part in parts)
    by_bad = sum(len(compressor(bad).compress(part)) for part in parts)
    return (by_bad - by_good) / max(by_bad + by_good, 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a slight pull of the slope to zero."""
    design = np.column_stack([x, np.ones_like(x)])
    weights, pull = np.zeros(2), np.diag([1e-4, 1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + pull
        weights += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - pull @ weights), -20, 20)
    return float(weights[0]), float(weights[1])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on documents whose ``labels.quality`` is 1 (good) or 0 (bad).

    At most ``MAX_DOCUMENTS`` of each label are read into the driver, those
    with the lowest hash of doc_id. Rows without a label or text are left out.
    Where one label has no rows, every text scores the share of good rows.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    good, bad = share.get(1, 0), share.get(0, 0)
    prior = float(np.log((good + 1) / (bad + 1)))
    if not good or not bad:
        return QualityModel(b"", b"", 0.0, prior)
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_DOCUMENTS) for q in (0, 1)]
    count = F.ceil(F.octet_length("text") / PIECE)
    step = F.greatest(F.ceil(count / MAX_PIECES), F.lit(1))
    sample = (docs.select("doc_id", "text").where("length(text) > 0")
              .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .select("quality", "doc_id", F.transform(
                  F.sequence(F.lit(0), count - 1, step),
                  lambda i: F.substring(F.encode("text", "UTF-8"), (i * PIECE + 1).cast("int"), F.lit(PIECE))).alias("pieces")))
    rows = sorted(sample.collect(), key=lambda row: (row["doc_id"], row["pieces"]))
    # Every fourth document is kept from the dictionaries, for the curve.
    trained = {q: train_dictionary([bytes(p) for i, row in enumerate(rows) if i % 4 and row["quality"] == q for p in row["pieces"]]) for q in (0, 1)}
    held = rows[::4]
    x = np.array([size_difference([bytes(p) for p in row["pieces"]], trained[1], trained[0]) for row in held])
    y = np.array([row["quality"] for row in held], float)
    slope, intercept = fit_logistic(x, y) if 0 < y.sum() < len(y) else (20.0, 0.0)
    # The sample has its own share of good rows; move the curve to that of all labels.
    drawn = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    return QualityModel(trained[1], trained[0], slope, intercept + prior - drawn)


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that the whole text is good.

    A null or empty text has no evidence and gets the value of the curve at no
    difference.
    """
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        good, bad, slope, intercept = shared.value
        x = np.array([size_difference(pieces((text.as_py() or "").encode()), good, bad) for text in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30))))

    return score(text)


def document_quality(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD, folds: int = FOLDS) -> DataFrame:
    """Quality of every document; labels of one fold in ``folds`` are held out from training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    score = quality_score(spark, fit_quality(docs, labels.where(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, as they are."""
    return docs.where(quality_score(docs.sparkSession, fit_quality(docs, labels), F.col("text")) >= threshold)
