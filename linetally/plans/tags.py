"""Tag lines: tokens, token counts and the most frequent tokens.

See :mod:`linetally.functions.tokens` for how a line splits into tokens and
what a token's normal form is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.times import utc_month
from linetally.functions.tokens import explode_tokens, line_tokens, normalize_token
from linetally.operators.aggregates import top_k, word_count
from linetally.sources.landed import TAG_FILES, read_landed
from linetally.sources.sinks import write_key_values

TOP_K = 100


def tag_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, line`` of every landed tag line."""
    return read_landed(spark, source_dir, TAG_FILES, ["file", "offset", "line"])


def tag_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, position, token``: one row per token occurrence."""
    return explode_tokens(tag_lines(spark, source_dir), "line", keep=["file", "offset"])


def tag_token_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """``token, n``: occurrences of each normalized token over all lines."""
    return word_count(tag_lines(spark, source_dir).select("line"), "line")


def write_tag_token_count(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write ``token<TAB>n`` lines ordered by token bytes; fails if ``path`` exists."""
    write_key_values(tag_token_count(spark, source_dir), path, "token", ["n"])


def tag_token_count_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """``month, token, n``: token occurrences per landing month (UTC) of the tag files."""
    lines = read_landed(spark, source_dir, TAG_FILES, ["line", "landed_at"])
    tokens = explode_tokens(lines.withColumn("month", utc_month("landed_at")), "line", keep=["month"])
    return tokens.groupBy("month", "token").agg(F.count(F.lit(1)).alias("n"))


def tag_token_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """``token, n, lines, files``: occurrences of each token and how many lines and files hold it.

    A line is one ``(file, offset)``; a token repeated within a line counts
    once in ``lines``.  Each line's tokens are sorted so that equal tokens sit
    together, and the first of each run is marked; this finds a line's
    distinct tokens without a shuffle per line.  Counts are then taken per
    (token, file), which aggregates map-side because a file holds many lines,
    and per token, so a token found on most lines still moves only partial
    counts.
    """
    lines = tag_lines(spark, source_dir)
    tokens = F.transform(line_tokens("line"), normalize_token)
    sorted_tokens = lines.select("file", F.array_sort(tokens).alias("s"))
    marks = F.transform("s", lambda x, i: F.struct(
        x.alias("token"), ((i == 0) | (x != F.get(F.col("s"), i - 1))).alias("first")))
    marked = sorted_tokens.select("file", F.explode(marks).alias("t"))
    per_file = marked.groupBy(F.col("t.token").alias("token"), "file").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("t.first")).alias("l"))
    return per_file.groupBy("token").agg(F.sum("c").cast("long").alias("n"),
                                         F.sum("l").cast("long").alias("lines"),
                                         F.count(F.lit(1)).cast("long").alias("files"))


def tag_token_top_k(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, token, n``: the k most frequent tokens, ties broken by token bytes."""
    return top_k(tag_token_count(spark, source_dir), k, [F.col("n").desc(), F.col("token").asc()])


# DuckDB statements of the same results over a view named tag_files.  DuckDB
# upper-cases with simple mappings, so the characters whose full upper case
# is longer are replaced first.
_TOKENS_SQL = """
SELECT file, "offset", CAST(pos - 1 AS INTEGER) AS position,
       regexp_replace(upper(replace(replace(replace(replace(replace(replace(replace(raw,
           'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬀ', 'FF'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬆ', 'ST')),
           '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS token
FROM (SELECT file, "offset", toks, generate_subscripts(toks, 1) AS pos, unnest(toks) AS raw
      FROM (SELECT file, "offset",
                   CASE WHEN regexp_full_match(line, ',+') THEN CAST([] AS VARCHAR[])
                        ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
            FROM tag_files))
"""

TAG_TOKENS_SQL = _TOKENS_SQL

TAG_TOKEN_COUNT_SQL = f"""
SELECT token, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY token
"""

TAG_TOKEN_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM ({TAG_TOKEN_COUNT_SQL})
ORDER BY n DESC, token LIMIT {TOP_K}
"""

TAG_TOKEN_COUNT_PER_MONTH_SQL = f"""
SELECT strftime(date_trunc('month', t.landed_at), '%Y-%m') AS month, k.token, count(*) AS n
FROM ({_TOKENS_SQL}) k JOIN tag_files t ON k.file = t.file AND k."offset" = t."offset"
GROUP BY 1, 2
"""

TAG_TOKEN_LINE_COUNT_SQL = f"""
SELECT token, count(*) AS n, count(DISTINCT (file, "offset")) AS lines, count(DISTINCT file) AS files
FROM ({_TOKENS_SQL}) GROUP BY token
"""
