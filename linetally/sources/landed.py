"""Landed line tables and plain line/delimited scans.

A landed table holds the raw lines of landed files, one row per line:
``file``, ``offset`` (byte offset of the line in its file), ``line`` and, for
files that arrive over time, ``landed_at``.  ``(file, offset)`` names a line.
Nothing is parsed or trimmed on landing; the jobs in :mod:`linetally.plans`
do all interpretation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.functions.fields import fields

# Landed tables and the columns each one carries.
COMMENT_DUMPS = "comment_dumps"
SQUAD_FILES = "squad_files"
CHAMPION_FILES = "champion_files"
TAG_FILES = "tag_files"

LANDED_SCHEMAS = {
    COMMENT_DUMPS: "file string, offset bigint, line string, landed_at timestamp",
    SQUAD_FILES: "file string, offset bigint, line string",
    CHAMPION_FILES: "file string, offset bigint, line string",
    TAG_FILES: "file string, offset bigint, line string, landed_at timestamp",
}


def landed_path(source_dir: str, table: str) -> str:
    """Path of a landed table stored as Parquet under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, source_dir: str, table: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Read a landed line table, keeping only ``columns`` so the scan prunes the rest.

    The table's schema is declared rather than inferred, so planning reads
    no file footers however many files the table holds.
    """
    df = spark.read.schema(LANDED_SCHEMAS[table]).parquet(landed_path(source_dir, table))
    if columns is not None:
        df = df.select(*columns)
    return df


def landed_stream(spark: SparkSession, source_dir: str, table: str,
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream: every new Parquet file is new lines.

    A micro-batch is bounded by files or by bytes, not by both.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS[table])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The table may be one Parquet file or a folder of them.  A one-choice
    # glob names exactly that path and lets the file source accept a file.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{table}.parquet}}")


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files or folders of them, one row per line in the column ``line``, blank lines included.

    Only a line feed ends a line; a carriage return before it belongs to the line.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths if isinstance(paths, str) else list(paths))
    return text.select(F.col("value").alias("line"))


def scan_delimited(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
                   sep: str = ",", header: bool = False) -> DataFrame:
    """Read delimited text into declared string columns.

    Quotes mean nothing and surrounding white space is kept, so a field is
    exactly the text between two separators.  Empty fields read as NULL.
    Without ``header`` a header line is an ordinary row.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", str(header).lower())
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE")
            .csv(path if isinstance(path, str) else list(path)))


def lines_to_columns(lines: DataFrame, columns: Sequence[str], line_col: str = "line",
                     sep: str = ",") -> DataFrame:
    """Split each line at every ``sep`` into the given string columns.

    Field ``i`` fills column ``i``; missing and empty fields become NULL and
    fields past the last column are dropped.  This is how delimited lines
    already landed as rows become table rows without writing them out first.
    """
    parts = fields(line_col, sep)
    return lines.select(*[F.nullif(F.get(parts, i), F.lit("")).alias(c)
                          for i, c in enumerate(columns)])
