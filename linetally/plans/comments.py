"""The comment XML dump: typed comments, quarantine, and per-user and per-post activity.

A *comment row* is a dump line that is exactly one well-formed XML element
named ``row``.  Attribute values are entity-decoded and trimmed; keys stay
text, so ``07`` and ``7`` are different users.  ``CreationDate`` is a time
only when it is exactly ``yyyy-MM-ddTHH:mm:ss.SSS`` and a valid UTC time.
Re-exported copies of a row are separate lines and count each time, except
in :func:`user_activity_dedup`, which counts each comment ``Id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.times import format_summary, parse_timestamp, utc_month
from linetally.functions.xmlrows import is_plain_row, is_structure, parse_xml_rows, scan_xml_rows
from linetally.operators.aggregates import min_max_count, top_k
from linetally.sources.landed import COMMENT_DUMPS, read_landed
from linetally.sources.sinks import write_lines

# Attributes of a comment row, in the order the typed table lists them.
COMMENT_ATTRIBUTES = ["Id", "PostId", "Score", "Text", "CreationDate", "UserId",
                      "UserDisplayName", "ContentLicense"]
# The same in the order in which a dump writes them.
DUMP_ATTRIBUTES = ["Id", "PostId", "Score", "Text", "CreationDate", "UserDisplayName", "UserId", "ContentLicense"]

TOP_K = 100


def comment_lines(spark: SparkSession, source_dir: str, with_landed: bool = False) -> DataFrame:
    """``file, offset, line[, landed_at]`` of every dump line."""
    cols = ["file", "offset", "line"] + (["landed_at"] if with_landed else [])
    return read_landed(spark, source_dir, COMMENT_DUMPS, cols)


def rows_from_lines(lines: DataFrame, attributes: list[str], keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """``keep…, attributes…`` for every comment row; absent attributes are NULL, empty ones ''."""
    return scan_xml_rows(lines, attributes, "line", keep)


def _nonempty(col: str):
    return F.nullif(F.col(col), F.lit(""))


def typed_comments(lines: DataFrame) -> DataFrame:
    """The typed comment table of a set of dump lines (see :func:`comment_dump_to_table`)."""
    return _typed(rows_from_lines(lines, COMMENT_ATTRIBUTES))


def parse_comment_lines(lines: DataFrame) -> DataFrame:
    """``file, offset, line, is_row, structure, attributes…``: every dump line parsed once.

    One parse serves both the typed table (:func:`typed_from_parsed`) and the
    quarantine (:func:`rejected_from_parsed`).
    """
    parsed = parse_xml_rows(lines, COMMENT_ATTRIBUTES, "line", ("file", "offset", "line"))
    return parsed.withColumn("structure", is_structure("line"))


def typed_from_parsed(parsed: DataFrame) -> DataFrame:
    """The typed comment rows of :func:`parse_comment_lines` output."""
    return _typed(parsed.where(F.col("is_row")))


def rejected_from_parsed(parsed: DataFrame) -> DataFrame:
    """The quarantined lines of :func:`parse_comment_lines` output."""
    return parsed.where(~F.col("is_row") & ~F.col("structure")).select("file", "offset", "line")


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file", "offset",
        _nonempty("Id").try_cast("bigint").alias("comment_id"),
        _nonempty("PostId").try_cast("bigint").alias("post_id"),
        _nonempty("Score").try_cast("int").alias("score"),
        _nonempty("Text").alias("text"),
        parse_timestamp("CreationDate").alias("created_at"),
        _nonempty("UserId").alias("user_id"),
        _nonempty("UserDisplayName").alias("user_display_name"),
        _nonempty("ContentLicense").alias("content_license"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``file, offset, line`` of lines that are neither dump structure nor a comment row.

    Only lines that are not rows at first sight are parsed.
    """
    doubtful = lines.where(~is_plain_row("line", DUMP_ATTRIBUTES)).where(~is_structure("line"))
    flagged = parse_xml_rows(doubtful, [], "line", ("file", "offset", "line"))
    return flagged.where(~F.col("is_row")).select("file", "offset", "line")


def comment_dump_to_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every comment row typed, with the ``file`` and ``offset`` of its line.

    ``comment_id``, ``post_id`` and ``score`` are NULL unless integer text;
    every attribute that is absent or empty is NULL.
    """
    return typed_comments(comment_lines(spark, source_dir))


def comment_rows_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine: dump lines that are not blank, declaration, wrapper tag or comment row."""
    return rejected_lines(comment_lines(spark, source_dir))


def write_comment_table(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the typed comment table and the quarantined lines as Parquet; fail if either exists."""
    lines = comment_lines(spark, source_dir)
    typed_comments(lines).write.mode("errorifexists").parquet(table_path)
    rejected_lines(lines).write.mode("errorifexists").parquet(quarantine_path)


def activity_rows(lines: DataFrame, key_attribute: str) -> DataFrame:
    """``key, created_at`` of rows that carry a non-empty key and a ``CreationDate`` attribute."""
    rows = rows_from_lines(lines, [key_attribute, "CreationDate"], keep=())
    return (rows.where((F.col(key_attribute) != F.lit("")) & F.col("CreationDate").isNotNull())
            .select(F.col(key_attribute).alias("key"),
                    parse_timestamp("CreationDate").alias("created_at")))


def user_activity_from_lines(lines: DataFrame) -> DataFrame:
    """``user_id, min_ts, max_ts, n`` of a set of dump lines."""
    return min_max_count(activity_rows(lines, "UserId"), "key", "created_at", "user_id")


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_id, min_ts, max_ts, n``: each user's first and last comment time and comment count.

    A bad date still counts in ``n``; ``min_ts``/``max_ts`` are NULL when none of
    the user's dates parse.
    """
    return user_activity_from_lines(comment_lines(spark, source_dir))


def post_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """``post_id, min_ts, max_ts, n``: the same summary keyed by ``PostId`` text."""
    return min_max_count(activity_rows(comment_lines(spark, source_dir), "PostId"),
                         "key", "created_at", "post_id")


def user_activity_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_id, min_ts, max_ts, n`` where ``n`` counts distinct comment ``Id`` values.

    Rows lacking, or with an empty, ``UserId``, ``CreationDate`` or ``Id``
    are dropped.  Copies collapse per ``(user, Id)`` first, so the second
    aggregation sees one row per comment and a prolific user is still
    aggregated map-side.
    """
    rows = rows_from_lines(comment_lines(spark, source_dir), ["Id", "UserId", "CreationDate"], keep=())
    kept = rows.where((F.col("Id") != "") & (F.col("UserId") != "") & (F.col("CreationDate") != ""))
    per_comment = (kept.select(F.col("UserId").alias("user_id"), "Id",
                               parse_timestamp("CreationDate").alias("t"))
                   .groupBy("user_id", "Id").agg(F.min("t").alias("lo"), F.max("t").alias("hi")))
    return per_comment.groupBy("user_id").agg(
        F.min("lo").alias("min_ts"), F.max("hi").alias("max_ts"), F.count(F.lit(1)).alias("n"))


def comment_reexport_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """``comment_id, copies, files, first_landed`` for comment Ids found on two or more lines."""
    lines = comment_lines(spark, source_dir, with_landed=True)
    rows = rows_from_lines(lines, ["Id"], keep=("file", "landed_at")).where(F.col("Id") != "")
    per_file = rows.groupBy("Id", "file").agg(F.count(F.lit(1)).alias("c"),
                                              F.min("landed_at").alias("landed"))
    return (per_file.groupBy(F.col("Id").alias("comment_id"))
            .agg(F.sum("c").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("files"),
                 F.min("landed").alias("first_landed"))
            .where(F.col("copies") >= 2))


def comment_late_rows_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, landed_at, month, rows, dated_rows, late_rows, earliest``: how late each dump's comments are.

    ``month`` is the ``YYYY-MM`` folder of the dump file's path (NULL if the
    path has none); a row is late when its time lies before the first day of
    that month.  ``rows`` counts comment rows, ``dated_rows`` those with a
    valid time, and ``earliest`` is the file's earliest valid time.
    """
    lines = comment_lines(spark, source_dir, with_landed=True)
    rows = rows_from_lines(lines, ["CreationDate"], keep=("file", "landed_at"))
    month = F.regexp_extract("file", r"(?:\A|/)([0-9]{4}-[0-9]{2})/", 1)
    month_start = F.try_to_timestamp(F.concat(F.nullif(month, F.lit("")), F.lit("-01T00:00:00Z")),
                                     F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    timed = rows.select("file", "landed_at", F.nullif(month, F.lit("")).alias("month"),
                        month_start.alias("month_start"), parse_timestamp("CreationDate").alias("t"))
    return timed.groupBy("file").agg(
        F.min("landed_at").alias("landed_at"), F.first("month").alias("month"),
        F.count(F.lit(1)).alias("rows"), F.count("t").alias("dated_rows"),
        F.count_if(F.col("t") < F.col("month_start")).cast("long").alias("late_rows"),
        F.min("t").alias("earliest"))


def post_commenter_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """``post_id, comments, commenters``: comment rows per post and how many distinct users wrote them.

    Every comment row with a non-empty ``PostId`` counts in ``comments``;
    ``commenters`` counts distinct non-empty ``UserId`` values.  Rows are
    first counted per (post, user), so a post holding a large share of the
    comments still aggregates map-side in both steps.
    """
    return post_commenters_from_lines(comment_lines(spark, source_dir))


def post_commenters_from_lines(lines: DataFrame) -> DataFrame:
    """``post_id, comments, commenters`` of a set of dump lines (see :func:`post_commenter_count`)."""
    rows = rows_from_lines(lines, ["PostId", "UserId"], keep=())
    per_user = (rows.where(F.col("PostId") != "")
                .groupBy(F.col("PostId").alias("post_id"), _nonempty("UserId").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("c")))
    return per_user.groupBy("post_id").agg(F.sum("c").cast("long").alias("comments"),
                                           F.count("user_id").cast("long").alias("commenters"))


def comment_activity_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """``month, comments, users, posts`` per UTC month (``yyyy-MM``) of the comment time.

    Only comment rows with a valid ``CreationDate`` count.  ``users`` and
    ``posts`` are distinct non-empty ``UserId`` and ``PostId`` values.  Each
    distinct count is taken over (month, value) pairs first, so a month
    holding most of the rows is still aggregated map-side.
    """
    return activity_per_month_from_lines(comment_lines(spark, source_dir))


def activity_per_month_from_lines(lines: DataFrame) -> DataFrame:
    """``month, comments, users, posts`` of a set of dump lines (see :func:`comment_activity_per_month`)."""
    rows = rows_from_lines(lines, ["PostId", "UserId", "CreationDate"], keep=())
    dated = (rows.select(_nonempty("PostId").alias("post_id"), _nonempty("UserId").alias("user_id"),
                         parse_timestamp("CreationDate").alias("t"))
             .where(F.col("t").isNotNull())
             .select(utc_month("t").alias("month"), "post_id", "user_id"))
    return dated.groupBy("month").agg(F.count(F.lit(1)).alias("comments"),
                                      F.count_distinct("user_id").alias("users"),
                                      F.count_distinct("post_id").alias("posts"))


def user_activity_top_k(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, user_id, n, min_ts, max_ts``: the k users with the most rows, ties by user_id bytes."""
    summary = user_activity_summary(spark, source_dir).select("user_id", "n", "min_ts", "max_ts")
    return top_k(summary, k, [F.col("n").desc(), F.col("user_id").asc()])


def post_activity_top_k(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, post_id, n, min_ts, max_ts``: the k most commented posts, ties by post_id bytes."""
    summary = post_activity_summary(spark, source_dir).select("post_id", "n", "min_ts", "max_ts")
    return top_k(summary, k, [F.col("n").desc(), F.col("post_id").asc()])


def user_activity_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``line``: ``user<TAB>min<TAB>max<TAB>n`` per user, times in UTC, NULL times empty."""
    summary = user_activity_summary(spark, source_dir)
    return summary.select(F.concat_ws("\t", F.col("user_id"),
                                      format_summary("min_ts", "max_ts", "n")).alias("line"))


def write_user_activity(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write the per-user report lines ordered by user_id bytes; fails if ``path`` exists."""
    summary = user_activity_summary(spark, source_dir)
    write_lines(summary, path, F.concat_ws("\t", F.col("user_id"), format_summary("min_ts", "max_ts", "n")),
                ["user_id"])


# DuckDB statements of the same results over views named after the landed tables.
# Attributes are read with patterns; a present attribute is `NAME="…"`.
_ROW_LINES_SQL = """
SELECT * FROM comment_dumps
WHERE regexp_full_match(line, '\\s*<row(\\s[^<]*)?(/>|>[^<]*</row\\s*>)\\s*')
"""


def _attr_sql(name: str) -> str:
    return (f"CASE WHEN regexp_matches(line, '\\s{name}=\"') "
            f"THEN trim(regexp_extract(line, '\\s{name}=\"([^\"]*)\"', 1)) END")


_TS_SQL = ("CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}') "
           "THEN try_strptime({d}, '%Y-%m-%dT%H:%M:%S.%g') END")

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, min(ts) AS min_ts, max(ts) AS max_ts, count(*) AS n
FROM (SELECT u AS user_id, {_TS_SQL.format(d='d')} AS ts
      FROM (SELECT {_attr_sql('UserId')} AS u, {_attr_sql('CreationDate')} AS d FROM ({_ROW_LINES_SQL}))
      WHERE u IS NOT NULL AND u <> '' AND d IS NOT NULL)
GROUP BY user_id
"""

POST_ACTIVITY_SUMMARY_SQL = f"""
SELECT post_id, min(ts) AS min_ts, max(ts) AS max_ts, count(*) AS n
FROM (SELECT p AS post_id, {_TS_SQL.format(d='d')} AS ts
      FROM (SELECT {_attr_sql('PostId')} AS p, {_attr_sql('CreationDate')} AS d FROM ({_ROW_LINES_SQL}))
      WHERE p IS NOT NULL AND p <> '' AND d IS NOT NULL)
GROUP BY post_id
"""

USER_ACTIVITY_DEDUP_SQL = f"""
SELECT user_id, min(ts) AS min_ts, max(ts) AS max_ts, count(DISTINCT i) AS n
FROM (SELECT u AS user_id, i, {_TS_SQL.format(d='d')} AS ts
      FROM (SELECT {_attr_sql('UserId')} AS u, {_attr_sql('CreationDate')} AS d, {_attr_sql('Id')} AS i
            FROM ({_ROW_LINES_SQL}))
      WHERE u <> '' AND d <> '' AND i <> '')
GROUP BY user_id
"""

COMMENT_REEXPORT_REPORT_SQL = f"""
SELECT i AS comment_id, count(*) AS copies, count(DISTINCT file) AS files, min(landed_at) AS first_landed
FROM (SELECT {_attr_sql('Id')} AS i, file, landed_at FROM ({_ROW_LINES_SQL}))
WHERE i <> ''
GROUP BY i HAVING count(*) >= 2
"""

USER_ACTIVITY_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n, min_ts, max_ts
FROM ({USER_ACTIVITY_SUMMARY_SQL})
ORDER BY n DESC, user_id LIMIT {TOP_K}
"""

POST_ACTIVITY_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, post_id) AS INTEGER) AS rank, post_id, n, min_ts, max_ts
FROM ({POST_ACTIVITY_SUMMARY_SQL})
ORDER BY n DESC, post_id LIMIT {TOP_K}
"""

COMMENT_LATE_ROWS_BY_FILE_SQL = f"""
SELECT file, min(landed_at) AS landed_at, min(m) AS month, count(*) AS rows, count(t) AS dated_rows,
       count(*) FILTER (WHERE t < CAST(m || '-01' AS TIMESTAMP)) AS late_rows, min(t) AS earliest
FROM (SELECT file, landed_at, nullif(regexp_extract(file, '(?:^|/)([0-9]{{4}}-[0-9]{{2}})/', 1), '') AS m,
             {_TS_SQL.format(d='d')} AS t
      FROM (SELECT file, landed_at, {_attr_sql('CreationDate')} AS d FROM ({_ROW_LINES_SQL})))
GROUP BY file
"""

USER_ACTIVITY_REPORT_LINES_SQL = f"""
SELECT user_id || chr(9) || coalesce(strftime(min_ts, '%Y-%m-%dT%H:%M:%S.%g'), '') || chr(9)
       || coalesce(strftime(max_ts, '%Y-%m-%dT%H:%M:%S.%g'), '') || chr(9) || CAST(n AS VARCHAR) AS line
FROM ({USER_ACTIVITY_SUMMARY_SQL})
"""

COMMENT_ROWS_REJECTED_SQL = """
SELECT file, "offset", line FROM comment_dumps
WHERE NOT regexp_full_match(line, '\\s*')
  AND NOT regexp_full_match(line, '\\s*<\\?xml[^<]*\\?>\\s*')
  AND trim(line) NOT IN ('<comments>', '</comments>')
  AND NOT regexp_full_match(line, '\\s*<row(\\s[^<]*)?(/>|>[^<]*</row\\s*>)\\s*')
"""

POST_COMMENTER_COUNT_SQL = f"""
SELECT p AS post_id, count(*) AS comments, count(DISTINCT nullif(u, '')) AS commenters
FROM (SELECT {_attr_sql('PostId')} AS p, {_attr_sql('UserId')} AS u FROM ({_ROW_LINES_SQL}))
WHERE p <> ''
GROUP BY p
"""

COMMENT_ACTIVITY_PER_MONTH_SQL = f"""
SELECT strftime(t, '%Y-%m') AS month, count(*) AS comments,
       count(DISTINCT nullif(u, '')) AS users, count(DISTINCT nullif(p, '')) AS posts
FROM (SELECT {_TS_SQL.format(d='d')} AS t, u, p
      FROM (SELECT {_attr_sql('CreationDate')} AS d, {_attr_sql('UserId')} AS u, {_attr_sql('PostId')} AS p
            FROM ({_ROW_LINES_SQL})))
WHERE t IS NOT NULL
GROUP BY month
"""
