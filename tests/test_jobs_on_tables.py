"""Every job over the landed tables equals its DuckDB statement."""

import os

import pytest

from linetally.plans import catalog_sql, champions, comments, squads, tags
from tests.duck import assert_same, duck_rows

CHECKS = [
    (tags.tag_tokens, tags.TAG_TOKENS_SQL),
    (tags.tag_token_count, tags.TAG_TOKEN_COUNT_SQL),
    (tags.tag_token_top_k, tags.TAG_TOKEN_TOP_K_SQL),
    (tags.tag_token_count_per_month, tags.TAG_TOKEN_COUNT_PER_MONTH_SQL),
    (tags.tag_token_line_count, tags.TAG_TOKEN_LINE_COUNT_SQL),
    (comments.comment_late_rows_by_file, comments.COMMENT_LATE_ROWS_BY_FILE_SQL),
    (comments.user_activity_summary, comments.USER_ACTIVITY_SUMMARY_SQL),
    (comments.post_activity_summary, comments.POST_ACTIVITY_SUMMARY_SQL),
    (comments.user_activity_dedup, comments.USER_ACTIVITY_DEDUP_SQL),
    (comments.user_activity_top_k, comments.USER_ACTIVITY_TOP_K_SQL),
    (comments.post_activity_top_k, comments.POST_ACTIVITY_TOP_K_SQL),
    (comments.post_commenter_count, comments.POST_COMMENTER_COUNT_SQL),
    (comments.comment_activity_per_month, comments.COMMENT_ACTIVITY_PER_MONTH_SQL),
    (comments.user_activity_report_lines, comments.USER_ACTIVITY_REPORT_LINES_SQL),
    (comments.comment_rows_rejected, comments.COMMENT_ROWS_REJECTED_SQL),
    (comments.comment_reexport_report, comments.COMMENT_REEXPORT_REPORT_SQL),
    (squads.players_per_nationality, squads.PLAYERS_PER_NATIONALITY_SQL),
    (squads.players_per_nationality_files, squads.PLAYERS_PER_NATIONALITY_FILES_SQL),
    (squads.players_per_club, squads.PLAYERS_PER_CLUB_SQL),
    (squads.players_per_position, squads.PLAYERS_PER_POSITION_SQL),
    (squads.squad_lines_rejected, squads.SQUAD_LINES_REJECTED_SQL),
    (champions.champion_dimension, champions.CHAMPION_DIMENSION_SQL),
    (champions.champion_lines_rejected, champions.CHAMPION_LINES_REJECTED_SQL),
    (champions.champion_players_map_side, champions.CHAMPION_PLAYERS_MAP_SIDE_SQL),
    (champions.champion_players_reduce_side, champions.CHAMPION_PLAYERS_REDUCE_SIDE_SQL),
    (champions.champion_players_report_lines, champions.CHAMPION_PLAYERS_REPORT_LINES_SQL),
    (champions.champion_players_bloom_join, champions.CHAMPION_PLAYERS_BLOOM_JOIN_SQL),
    (champions.join_pruning_report, champions.JOIN_PRUNING_REPORT_SQL),
    (champions.nationality_bloom_probe, champions.NATIONALITY_BLOOM_PROBE_SQL),
    (champions.champion_tagged_union, champions.CHAMPION_TAGGED_UNION_SQL),
    (champions.champion_players_per_club, champions.CHAMPION_PLAYERS_PER_CLUB_SQL),
    (catalog_sql.champion_table_load, catalog_sql.CHAMPION_TABLE_LOAD_SQL),
    (catalog_sql.squad_table_load, catalog_sql.SQUAD_TABLE_LOAD_SQL),
    (catalog_sql.champion_players_sql, catalog_sql.CHAMPION_PLAYERS_SQL),
    (catalog_sql.champion_players_sql_hinted, catalog_sql.CHAMPION_PLAYERS_SQL),
    (catalog_sql.champion_player_rows, catalog_sql.CHAMPION_PLAYER_ROWS_SQL),
    (catalog_sql.nationality_counts_sql, catalog_sql.NATIONALITY_COUNTS_SQL),
    (catalog_sql.loaded_tables_sql_session, catalog_sql.LOADED_TABLES_SQL_SESSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    # "odd" holds the same tables with nulls, repeated rows and repeated keys.
    source = os.path.join(data_root, folder)
    assert_same(job(spark, source), source, sql)


def test_hinted_join_on_the_large_side(spark, sf001):
    df = catalog_sql.champion_players_sql_hinted(spark, sf001, replicate="squad")
    assert_same(df, sf001, catalog_sql.CHAMPION_PLAYERS_SQL)


def test_external_table_load(spark, sf001, tmp_path):
    df = catalog_sql.squad_external_table_load(spark, sf001, location=str(tmp_path / "ext"))
    assert_same(df, sf001, catalog_sql.SQUAD_TABLE_LOAD_SQL)


def test_preview_is_a_sub_bag(spark, sf001):
    rows = [tuple(r) for r in catalog_sql.squad_preview(spark, sf001).collect()]
    _, table = duck_rows(sf001, catalog_sql.SQUAD_TABLE_LOAD_SQL)
    assert len(rows) == 5
    for r in set(rows):
        assert rows.count(r) <= table.count(r)


def test_typed_comment_table_covers_rows(spark, sf001):
    typed = comments.comment_dump_to_table(spark, sf001)
    rejected = comments.comment_rows_rejected(spark, sf001)
    total = spark.read.parquet(f"{sf001}/comment_dumps.parquet")
    structure = total.where("trim(line) IN ('', '<comments>', '</comments>') OR line LIKE '<?xml%'").count()
    assert typed.count() + rejected.count() + structure == total.count()
    assert typed.select("file", "offset").distinct().count() == typed.count()


def test_pruning_report_counts(spark, sf001):
    r = champions.join_pruning_report(spark, sf001).first()
    _, facts = duck_rows(sf001, "SELECT count(*), count(DISTINCT f[12]) FROM (SELECT string_split(line, ',') f FROM squad_files) WHERE len(f) >= 12 AND regexp_matches(f[12], '^[A-Z]')")
    assert (r.fact_rows, r.fact_keys) == facts[0]
    _, matched = duck_rows(sf001, f"SELECT sum(n), count(*) FROM ({champions.CHAMPION_PLAYERS_MAP_SIDE_SQL})")
    assert (r.matched_rows, r.matched_keys) == matched[0]
    assert r.false_rows == r.passed_rows - r.matched_rows
    assert r.false_keys == r.passed_keys - r.matched_keys
    # With about 20 filter keys a non-member passes with probability far below
    # 1e-9, so the passing facts are exactly those whose key is a filter key.
    _, passed = duck_rows(sf001, """
        SELECT count(*), count(DISTINCT f[12]) FROM (SELECT string_split(line, ',') f FROM squad_files)
        WHERE len(f) >= 12 AND regexp_matches(f[12], '^[A-Z]')
          AND f[12] IN (SELECT string_split(line, ',')[1] FROM champion_files)""")
    assert (r.passed_rows, r.passed_keys) == passed[0]


def test_bloom_probe_keeps_every_member(spark, sf001):
    got = {(r.file, r.offset) for r in champions.nationality_bloom_probe(spark, sf001).collect()}
    _, members = duck_rows(sf001, """
        SELECT file, "offset" FROM (SELECT file, "offset", string_split(line, ',') f FROM squad_files)
        WHERE len(f) >= 12 AND regexp_matches(f[12], '^[A-Z]')
          AND f[12] IN (SELECT string_split(line, ',')[1] FROM champion_files)""")
    assert got == set(members)


def test_saved_filter_reused(spark, sf001, tmp_path):
    path = str(tmp_path / "bloom")
    champions.save_champion_bloom(spark, sf001, path)
    with_saved = champions.champion_players_bloom_join(spark, sf001, bloom_path=path)
    assert_same(with_saved, sf001, champions.CHAMPION_PLAYERS_BLOOM_JOIN_SQL)
