"""The physical plans take the intended strategies and stay inside the JVM."""

from linetally.plans import catalog_sql, champions, comments, tags


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return _plan(df)


def test_semi_join_replicates_the_dimension(spark, sf001):
    plan = _final_plan(champions.champion_players_map_side(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_outer_join_is_sort_merge_after_partial_counts(spark, sf001):
    plan = _plan(champions.champion_players_reduce_side(spark, sf001))
    assert "SortMergeJoin" in plan and "LeftOuter" in plan
    assert "partial_count" in plan


def _indent(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-*()0123456789"))


def test_bloom_prunes_before_the_shuffle(spark, sf001):
    lines = _final_plan(champions.champion_players_bloom_join(spark, sf001)).splitlines()
    probe = next(i for i, line in enumerate(lines)
                 if "Filter" in line and "getbit" in line and "nationality" in line)
    # The key is taken from the line once, not once for each bit tested.
    assert "split(" not in lines[probe]
    above = [i for i in range(probe) if "Exchange" in lines[i] and _indent(lines[i]) < _indent(lines[probe])]
    assert above, "the filter probe should feed an exchange"
    assert "hashpartitioning" in lines[above[-1]]
    between = lines[above[-1] + 1:probe]
    assert any("partial_count" in line for line in between)


def test_sql_hint_replicates_the_named_table(spark, sf001):
    plan = _final_plan(catalog_sql.champion_players_sql_hinted(spark, sf001, replicate="champions"))
    assert "BroadcastHashJoin" in plan and "BuildLeft" in plan
    plan = _final_plan(catalog_sql.champion_players_sql_hinted(spark, sf001, replicate="squad"))
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan


def test_dataframe_hint_replicates_the_named_side(spark):
    from linetally.operators.joins import hinted_join_count

    dim = spark.createDataFrame([("Aa",), ("Bb",)], "country string")
    facts = spark.range(1000).selectExpr("IF(id % 2 = 0, 'Aa', 'Zz') AS nationality")
    plan = _final_plan(hinted_join_count(dim, facts, "country", "nationality", "left"))
    assert "BroadcastHashJoin" in plan and "BuildLeft" in plan


def test_no_python_in_any_plan(spark, sf001):
    for df in [tags.tag_token_count(spark, sf001), comments.user_activity_summary(spark, sf001),
               champions.champion_players_bloom_join(spark, sf001), comments.comment_dump_to_table(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(tags.tag_token_count(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(comments.user_activity_summary(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_token_line_count_shuffles_twice_without_a_per_line_group(spark, sf001):
    plan = _plan(tags.tag_token_line_count(spark, sf001))
    hashed = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(hashed) == 2
    assert not any("offset" in line for line in hashed)


def test_line_numbers_read_one_checkpointed_copy(spark, sf001):
    plan = _plan(champions.champion_players_report_lines(spark, sf001))
    # Both the numbered rows and the partition sizes come from the checkpoint.
    assert plan.count("Scan ExistingRDD") == 2
    assert "FileScan" not in plan
    assert "BroadcastHashJoin" in plan
