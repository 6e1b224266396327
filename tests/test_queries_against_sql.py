"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

import re

import pytest

from tests.comparison import assert_matches_sql, run_sql
from tests.stated_in_sql import SQL_BY_QUERY
from touchline.catalog import QUERIES

# Queries that sort rows within groups.
ORDERED_QUERIES = (
    "all_time_table",
    "goal_difference_page",
    "head_to_head_standings",
    "match_history",
    "result_corrections",
    "roster_changes",
    "standings_by_matchday",
    "stream_status_changes",
    "team_form",
    "team_standings",
    "team_streaks",
)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_typical_data(spark, small_dir, name, capsys):
    result_df = QUERIES[name](spark, small_dir)
    assert_matches_sql(result_df, small_dir, SQL_BY_QUERY[name])
    result_df.explain()
    assert not re.search(
        "NestedLoopJoin|CartesianProduct|EvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_dirty_data(spark, rough_dir, name):
    assert run_sql(rough_dir, SQL_BY_QUERY[name]).num_rows > 0
    assert_matches_sql(QUERIES[name](spark, rough_dir), rough_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_query_matches_sql_with_large_groups_split_across_tasks(
    spark, rough_dir, sliced_groups, name
):
    assert_matches_sql(QUERIES[name](spark, rough_dir), rough_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize(
    "name", ["team_standings", "admit_feed_units", "orphan_rows", "team_form"]
)
def test_query_matches_sql_without_broadcasts(
    spark, rough_dir, sliced_groups, no_broadcasts, name, capsys
):
    result_df = QUERIES[name](spark, rough_dir)
    assert_matches_sql(result_df, rough_dir, SQL_BY_QUERY[name])
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
