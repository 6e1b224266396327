"""Tests for the query plans and file layouts that affect performance at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_match, make_response, make_season, write_data_dir
from tests.comparison import assert_matches_sql
from tests.stated_in_sql import SQL_BY_QUERY
from touchline.ingest.responses import deduplicate_responses
from touchline.operators.limits import LARGE_GROUP_SETTING
from touchline.plans import marts, staging
from touchline.sources.tables import read_responses


def get_operators_with_column(df, column: str, capsys) -> list[str]:
    """Return the names of the physical plan operators that take the column as input."""
    df.explain("formatted")
    operator_inputs = re.findall(
        r"^\(\d+\) (\w+).*\nInput \[\d+\]: (.*)", capsys.readouterr().out, re.MULTILINE
    )
    return [name for name, columns in operator_inputs if f"{column}#" in columns]


def test_deduplication_does_not_sort_or_shuffle_response_bodies(
    spark, tmp_path, configure, capsys
):
    responses = [
        make_response("teams", "superseded"),
        make_response("teams", "last"),
        make_response("matches", "only"),
    ]
    configure({"spark.sql.files.maxPartitionBytes": "40"})
    deduplicated_df = deduplicate_responses(
        read_responses(spark, write_data_dir(tmp_path, responses=responses))
    )
    assert set(get_operators_with_column(deduplicated_df, "body", capsys)) <= {
        "Project",
        "Filter",
    }
    assert sorted(row.body for row in deduplicated_df.collect()) == ["last", "only"]


@pytest.mark.parametrize("large_group_rows", ["20000", "30"])
def test_match_facts_equal_reference_sql_without_broadcasts(
    spark, rough_dir, no_broadcasts, configure, large_group_rows
):
    configure({LARGE_GROUP_SETTING: large_group_rows})
    assert_matches_sql(
        marts.match_facts(spark, rough_dir), rough_dir, SQL_BY_QUERY["match_facts"]
    )


def test_matches_in_unskewed_seasons_are_shuffled_once(
    spark, small_dir, no_broadcasts, capsys
):
    assert (
        get_operators_with_column(
            marts.match_facts(spark, small_dir), "home_goals", capsys
        ).count("Exchange")
        == 1
    )


def test_skewed_season_is_spread_across_partitions(
    spark, tmp_path, no_broadcasts, configure
):
    data_dir = write_data_dir(
        tmp_path,
        stored_competitions=[{"id": 1, "code": "OPEN", "name": "Friendlies"}],
        stored_seasons=[make_season(10, 1)],
        stored_teams=[{"id": team, "name": "Club"} for team in range(200)],
        stored_matches=[
            make_match(match_id, match_id % 199, match_id % 197)
            for match_id in range(4000)
        ],
    )
    configure(
        {
            LARGE_GROUP_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    partition_sizes = [
        size
        for _, size in marts.match_facts(spark, data_dir)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


@pytest.mark.parametrize(
    ("listed", "pushed"), [(1000, "In(season_id"), (1, "GreaterThanOrEqual(season_id")]
)
def test_competition_filter_is_pushed_down_to_match_scan(
    spark, small_dir, monkeypatch, capsys, listed, pushed
):
    monkeypatch.setattr(staging, "_MOST_LISTED_SEASONS", listed)
    filtered_df = staging.select_competitions(spark, small_dir)
    filtered_df.explain("formatted")
    assert (
        pushed
        in re.search(r"stored_matches.*\nPushedFilters: (.*)", capsys.readouterr().out)[
            1
        ]
    )
    assert_matches_sql(filtered_df, small_dir, SQL_BY_QUERY["select_competitions"])
