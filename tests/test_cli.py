"""End-to-end CLI tests, from JSON Lines files in the landing directory to query results."""

import json

import pytest

from tests.builders import (
    make_competition_document,
    make_match_document,
    make_unit_responses,
)
from tests.comparison import assert_matches_sql
from tests.stated_in_sql import SQL_BY_QUERY
from touchline.catalog import QUERIES
from touchline.cli import main
from touchline.sources.warehouse import Warehouse


def test_daily_runs_return_expected_exit_codes_and_results(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir.mkdir()

    def land_and_run(run: int, match_document: dict) -> int:
        lines = (
            json.dumps(row, default=str)
            for row in make_unit_responses(
                run, "AAA", make_competition_document(), [1, 2], [match_document]
            )
        )
        (landing_dir / f"{run}.json").write_text("\n".join(lines))
        return main(
            [
                "daily",
                "--landing",
                str(landing_dir),
                "--landing-format",
                "json",
                "--warehouse",
                warehouse_dir,
            ],
            spark,
        )

    assert land_and_run(1, make_match_document(1)) == 0
    assert land_and_run(2, make_match_document(2, home=99)) == 1
    assert main(["daily", "--stage", "tests", "--warehouse", warehouse_dir], spark) == 0
    assert main(["dashboards", "--warehouse", warehouse_dir], spark) == 0

    leader_sql = "SELECT short_name FROM dashboard_standings JOIN stg_teams USING (team_id) WHERE position = 1"
    main(["sql", leader_sql, "--warehouse", warehouse_dir], spark)
    assert "C1" in capsys.readouterr().out
    main(["query", "most_wins", "--data", warehouse_dir], spark)
    assert "Club 1" in capsys.readouterr().out


def test_query_command_writes_output(spark, rough_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "head_to_head", "--data", rough_dir, "--output", output], spark)
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output), rough_dir, SQL_BY_QUERY["head_to_head"]
    )


def test_feed_and_stream_commands_share_a_warehouse(spark, rough_dir, tmp_path):
    common_args = ["--warehouse", str(tmp_path), "--start-from", rough_dir]
    assert main(["history", "--data", rough_dir, *common_args], spark) == 0
    assert (
        main(
            [
                "stream",
                "matches",
                "--landing",
                f"{rough_dir}/match_feed.parquet",
                *common_args,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            ["load-feeds", "--table", "teams", "--data", rough_dir, *common_args], spark
        )
        == 0
    )
    assert main(["refresh-points", "--data", rough_dir, *common_args], spark) == 0
    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    assert_matches_sql(
        snapshot.table("match_history"), rough_dir, SQL_BY_QUERY["match_history"]
    )
    assert_matches_sql(
        snapshot.table("current_matches"),
        rough_dir,
        SQL_BY_QUERY["stream_upsert_matches"],
    )
    assert "teams_changes" in snapshot and "points_tables" in snapshot


def test_list_command_prints_one_line_summary_per_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_ingestion_without_landing_dir_is_a_usage_error(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(["daily", "--warehouse", str(tmp_path)])
