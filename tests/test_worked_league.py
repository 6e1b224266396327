"""Check marts and reports against hand-computed results on a small league."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.builders import make_match, make_season, write_data_dir
from tests.comparison import assert_same_rows, collect_tuples
from touchline.plans import marts, reports, staging
from touchline.quality.data_tests import DATA_TESTS, evaluate_data_tests
from touchline.sources.tables import read_stored_tables

CLUBS = ["Ash", "Birch", "Cedar", "Dogwood", "Elm", "Fir"]


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("worked"),
        stored_competitions=[
            {"id": 1, "code": "AAA", "name": "Alpha"},
            {"id": 2, "code": "BBB", "name": "Beta"},
        ],
        stored_seasons=[make_season(10, 1), make_season(20, 2, year=1999)],
        stored_teams=[
            {"id": team_id, "name": name} for team_id, name in enumerate(CLUBS, 1)
        ],
        stored_season_teams=[
            {"season_id": 10 if team_id < 5 else 20, "team_id": team_id}
            for team_id in range(1, 6)
        ],
        stored_matches=[
            make_match(
                101, 1, 2, (2, 0), utc_date=datetime(2025, 8, 15, 0, 30, tzinfo=UTC)
            ),
            make_match(102, 2, 3, (1, 1)),
            make_match(103, 3, 1, (0, 3), matchday=2),
            make_match(104, 2, 1, (None, None), matchday=3),
            make_match(105, 4, 3, (3, 0), matchday=3, status="AWARDED"),
            make_match(106, 1, 4, (1, 1), matchday=4, status="EXTRA_TIME", winner=None),
            make_match(107, 3, 2, (None, None), matchday=4, status="TIMED"),
            make_match(201, 6, 5, (1, 0), season_id=20, matchday=None),
        ],
    )


def test_standings_contain_exactly_the_roster_teams(spark, league_dir):
    standings_df = marts.team_standings(spark, league_dir).select(
        "season",
        "position",
        "team_name",
        *marts.RECORD_COLUMNS,
        "home_points_per_match",
        "away_points_per_match"
    )
    assert_same_rows(
        standings_df,
        [
            (
                "2025/26",
                1,
                "Ash",
                3,
                2,
                0,
                0,
                5,
                0,
                5,
                6,
                Decimal("3.00"),
                Decimal("1.50"),
            ),
            (
                "2025/26",
                2,
                "Birch",
                3,
                0,
                1,
                1,
                1,
                3,
                -2,
                1,
                Decimal("0.50"),
                Decimal("0.00"),
            ),
            (
                "2025/26",
                3,
                "Cedar",
                2,
                0,
                1,
                1,
                1,
                4,
                -3,
                1,
                Decimal("0.00"),
                Decimal("1.00"),
            ),
            ("2025/26", 4, "Dogwood", 0, 0, 0, 0, 0, 0, 0, 0, None, None),
            ("1999/00", 1, "Elm", 1, 0, 0, 1, 0, 1, -1, 0, None, Decimal("0.00")),
        ],
    )


def test_only_finished_matches_have_an_outcome(spark, league_dir):
    facts = {
        row.match_id: row for row in marts.match_facts(spark, league_dir).collect()
    }
    assert len(facts) == 8
    assert (facts[101].match_date, facts[101].winner_team, facts[101].home_points) == (
        date(2025, 8, 15),
        "Ash",
        3,
    )
    assert (facts[105].winner_code, facts[105].result, facts[105].home_points) == (
        "HOME_TEAM",
        None,
        None,
    )
    assert (facts[104].is_draw, facts[104].home_points, facts[104].away_points) == (
        None,
        0,
        0,
    )


def test_finished_match_with_null_winner_is_labelled_but_not_counted_as_loss(
    spark, league_dir
):
    results_df = marts.team_match_results(spark, league_dir)
    assert results_df.count() == 10
    assert (
        collect_tuples(
            results_df.filter("match_id = 104").select("result", "win", "draw", "loss")
        )
        == [("LOSS", 0, 0, 0)] * 2
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.most_wins, ["Ash 2"]),
        (
            reports.top_scoring_teams,
            ["Ash 1.67", "Fir 1.00", "Cedar 0.50", "Birch 0.33", "Elm 0.00"],
        ),
        (reports.average_goals, ["Alpha 2.33", "Beta 1.00"]),
        (
            reports.home_win_rate,
            ["Ash 1 1 100.00", "Fir 1 1 100.00", "Birch 2 0 0.00", "Cedar 1 0 0.00"],
        ),
        (
            reports.matchday_goals,
            ["Alpha 3 None", "Alpha 1 4", "Alpha 2 3", "Beta None 1"],
        ),
        (reports.draw_rate, ["Alpha 25.00", "Beta 0.00"]),
        (reports.home_advantage, ["Beta 1 0 1", "Alpha 3 4 -1"]),
    ],
)
def test_reports_return_expected_rows_in_order(spark, league_dir, report, expected):
    rows = collect_tuples(
        report(spark, league_dir).drop("place", "team_id", "competition_id")
    )
    assert [" ".join(map(str, row)) for row in rows] == expected


def test_report_uses_column_pruning_and_predicate_pushdown(spark, league_dir, capsys):
    reports.most_wins(spark, league_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<home_team_id:bigint,away_team_id:bigint,status:string,winner:string>"
        in plan
    )
    assert "EqualTo(status,FINISHED)" in plan


def test_competitions_are_filtered_by_exact_code(spark, league_dir):
    selected_df = staging.select_competitions(spark, league_dir, ["BBB", "aaa", "AAA "])
    assert collect_tuples(selected_df.select("match_id")) == [(201,)]


def test_extra_time_match_fails_only_status_check(spark, league_dir):
    report_df = evaluate_data_tests(read_stored_tables(spark, league_dir))
    assert report_df.count() == 27
    assert collect_tuples(report_df.filter("NOT passed")) == [
        ("stg_matches", "status", "accepted_values", 1, False)
    ]


def test_every_data_test_can_fail(spark, tmp_path):
    invalid_match = make_match(1, 8, 8, season_id=9, status="LIVE", winner="NOBODY")
    data_dir = write_data_dir(
        tmp_path,
        stored_competitions=[{"id": 1, "code": "A"}, {"id": 1, "code": "A"}, {}],
        stored_seasons=[make_season(1, 9), make_season(1, 9), {}],
        stored_teams=[{"id": 1, "name": "Ash"}, {"id": 1, "name": "Ash"}, {}],
        stored_season_teams=[
            {"season_id": 9, "team_id": 9},
            {"season_id": 9, "team_id": 8},
            {},
        ],
        stored_matches=[invalid_match, invalid_match, {}],
    )
    # Row-level tests count both invalid rows; value-level tests count each distinct invalid value once.
    expected_failures = {
        "not_null": 1,
        "unique": 1,
        "accepted_values": 1,
        "relationships": 2,
        "no_same_team_in_match": 2,
    }
    report_df = evaluate_data_tests(read_stored_tables(spark, data_dir)).select(
        "test_name", "failures", "passed"
    )
    assert_same_rows(
        report_df,
        [(test.name, expected_failures[test.name], False) for test in DATA_TESTS],
    )
