"""Check analyses, audits and streams against hand-computed results on a tiny league with nulls, ties and duplicates."""

from datetime import datetime, timedelta

import pytest

from tests.builders import (
    START,
    make_competition_document,
    make_feed_row,
    make_match,
    make_match_document,
    make_response,
    make_season,
    make_unit_responses,
    write_data_dir,
)
from tests.comparison import assert_same_rows
from touchline.catalog import QUERIES

UNPLAYED_SCORE = (None, None)


def timestamp_at_day(day: int, **offset: int) -> datetime:
    return START + timedelta(days=day, **offset)


def landing_time(run: int) -> datetime:
    return timestamp_at_day(run, minutes=5)


def make_refresh_response(
    match_id: int, attempt: int, seconds: int, **overrides
) -> dict:
    body = make_match_document(match_id, **overrides)
    return make_response(
        "match",
        body,
        match_id=match_id,
        attempt=attempt,
        fetched_at=timestamp_at_day(1, seconds=seconds),
    )


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory):
    feed = [
        make_feed_row(1, make_match(6, 1, 3, (1, 0), utc_date=timestamp_at_day(9))),
        make_feed_row(
            2, make_match(6, 1, 3, (2, 0), utc_date=timestamp_at_day(9)), run=3
        ),
        make_feed_row(
            3,
            make_match(6, 1, 3, (2, 2), utc_date=timestamp_at_day(9)),
            run=2,
            landed_at=timestamp_at_day(4),
        ),
        make_feed_row(
            4,
            make_match(
                8, 4, 99, UNPLAYED_SCORE, utc_date=timestamp_at_day(1), status="TIMED"
            ),
            run=3,
        ),
        make_feed_row(5, make_match(None, 1, 2, utc_date=timestamp_at_day(9)), run=3),
        make_feed_row(
            6,
            make_match(9, 1, 2, utc_date=timestamp_at_day(9), status="finished"),
            run=3,
        ),
    ]
    match_documents = [
        make_match_document(1),
        make_match_document(2, status=None),
        make_match_document(3, status="?"),
    ]
    responses = [
        make_response("teams", "slow down", http_status=429),
        *make_unit_responses(
            1, "AAA", make_competition_document(), [1, 2, 2], match_documents
        ),
        make_refresh_response(2, 1, 3600),
        make_refresh_response(3, 1, 0, status=7),
        make_refresh_response(3, 2, 3601, status="finished"),
        make_response("competition", make_competition_document(2, "b", 20), 2, "b"),
        make_response("competition", None, 2, "C", http_status=None),
    ]
    roster = [(9, 1), (9, 4), (10, 1), (10, 1), (10, 2), (10, 3)]
    return write_data_dir(
        tmp_path_factory.mktemp("answers"),
        stored_competitions=[{"id": 1, "code": "AAA", "name": "Alpha"}],
        stored_seasons=[make_season(9, 1, 2024), make_season(10, 1)],
        stored_teams=[
            {"id": team_id, "name": name}
            for team_id, name in enumerate(["Ash", "Birch", "Cedar", "Dogwood"], 1)
        ],
        stored_season_teams=[
            {"season_id": season_id, "team_id": team_id}
            for season_id, team_id in roster
        ],
        stored_matches=[
            make_match(1, 1, 4, (0, 1), season_id=9, utc_date=timestamp_at_day(-300)),
            make_match(2, 1, 2, (2, 0)),
            make_match(3, 2, 3, (1, 0)),
            make_match(4, 3, 1, (5, 0), utc_date=timestamp_at_day(3), matchday=2),
            make_match(5, 2, 1, (1, None), utc_date=timestamp_at_day(4), matchday=None),
            make_match(
                6, 1, 3, UNPLAYED_SCORE, utc_date=timestamp_at_day(9), status="TIMED"
            ),
            make_match(
                7, 1, 3, UNPLAYED_SCORE, utc_date=timestamp_at_day(9), status="timed "
            ),
            make_match(
                8,
                4,
                99,
                (1, 1),
                season_id=77,
                utc_date=timestamp_at_day(1),
                winner="HOME_TEAM",
            ),
        ],
        match_feed=feed + feed[::5],
        season_feed=[make_feed_row(1, make_season(10, 1), run=3)],
        responses=responses + responses[:5],
    )


def test_upsert_keeps_latest_fetched_row(spark, league_dir):
    current_df = (
        QUERIES["stream_upsert_matches"](spark, league_dir)
        .filter("id > 5")
        .select("id", "away_goals", "feed_id")
    )
    assert_same_rows(current_df, [(6, 0, 2), (7, None, None), (8, None, 4)])


def test_refresh_join_window_is_one_hour_inclusive(spark, league_dir):
    pairs_df = QUERIES["stream_refresh_pairing"](spark, league_dir).drop(
        "list_response_id", "refresh_response_id"
    )
    assert_same_rows(pairs_df, [(2, 2, 1, 3600, "FINISHED"), (3, 3, 1, 0, None)])


def test_head_to_head_outranks_goal_difference_and_invalid_row_is_reported(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path,
        stored_competitions=[{"id": 1, "code": "AAA", "name": "Alpha"}],
        stored_seasons=[make_season(10, 1)],
        stored_teams=[{"id": team_id, "name": "Club"} for team_id in (1, 2, 3)],
        stored_season_teams=[
            {"season_id": 10, "team_id": team_id} for team_id in (1, 2, 3)
        ],
        stored_matches=[
            make_match(1, 2, 1, (1, 0)),
            make_match(2, 1, 3, (9, 0), matchday=0),
        ],
    )
    standings_df = QUERIES["head_to_head_standings"](spark, data_dir).select(
        "team_id", "position"
    )
    assert_same_rows(standings_df, [(2, 1), (1, 2), (3, 3)])
    assert_same_rows(
        QUERIES["stored_rule_violations"](spark, data_dir),
        [("stored_matches", "2", "valid_matchday")],
    )
