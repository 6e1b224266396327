"""Test data builders for rows, API documents and data directories. All clubs, matches and responses are synthetic."""

from __future__ import annotations

import itertools
import json
import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.schema import ARCHIVED_TABLES, RESPONSE_DDL, TABLES

START = datetime(2026, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DDL = {
    **{table.stored_name: table.ddl for table in TABLES},
    **{table.feed: table.feed_ddl for table in TABLES},
    **{table.archive_name: table.ddl for table in ARCHIVED_TABLES},
    "responses": RESPONSE_DDL,
}
_response_ids = itertools.count(1)
_file_times = itertools.count(int(START.timestamp()))


def write_parquet_input(path: Path, name: str, rows: list[dict]) -> None:
    """Write a Parquet file with the named input's schema. Increasing mtimes make streams read files in write order."""
    fields = [column.split() for column in _DDL[name].split(", ")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((field, _ARROW_TYPES[dtype]) for field, dtype in fields)
        ),
        path,
    )
    os.utime(path, (next(_file_times),) * 2)


def write_data_dir(data_dir: Path, **inputs: list[dict]) -> str:
    """Write a data directory with two Parquet part files per input. Omitted inputs are written as empty tables."""
    for name in _DDL:
        for part in range(2):
            write_parquet_input(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                inputs.get(name, [])[part::2],
            )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_season(season_id: int, competition_id: int, year: int = 2025) -> dict:
    dates = {"start_date": date(year, 8, 1), "end_date": date(year + 1, 5, 31)}
    return {"id": season_id, "competition_id": competition_id, **dates}


def make_match(
    match_id: int, home: int, away: int, score: tuple = (1, 0), **overrides
) -> dict:
    """Build a finished match in season 10, deriving the winner from the score."""
    home_goals, away_goals = score
    winner = None
    if None not in score:
        winner = (
            "HOME_TEAM"
            if home_goals > away_goals
            else "AWAY_TEAM" if home_goals < away_goals else "DRAW"
        )
    return {
        "id": match_id,
        "season_id": 10,
        "utc_date": START,
        "matchday": 1,
        "home_team_id": home,
        "away_team_id": away,
        "status": "FINISHED",
        "home_goals": home_goals,
        "away_goals": away_goals,
        "winner": winner,
        **overrides,
    }


def make_feed_row(
    feed_id: int, row: dict, run: int = 1, code: str = "AAA", **overrides
) -> dict:
    """Build a feed row by adding ingestion metadata to a table row."""
    fetched_at = START + timedelta(days=run)
    metadata = {
        "feed_id": feed_id,
        "load_seq": run,
        "competition_code": code,
        "fetched_at": fetched_at,
    }
    return {
        **metadata,
        "landed_at": fetched_at + timedelta(minutes=5),
        **row,
        **overrides,
    }


def make_competition_document(
    competition_id: int = 1, code: str = "AAA", season_id: int = 10, year: int = 2025
) -> dict:
    season = {
        "id": season_id,
        "startDate": f"{year}-08-01",
        "endDate": f"{year + 1}-05-31",
        "currentMatchday": 3,
    }
    return {
        "id": competition_id,
        "code": code,
        "name": f"League {competition_id}",
        "currentSeason": season,
    }


def make_team_document(team_id: int) -> dict:
    return {
        "id": team_id,
        "name": f"Club {team_id}",
        "shortName": f"C{team_id}",
        "tla": None,
    }


def make_match_document(
    match_id: int, home: int = 1, away: int = 2, season_id: int = 10, **overrides
) -> dict:
    return {
        "id": match_id,
        "season": {"id": season_id},
        "utcDate": "2026-03-01T12:00:00Z",
        "status": "FINISHED",
        "matchday": 1,
        "homeTeam": {"id": home},
        "awayTeam": {"id": away},
        "score": {"winner": "HOME_TEAM", "fullTime": {"home": 2, "away": 1}},
        **overrides,
    }


def make_response(
    kind: str, body: object, run: int = 1, code: str = "AAA", **overrides
) -> dict:
    """Build a successful response with the next sequential ID. The body is JSON-encoded unless it is a str or None."""
    return {
        "response_id": next(_response_ids),
        "load_seq": run,
        "competition_code": code,
        "kind": kind,
        "match_id": None,
        "attempt": None,
        "fetched_at": START + timedelta(days=run),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_unit_responses(
    run: int, code: str, competition: dict, team_ids: list[int], matches: list
) -> list[dict]:
    """Build the competition, teams and matches responses for a single competition load."""
    return [
        make_response("competition", competition, run, code),
        make_response(
            "teams",
            {"teams": [make_team_document(team_id) for team_id in team_ids]},
            run,
            code,
        ),
        make_response("matches", {"matches": matches}, run, code),
    ]
