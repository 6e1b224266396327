"""Pure Python reference implementation for checking the Spark ingestion jobs, one document and one run at a time."""

from __future__ import annotations

import copy
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from tests.builders import read_rows
from touchline.schema import KNOWN_STATUSES, TABLES, WINNERS

_CHECK_CONSTRAINTS = {
    "seasons": lambda row: row["end_date"] >= row["start_date"]
    and _is_null_or_at_least(row["current_matchday"], 1),
    "matches": lambda row: (
        row["home_team_id"] != row["away_team_id"]
        and _is_null_or_at_least(row["matchday"], 1)
        and _is_null_or_at_least(row["home_goals"], 0)
        and _is_null_or_at_least(row["away_goals"], 0)
        and row["winner"] in (None, *WINNERS)
    ),
}

# JSON paths for each table's columns, in column order.
_JSON_PATHS = {
    "competitions": "id code name",
    "seasons": "currentSeason.id id currentSeason.startDate currentSeason.endDate currentSeason.currentMatchday",
    "teams": "id name shortName tla crest",
    "matches": "id season.id utcDate matchday homeTeam.id awayTeam.id status "
    "score.fullTime.home score.fullTime.away score.winner",
}
_TABLES_BY_NAME = {table.name: table for table in TABLES}


@dataclass
class IngestionState:
    """Rows by table name and primary key, each unit's validity, and the snapshot from the last fully successful run."""

    tables: dict[str, dict[tuple, dict]]
    published: dict[str, dict[tuple, dict]]
    published_seq: int | None = None
    sound: dict[tuple[int, str], bool] = field(default_factory=dict)

    def rows(self, table_name: str) -> list[tuple]:
        columns = [*_TABLES_BY_NAME[table_name].columns, "load_seq"]
        return [
            tuple(row.get(column) for column in columns)
            for row in self.tables[table_name].values()
        ]


def ingest(
    data_dir: str, in_order: bool = True, from_stored: bool = True
) -> IngestionState:
    stored = {
        table.name: {
            _key(table.name, row): row
            for row in read_rows(data_dir, table.stored_name)
            if from_stored
        }
        for table in TABLES
    }
    state = IngestionState(copy.deepcopy(stored), stored)
    responses = get_latest_responses(read_rows(data_dir, "responses"))
    for run in sorted({request[0] for request in responses}):
        snapshot = copy.deepcopy(state.tables) if in_order else stored
        codes = sorted({request[1] for request in responses if request[0] == run})
        for code in codes:
            try:
                rows = _extract_unit_rows(
                    {
                        request[2:]: row
                        for request, row in responses.items()
                        if request[:2] == (run, code)
                    }
                )
                _check_constraints(rows, snapshot)
            except ValueError:
                state.sound[run, code] = False
            else:
                state.sound[run, code] = True
                _store(rows, run, state.tables)
        if all(state.sound[run, code] for code in codes):
            state.published, state.published_seq = copy.deepcopy(state.tables), run
    return state


def ingest_with_retries(data_dir: str) -> tuple[IngestionState, list[tuple]]:
    """Return the state after up to three passes per run, and each unit's validity and changed match count per pass."""
    tables = {
        t.name: {_key(t.name, row): row for row in read_rows(data_dir, t.stored_name)}
        for t in TABLES
    }
    state = IngestionState(tables, {})
    pass_results = []
    attempts = defaultdict(list)
    for _, row in sorted(
        {row["response_id"]: row for row in read_rows(data_dir, "responses")}.items()
    ):
        attempts[next(iter(get_latest_responses([row])))].append(row)
    for run in sorted({request[0] for request in attempts}):
        requests = {
            request[1:]: rows for request, rows in attempts.items() if request[0] == run
        }
        codes = sorted({request[0] for request in requests})
        for pass_number in (1, 2, 3):
            snapshot = copy.deepcopy(tables)
            responses = {
                key: (rows[:pass_number] if pass_number < 3 else rows)[-1]
                for key, rows in requests.items()
            }
            for code in codes:
                try:
                    rows = _extract_unit_rows(
                        {
                            key[1:]: row
                            for key, row in responses.items()
                            if key[0] == code
                        }
                    )
                    _check_constraints(rows, snapshot)
                except ValueError:
                    state.sound[run, code], latest_matches = False, {}
                else:
                    state.sound[run, code], latest_matches = True, {
                        (row["id"],): row for row in rows["matches"]
                    }
                    _store(rows, run, tables)
                changed_count = sum(
                    not row.items() <= snapshot["matches"].get(key, {}).items()
                    for key, row in latest_matches.items()
                )
                pass_results.append(
                    (run, code, pass_number, state.sound[run, code], changed_count)
                )
            if (
                all(state.sound[run, code] for code in codes)
                and max(map(len, requests.values())) <= pass_number
            ):
                break
    return state, pass_results


def get_latest_responses(responses: list[dict]) -> dict[tuple, dict]:
    latest_by_request = {}
    for row in sorted(responses, key=lambda row: row["response_id"]):
        refresh_key = (
            (row["match_id"], row["attempt"]) if row["kind"] == "match" else ()
        )
        latest_by_request[
            row["load_seq"], row["competition_code"], row["kind"], *refresh_key
        ] = row
    return latest_by_request


def parse_document(response: dict | None) -> dict:
    _require(response is not None and response["http_status"] == 200)
    document = json.loads(
        response["body"] or "", parse_constant=lambda _: _require(False)
    )
    _require(isinstance(document, dict))
    return document


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("The unit is not sound.")


def _is_null_or_at_least(value: int | None, minimum: int) -> bool:
    return value is None or value >= minimum


def _key(table_name: str, row: dict) -> tuple:
    return tuple(row[column] for column in _TABLES_BY_NAME[table_name].key)


def _extract_value(record: object, path: str, data_type: str) -> object:
    for key in path.split("."):
        _require(isinstance(record, dict))
        record = record.get(key)
        if record is None:
            return None
    if data_type in ("int", "bigint"):
        bound = 2 ** (31 if data_type == "int" else 63)
        _require(type(record) is int and -bound <= record < bound)
        return record
    _require(isinstance(record, str))
    if data_type == "date":
        _require(re.fullmatch(r"\d{4}-\d\d-\d\d", record))
        return date.fromisoformat(record)
    if data_type == "timestamp":
        _require(
            re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?", record
            )
        )
        timestamp = datetime.fromisoformat(record)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return record


def _extract_row(table_name: str, record: object) -> dict:
    table = _TABLES_BY_NAME[table_name]
    fields = zip(table.columns.items(), _JSON_PATHS[table_name].split())
    row = {
        column: _extract_value(record, path, data_type)
        for (column, data_type), path in fields
    }
    _require(all(row[column] is not None for column in table.required))
    return row


def _has_unknown_status(match: object) -> bool:
    if _extract_value(match, "id", "bigint") is None or "status" not in match:
        return False
    return (
        not isinstance(match["status"], (list, dict))
        and match["status"] not in KNOWN_STATUSES
    )


def _extract_unit_rows(responses: dict[tuple, dict]) -> dict[str, list[dict]]:
    competition = parse_document(responses.get(("competition",)))
    teams, match_documents = (
        parse_document(responses.get((kind,))).get(kind)
        for kind in ("teams", "matches")
    )
    _require(isinstance(teams, list) and isinstance(match_documents, list))
    matches = []
    for original in match_documents:
        match = original
        for attempt in (1, 2):
            if _has_unknown_status(match):
                match = parse_document(
                    responses.get(("match", original["id"], attempt))
                )
        if not _has_unknown_status(match):
            matches.append(_extract_row("matches", match))
    _require(matches or not match_documents)
    season = _extract_row("seasons", competition)
    teams = [_extract_row("teams", team) for team in teams]
    return {
        "competitions": [_extract_row("competitions", competition)],
        "seasons": [season],
        "teams": teams,
        "season_teams": [
            {"season_id": season["id"], "team_id": team["id"]} for team in teams
        ],
        "matches": matches,
    }


def _check_constraints(
    rows: dict[str, list[dict]], snapshot: dict[str, dict[tuple, dict]]
) -> None:
    for table in TABLES:
        for row in rows[table.name]:
            _require(
                table.name not in _CHECK_CONSTRAINTS
                or _CHECK_CONSTRAINTS[table.name](row)
            )
            for column, max_length in table.limits.items():
                _require(len((row[column] or "").rstrip(" ")) <= max_length)
            for column, parent in table.references.items():
                parent_in_unit = any(
                    parent_row["id"] == row[column] for parent_row in rows[parent.name]
                )
                _require(parent_in_unit or (row[column],) in snapshot[parent.name])
            for existing in snapshot[table.name].values() if table.unique else ():
                _require(
                    existing["id"] == row["id"]
                    or any(existing[column] != row[column] for column in table.unique)
                )


def _store(
    rows: dict[str, list[dict]], run: int, tables: dict[str, dict[tuple, dict]]
) -> None:
    for table in TABLES:
        for row in rows[table.name]:
            truncated = {
                column: row[column] and row[column][:max_length]
                for column, max_length in table.limits.items()
            }
            key = _key(table.name, row)
            if table.name != "season_teams" or key not in tables[table.name]:
                tables[table.name][key] = {**row, **truncated, "load_seq": run}
