"""Generate a small, seeded dataset with ties, hot keys, duplicates, nulls, extreme values and malformed documents.

All data is synthetic, and much of it is deliberately corrupted.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests import builders
from touchline.schema import KNOWN_STATUSES, WINNERS

_COMPETITIONS = [1, 2, 3, 4]
_SEASONS = [10, 11, 12, 13, 14, 15, 16, 17, 18]
_TEAMS = [-5, 1, 2, 3, 4, 5, 6, 7, 8, 2**40]
_NAMES = [
    "Ash",
    "Ash",
    "ash",
    " Ash",
    "Ånge",
    "Zürich",
    "Zu\u0308rich",
    "\U0001d400 Club",
    "\uff21 Club",
    "O'Neill",
]
_INVALID_STATUSES = ["finished", "FINISHED ", "", "FINISHED" + " " * 30, "x" * 31]
_EDGE_CASE_JSON_VALUES = [
    None,
    None,
    "",
    "7",
    1.0,
    2.5,
    -1,
    0,
    2**31,
    2**63,
    True,
    [],
    {},
    [1],
    "2025",
    "2025-02-30",
    "y" * 200,
]
_TIMESTAMP_STRINGS = [
    "2026-03-01T12:00:00Z",
    "2026-03-08T02:30:00",
    "2026-03-01T23:59:59.123456789+05:30",
    "1969-12-31T23:59:59.5-11:00",
]


def generate_dirty_inputs(seed: int) -> dict[str, list[dict]]:
    """Return the rows of all eleven inputs, each in random order."""
    rng = Random(seed)
    inputs = {
        "stored_competitions": [_random_competition(rng, key) for key in _COMPETITIONS],
        "stored_seasons": [_random_season(rng, key) for key in _SEASONS],
        "stored_teams": [_random_team(rng, key) for key in _TEAMS],
        "stored_season_teams": [_random_season_team(rng) for _ in range(80)],
        "stored_matches": [_random_match(rng, key) for key in range(-3, 400)],
        "competition_feed": _generate_feed(
            rng, [_random_competition(rng, rng.randint(1, 6)) for _ in range(30)]
        ),
        "season_feed": _generate_feed(
            rng, [_random_season(rng, rng.randint(10, 21)) for _ in range(50)]
        ),
        "team_feed": _generate_feed(
            rng, [_random_team(rng, rng.choice([*_TEAMS, 98, 99])) for _ in range(70)]
        ),
        "roster_feed": _generate_feed(
            rng, [_random_season_team(rng) for _ in range(60)]
        ),
        "responses": _generate_responses(rng),
    }
    inputs["match_feed"] = _generate_feed(
        rng, _generate_match_updates(rng, inputs["stored_matches"])
    )
    for rows in inputs.values():
        rng.shuffle(rows)
    return inputs


def _sample_with_outliers(
    rng: Random, default: object, *outliers: object, chance: float = 0.06
) -> object:
    return rng.choice(outliers) if rng.random() < chance else default


def _sample_skewed_key(rng: Random, keys: list[int], orphan_key: int) -> int:
    """Sample a key, forcing the first one a third of the time and occasionally returning an orphan key."""
    return _sample_with_outliers(
        rng,
        keys[0] if rng.random() < 1 / 3 else rng.choice(keys),
        orphan_key,
        chance=0.02,
    )


def _random_competition(rng: Random, key: int) -> dict:
    code = _sample_with_outliers(
        rng,
        ["", "PD", "PL", "pl", "SA", "X", "Y"][key],
        "PL",
        "PL" + " " * 12,
        "z" * 11,
        chance=0.2,
    )
    return {
        "id": key,
        "code": code,
        "name": rng.choice(["Top", "Top", "Cup", "Cup" + " " * 120]),
    }


def _random_season(rng: Random, key: int) -> dict:
    start = date(rng.choice([1999, 2023, 2024, 2025]), 8, 1)
    return {
        "id": key,
        "competition_id": _sample_skewed_key(rng, _COMPETITIONS[:3], 6),
        "start_date": start,
        "end_date": start + timedelta(days=_sample_with_outliers(rng, 300, 0, -1)),
        "current_matchday": _sample_with_outliers(rng, rng.choice([None, 4]), 0),
    }


def _random_team(rng: Random, key: int) -> dict:
    tla = _sample_with_outliers(
        rng,
        rng.choice([None, "ASH"]),
        "é" * 10 + "  ",
        "é" * 11,
        "A" * 10 + "\t",
        chance=0.15,
    )
    return {
        "id": key,
        "name": rng.choice(_NAMES),
        "short_name": None,
        "tla": tla,
        "crest_url": None,
    }


def _random_season_team(rng: Random) -> dict:
    return {
        "season_id": _sample_skewed_key(rng, _SEASONS[:-1], 21),
        "team_id": _sample_with_outliers(rng, rng.choice(_TEAMS), 99),
    }


def _random_match(rng: Random, key: int) -> dict:
    base_date = _sample_with_outliers(
        rng, datetime(2025, 5, 30, tzinfo=UTC), datetime(1969, 12, 1, tzinfo=UTC)
    )
    home = _sample_skewed_key(rng, _TEAMS, 99)
    return {
        "id": key,
        "season_id": _sample_skewed_key(rng, _SEASONS[:-2], 21),
        "utc_date": base_date
        + timedelta(days=3 * rng.randint(0, 16), microseconds=rng.choice([0, -1])),
        "matchday": _sample_with_outliers(
            rng, rng.choice([None, 1, 2, 3, 7]), 0, chance=0.02
        ),
        "home_team_id": home,
        "away_team_id": _sample_with_outliers(
            rng,
            rng.choice([team for team in _TEAMS if team != home]),
            home,
            99,
            chance=0.03,
        ),
        "status": _sample_with_outliers(
            rng, "FINISHED", *KNOWN_STATUSES, *_INVALID_STATUSES, chance=0.25
        ),
        "home_goals": _sample_with_outliers(
            rng, rng.randint(0, 3), None, None, 2**31 - 1
        ),
        "away_goals": _sample_with_outliers(
            rng, rng.randint(0, 2), None, None, None, -1
        ),
        "winner": _sample_with_outliers(
            rng,
            rng.choice(WINNERS),
            None,
            None,
            None,
            None,
            "draw",
            "w" * 21,
            chance=0.1,
        ),
    }


def _generate_match_updates(rng: Random, stored_matches: list[dict]) -> list[dict]:
    """Generate updates that usually repeat a match's latest state and sometimes change one column."""
    states = {row["id"]: row for row in stored_matches}
    updates = []
    for _ in range(300):
        key = _sample_skewed_key(rng, [*range(30), *range(500, 520)], 600)
        new_row = _random_match(rng, key)
        column = rng.choice(
            ["status", "status", "winner", "home_goals", "season_id", "id", "id"]
        )
        states[key] = {**states.get(key, new_row), column: new_row[column]}
        updates.append(states[key])
    return updates


def _generate_feed(rng: Random, rows: list[dict]) -> list[dict]:
    feed = []
    for feed_id, row in enumerate(rows, -2):
        run = rng.randint(1, 20)
        fetched_at = builders.START + timedelta(
            days=run, hours=rng.randint(0, 3), microseconds=rng.choice([0, -1, 7])
        )
        landed_at = fetched_at + timedelta(
            hours=rng.choice([0, 1, 1, 200]), microseconds=rng.randint(0, 1)
        )
        row_with_nulls = {
            column: _sample_with_outliers(rng, value, None, chance=0.01)
            for column, value in row.items()
        }
        feed_row = builders.make_feed_row(
            feed_id,
            row_with_nulls,
            run,
            rng.choice("ABa"),
            fetched_at=fetched_at,
            landed_at=landed_at,
        )
        feed += [feed_row] * _sample_with_outliers(rng, 1, 2, 2, 6, chance=0.15)
    return feed


def _corrupt_document(rng: Random, document: object, chance: float) -> object:
    """Return the document with random fields dropped or replaced by wrongly typed or edge-case values."""
    if isinstance(document, dict):
        retained_keys = (key for key in document if rng.random() >= chance / 2)
        return {
            key: _sample_with_outliers(
                rng,
                _corrupt_document(rng, document[key], chance),
                *_EDGE_CASE_JSON_VALUES,
                chance=chance,
            )
            for key in retained_keys
        }
    if isinstance(document, list):
        return [
            _sample_with_outliers(
                rng,
                _corrupt_document(rng, item, chance),
                *_EDGE_CASE_JSON_VALUES,
                chance=chance,
            )
            for item in document
        ]
    return document


def _random_match_document(
    rng: Random, key: int, season_id: int, invalid_status_rate: float
) -> dict:
    home, away = rng.sample([*_TEAMS, 50], 2)
    status = _sample_with_outliers(
        rng,
        rng.choice(["FINISHED", "TIMED"]),
        None,
        3,
        False,
        "LIVE",
        "finished",
        chance=invalid_status_rate,
    )
    document = builders.make_match_document(
        key,
        home,
        away,
        season_id,
        status=status,
        utcDate=rng.choice(_TIMESTAMP_STRINGS),
    )
    return {
        **document,
        "score": _sample_with_outliers(
            rng, document["score"], None, {}, {"fullTime": None}, chance=0.2
        ),
    }


def _generate_responses(rng: Random) -> list[dict]:
    responses = []
    for run in range(1, 7):
        for index, code in enumerate(
            ["AAA", "BBB", "CCC", "DDD", "aaa", "ÉÉÉ", "FFF", "GGG"]
        ):
            chance = rng.choice([0, 0, 0, 0.02, 0.12])
            season_id = 30 + index
            match_ids = [rng.randint(390, 410) for _ in range(rng.randint(0, 5))]
            documents = [
                (
                    "competition",
                    builders.make_competition_document(20 + index, code, season_id),
                    {},
                ),
                (
                    "teams",
                    {
                        "teams": [
                            builders.make_team_document(rng.choice([1, 2, 3, 50]))
                            for _ in range(3)
                        ]
                    },
                    {},
                ),
                (
                    "matches",
                    {
                        "matches": [
                            _random_match_document(rng, key, season_id, 0.3)
                            for key in match_ids
                        ]
                    },
                    {},
                ),
                *(
                    (
                        "match",
                        _random_match_document(rng, key, season_id, 0.5),
                        {"match_id": key, "attempt": attempt},
                    )
                    for key in match_ids
                    for attempt in (1, 2)
                ),
            ]
            for kind, document, request in documents:
                responses += _generate_request_attempts(
                    rng,
                    builders.make_response(kind, None, run, code, **request),
                    document,
                    chance,
                )
    return responses


def _generate_request_attempts(
    rng: Random, request: dict, document: dict, chance: float
) -> list[dict]:
    """Generate zero or more responses to a request, each of which may be a failure or be duplicated."""
    attempts = []
    for _ in range(
        _sample_with_outliers(rng, rng.choice([1, 1, 1, 2]), 0, chance=chance)
    ):
        body = json.dumps(
            _corrupt_document(rng, document, chance), indent=rng.choice([None, 1])
        )
        invalid_bodies = [
            None,
            "",
            "<html>",
            body[:-1],
            body + " x",
            body + "]",
            f"[{body}]",
            "null",
            '"text"',
        ]
        delay = timedelta(seconds=rng.choice([-1, 0, 0, 1.7, 3600, 3600.5]))
        attempt = {
            **request,
            "response_id": builders.make_response("", None)["response_id"],
            "fetched_at": request["fetched_at"] + delay,
            "http_status": _sample_with_outliers(rng, 200, None, 429, chance=chance),
            "body": _sample_with_outliers(rng, body, *invalid_bodies, chance=chance),
        }
        attempts += [attempt] * _sample_with_outliers(rng, 1, 2, 5)
    return attempts
