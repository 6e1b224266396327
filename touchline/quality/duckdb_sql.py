"""This package's exact queries in plain DuckDB SQL, without regard to scale. The tests compare the two."""

from touchline.ingest.duckdb_sql import VIOLATED_RULES_BY_FEED, MATCH_COLUMNS

# The referring table, its column, and the table referred to.
_FOREIGN_KEYS = (
    ("seasons", "competition_id", "competitions"),
    ("season_teams", "season_id", "seasons"),
    ("season_teams", "team_id", "teams"),
    ("matches", "season_id", "seasons"),
    ("matches", "home_team_id", "teams"),
    ("matches", "away_team_id", "teams"),
)

# The table, the stored column and its staging name, for the columns that must be unique.
_UNIQUE_COLUMNS = (
    ("competitions", "id", "competition_id"),
    ("competitions", "code", "competition_code"),
    ("seasons", "id", "season_id"),
    ("teams", "id", "team_id"),
    ("matches", "id", "match_id"),
)

_ACCEPTED_VALUES = {
    "status": """(
        'SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED')""",
    "winner": "('HOME_TEAM', 'AWAY_TEAM', 'DRAW')",
}


def _row_key_sql(table: str) -> str:
    return "season_id || '/' || team_id" if table == "season_teams" else "id::VARCHAR"


def _failure_count_queries() -> list[str]:
    def test(name: str, table: str, column: str, clauses: str) -> str:
        return f"SELECT 'stg_{table}', '{column}', '{name}', count(*) FROM (SELECT 1 FROM stored_{table} {clauses})"

    required = [
        *_UNIQUE_COLUMNS,
        *((table, column, column) for table, column, _ in _FOREIGN_KEYS),
        ("teams", "name", "team_name"),
        ("matches", "status", "status"),
    ]
    return [
        *(
            test("not_null", table, name, f"WHERE {column} IS NULL")
            for table, column, name in required
        ),
        *(
            test("unique", t, name, f"GROUP BY {column} HAVING count({column}) > 1")
            for t, column, name in _UNIQUE_COLUMNS
        ),
        *(
            test(
                "relationships",
                table,
                column,
                f"WHERE {column} NOT IN (SELECT id FROM stored_{parent})",
            )
            for table, column, parent in _FOREIGN_KEYS
        ),
        *(
            test(
                "accepted_values",
                "matches",
                column,
                f"WHERE {column} NOT IN {values} GROUP BY {column}",
            )
            for column, values in _ACCEPTED_VALUES.items()
        ),
        test(
            "no_same_team_in_match",
            "matches",
            "home_team_id",
            "WHERE home_team_id = away_team_id",
        ),
    ]


QUALITY_REPORT = f"""
SELECT *, failures = 0 AS passed
FROM ({" UNION ALL ".join(_failure_count_queries())}) tests (model, column_name, test_name, failures)
"""

ORPHAN_ROWS = " UNION ".join(
    f"""SELECT 'stored_{table}' AS table_name, {_row_key_sql(table)} AS row_key, '{column}' AS column_name,
        {column} AS missing_id
    FROM stored_{table} WHERE {column} NOT IN (SELECT id FROM stored_{parent})"""
    for table, column, parent in _FOREIGN_KEYS
)

STORED_RULE_VIOLATIONS = " UNION ".join(
    f"""SELECT 'stored_{table}' AS table_name, {_row_key_sql(table)} AS row_key, unnest({VIOLATED_RULES_BY_FEED[feed]}) AS rule
    FROM stored_{table}
    UNION SELECT 'stored_{table}', {_row_key_sql(table)}, 'repeated_key' FROM stored_{table} GROUP BY 2 HAVING count(*) > 1
    UNION SELECT 'stored_{table}', {_row_key_sql(table)}, 'not_unique' FROM stored_{table}
    QUALIFY count(DISTINCT {_row_key_sql(table)}) OVER (PARTITION BY {unique}) > 1"""
    for table, feed, unique in (
        ("competitions", "competition_feed", "code"),
        ("seasons", "season_feed", "competition_id, start_date, end_date"),
        ("teams", "team_feed", "id"),
        ("season_teams", "roster_feed", "season_id, team_id"),
        ("matches", "match_feed", "id"),
    )
)

UNACCEPTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count,
        '{column}' = 'status' AND {column} IN ('EXTRA_TIME', 'PENALTY_SHOOTOUT') AS known_at_ingest
    FROM (SELECT DISTINCT * FROM {table}) WHERE {column} NOT IN {values} GROUP BY {column}"""
    for table in ("stored_matches", "match_feed")
    for column, values in _ACCEPTED_VALUES.items()
)

_ON_ROSTER = " AND ".join(
    f"EXISTS (FROM stored_season_teams r WHERE r.season_id = m.season_id AND r.team_id = m.{side}_team_id)"
    for side in ("home", "away")
)

MATCH_CONSISTENCY_AUDIT = " UNION ALL ".join(
    f"SELECT id AS match_id, '{problem}' AS problem, season_id FROM stored_matches m {condition}"
    for problem, condition in {
        "same_team": "WHERE home_team_id = away_team_id",
        "off_roster": f"WHERE NOT ({_ON_ROSTER})",
        "repeated_fixture": "QUALIFY id > min(id) OVER (PARTITION BY season_id, home_team_id, away_team_id, utc_date)",
        "missing_score": "WHERE status = 'FINISHED' AND (home_goals IS NULL OR away_goals IS NULL)",
        "missing_winner": "WHERE status = 'FINISHED' AND winner IS NULL",
        "winner_against_score": """WHERE status = 'FINISHED' AND (home_goals > away_goals AND winner <> 'HOME_TEAM'
            OR home_goals < away_goals AND winner <> 'AWAY_TEAM' OR home_goals = away_goals AND winner <> 'DRAW')""",
    }.items()
)

FIXTURE_COMPLETENESS = f"""
WITH matches AS (SELECT *, home_team_id <> away_team_id AND {_ON_ROSTER} AS proper FROM stored_matches m),
seasons AS (
    SELECT s.id, (SELECT count(DISTINCT team_id) FROM stored_season_teams r WHERE r.season_id = s.id) AS teams,
        count(DISTINCT (home_team_id, away_team_id)) FILTER (proper) AS covered, count(*) FILTER (proper) AS inside,
        count(*) FILTER (NOT proper) AS outside
    FROM stored_seasons s LEFT JOIN matches ON season_id = s.id GROUP BY s.id)
SELECT id AS season_id, teams AS team_count, teams * (teams - 1) AS expected_pairings, covered AS covered_pairings,
    expected_pairings - covered AS missing_pairings, inside - covered AS surplus_matches, outside AS foreign_matches,
    missing_pairings = 0 AND surplus_matches = 0 AND outside = 0 AS complete
FROM seasons
"""

REPEATED_FEED_KEYS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed_name, load_seq, competition_code, id, count(DISTINCT feed_id) AS occurrences,
        count(DISTINCT struct_pack({columns})) AS versions, max(feed_id) AS winning_feed_id
    FROM {feed} WHERE id IS NOT NULL GROUP BY ALL HAVING occurrences > 1"""
    for feed, columns in {
        "competition_feed": "code, name",
        "season_feed": "competition_id, start_date, end_date, current_matchday",
        "team_feed": "name, short_name, tla, crest_url",
        "match_feed": MATCH_COLUMNS,
    }.items()
)

FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT load_seq, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count, count(DISTINCT {column}) FILTER (n > 1) AS repeated_values
    FROM (SELECT *, count(*) OVER (PARTITION BY load_seq, {column}) AS n FROM (SELECT DISTINCT * FROM match_feed))
    GROUP BY load_seq"""
    for column in MATCH_COLUMNS.split(", ")
)
