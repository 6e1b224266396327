"""The results of this package's jobs in plain DuckDB SQL, without regard to scale. The tests compare the two."""

from touchline.ingest.duckdb_sql import ADMIT_FEED_UNITS, MATCH_COLUMNS, valid_rows_sql
from touchline.plans.duckdb_sql import (
    CURRENT_SEASONS,
    GOAL_DIFFERENCE_PAGE,
    HOME_AWAY_PAGE,
    LEAGUE_OVERVIEW,
    MATCH_FACTS,
    ROSTER,
    STANDINGS_PAGE,
    TEAM_MATCH_RESULTS,
    TEAM_STANDINGS,
    match_sides_sql,
    total,
)

# For each table, its feed and the columns of a feed row as they are stored.
TABLE_PROJECTIONS = {
    "competitions": ("competition_feed", "id, code[:10] AS code, name[:100] AS name"),
    "seasons": (
        "season_feed",
        "id, competition_id, start_date, end_date, current_matchday",
    ),
    "teams": (
        "team_feed",
        "id, name[:150] AS name, short_name[:100] AS short_name, tla[:10] AS tla, crest_url",
    ),
    "matches": ("match_feed", MATCH_COLUMNS.replace("status", "status[:30] AS status")),
}


def _upsert_sql(table: str, restriction: str = "") -> str:
    feed, columns = TABLE_PROJECTIONS[table]
    return f"""
    WITH winners AS (SELECT DISTINCT ON (id) {columns} FROM {valid_rows_sql(feed)} {restriction} ORDER BY feed_id DESC)
    SELECT w.*,
        CASE WHEN s.id IS NULL THEN 'inserted' WHEN s IS DISTINCT FROM w THEN 'updated' ELSE 'unchanged' END AS action
    FROM winners w LEFT JOIN stored_{table} s ON s.id = w.id
    UNION ALL SELECT *, 'unchanged' FROM stored_{table} WHERE id NOT IN (SELECT id FROM winners)"""


def _merge_roster_sql(restriction: str = "") -> str:
    return f"""
    SELECT *, NULL::BIGINT AS first_feed_id FROM {ROSTER}
    UNION ALL
    SELECT season_id, team_id, min(feed_id) FROM {valid_rows_sql("roster_feed")} {restriction}
    ANTI JOIN stored_season_teams USING (season_id, team_id) GROUP BY ALL"""


UPSERT_COMPETITIONS = _upsert_sql("competitions")
UPSERT_SEASONS = _upsert_sql("seasons")
UPSERT_TEAMS = _upsert_sql("teams")
UPSERT_MATCHES = _upsert_sql("matches")
INSERT_SEASON_TEAMS = _merge_roster_sql()

_ADMITTED_ONLY = "SEMI JOIN admitted USING (load_seq, competition_code)"
_MERGE_ACTIONS_SQL = {
    **{table: _upsert_sql(table, _ADMITTED_ONLY) for table in TABLE_PROJECTIONS},
    "season_teams": f"""SELECT if(first_feed_id IS NULL, 'unchanged', 'inserted') AS action
        FROM ({_merge_roster_sql(_ADMITTED_ONLY)})""",
}

LOAD_FEED_UNITS = (
    f"WITH admitted AS MATERIALIZED (FROM ({ADMIT_FEED_UNITS}) WHERE admitted) "
    + " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM stored_{table}) AS rows_before,
        count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS updated,
        (SELECT count(*) FROM stored_{table}) + inserted AS rows_after
    FROM ({actions})"""
        for table, actions in _MERGE_ACTIONS_SQL.items()
    )
)

MATCH_HISTORY = f"""
WITH openers AS (
    FROM (FROM {valid_rows_sql("match_feed")} UNION ALL BY NAME FROM stored_matches)
    QUALIFY struct_pack({MATCH_COLUMNS})
        IS DISTINCT FROM lag(struct_pack({MATCH_COLUMNS})) OVER (PARTITION BY id ORDER BY feed_id NULLS FIRST))
SELECT {MATCH_COLUMNS}, (row_number() OVER w)::INT AS version, landed_at AS valid_from,
    lead(landed_at) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current
FROM openers WINDOW w AS (PARTITION BY id ORDER BY feed_id NULLS FIRST)
"""


def _points_tables_sql(matches: str) -> str:
    finished = f"(FROM {matches} WHERE status = 'FINISHED')"
    return f"""(SELECT season_id, team_id, count(match_id) AS played, {total("3 * win + draw")} AS points
        FROM {ROSTER} LEFT JOIN {match_sides_sql(finished)} USING (season_id, team_id) GROUP BY ALL)"""


INCREMENTAL_STANDINGS_REFRESH = f"""
WITH merged AS MATERIALIZED ({UPSERT_MATCHES}),
changed AS (FROM merged WHERE action <> 'unchanged')
SELECT season_id, team_id, b.played AS played_before, b.points AS points_before, a.played, a.points
FROM {_points_tables_sql("stored_matches")} b JOIN {_points_tables_sql("merged")} a USING (season_id, team_id)
WHERE season_id IN (
    SELECT season_id FROM changed UNION SELECT season_id FROM stored_matches WHERE id IN (SELECT id FROM changed))
"""

MART_TOTALS = " UNION ALL ".join(
    f"""SELECT '{mart}' AS mart, competition_id, count(*) AS row_count, {total(points)} AS points
    FROM ({rows}) GROUP BY competition_id"""
    for mart, rows, points in (
        ("fct_matches", MATCH_FACTS, "home_points + away_points"),
        ("team_match_results", TEAM_MATCH_RESULTS, "points"),
        ("team_standings", TEAM_STANDINGS, "points"),
    )
)

DASHBOARD_HEADLINES = f"""
WITH standings AS (SELECT *, count(*) OVER (PARTITION BY season_id) AS teams FROM ({TEAM_STANDINGS}))
SELECT c.id AS competition_id, c.name AS competition_name, s.season_id, coalesce(teams, 0) AS team_count,
    coalesce(matches_played, 0) AS matches_played, coalesce(total_goals, 0) AS total_goals,
    team_id AS leader_id, points AS leader_points
FROM stored_competitions c JOIN {CURRENT_SEASONS} s ON s.competition_id = c.id
LEFT JOIN ({LEAGUE_OVERVIEW}) o ON o.season_id = s.season_id
LEFT JOIN standings t ON t.season_id = s.season_id AND t.position = 1
"""

LEAGUE_DASHBOARD = f"""
SELECT s.*, home_points_per_match, away_points_per_match, place AS goal_difference_place,
    coalesce(matches_played, 0) AS matches_played, total_goals, average_goals, draw_percentage
FROM ({STANDINGS_PAGE}) s
JOIN ({HOME_AWAY_PAGE}) h USING (season_id, team_id)
JOIN ({GOAL_DIFFERENCE_PAGE}) g USING (season_id, team_id)
LEFT JOIN ({LEAGUE_OVERVIEW}) o USING (season_id)
WHERE competition_code IN ('PD', 'PL', 'BL1', 'SA', 'FL1')
"""
