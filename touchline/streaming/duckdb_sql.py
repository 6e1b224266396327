"""DuckDB reference queries that the tests compare against the final output of the streaming jobs."""

from touchline.ingest.duckdb_sql import (
    VIOLATED_RULES_BY_FEED,
    KNOWN_STATUS_LIST,
    valid_rows_sql,
    flattened_records_sql,
)
from touchline.jobs.duckdb_sql import TABLE_PROJECTIONS
from touchline.plans.duckdb_sql import match_sides_sql, total

CURRENT_MATCHES = f"""
SELECT DISTINCT ON (id) * FROM (
    SELECT {TABLE_PROJECTIONS["matches"][1]}, feed_id, fetched_at
    FROM {valid_rows_sql("match_feed")} WHERE status IN {KNOWN_STATUS_LIST}
    UNION ALL BY NAME FROM stored_matches)
ORDER BY fetched_at DESC NULLS LAST, feed_id DESC
"""

LIVE_TOTALS = f"""
WITH states AS MATERIALIZED (
    SELECT DISTINCT ON (id) * FROM (FROM {valid_rows_sql("match_feed")} UNION ALL BY NAME FROM stored_matches)
    ORDER BY feed_id DESC NULLS LAST)
SELECT season_id, team_id, count(*) AS played, {total("3 * win + draw")} AS points, {total("scored")} AS goals_for,
    {total("margin")} AS goal_difference
FROM {match_sides_sql("states")} WHERE status = 'FINISHED' GROUP BY ALL
"""

ROUTE_COUNTS = f"""
SELECT load_seq, competition_code,
    CASE WHEN len({VIOLATED_RULES_BY_FEED["match_feed"]}) > 0 THEN 'broken_rule'
        WHEN status NOT IN {KNOWN_STATUS_LIST} THEN 'unknown_status' ELSE 'accepted' END AS route,
    count(DISTINCT feed_id) AS row_count, min(feed_id) AS first_feed_id, max(feed_id) AS last_feed_id
FROM match_feed GROUP BY ALL
"""

FEED_ACTIVITY = f"""
SELECT to_timestamp(7200 * slot) AS window_start, to_timestamp(7200 * (slot + 3)) AS window_end, count(*) AS row_count,
    count(*) FILTER (status = 'FINISHED') AS finished_rows,
    count(*) FILTER (status IS NULL OR status NOT IN {KNOWN_STATUS_LIST}) AS unknown_status_rows,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late_rows,
    max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT *, floor(epoch(fetched_at) / 7200) - unnest([0, 1, 2]) AS slot FROM match_feed) GROUP BY slot
"""

STATUS_CHANGES = f"""
SELECT feed_id, id AS match_id, (row_number() OVER (PARTITION BY id ORDER BY feed_id))::INT AS change_number,
    landed_at, previous_status, status, previous_status IS NOT DISTINCT FROM 'FINISHED' AS reopened
FROM (
    SELECT *, lag(status) OVER (PARTITION BY id ORDER BY feed_id) AS previous_status
    FROM (SELECT DISTINCT * FROM match_feed WHERE id IS NOT NULL AND status IN {KNOWN_STATUS_LIST}))
WHERE status IS DISTINCT FROM previous_status
"""

RESULT_ANNOUNCEMENTS = f"""
SELECT DISTINCT ON (f.id) f.id AS match_id, feed_id, landed_at, c.name AS competition_name, h.name AS home_team,
    a.name AS away_team, home_goals, away_goals, winner
FROM {valid_rows_sql("match_feed")} f
LEFT JOIN stored_seasons s ON s.id = season_id LEFT JOIN stored_competitions c ON c.id = s.competition_id
LEFT JOIN stored_teams h ON h.id = home_team_id LEFT JOIN stored_teams a ON a.id = away_team_id
WHERE status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
    AND f.id NOT IN (SELECT id FROM stored_matches WHERE status = 'FINISHED')
ORDER BY feed_id
"""

REFRESH_PAIRS = f"""
SELECT l.response_id AS list_response_id, l.list_position, r.response_id AS refresh_response_id, r.match_id, r.attempt,
    (epoch_us(r.fetched_at) - epoch_us(l.fetched_at)) // 1000000 AS wait_seconds,
    if(r.status IN {KNOWN_STATUS_LIST}, r.status, NULL) AS status
FROM {flattened_records_sql("matches", "true")} l JOIN {flattened_records_sql("match", "true")} r
    ON r.load_seq = l.load_seq AND r.competition_code = l.competition_code AND r.match_id = l.id
WHERE l.doubtful AND epoch_us(r.fetched_at) - epoch_us(l.fetched_at) BETWEEN 0 AND 3600000000
"""
