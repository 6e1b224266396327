"""Map query names to their DuckDB reference SQL, where available."""

from touchline.ingest import duckdb_sql as ingest_sql
from touchline.jobs import duckdb_sql as jobs_sql
from touchline.plans import duckdb_sql as plans_sql
from touchline.quality import duckdb_sql as quality_sql
from touchline.streaming import duckdb_sql as streaming_sql

SQL_BY_QUERY = {
    "load_feed_units": jobs_sql.LOAD_FEED_UNITS,
    "upsert_competitions": jobs_sql.UPSERT_COMPETITIONS,
    "upsert_seasons": jobs_sql.UPSERT_SEASONS,
    "upsert_teams": jobs_sql.UPSERT_TEAMS,
    "upsert_matches": jobs_sql.UPSERT_MATCHES,
    "insert_season_teams": jobs_sql.INSERT_SEASON_TEAMS,
    "match_history": jobs_sql.MATCH_HISTORY,
    "incremental_standings_refresh": jobs_sql.INCREMENTAL_STANDINGS_REFRESH,
    "select_competitions": plans_sql.SELECT_COMPETITIONS,
    "match_facts": plans_sql.MATCH_FACTS,
    "team_match_results": plans_sql.TEAM_MATCH_RESULTS,
    "team_standings": plans_sql.TEAM_STANDINGS,
    "league_overview": plans_sql.LEAGUE_OVERVIEW,
    "standings_page": plans_sql.STANDINGS_PAGE,
    "home_away_page": plans_sql.HOME_AWAY_PAGE,
    "goal_difference_page": plans_sql.GOAL_DIFFERENCE_PAGE,
    "most_wins": plans_sql.MOST_WINS,
    "top_scoring_teams": plans_sql.TOP_SCORING_TEAMS,
    "average_goals": plans_sql.AVERAGE_GOALS,
    "home_win_rate": plans_sql.HOME_WIN_RATE,
    "matchday_goals": plans_sql.MATCHDAY_GOALS,
    "draw_rate": plans_sql.DRAW_RATE,
    "home_advantage": plans_sql.HOME_ADVANTAGE,
    "results_rollup": plans_sql.RESULTS_ROLLUP,
    "scoreline_distribution": plans_sql.SCORELINE_DISTRIBUTION,
    "standings_by_matchday": plans_sql.STANDINGS_BY_MATCHDAY,
    "head_to_head_standings": plans_sql.HEAD_TO_HEAD_STANDINGS,
    "all_time_table": plans_sql.ALL_TIME_TABLE,
    "roster_changes": plans_sql.ROSTER_CHANGES,
    "title_race": plans_sql.TITLE_RACE,
    "strength_of_schedule": plans_sql.STRENGTH_OF_SCHEDULE,
    "head_to_head": plans_sql.HEAD_TO_HEAD,
    "team_form": plans_sql.TEAM_FORM,
    "team_streaks": plans_sql.TEAM_STREAKS,
    "check_responses": ingest_sql.CHECK_RESPONSES,
    "request_retries": ingest_sql.REQUEST_RETRIES,
    "admit_feed_units": ingest_sql.ADMIT_FEED_UNITS,
    "row_rule_violations": ingest_sql.ROW_RULE_VIOLATIONS,
    "unique_violations": ingest_sql.UNIQUE_VIOLATIONS,
    "reference_violations": ingest_sql.REFERENCE_VIOLATIONS,
    "result_corrections": ingest_sql.RESULT_CORRECTIONS,
    "stale_overwrites": ingest_sql.STALE_OVERWRITES,
    "vanished_matches": ingest_sql.VANISHED_MATCHES,
    "orphan_rows": quality_sql.ORPHAN_ROWS,
    "stored_rule_violations": quality_sql.STORED_RULE_VIOLATIONS,
    "unaccepted_values": quality_sql.UNACCEPTED_VALUES,
    "match_consistency_audit": quality_sql.MATCH_CONSISTENCY_AUDIT,
    "fixture_completeness": quality_sql.FIXTURE_COMPLETENESS,
    "stream_refresh_pairing": streaming_sql.REFRESH_PAIRS,
    "stream_upsert_matches": streaming_sql.CURRENT_MATCHES,
    "stream_live_standings": streaming_sql.LIVE_TOTALS,
    "stream_validate_matches": streaming_sql.ROUTE_COUNTS,
    "stream_feed_activity": streaming_sql.FEED_ACTIVITY,
    "stream_status_changes": streaming_sql.STATUS_CHANGES,
    "stream_new_results": streaming_sql.RESULT_ANNOUNCEMENTS,
}
