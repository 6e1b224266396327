"""Registry of the queries that can run against a data folder, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.ingest import feeds, history, loads, records, repair, responses
from touchline.jobs import (
    archive,
    daily,
    feed_loads,
    ingestion,
    points_refresh,
    publishing,
    retries,
)
from touchline.models import duplicates, expected_goals, forecast, ratings, styles
from touchline.plans import dashboards, marts, reports, seasons, staging, teams
from touchline.quality import feed_profiles, stored_audits
from touchline.streaming import events, landed_responses, live_tables, monitors

_QUERY_FUNCTIONS = (
    daily.daily_run,
    ingestion.ingest_responses,
    ingestion.bootstrap_tables,
    retries.retry_failed_loads,
    archive.archive_backfill,
    publishing.build_marts,
    publishing.dashboard_refresh,
    publishing.league_dashboard,
    publishing.quality_report,
    feed_loads.load_feed_units,
    feed_loads.upsert_competitions,
    feed_loads.upsert_seasons,
    feed_loads.upsert_teams,
    feed_loads.upsert_matches,
    feed_loads.insert_season_teams,
    feed_loads.match_history,
    points_refresh.incremental_standings_refresh,
    staging.select_competitions,
    marts.match_facts,
    marts.team_match_results,
    marts.team_standings,
    dashboards.league_overview,
    dashboards.standings_page,
    dashboards.home_away_page,
    dashboards.goal_difference_page,
    reports.most_wins,
    reports.top_scoring_teams,
    reports.average_goals,
    reports.home_win_rate,
    reports.matchday_goals,
    reports.draw_rate,
    reports.home_advantage,
    reports.results_rollup,
    reports.scoreline_distribution,
    seasons.standings_by_matchday,
    seasons.head_to_head_standings,
    seasons.all_time_table,
    seasons.roster_changes,
    seasons.title_race,
    seasons.strength_of_schedule,
    teams.head_to_head,
    teams.team_form,
    teams.team_streaks,
    responses.check_responses,
    responses.request_retries,
    records.extract_competition_seasons,
    records.extract_teams,
    records.extract_matches,
    records.missing_required_keys,
    records.document_key_profile,
    repair.repair_matches,
    loads.load_summary,
    loads.run_outcomes,
    loads.load_failure_reasons,
    feeds.admit_feed_units,
    feeds.row_rule_violations,
    feeds.unique_violations,
    feeds.reference_violations,
    history.result_corrections,
    history.stale_overwrites,
    history.vanished_matches,
    stored_audits.orphan_rows,
    stored_audits.stored_rule_violations,
    stored_audits.unaccepted_values,
    stored_audits.match_consistency_audit,
    stored_audits.fixture_completeness,
    feed_profiles.repeated_feed_keys,
    feed_profiles.feed_column_profile,
    feed_profiles.approx_feed_coverage,
    feed_profiles.approx_result_delay,
    feed_profiles.approx_busiest_keys,
    landed_responses.incremental_ingest,
    landed_responses.stream_refresh_pairing,
    live_tables.stream_upsert_matches,
    live_tables.stream_live_standings,
    monitors.stream_validate_matches,
    monitors.stream_feed_activity,
    events.stream_status_changes,
    events.stream_new_results,
    ratings.team_components,
    ratings.elo_ratings,
    ratings.colley_ratings,
    ratings.win_graph_rank,
    forecast.match_outcome_forecast,
    expected_goals.expected_goals_model,
    expected_goals.season_projection,
    styles.team_style_clusters,
    duplicates.duplicate_team_detection,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query for query in _QUERY_FUNCTIONS
}
