"""Datasets for the four dashboard pages and the per-competition summary.

The page queries filter competitions by `codes` and include all competitions by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from touchline.functions.numbers import percentage, rounded_ratio
from touchline.functions.results import TOTAL_GOALS
from touchline.functions.sql import to_columns
from touchline.operators.joins import lookup
from touchline.operators.ordering import add_group_row_number
from touchline.plans.marts import (
    RECORD_COLUMNS,
    get_counted_matches,
    get_season_details,
    build_season_records,
    with_positions,
)
from touchline.plans.staging import filter_league_by_competitions
from touchline.schema import League
from touchline.sources.tables import read_stored_tables


def get_current_seasons(seasons: DataFrame) -> DataFrame:
    """Return each competition's latest season by start date, breaking ties by highest id."""
    return seasons.groupBy("competition_id").agg(
        expr("max(struct(start_date, id)).id AS season_id")
    )


def filter_to_current_seasons(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Keep the rows whose `season_id` is a competition's current season."""
    return lookup(df, get_current_seasons(seasons), "season_id", "semi")


def build_current_season_records(league: League) -> DataFrame:
    """Build team records for the current seasons, filtering out past seasons first to avoid aggregating them."""
    current_league = league.replacing(
        matches=filter_to_current_seasons(league.matches, league.seasons),
        season_teams=filter_to_current_seasons(league.season_teams, league.seasons),
    )
    return build_season_records(current_league, get_counted_matches(current_league))


def build_overview_dataset(
    counted_matches: DataFrame, season_details: DataFrame
) -> DataFrame:
    """Aggregate key metrics per season. Goal metrics use matches with both scores; the draw percentage uses all.

    Args:
        counted_matches: The matches that count towards the standings.
        season_details: One row per `season_id` with the competition's id and name and the season's label.
    """
    metrics = {
        "matches_played": "count(*)",
        "total_goals": f"sum({TOTAL_GOALS})",
        "average_goals": rounded_ratio(f"sum({TOTAL_GOALS})", f"count({TOTAL_GOALS})"),
        "draw_percentage": percentage("count_if(winner = 'DRAW')", "count(*)"),
    }
    totals = counted_matches.groupBy("season_id").agg(*to_columns(**metrics))
    return totals.join(season_details, "season_id").selectExpr(
        "competition_id", "competition_name", "season_id", "season", *metrics
    )


def build_standings_dataset(standings: DataFrame) -> DataFrame:
    """Select the standard league table columns."""
    return standings.selectExpr(
        "competition_id",
        "competition_code",
        "season_id",
        "position",
        "team_id",
        "team_name",
        *RECORD_COLUMNS,
    )


def build_home_away_dataset(records: DataFrame) -> DataFrame:
    """Select home and away points per match, which are null if a team has not played at that venue."""
    return records.selectExpr(
        "competition_id",
        "season_id",
        "team_id",
        "team_name",
        "home_points_per_match",
        "away_points_per_match",
    )


def build_goal_difference_dataset(
    records: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Rank each season's teams by goal difference. `sized_by` is forwarded to `add_group_row_number`."""
    teams = records.selectExpr(
        "competition_id", "season_id", "team_id", "team_name", "goal_difference"
    )
    ranked = add_group_row_number(
        teams, ["season_id"], [desc("goal_difference"), "team_id"], "place", sized_by
    )
    return ranked.selectExpr(
        "competition_id",
        "season_id",
        "place",
        "team_id",
        "team_name",
        "goal_difference",
    )


def build_competition_summaries(
    league: League, overview: DataFrame, standings: DataFrame
) -> DataFrame:
    """Return the current season's team, match and goal counts and leader for each competition that has a season."""
    leaders = standings.groupBy("season_id").agg(
        *to_columns(
            "count(*) AS team_count",
            "min_by(team_id, position) AS leader_id",
            "min_by(points, position) AS leader_points",
        )
    )
    return (
        league.competitions.selectExpr(
            "id AS competition_id", "name AS competition_name"
        )
        .join(get_current_seasons(league.seasons), "competition_id")
        .join(leaders, "season_id", "left")
        .join(
            overview.select("season_id", "matches_played", "total_goals"),
            "season_id",
            "left",
        )
        .selectExpr(
            "competition_id",
            "competition_name",
            "season_id",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("team_count", "matches_played", "total_goals")
            ),
            "leader_id",
            "leader_points",
        )
    )


def league_overview(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return matches played, total goals, goals per match and draw percentage for each season."""
    league = filter_league_by_competitions(read_stored_tables(spark, data_dir), codes)
    return build_overview_dataset(
        get_counted_matches(league), get_season_details(league)
    )


def standings_page(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return the current standings for each competition."""
    league = filter_league_by_competitions(read_stored_tables(spark, data_dir), codes)
    return build_standings_dataset(
        with_positions(build_current_season_records(league), league)
    )


def home_away_page(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return each team's home and away points per match in the current season."""
    return build_home_away_dataset(
        build_current_season_records(
            filter_league_by_competitions(read_stored_tables(spark, data_dir), codes)
        )
    )


def goal_difference_page(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Rank each competition's teams by goal difference in the current season."""
    league = filter_league_by_competitions(read_stored_tables(spark, data_dir), codes)
    return build_goal_difference_dataset(
        build_current_season_records(league),
        sized_by=league.season_teams.select("season_id"),
    )
