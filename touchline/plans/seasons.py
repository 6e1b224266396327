"""Season analytics: matchday and all-time standings, title races, strength of schedule and roster changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from touchline.functions.numbers import rounded_ratio
from touchline.functions.results import IS_DECIDED, IS_FINISHED, POINTS_FOR_WIN
from touchline.functions.sql import to_columns, is_in, sum_aggs
from touchline.operators.joins import lookup
from touchline.operators.ordering import OrderedGroups, add_group_row_number
from touchline.operators.sides import explode_match_sides
from touchline.plans.marts import (
    ROSTER_KEY,
    get_counted_matches,
    record_aggregates,
    standings_order,
    with_competition_id,
    with_team_name,
)
from touchline.schema import KNOWN_STATUSES, League
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_stored_tables

# Statuses of matches in which points can still be earned.
OPEN_STATUSES = tuple(
    status
    for status in KNOWN_STATUSES
    if status not in ("FINISHED", "CANCELLED", "AWARDED")
)


def build_matchday_standings(league: League) -> DataFrame:
    """Return each roster team's running totals, position and places gained for every matchday with a counted match."""
    measures = ("played", "points", "goals_for", "goal_difference")
    matches = get_counted_matches(league).filter("matchday IS NOT NULL")
    matchday_totals = (
        explode_match_sides(matches, "season_id", "matchday")
        .groupBy("season_id", "team_id", "matchday")
        .agg(*record_aggregates(*measures))
    )
    # Both the collected set and each team-season window partition are bounded by the number of matchdays.
    season_matchdays = matches.groupBy("season_id").agg(
        expr("collect_set(matchday) AS matchdays")
    )
    window_spec = "PARTITION BY season_id, team_id ORDER BY matchday"
    running_totals = (
        lookup(with_team_name(league.roster, league), season_matchdays, "season_id")
        .selectExpr(
            "season_id", "team_id", "team_name", "explode(matchdays) AS matchday"
        )
        .join(matchday_totals, ["season_id", "team_id", "matchday"], "left")
        .withColumns(
            {
                name: expr(f"sum(coalesce({name}, 0)) OVER ({window_spec})")
                for name in measures
            }
        )
    )
    rosters = league.season_teams.select("season_id")
    return add_group_row_number(
        running_totals,
        ["season_id", "matchday"],
        standings_order(),
        "position",
        rosters,
    ).selectExpr(
        "season_id",
        "matchday",
        "team_id",
        "position",
        *measures,
        f"lag(position) OVER ({window_spec}) - position AS places_gained",
    )


def build_head_to_head_standings(league: League) -> DataFrame:
    """Build standings that use head-to-head results as the first tiebreaker.

    Teams tied on points are ranked by points and then goal difference in their matches against each other. Remaining
    ties fall back to the default standings order.
    """
    measures = ("points", "goal_difference", "goals_for")
    pairings = materialize(
        explode_match_sides(get_counted_matches(league), "season_id")
        .groupBy(*ROSTER_KEY, "opponent_id")
        .agg(*record_aggregates(*measures))
    )
    totals = pairings.groupBy(*ROSTER_KEY).agg(*record_aggregates(*measures))
    teams = materialize(
        with_team_name(
            league.roster.join(totals, ROSTER_KEY, "left").fillna(0, measures), league
        )
    )
    pairings_with_points = pairings
    for side in ("team", "opponent"):
        side_points = teams.selectExpr(
            "season_id", f"team_id AS {side}_id", f"points AS {side}_points"
        )
        pairings_with_points = lookup(
            pairings_with_points, side_points, ["season_id", f"{side}_id"]
        )
    head_to_head_totals = (
        pairings_with_points.filter(
            "team_points = opponent_points AND team_id <> opponent_id"
        )
        .groupBy(*ROSTER_KEY)
        .agg(
            *to_columns(
                "sum(points) AS direct_points",
                "sum(goal_difference) AS direct_goal_difference",
            )
        )
    )
    tiebreakers = ["direct_points", "direct_goal_difference"]
    standings = teams.join(head_to_head_totals, ROSTER_KEY, "left").fillna(
        0, tiebreakers
    )
    order_by = [*map(desc, ["points", *tiebreakers]), *standings_order()[1:]]
    ranked = add_group_row_number(
        standings, ["season_id"], order_by, "position", teams.select("season_id")
    )
    return ranked.select(
        "season_id",
        "position",
        "team_id",
        "team_name",
        "points",
        *tiebreakers,
        *measures[1:],
    )


def build_all_time_standings(league: League) -> DataFrame:
    """Build each competition's standings across all seasons, for every team with a finished match in it."""
    measures = ("played", "wins", "draws", "losses", "goal_difference", "points")
    season_totals = (
        explode_match_sides(league.matches.filter(IS_FINISHED), "season_id")
        .groupBy("season_id", "team_id")
        .agg(*record_aggregates(*measures))
    )
    totals = (
        with_competition_id(season_totals, league)
        .groupBy("competition_id", "team_id")
        .agg(*sum_aggs(*measures, season_count="1"))
    )
    order_by = [desc("points"), desc("goal_difference"), "team_id"]
    return add_group_row_number(
        materialize(totals), ["competition_id"], order_by, "position"
    ).selectExpr(
        "competition_id",
        "team_id",
        "position",
        "season_count",
        *measures,
        f"{rounded_ratio('points', 'played')} AS points_per_match",
    )


def find_roster_changes(league: League) -> DataFrame:
    """Return the teams that joined or left a competition between consecutive seasons.

    A team joined if it was not in the competition's previous season, and left if it is not in the next one.
    `earlier_seasons` counts its appearances before the change.
    """
    order_by = ["start_date", "season_id"]
    seasons = OrderedGroups(
        league.seasons.selectExpr("competition_id", "start_date", "id AS season_id"),
        ["competition_id"],
        order_by,
    )
    adjacent_seasons = seasons.previous(seasons.rows, ["season_id"], "season_before")
    adjacent_seasons = seasons.finish(
        seasons.following(adjacent_seasons, ["season_id"], "season_after")
    )

    team_seasons = OrderedGroups(
        lookup(league.roster, adjacent_seasons, "season_id"),
        ["competition_id", "team_id"],
        order_by,
        sized_by=league.seasons.select("competition_id"),
    )
    appearances = team_seasons.number(team_seasons.rows, "appearance")
    appearances = team_seasons.previous(appearances, ["season_id"], "seen_before")
    appearances = team_seasons.following(appearances, ["season_id"], "seen_after")
    return (
        appearances.selectExpr("*", "explode(array(true, false)) AS joins")
        .filter(
            """IF(joins, season_before IS NOT NULL AND NOT season_before <=> seen_before,
                         season_after IS NOT NULL AND NOT season_after <=> seen_after)"""
        )
        .selectExpr(
            "competition_id",
            "IF(joins, season_id, season_after.season_id) AS season_id",
            "IF(joins, season_before.season_id, season_id) AS previous_season_id",
            "team_id",
            "IF(joins, 'joined', 'left') AS change",
            "IF(joins, appearance - 1, appearance) AS earlier_seasons",
        )
    )


def compute_title_race(league: League) -> DataFrame:
    """Compute each roster team's maximum possible points and title status in seasons with open matches.

    A team has clinched the title when it is the only one that can reach the leader's points. This does not account
    for rivals dropping points in their remaining matches against each other.
    """
    is_open = is_in("status", OPEN_STATUSES)
    active_seasons = league.matches.filter(is_open).select("season_id").distinct()
    matches = lookup(
        league.matches.filter(f"{IS_FINISHED} OR {is_open}"),
        active_seasons,
        "season_id",
        "semi",
    )
    totals = (
        explode_match_sides(matches, "season_id", "status")
        .groupBy("season_id", "team_id")
        .agg(
            *to_columns(
                f"sum(IF({IS_FINISHED}, points, 0)) AS points",
                f"count_if({is_open}) AS remaining",
            )
        )
    )
    teams = materialize(
        lookup(league.roster, active_seasons, "season_id", "semi")
        .join(totals, ROSTER_KEY, "left")
        .fillna(0, ["points", "remaining"])
        .selectExpr("*", f"points + {POINTS_FOR_WIN} * remaining AS max_points")
    )
    # Pre-aggregate so each window partition has one row per distinct max_points rather than one per team.
    season_summaries = (
        teams.groupBy("season_id", "max_points")
        .agg(*to_columns("count(*) AS teams", "max(points) AS points"))
        .selectExpr("*", "max(points) OVER (PARTITION BY season_id) AS top_points")
        .filter("max_points >= top_points")
        .groupBy("season_id", "top_points")
        .agg(expr("sum(teams) AS contenders"))
    )
    return lookup(teams, season_summaries, "season_id").selectExpr(
        *teams.columns,
        "top_points - points AS points_behind",
        "max_points >= top_points AS can_catch_leader",
        "max_points >= top_points AND contenders = 1 AS clinched",
    )


def compute_schedule_strength(matches: DataFrame) -> DataFrame:
    """Compute each team's points per match by season, and its opponents' average against all other teams."""
    pairings = materialize(
        explode_match_sides(matches.filter(IS_DECIDED), "season_id")
        .groupBy("season_id", "team_id", "opponent_id")
        .agg(
            *to_columns(
                "count(*) AS meetings",
                "sum(points) AS won",
                f"sum({POINTS_FOR_WIN} * loss + draw) AS conceded",
            )
        )
    )
    opponent_totals = pairings.groupBy("season_id", expr("team_id AS opponent_id")).agg(
        *to_columns("sum(meetings) AS opponent_played", "sum(won) AS opponent_points")
    )
    return (
        lookup(pairings, opponent_totals, ["season_id", "opponent_id"])
        .selectExpr(
            "*",
            "try_divide(opponent_points - conceded, opponent_played - meetings) AS strength",
        )
        .selectExpr("*", "IF(strength IS NULL, 0, meetings) AS rated")
        .groupBy("season_id", "team_id")
        .agg(
            *to_columns(
                "sum(meetings) AS played",
                "sum(won) / sum(meetings) AS points_per_match",
                "sum(rated) AS rated_matches",
                "try_divide(sum(strength * meetings), sum(rated)) AS opponent_strength",
            )
        )
    )


def standings_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings after each matchday of each season."""
    return build_matchday_standings(read_stored_tables(spark, data_dir))


def head_to_head_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's standings with ties broken by head-to-head results before goal difference."""
    return build_head_to_head_standings(read_stored_tables(spark, data_dir))


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's standings across all of its seasons."""
    return build_all_time_standings(read_stored_tables(spark, data_dir))


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that joined or left a competition between seasons."""
    return find_roster_changes(read_stored_tables(spark, data_dir))


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each team in an active season can still catch the leader or has clinched the title."""
    return compute_title_race(read_stored_tables(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each team's opponents performed against the season's other teams."""
    return compute_schedule_strength(read_stored_tables(spark, data_dir).matches)
