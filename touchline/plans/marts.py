"""The three marts: facts per match, results per team and match, and standings per team and season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from touchline.functions.dates import season_label, to_utc_date
from touchline.functions.numbers import rounded_ratio
from touchline.functions.results import (
    HOME_MARGIN,
    IS_FINISHED,
    TOTAL_GOALS,
    points_for,
)
from touchline.functions.sql import to_columns, sum_aggs
from touchline.operators.joins import (
    lookup,
    materialise_filter_keys,
    filter_by_known_ids,
)
from touchline.operators.limits import broadcast_rows, large_group_rows
from touchline.operators.ordering import add_group_row_number
from touchline.operators.sides import explode_match_sides
from touchline.plans.staging import apply_staging_names
from touchline.schema import League
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_stored_tables

SEASON_COLUMNS = (
    "competition_id",
    "competition_code",
    "competition_name",
    "season_id",
    "season",
)
ROSTER_KEY = ["season_id", "team_id"]

_SIDES = ("home_team", "away_team")

# Maximum number of teams a season can have for their names to be collected into a single-row map.
_MAX_TEAMS_PER_ROW = 256

# Match fact columns that are populated only for finished matches.
_OUTCOME_EXPRESSIONS = {
    "winner_team": "CASE winner WHEN 'HOME_TEAM' THEN home_team WHEN 'AWAY_TEAM' THEN away_team END",
    "result": "decode(winner, 'HOME_TEAM', 'HOME_WIN', 'AWAY_TEAM', 'AWAY_WIN', 'DRAW', 'DRAW')",
    "total_goals": TOTAL_GOALS,
    "goal_difference": HOME_MARGIN,
    "is_draw": "winner = 'DRAW'",
    "home_points": points_for("'HOME_TEAM'"),
    "away_points": points_for("'AWAY_TEAM'"),
}

# Expressions summed over a team's match rows to build its record.
_RECORD_EXPRESSIONS = {
    "played": "1",
    "wins": "win",
    "draws": "draw",
    "losses": "loss",
    "goals_for": "goals_for",
    "goals_against": "goals_against",
    "goal_difference": "goal_difference",
    "points": "points",
}
_VENUE_CONDITIONS = {"home": "at_home", "away": "NOT at_home"}
_VENUE_SPLIT_COLUMNS = ("played", "wins", "points")

RECORD_COLUMNS = tuple(_RECORD_EXPRESSIONS)


def record_aggregates(*names: str) -> list[Column]:
    """Build aggregates for the named record columns over `explode_match_sides` output. Null goals count as 0."""
    return to_columns(
        *(f"coalesce(sum({_RECORD_EXPRESSIONS[name]}), 0) AS {name}" for name in names)
    )


def standings_order() -> list[Column | str]:
    """Return the sort order for standings. Ties are always broken, and head-to-head results are ignored."""
    return [
        desc("points"),
        desc("goal_difference"),
        desc("goals_for"),
        "team_name",
        "team_id",
    ]


def get_season_details(league: League) -> DataFrame:
    """Return each season of a known competition, with its label and the competition's code and name."""
    staging = apply_staging_names(league)
    labelled_seasons = staging.seasons.selectExpr(
        "*", f"{season_label('start_date', 'end_date')} AS season"
    )
    return lookup(labelled_seasons, staging.competitions, "competition_id").selectExpr(
        *SEASON_COLUMNS
    )


def get_counted_matches(league: League) -> DataFrame:
    """Return the matches that count towards the standings: finished matches between known teams."""
    return filter_by_known_ids(
        league.matches.filter(IS_FINISHED),
        ("home_team_id", "away_team_id"),
        league.teams.select("id"),
    )


def with_side_names(
    matches: DataFrame, teams: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add both team names as `home_team` and `away_team`."""
    for side in _SIDES:
        matches = lookup(
            matches,
            teams.selectExpr(f"id AS {side}_id", f"name AS {side}"),
            f"{side}_id",
            how,
        )
    return matches


def with_team_name(df: DataFrame, league: League) -> DataFrame:
    """Add `team_name` by joining on `team_id`, dropping rows with an unknown team."""
    return lookup(
        df, league.teams.selectExpr("id AS team_id", "name AS team_name"), "team_id"
    )


def with_competition_id(df: DataFrame, league: League) -> DataFrame:
    """Add `competition_id` by joining on `season_id`, dropping rows with an unknown season."""
    return lookup(
        df, league.seasons.selectExpr("id AS season_id", "competition_id"), "season_id"
    )


def _enrich_matches(league: League) -> DataFrame:
    """Join the staged matches to both team names and their season details, dropping unmatched rows.

    Teams and seasons are broadcast if they fit within the broadcast row limit. Otherwise team names are collected
    into a map per season, so the matches are shuffled only once, by season. To avoid skew, matches in seasons with
    very many matches or teams are joined directly to the teams instead, which distributes them across all tasks.
    """
    matches = apply_staging_names(league).matches
    season_details = get_season_details(league)
    teams = league.teams.select("id", "name")
    spark = matches.sparkSession
    if teams.select("id").union(league.seasons.select("id")).count() <= broadcast_rows(
        spark
    ):
        for side in _SIDES:
            matches = matches.join(
                teams.toDF(f"{side}_id", side).hint("broadcast"), f"{side}_id"
            )
        return matches.join(season_details.hint("broadcast"), "season_id")

    appearances = matches.selectExpr(
        "season_id", "explode(array(home_team_id, away_team_id)) AS id"
    )
    appearance_counts = materialize(appearances.groupBy("season_id", "id").count())
    is_large = (
        f"sum(count) > {2 * large_group_rows(spark)} OR count(*) > {_MAX_TEAMS_PER_ROW}"
    )
    large_seasons = materialise_filter_keys(
        appearance_counts.groupBy("season_id")
        .agg(*to_columns(is_large=is_large))
        .filter("is_large")
        .drop("is_large")
    )

    named_teams = lookup(
        lookup(appearance_counts, large_seasons, "season_id", "anti"), teams, "id"
    )
    team_name_maps = named_teams.groupBy("season_id").agg(
        *to_columns(names="map_from_entries(collect_list(struct(id, name)))")
    )
    unskewed_matches = lookup(matches, large_seasons, "season_id", "anti").join(
        team_name_maps.join(season_details, "season_id"), "season_id"
    )
    unskewed_matches = unskewed_matches.withColumns(
        {side: F.expr(f"names[{side}_id]") for side in _SIDES}
    ).drop("names")
    skewed_matches = with_side_names(
        lookup(
            matches,
            materialise_filter_keys(season_details.join(large_seasons, "season_id")),
            "season_id",
        ),
        teams,
    )
    return unskewed_matches.dropna(subset=list(_SIDES)).unionByName(skewed_matches)


def build_facts_mart(league: League) -> DataFrame:
    """Build one row per match with a known season, competition and teams. Outcome columns are null unless finished."""
    return _enrich_matches(league).selectExpr(
        "match_id",
        *SEASON_COLUMNS,
        "matchday",
        "match_datetime_utc",
        f"{to_utc_date('match_datetime_utc')} AS match_date",
        "home_team_id",
        "home_team",
        "away_team_id",
        "away_team",
        "status",
        "home_goals",
        "away_goals",
        "winner AS winner_code",
        *(
            f"IF({IS_FINISHED}, {expr}, NULL) AS {name}"
            for name, expr in _OUTCOME_EXPRESSIONS.items()
        ),
    )


def get_finished_facts(facts: DataFrame) -> DataFrame:
    """Filter the facts mart to finished matches and rename `winner_code` to its stored name, `winner`."""
    return facts.filter(IS_FINISHED).withColumnRenamed("winner_code", "winner")


def build_results_mart(facts: DataFrame) -> DataFrame:
    """Build one row per side of each finished match. A null or invalid winner gives both LOSS, with no flag set."""
    match_columns = ("match_id", *SEASON_COLUMNS, "matchday", "match_date")
    return explode_match_sides(
        get_finished_facts(facts), *match_columns, "home_team", "away_team"
    ).selectExpr(
        *match_columns,
        "team_id",
        "IF(at_home, home_team, away_team) AS team_name",
        "opponent_id",
        "IF(at_home, away_team, home_team) AS opponent_name",
        "IF(at_home, 'HOME', 'AWAY') AS venue",
        "goals_for",
        "goals_against",
        "goal_difference",
        "CASE WHEN win = 1 THEN 'WIN' WHEN draw = 1 THEN 'DRAW' ELSE 'LOSS' END AS result",
        "points",
        "win",
        "draw",
        "loss",
    )


def build_season_records(league: League, counted_matches: DataFrame) -> DataFrame:
    """Aggregate `counted_matches` into a season record for each roster team, overall and by venue.

    Roster teams that have not played get zero totals, and teams missing from the roster are excluded.
    """
    venue_exprs = {
        f"{venue}_{name}": f"IF({condition}, {_RECORD_EXPRESSIONS[name]}, 0)"
        for venue, condition in _VENUE_CONDITIONS.items()
        for name in _VENUE_SPLIT_COLUMNS
    }
    totals = (
        explode_match_sides(counted_matches, "season_id")
        .groupBy(*ROSTER_KEY)
        .agg(*record_aggregates(*_RECORD_EXPRESSIONS), *sum_aggs(**venue_exprs))
    )
    records = league.roster.join(totals, ROSTER_KEY, "left").fillna(
        0, [*_RECORD_EXPRESSIONS, *venue_exprs]
    )
    venue_columns = []
    for venue in _VENUE_CONDITIONS:
        venue_columns += [f"{venue}_{name}" for name in _VENUE_SPLIT_COLUMNS]
        venue_columns.append(
            f"{rounded_ratio(f'{venue}_points', f'{venue}_played')} AS {venue}_points_per_match"
        )
    return lookup(
        with_team_name(records, league), get_season_details(league), "season_id"
    ).selectExpr(
        *SEASON_COLUMNS, "team_id", "team_name", *_RECORD_EXPRESSIONS, *venue_columns
    )


def with_positions(records: DataFrame, league: League) -> DataFrame:
    """Add each team's `position` in its season's standings as the first column."""
    return add_group_row_number(
        records,
        ["season_id"],
        standings_order(),
        "position",
        league.season_teams.select("season_id"),
    )


def build_standings_mart(league: League, facts: DataFrame | None = None) -> DataFrame:
    """Build the standings for every season. Pass the facts mart if already written, to avoid repeating its joins."""
    counted_matches = (
        get_counted_matches(league) if facts is None else get_finished_facts(facts)
    )
    return with_positions(build_season_records(league, counted_matches), league)


def match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its competition, season label, team names, outcome and points."""
    return build_facts_mart(read_stored_tables(spark, data_dir))


def team_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result row per team for each finished match."""
    return build_results_mart(build_facts_mart(read_stored_tables(spark, data_dir)))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for every season, with home and away splits."""
    return build_standings_mart(read_stored_tables(spark, data_dir))
