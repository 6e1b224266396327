"""The staging layer: the five tables with columns renamed to avoid ambiguity in joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.operators.joins import lookup, materialise_filter_keys
from touchline.schema import (
    COMPETITIONS,
    MAIN_LEAGUES,
    MATCHES,
    SEASON_TEAMS,
    SEASONS,
    TABLES,
    TEAMS,
    League,
    Table,
)
from touchline.sources.tables import read_stored_tables

STAGING_COLUMN_NAMES = {
    COMPETITIONS: {
        "id": "competition_id",
        "code": "competition_code",
        "name": "competition_name",
    },
    SEASONS: {"id": "season_id"},
    TEAMS: {"id": "team_id", "name": "team_name"},
    SEASON_TEAMS: {},
    MATCHES: {"id": "match_id", "utc_date": "match_datetime_utc"},
}

_MOST_LISTED_SEASONS = 1000


def view_name(table: Table) -> str:
    return f"stg_{table.name}"


def apply_staging_names(league: League) -> League:
    """Rename each table's columns to their staging names."""
    return League(
        lambda table: league[table].withColumnsRenamed(STAGING_COLUMN_NAMES[table])
    )


def create_staging_views(league: League) -> None:
    """Register `stg_competitions`, `stg_seasons` and the other staging tables as temporary views."""
    staging = apply_staging_names(league)
    for table in TABLES:
        staging[table].createOrReplaceTempView(view_name(table))


def filter_league_by_competitions(
    league: League, codes: Sequence[str] | None
) -> League:
    """Filter the league by exact competition code, or return it unchanged for None. Teams are never filtered.

    The selected season ids are pushed down to the scans as an IN list, or as a range if there are too many.
    """
    if codes is None:
        return league
    competitions = league.competitions.filter(col("code").isin(list(codes)))
    seasons = materialise_filter_keys(
        league.seasons.join(
            competitions.selectExpr("id AS competition_id"), "competition_id", "semi"
        )
    )
    season_ids = seasons.selectExpr("id AS season_id")
    collected_ids = [
        season_id for (season_id,) in season_ids.take(_MOST_LISTED_SEASONS + 1)
    ]

    def filter_by_seasons(df: DataFrame) -> DataFrame:
        if len(collected_ids) <= _MOST_LISTED_SEASONS:
            return df.filter(col("season_id").isin(collected_ids))
        min_id, max_id = season_ids.selectExpr(
            "min(season_id)", "max(season_id)"
        ).first()
        return lookup(
            df.filter(col("season_id").between(min_id, max_id)),
            season_ids,
            "season_id",
            "semi",
        )

    filtered_tables = {
        "season_teams": filter_by_seasons(league.season_teams),
        "matches": filter_by_seasons(league.matches),
    }
    return league.replacing(
        competitions=competitions, seasons=seasons, **filtered_tables
    )


def filter_matches_by_competitions(league: League, codes: Sequence[str]) -> DataFrame:
    """Return matches of any status, filtered by exact competition code."""
    staging = apply_staging_names(filter_league_by_competitions(league, codes))
    seasons = materialise_filter_keys(
        lookup(
            staging.seasons,
            staging.competitions.drop("competition_name"),
            "competition_id",
        )
    )
    id_column, *other_columns = staging.matches.columns
    return lookup(staging.matches, seasons, "season_id").selectExpr(
        id_column, "competition_id", "competition_code", *other_columns
    )


def select_competitions(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = MAIN_LEAGUES
) -> DataFrame:
    """Return the matches of the selected competitions."""
    return filter_matches_by_competitions(read_stored_tables(spark, data_dir), codes)
