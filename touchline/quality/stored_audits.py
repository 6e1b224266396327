"""Audits that identify the stored rows causing data test failures or incorrect standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.results import HAS_SCORE, HOME_MARGIN, IS_FINISHED
from touchline.functions.sql import to_columns, names_where, is_in
from touchline.operators.constraints import (
    SUBJECT_KEY,
    own_id,
    references,
    extract_constraint_facts,
    find_invalid_rows,
    unique_value,
)
from touchline.operators.joins import lookup, materialise_filter_keys, union_all
from touchline.operators.limits import compute_partition_count
from touchline.operators.sides import explode_match_sides
from touchline.quality.data_tests import ACCEPTED_VALUES
from touchline.schema import KNOWN_STATUSES, MATCHES, TABLES, League, Table
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_feeds, read_stored_tables

_WINNER_BY_SCORE = f"decode(CAST(sign({HOME_MARGIN}) AS INT), 1, 'HOME_TEAM', -1, 'AWAY_TEAM', 0, 'DRAW')"

# Problems that can be detected from a single match row.
_ROW_PROBLEM_CONDITIONS = {
    "same_team": "home_team_id = away_team_id",
    "missing_score": f"{IS_FINISHED} AND NOT ({HAS_SCORE})",
    "missing_winner": f"{IS_FINISHED} AND winner IS NULL",
    "winner_against_score": f"{IS_FINISHED} AND winner <> {_WINNER_BY_SCORE}",
}


def _with_row_identifiers(league: League) -> League:
    """Add `source` (the stored table name) and `row_key` (the primary key as a string) to every table."""

    def add_identifiers(table: Table) -> DataFrame:
        key_sql = ", ".join(f"CAST({column} AS STRING)" for column in table.key)
        return league[table].selectExpr(
            "*",
            f"'{table.stored_name}' AS source",
            f"concat_ws('/', {key_sql}) AS row_key",
        )

    return League(add_identifiers)


def find_orphan_rows(league: League) -> DataFrame:
    """Return one row per stored row and foreign key that has no parent.

    The small set of missing ids is computed first from distinct values, so the full tables only need a semi join.
    """
    foreign_keys = extract_constraint_facts(
        _with_row_identifiers(league), [references], "source", "row_key"
    )
    missing_keys = (
        foreign_keys.select(*SUBJECT_KEY)
        .distinct()
        .join(extract_constraint_facts(league, [own_id]), list(SUBJECT_KEY), "anti")
    )
    orphans = lookup(
        foreign_keys, materialise_filter_keys(missing_keys), SUBJECT_KEY, "semi"
    )
    return orphans.selectExpr(
        "source AS table_name", "row_key", "column_name", "subject_id AS missing_id"
    ).distinct()


def find_rule_violations(league: League) -> DataFrame:
    """Return one row per stored key and violated rule: a row-level rule, repeated_key or not_unique."""
    keyed_league = _with_row_identifiers(league)
    row_keys = union_all(
        keyed_league[table].select("source", "row_key") for table in TABLES
    )
    unique_key_facts = extract_constraint_facts(
        keyed_league, [unique_value], "source", "row_key"
    )
    duplicate_values = (
        unique_key_facts.groupBy(*SUBJECT_KEY)
        .agg(*to_columns("min(holder) < max(holder) AS is_shared"))
        .filter("is_shared")
    )
    violations = [
        *(
            (find_invalid_rows(keyed_league[table], table), "explode(broken_rules)")
            for table in TABLES
        ),
        (
            row_keys.groupBy("source", "row_key").count().filter("count > 1"),
            "'repeated_key'",
        ),
        (
            lookup(unique_key_facts, duplicate_values, SUBJECT_KEY, "semi"),
            "'not_unique'",
        ),
    ]
    return union_all(
        df.selectExpr("source AS table_name", "row_key", f"{rule_expr} AS rule")
        for df, rule_expr in violations
    ).distinct()


def find_unaccepted_values(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the stored and incoming rows for each status or winner value that the data tests do not accept."""
    invalid_values = union_all(
        df.filter(f"{column} IS NOT NULL AND NOT {is_in(column, accepted)}").selectExpr(
            f"'{table_name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS value",
            f"{id_column} AS row_id",
        )
        for table_name, df, id_column in (
            (MATCHES.stored_name, matches, "id"),
            (MATCHES.feed, feed, "feed_id"),
        )
        for column, accepted in ACCEPTED_VALUES.items()
    )
    return (
        invalid_values.groupBy("table_name", "column_name", "value")
        .agg(*to_columns("count(DISTINCT row_id) AS row_count"))
        .selectExpr(
            "*",
            f"column_name = 'status' AND {is_in('value', KNOWN_STATUSES)} AS known_at_ingest",
        )
    )


def find_match_inconsistencies(league: League) -> DataFrame:
    """Return one row per match and problem: a row-level problem, off_roster or repeated_fixture."""
    matches = league.matches
    row_problems = matches.filter(
        " OR ".join(_ROW_PROBLEM_CONDITIONS.values())
    ).selectExpr(
        "id", "season_id", f"explode({names_where(_ROW_PROBLEM_CONDITIONS)}) AS problem"
    )
    off_roster_sides = lookup(
        explode_match_sides(matches, "id", "season_id"),
        league.season_teams,
        ["season_id", "team_id"],
        "anti",
    )
    roster_problems = off_roster_sides.selectExpr(
        "id", "season_id", "'off_roster' AS problem"
    ).distinct()

    fixture_key = ["season_id", "home_team_id", "away_team_id", "utc_date"]
    duplicate_keys = (
        matches.groupBy(*fixture_key)
        .agg(*to_columns("min(id) AS first_id", "count(*) AS entries"))
        .filter("entries > 1")
    )
    duplicate_matches = lookup(matches, duplicate_keys, fixture_key).filter(
        "id > first_id"
    )
    fixture_problems = duplicate_matches.selectExpr(
        "id", "season_id", "'repeated_fixture' AS problem"
    )
    return union_all([row_problems, roster_problems, fixture_problems]).selectExpr(
        "id AS match_id", "problem", "season_id"
    )


def compute_schedule_coverage(league: League) -> DataFrame:
    """Compare each season's matches with a full double round-robin schedule for its roster.

    Expected pairings are counted rather than generated, so cost scales with the matches even for a very large roster.
    Matches are joined to the small set of off-roster teams instead of the full roster.
    """
    roster_key = ["season_id", "team_id"]
    pairing_key = ["season_id", "home_team_id", "away_team_id"]
    match_teams = materialize(
        explode_match_sides(league.matches, "season_id").select(*roster_key).distinct()
    )
    # Use a sort-merge join: the roster compresses so well that its file size understates the cost of a broadcast.
    off_roster_teams = materialise_filter_keys(
        match_teams.join(league.season_teams.hint("merge"), roster_key, "anti")
    )
    num_partitions = compute_partition_count(
        match_teams.sparkSession, league.matches.count()
    )
    pairings = (
        league.matches.repartition(num_partitions, *pairing_key)
        .groupBy(*pairing_key)
        .count()
    )
    for side in ("home", "away"):
        off_roster_flags = off_roster_teams.selectExpr(
            "season_id", f"team_id AS {side}_team_id", f"true AS {side}_outside"
        )
        pairings = lookup(
            pairings, off_roster_flags, ["season_id", f"{side}_team_id"], "left"
        )
    is_valid_pairing = (
        "home_outside IS NULL AND away_outside IS NULL AND home_team_id <> away_team_id"
    )
    season_counts = pairings.groupBy("season_id").agg(
        *to_columns(
            f"count_if({is_valid_pairing}) AS covered_pairings",
            f"sum(IF({is_valid_pairing}, count - 1, 0)) AS surplus_matches",
            f"sum(IF({is_valid_pairing}, 0, count)) AS foreign_matches",
        )
    )
    return (
        league.seasons.selectExpr("id AS season_id")
        .join(
            league.roster.groupBy("season_id").agg(
                *to_columns("count(*) AS team_count")
            ),
            "season_id",
            "left",
        )
        .join(season_counts, "season_id", "left")
        .fillna(0)
        .selectExpr("*", "team_count * (team_count - 1) AS expected_pairings")
        .selectExpr(
            "season_id",
            "team_count",
            "expected_pairings",
            "covered_pairings",
            "expected_pairings - covered_pairings AS missing_pairings",
            "surplus_matches",
            "foreign_matches",
            "covered_pairings = expected_pairings AND surplus_matches + foreign_matches = 0 AS complete",
        )
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that reference a competition, season or team that does not exist."""
    return find_orphan_rows(read_stored_tables(spark, data_dir))


def stored_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that violate table constraints other than foreign keys."""
    return find_rule_violations(read_stored_tables(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and incoming status and winner values that fail the accepted-value tests."""
    return find_unaccepted_values(
        read_stored_tables(spark, data_dir).matches, read_feeds(spark, data_dir).matches
    )


def match_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored matches that distort the standings, with the problems found in each."""
    return find_match_inconsistencies(read_stored_tables(spark, data_dir))


def fixture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each season's fixtures differ from a schedule where every roster team hosts every other once."""
    return compute_schedule_coverage(read_stored_tables(spark, data_dir))
