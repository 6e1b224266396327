"""Rankings and totals over the finished matches of all seasons.

Every report aggregates by id before joining names or competitions, so the matches are never shuffled for a join
and entities with the same name are not merged. Rankings sort null metrics first and break ties by lowest id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_first, expr

from touchline.functions.numbers import percentage, rounded_ratio
from touchline.functions.results import HAS_SCORE, IS_FINISHED, TOTAL_GOALS
from touchline.functions.sql import to_columns, sum_aggs
from touchline.operators.joins import union_all
from touchline.operators.limits import compute_partition_count
from touchline.operators.ordering import add_global_row_number
from touchline.operators.sides import explode_match_sides
from touchline.plans.marts import with_competition_id
from touchline.schema import League
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_stored_tables


def _sum_by_competition(
    league: League,
    matches: DataFrame,
    metric_exprs: Mapping[str, str],
    *group_columns: str,
) -> DataFrame:
    """Sum each named expression by competition and `group_columns`, pre-aggregating by season."""
    subtotals = matches.groupBy("season_id", *group_columns).agg(
        *sum_aggs(**metric_exprs)
    )
    return (
        with_competition_id(subtotals, league)
        .groupBy("competition_id", *group_columns)
        .agg(*sum_aggs(*metric_exprs))
    )


def _aggregate_competition_metrics(
    league: League, metric_exprs: Mapping[str, str], *group_columns: str
) -> DataFrame:
    competition_names = league.competitions.selectExpr(
        "id AS competition_id", "name AS competition"
    )
    return _sum_by_competition(
        league, league.matches.filter(IS_FINISHED), metric_exprs, *group_columns
    ).join(competition_names, "competition_id")


def _rank_competitions(
    metrics: DataFrame, sort_column: str, *columns: str
) -> DataFrame:
    report = metrics.selectExpr("competition_id", "competition", *columns)
    return add_global_row_number(
        report, [desc_nulls_first(sort_column), "competition_id"], "place"
    )


def _join_team_name(metrics: DataFrame, league: League) -> DataFrame:
    return league.teams.selectExpr("id AS team_id", "name AS team").join(
        metrics, "team_id"
    )


def rank_teams_by_wins(league: League, limit: int = 1) -> DataFrame:
    """Return the top `limit` teams by number of wins."""
    wins = (
        league.matches.filter(f"{IS_FINISHED} AND winner IN ('HOME_TEAM', 'AWAY_TEAM')")
        .groupBy(
            expr("IF(winner = 'HOME_TEAM', home_team_id, away_team_id) AS team_id")
        )
        .agg(expr("count(*) AS wins"))
    )
    return _join_team_name(wins, league).orderBy(desc("wins"), "team_id").limit(limit)


def rank_teams_by_scoring_rate(league: League, limit: int = 10) -> DataFrame:
    """Return the top `limit` teams by goals per match.

    A match without a score counts as played, and a team's match against itself counts once, as a home match.
    """
    rates = (
        explode_match_sides(league.matches.filter(IS_FINISHED))
        .filter("at_home OR team_id <> opponent_id")
        .groupBy("team_id")
        .agg(expr(f"{rounded_ratio('sum(goals_for)', 'count(*)')} AS goals_per_match"))
    )
    order_by = [desc_nulls_first("goals_per_match"), "team_id"]
    return add_global_row_number(
        _join_team_name(rates, league).orderBy(*order_by).limit(limit),
        order_by,
        "place",
    )


def rank_teams_by_home_win_rate(league: League) -> DataFrame:
    """Rank all teams that have played at home by home win percentage."""
    rates = (
        league.matches.filter(IS_FINISHED)
        .groupBy(expr("home_team_id AS team_id"))
        .agg(
            *to_columns(
                "count(*) AS home_matches",
                "count_if(winner = 'HOME_TEAM') AS home_wins",
            )
        )
        .selectExpr(
            "*", f"{percentage('home_wins', 'home_matches')} AS home_win_percentage"
        )
    )
    return add_global_row_number(
        _join_team_name(rates, league),
        [desc("home_win_percentage"), "team_id"],
        "place",
    )


def rank_competitions_by_average_goals(league: League) -> DataFrame:
    """Rank competitions by average goals per match, using only matches with both scores."""
    metrics = _aggregate_competition_metrics(
        league, {"goals": TOTAL_GOALS, "scored": f"IF({HAS_SCORE}, 1, 0)"}
    )
    return _rank_competitions(
        metrics, "average_goals", f"{rounded_ratio('goals', 'scored')} AS average_goals"
    )


def rank_competitions_by_draw_rate(league: League) -> DataFrame:
    """Rank competitions by draw percentage. A match with a null winner counts as played but not as a draw."""
    metrics = _aggregate_competition_metrics(
        league, {"draws": "IF(winner = 'DRAW', 1, 0)", "played": "1"}
    )
    return _rank_competitions(
        metrics,
        "draw_percentage",
        f"{percentage('draws', 'played')} AS draw_percentage",
    )


def rank_competitions_by_home_advantage(league: League) -> DataFrame:
    """Rank competitions by home goals minus away goals. Each side's non-null goals are summed independently."""
    metrics = _aggregate_competition_metrics(
        league, {"home_goals": "home_goals", "away_goals": "away_goals"}
    )
    return _rank_competitions(
        metrics,
        "difference",
        "home_goals",
        "away_goals",
        "home_goals - away_goals AS difference",
    )


def rank_matchdays_by_goals(league: League) -> DataFrame:
    """Rank (competition, matchday) pairs by total goals. Matches with a null matchday form their own group."""
    metrics = _aggregate_competition_metrics(
        league, {"total_goals": TOTAL_GOALS}, "matchday"
    )
    order_by = [
        desc_nulls_first("total_goals"),
        "competition_id",
        asc_nulls_last("matchday"),
    ]
    return add_global_row_number(
        metrics.selectExpr("competition_id", "competition", "matchday", "total_goals"),
        order_by,
        "place",
    )


def build_results_rollup(league: League) -> DataFrame:
    """Roll up match, outcome, goal and team counts by competition, season and matchday, with a grand total."""
    rollup_columns = ("competition_id", "season_id", "matchday")
    metric_exprs = {
        "match_count": "count(*)",
        "home_wins": "count_if(winner = 'HOME_TEAM')",
        "draws": "count_if(winner = 'DRAW')",
        "away_wins": "count_if(winner = 'AWAY_TEAM')",
        "total_goals": f"sum(coalesce({TOTAL_GOALS}, 0))",
    }
    finished_matches = league.matches.filter(IS_FINISHED)
    num_partitions = compute_partition_count(
        finished_matches.sparkSession, league.matches.count()
    )
    matchday_totals = with_competition_id(
        finished_matches.groupBy("season_id", "matchday").agg(
            *to_columns(**metric_exprs)
        ),
        league,
    )
    level_expr = (
        "decode(grouping_id(), 0, 'matchday', 1, 'season', 3, 'competition', 'all')"
    )
    totals = (
        matchday_totals.repartition(num_partitions, "season_id")
        .rollup(*rollup_columns)
        .agg(*sum_aggs(*metric_exprs), *to_columns(level=level_expr))
    )

    # Distinct team counts are not additive, so compute them separately for each rollup level.
    team_bitmaps = materialize(
        with_competition_id(_build_matchday_bitmaps(finished_matches), league)
    )
    appearances = (
        team_bitmaps.repartitionByRange(num_partitions, "season_id", "team_id")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(matchdays, bit) = 1")
        .withColumn("matchday", expr("first_matchday + bit"))
    )
    team_counts = [
        appearances.groupBy(*rollup_columns).agg(
            *to_columns(team_count="count(team_id)", level="'matchday'")
        )
    ]
    for depth, level_name in enumerate(("all", "competition", "season")):
        aggregates = to_columns(
            team_count="count(DISTINCT team_id)", level=f"'{level_name}'"
        )
        team_counts.append(
            team_bitmaps.groupBy(*rollup_columns[:depth]).agg(*aggregates)
        )
    return (
        union_all([totals, *team_counts])
        .repartition(num_partitions, "level", *rollup_columns)
        .groupBy("level", *rollup_columns)
        .agg(*sum_aggs(*metric_exprs, "team_count"))
        .filter("match_count > 0")
    )


def _build_matchday_bitmaps(matches: DataFrame) -> DataFrame:
    """Encode the `matchdays` each team plays in a season as 64-bit bitmaps, each starting at `first_matchday`."""
    group_columns = to_columns("season_id", "team_id", first_matchday="matchday & ~63")
    bitmap_agg = to_columns(matchdays="bit_or(shiftleft(1L, nvl(matchday, 0) & 63))")
    return (
        explode_match_sides(matches, "season_id", "matchday")
        .groupBy(*group_columns)
        .agg(*bitmap_agg)
    )


def compute_scoreline_distribution(league: League) -> DataFrame:
    """Compute each final score's count, percentage and rank within its competition. Tied counts share a rank."""
    scored_matches = league.matches.filter(f"{IS_FINISHED} AND {HAS_SCORE}")
    counts = _sum_by_competition(
        league, scored_matches, {"match_count": "1"}, "home_goals", "away_goals"
    )
    # Each window partition holds one row per distinct score, regardless of the competition's match count.
    return counts.selectExpr(
        "*",
        f"{percentage('match_count', 'sum(match_count) OVER (PARTITION BY competition_id)')} AS percentage",
        "CAST(rank() OVER (PARTITION BY competition_id ORDER BY match_count DESC) AS BIGINT) AS frequency_rank",
    )


def most_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team with the most wins."""
    return rank_teams_by_wins(read_stored_tables(spark, data_dir))


def top_scoring_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by goals per match."""
    return rank_teams_by_scoring_rate(read_stored_tables(spark, data_dir))


def average_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank competitions by average goals per match."""
    return rank_competitions_by_average_goals(read_stored_tables(spark, data_dir))


def home_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by home win percentage."""
    return rank_teams_by_home_win_rate(read_stored_tables(spark, data_dir))


def matchday_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the matchdays of all competitions by total goals."""
    return rank_matchdays_by_goals(read_stored_tables(spark, data_dir))


def draw_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank competitions by draw percentage."""
    return rank_competitions_by_draw_rate(read_stored_tables(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank competitions by home goals minus away goals."""
    return rank_competitions_by_home_advantage(read_stored_tables(spark, data_dir))


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drill-down totals at the overall, competition, season and matchday levels."""
    return build_results_rollup(read_stored_tables(spark, data_dir))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each final score in each competition."""
    return compute_scoreline_distribution(read_stored_tables(spark, data_dir))
