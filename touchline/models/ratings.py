"""Team ratings from wins, draws and losses, and the connected components within which they are comparable."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.functions.dates import utc_month_index
from touchline.functions.results import IS_DECIDED
from touchline.functions.sql import to_columns, sum_aggs
from touchline.operators.fixed_point import solve_fixed_point
from touchline.operators.graphs import label_connected_components, page_rank
from touchline.operators.joins import (
    broadcast_if_small,
    lookup,
    repeated_lookup,
    materialise_filter_keys,
    union_all,
)
from touchline.operators.sides import explode_match_sides
from touchline.plans.marts import ROSTER_KEY, get_counted_matches
from touchline.schema import League
from touchline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    get_checkpoint_strategy,
)
from touchline.sources.tables import read_stored_tables

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 40.0
ELO_SCALE = 400.0

# Maximum teams in a season whose Colley system is solved in a single task; the matrix then takes half a megabyte.
MAX_DIRECT_SOLVE_TEAMS = 256


def compute_monthly_elo(matches: DataFrame) -> DataFrame:
    """Compute each team's final and peak Elo rating, updated per UTC month by its mean actual minus expected score.

    Each month depends on the previous one, so months run sequentially and a month's matches are rated as one batch.
    Matches are partitioned by month up front, so each iteration reads only its own partition.
    """
    pairings, month_metrics = materialize_with_metrics(
        explode_match_sides(
            matches.filter(IS_DECIDED), f"{utc_month_index('utc_date')} AS month"
        )
        .groupBy("month", "team_id", "opponent_id")
        .agg(*sum_aggs(games="1", score="win + 0.5D * draw"))
        .hint("rebalance", "month"),
        "collect_set(month) AS months",
        keep=partial(materialize, partition_by=["month"]),
    )
    teams, team_metrics = materialize_with_metrics(
        pairings.groupBy("team_id").agg(*sum_aggs(played="games")), "count(*) AS teams"
    )
    ratings = teams.selectExpr(
        "team_id",
        f"{ELO_INITIAL_RATING}D AS rating",
        f"{ELO_INITIAL_RATING}D AS peak_rating",
    )

    score_residual = f"score - games / (1 + pow(10, (opponent_rating - rating) / {ELO_SCALE}D)) AS surprise"
    new_rating = (
        f"max(rating) + coalesce({ELO_K_FACTOR}D * sum(surprise) / sum(games), 0)"
    )
    rating_aggs = to_columns(
        f"{new_rating} AS rating",
        f"greatest(max(peak_rating), {new_rating}) AS peak_rating",
    )
    for step, month in enumerate(sorted(month_metrics["months"])):
        current_ratings = broadcast_if_small(
            ratings.drop("peak_rating"), team_metrics["teams"]
        )
        rated_pairings = lookup(
            pairings.filter(f"month = {month}"), current_ratings, "team_id"
        )
        rated_pairings = lookup(
            rated_pairings,
            current_ratings.toDF("opponent_id", "opponent_rating"),
            "opponent_id",
        )
        # Union the score residuals with the previous ratings so one aggregation updates them without another join.
        update_inputs = union_all(
            [ratings, rated_pairings.selectExpr("team_id", "games", score_residual)]
        )
        ratings = get_checkpoint_strategy(step)(
            update_inputs.groupBy("team_id").agg(*rating_aggs)
        )
    return teams.join(ratings, "team_id")


def compute_colley_ratings(
    matches: DataFrame,
    max_direct_solve_teams: int = MAX_DIRECT_SOLVE_TEAMS,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute each season's Colley ratings by solving a linear system with one equation per team:

        (2 + played) * rating - sum of the opponents' ratings = 1 + (wins - losses) / 2.

    Seasons of up to `max_direct_solve_teams` teams are solved directly, many per task. Larger seasons are never
    collected into one task: they are solved by distributed iteration, to within about `tolerance`.
    """
    pairings = materialize(
        explode_match_sides(matches.filter(IS_DECIDED), "season_id")
        .groupBy("season_id", "team_id", "opponent_id")
        .agg(*sum_aggs(played="1", wins="win", losses="loss"))
    )
    teams = pairings.groupBy("season_id", "team_id").agg(
        *sum_aggs("played", "wins", "losses")
    )
    large_seasons = materialise_filter_keys(
        teams.groupBy("season_id").count().filter(f"count > {max_direct_solve_teams}")
    )
    ratings = _solve_each_season(lookup(pairings, large_seasons, "season_id", "anti"))
    if not large_seasons.isEmpty():
        large_season_pairings = materialize(
            lookup(pairings, large_seasons, "season_id", "semi")
        )
        ratings = ratings.unionByName(
            _solve_by_iteration(large_season_pairings, tolerance)
        )
    return teams.join(ratings, ROSTER_KEY)


def _solve_each_season(pairings: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_season(season: pa.Table) -> pa.Table:
        columns = {name: season[name].to_numpy() for name in season.column_names}
        team_ids, team_indices = np.unique(columns["team_id"], return_inverse=True)
        matrix = np.diag(2 + np.bincount(team_indices, columns["played"]))
        matrix[team_indices, np.searchsorted(team_ids, columns["opponent_id"])] = (
            -columns["played"]
        )
        net_wins = np.bincount(team_indices, columns["wins"] - columns["losses"])
        ratings = np.linalg.solve(matrix, 1 + net_wins / 2)
        return pa.table(
            {
                "season_id": np.full(len(team_ids), columns["season_id"][0]),
                "team_id": team_ids,
                "rating": ratings,
            }
        )

    return pairings.groupBy("season_id").applyInArrow(
        solve_season, "season_id bigint, team_id bigint, rating double"
    )


def _solve_by_iteration(pairings: DataFrame, tolerance: float) -> DataFrame:
    initial_ratings, metrics = materialize_with_metrics(
        pairings.selectExpr(*ROSTER_KEY, "0.5D AS value").distinct(),
        "count(*) AS teams",
    )
    rating_aggs = to_columns(
        "(1 + sum((wins - losses) / 2 + played * value)) / (2 + sum(played)) AS value"
    )
    with repeated_lookup(
        pairings, ["season_id", "opponent_id"], metrics["teams"]
    ) as join_opponents:

        def jacobi_step(ratings: DataFrame) -> DataFrame:
            opponent_ratings = ratings.withColumnRenamed("team_id", "opponent_id")
            return (
                join_opponents(opponent_ratings).groupBy(*ROSTER_KEY).agg(*rating_aggs)
            )

        solution = solve_fixed_point(
            initial_ratings,
            lambda ratings: jacobi_step(jacobi_step(ratings)),
            ROSTER_KEY,
            tolerance,
        )
    return solution.withColumnRenamed("value", "rating")


def compute_win_page_rank(
    matches: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on a graph with one edge from loser to winner for every match that has a winner."""
    losses = explode_match_sides(matches.filter(IS_DECIDED)).filter("loss = 1")
    ranks = page_rank(
        losses.selectExpr("team_id AS source", "opponent_id AS target"),
        iterations,
        damping,
    )
    return ranks.selectExpr(
        "node AS team_id", "in_links AS wins", "out_links AS losses", "score"
    )


def find_team_components(league: League) -> DataFrame:
    """Return each team with the lowest team id and the size of its connected component in the finished-match graph."""
    labels = label_connected_components(
        get_counted_matches(league).selectExpr(
            "home_team_id AS source", "away_team_id AS target"
        )
    )
    teams = materialize(
        league.teams.selectExpr("id AS node")
        .join(labels, "node", "left")
        .selectExpr("node AS team_id", "coalesce(label, node) AS label")
    )
    components = teams.groupBy("label").agg(
        *to_columns("min(team_id) AS component_id", "count(*) AS component_size")
    )
    return lookup(teams, components, "label").drop("label")


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's final and peak Elo rating, updated monthly across all competitions."""
    return compute_monthly_elo(read_stored_tables(spark, data_dir).matches)


def colley_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rating per season from its wins and losses, adjusted for strength of schedule."""
    return compute_colley_ratings(read_stored_tables(spark, data_dir).matches)


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's PageRank score, in which wins over higher-ranked opponents count for more."""
    return compute_win_page_rank(read_stored_tables(spark, data_dir).matches)


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of teams linked by matches."""
    return find_team_components(read_stored_tables(spark, data_dir))
