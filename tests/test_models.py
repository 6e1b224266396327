"""Test ratings and models against dense single-node reference implementations, or by accuracy on held-out matches."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import make_match, read_rows, write_data_dir
from tests.comparison import assert_same_rows, collect_tuples
from touchline.models import expected_goals, forecast, ratings, styles
from touchline.operators.limits import LARGE_GROUP_SETTING
from touchline.schema import WINNERS
from touchline.sources.tables import read_stored_tables

HOME_SCORE_BY_WINNER = {"HOME_TEAM": 1.0, "DRAW": 0.5, "AWAY_TEAM": 0.0}


def read_finished_matches(data_dir: str) -> list[dict]:
    rows = read_rows(data_dir, "stored_matches")
    return [
        row
        for row in rows
        if row["status"] == "FINISHED" and row["home_team_id"] != row["away_team_id"]
    ]


def read_team_results(data_dir: str) -> list[tuple[dict, int, int, float]]:
    """Return (match, team, opponent, score) for both teams in each finished match with a valid outcome."""
    results = []
    for row in read_finished_matches(data_dir):
        if row["winner"] in WINNERS:
            home = row["home_team_id"]
            away = row["away_team_id"]
            score = HOME_SCORE_BY_WINNER[row["winner"]]
            results += [(row, home, away, score), (row, away, home, 1 - score)]
    return results


def test_elo_ratings_match_reference(spark, rough_dir):
    results_by_month = defaultdict(list)
    for row, *result in read_team_results(rough_dir):
        results_by_month[row["utc_date"].year, row["utc_date"].month].append(result)
    match_counts = Counter(team for _, team, _, _ in read_team_results(rough_dir))
    rating = dict.fromkeys(match_counts, 1500.0)
    peak = dict.fromkeys(match_counts, 1500.0)
    for month in sorted(results_by_month):
        residuals = defaultdict(list)
        for team, opponent, score in results_by_month[month]:
            residuals[team].append(
                score - 1 / (1 + 10 ** ((rating[opponent] - rating[team]) / 400))
            )
        for team, values in residuals.items():
            rating[team] += 40 * sum(values) / len(values)
            peak[team] = max(peak[team], rating[team])
    expected = [
        (team, match_counts[team], rating[team], peak[team]) for team in match_counts
    ]
    assert_same_rows(ratings.elo_ratings(spark, rough_dir), expected)


@pytest.mark.parametrize(
    ("folder", "direct_solve_teams"),
    [("rough_dir", 256), ("rough_dir", 0), ("small_dir", 12)],
)
def test_colley_ratings_match_reference(spark, request, folder, direct_solve_teams):
    data_dir = request.getfixturevalue(folder)
    results_by_season = defaultdict(list)
    expected = []
    for row, *result in read_team_results(data_dir):
        results_by_season[row["season_id"]].append(result)
    for season_id, results in results_by_season.items():
        team_index = {
            team: i for i, team in enumerate({team for team, _, _ in results})
        }
        matrix = 2 * np.eye(len(team_index))
        rhs = np.ones(len(team_index))
        scores = defaultdict(list)
        for team, opponent, score in results:
            matrix[team_index[team], [team_index[team], team_index[opponent]]] += 1, -1
            rhs[team_index[team]] += score - 0.5
            scores[team].append(score)
        for team, rating in zip(team_index, np.linalg.solve(matrix, rhs).tolist()):
            expected.append(
                (
                    season_id,
                    team,
                    len(scores[team]),
                    scores[team].count(1),
                    scores[team].count(0),
                    rating,
                )
            )
    assert_same_rows(
        ratings.compute_colley_ratings(
            read_stored_tables(spark, data_dir).matches, direct_solve_teams
        ),
        expected,
        1e-7,
    )


@pytest.fixture(params=["broadcast", "partitioned"])
def either_join(request, configure):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "partitioned":
        request.getfixturevalue("no_broadcasts")
        configure({LARGE_GROUP_SETTING: "3"})


def test_win_graph_rank_matches_reference_pagerank(spark, tmp_path, either_join):
    rng = Random(3)
    # Team 1 never loses and team 30 never wins.
    edges = [*(rng.sample(range(2, 30), 2) for _ in range(80)), *[(2, 1)] * 40, (30, 5)]
    matches = [
        make_match(match_id, winner, loser)
        for match_id, (loser, winner) in enumerate(edges)
    ]
    losses, wins = (Counter(team_ids) for team_ids in zip(*edges))
    teams = set(losses) | set(wins)
    scores = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(20):
        dangling_mass = sum(scores[team] for team in teams if not losses[team])
        next_scores = dict.fromkeys(teams, (0.15 + 0.85 * dangling_mass) / len(teams))
        for loser, winner in edges:
            next_scores[winner] += 0.85 * scores[loser] / losses[loser]
        scores = next_scores
    data_dir = write_data_dir(
        tmp_path,
        stored_matches=[
            *matches,
            make_match(900, 40, 41, (1, 1)),
            make_match(901, 2, 2),
        ],
    )
    expected = [(team, wins[team], losses[team], scores[team]) for team in teams]
    assert_same_rows(ratings.win_graph_rank(spark, data_dir), expected)


def test_connected_components_use_only_finished_matches_between_known_teams(
    spark, tmp_path
):
    finished_matches = [
        make_match(1, 3, 2),
        make_match(2, 2, 1),
        make_match(3, 4, 5),
        make_match(4, 3, 99),
        make_match(5, 99, 4),
        make_match(6, 6, 6),
    ]
    data_dir = write_data_dir(
        tmp_path,
        stored_teams=[{"id": team, "name": "Club"} for team in range(1, 8)],
        stored_matches=[*finished_matches, make_match(7, 5, 7, status="TIMED")],
    )
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 1),
        (7, 7, 1),
    ]
    assert_same_rows(ratings.team_components(spark, data_dir), expected)


def test_expected_goals_match_full_newton_fit(spark, small_dir, either_join):
    training = [
        row
        for row in read_finished_matches(small_dir)
        if None not in (row["home_goals"], row["away_goals"])
    ]
    fixtures = [
        row
        for row in read_rows(small_dir, "stored_matches")
        if row["status"] in ("SCHEDULED", "TIMED")
    ]
    teams = {
        row[column]
        for row in training + fixtures
        for column in ("home_team_id", "away_team_id")
    }
    team_index = {team: i for i, team in enumerate(teams)}
    sides = (("home", "away"), ("away", "home"))
    mean_goals = {
        side: np.mean([row[f"{side}_goals"] for row in training]) for side, _ in sides
    }

    def build_design_matrix(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        matrix = np.zeros((2 * len(rows), 2 * len(teams)))
        for i, (row, (side, other_side)) in enumerate(itertools.product(rows, sides)):
            matrix[
                i,
                [
                    team_index[row[f"{side}_team_id"]],
                    len(teams) + team_index[row[f"{other_side}_team_id"]],
                ],
            ] = 1
        return matrix, np.tile([mean_goals["home"], mean_goals["away"]], len(rows))

    (matrix, base_rates), coefficients = build_design_matrix(training), np.zeros(
        2 * len(teams)
    )
    goals = np.array([row[f"{side}_goals"] for row in training for side, _ in sides])
    for _ in range(10):
        means = base_rates * np.exp(matrix @ coefficients)
        hessian = (matrix.T * means) @ matrix + 10 * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, matrix.T @ (goals - means) - 10 * coefficients
        )

    matrix, base_rates = build_design_matrix(fixtures)
    predictions = (base_rates * np.exp(matrix @ coefficients)).reshape(-1, 2).tolist()
    expected = [
        (row["id"], row["home_team_id"], row["away_team_id"], *prediction)
        for row, prediction in zip(fixtures, predictions)
    ]
    assert_same_rows(
        expected_goals.expected_goals_model(spark, small_dir), expected, 1e-7
    )


def test_fit_reproduces_goal_totals_with_extreme_scores(spark, tmp_path):
    # With scores in the billions, the regularisation penalty is negligible and the problem is nearly singular.
    rng = Random(4)
    pairs = itertools.permutations(range(5), 2)
    matches = [
        make_match(match_id, *pair, (rng.randint(1, 2**31 - 1), rng.randint(1, 2**20)))
        for match_id, pair in enumerate(pairs)
    ]
    matches_df = read_stored_tables(
        spark, write_data_dir(tmp_path, stored_matches=matches)
    ).matches
    actual_goals = Counter()
    predicted_goals = Counter()
    model = expected_goals.fit_goals_model(matches_df, stall_tolerance=1e-6)
    for match_id, home, away, home_mean, away_mean in collect_tuples(
        model.predict(matches_df)
    ):
        actual_goals.update(
            {
                home: matches[match_id]["home_goals"],
                away: matches[match_id]["away_goals"],
            }
        )
        predicted_goals.update({home: home_mean, away: away_mean})
    assert predicted_goals == pytest.approx(actual_goals, rel=1e-5)


def test_expected_goals_are_null_without_training_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, stored_matches=[make_match(1, 1, 2, status="TIMED")]
    )
    assert_same_rows(
        expected_goals.expected_goals_model(spark, data_dir), [(1, 1, 2, None, None)]
    )


def test_season_projection_adds_expected_points_over_all_scorelines(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        stored_season_teams=[
            {"season_id": season_id, "team_id": team}
            for season_id in (10, 20)
            for team in (1, 2, 3)
        ],
        stored_matches=[
            make_match(1, 1, 2, (5, 1)),
            make_match(2, 3, 1, (2, 2)),
            make_match(3, 2, 3, (0, 1), season_id=20),
            make_match(4, 2, 1, status="TIMED"),
            make_match(5, 1, 9, status="SCHEDULED"),
            make_match(6, 3, 2, status="CANCELLED"),
        ],
    )

    def poisson_pmf(goals: int, mean: float) -> float:
        return math.exp(-mean) * mean**goals / math.factorial(goals)

    projected_points = Counter({1: 4.0, 2: 0.0, 3: 1.0})
    for _, home, away, home_mean, away_mean in collect_tuples(
        expected_goals.expected_goals_model(spark, data_dir)
    ):
        for home_goals, away_goals in itertools.product(range(50), repeat=2):
            probability = poisson_pmf(home_goals, home_mean) * poisson_pmf(
                away_goals, away_mean
            )
            projected_points[home] += probability * (
                3 * (home_goals > away_goals) + (home_goals == away_goals)
            )
            projected_points[away] += probability * (
                3 * (home_goals < away_goals) + (home_goals == away_goals)
            )
    expected = [
        (10, 1, 4, 2, projected_points[1]),
        (10, 2, 0, 1, projected_points[2]),
        (10, 3, 1, 0, projected_points[3]),
    ]
    assert_same_rows(expected_goals.season_projection(spark, data_dir), expected)


def test_expected_points_handle_extreme_and_null_means(spark):
    def poisson_pmf(mean: float) -> np.ndarray:
        return np.exp(
            [
                goals * math.log(mean) - mean - math.lgamma(goals + 1)
                for goals in range(4000)
            ]
        )

    expected = [
        (800.0, 1.0, 3.0),
        (1.0, 800.0, 0.0),
        (0.0, 0.0, 1.0),
        (2e9, 1.0, 3.0),
        (None, 1.0, None),
    ]
    for team_mean, opponent_mean in [
        (0.01, 3.0),
        (60.0, 90.0),
        (120.0, 100.0),
        (800.0, 790.0),
        (3000.0, 3100.0),
    ]:
        expected.append(
            (
                team_mean,
                opponent_mean,
                float(
                    poisson_pmf(team_mean)
                    @ (
                        3 * np.cumsum(poisson_pmf(opponent_mean))
                        - 2 * poisson_pmf(opponent_mean)
                    )
                ),
            )
        )
    means_df = spark.createDataFrame(
        [row[:2] for row in expected], "own double, other double"
    )
    assert_same_rows(
        means_df.selectExpr(
            "*", f"{expected_goals.expected_points_sql('own', 'other')} AS points"
        ),
        expected,
    )


def test_old_result_still_affects_forecast(spark, tmp_path):
    def make_dated_match(
        match_id: int, home: int, away: int, score: tuple, years_before_cutoff: float
    ) -> dict:
        return make_match(
            match_id,
            home,
            away,
            score,
            utc_date=forecast.DEFAULT_CUTOFF - timedelta(365 * years_before_cutoff),
        )

    matches = [
        make_dated_match(
            n, 1 + n % 2, 2 - n % 2, (3, 0) if n % 2 == 0 else (0, 3), 0.1 + n / 10
        )
        for n in range(30)
    ]
    matches += [
        make_dated_match(40, 3, 9, (4, 0), 6.5),
        make_dated_match(41, 3, 8, (1, 1), -0.1),
        make_dated_match(42, 4, 8, (1, 1), -0.1),
    ]
    forecasts_df = forecast.match_outcome_forecast(
        spark, write_data_dir(tmp_path, stored_matches=matches)
    )
    p_home = dict(collect_tuples(forecasts_df.select("match_id", "p_home")))
    assert p_home[41] > p_home[42]


def test_forecast_beats_frequency_baseline_on_holdout_matches(
    spark, warehouse, medium_dir
):
    labelled_matches = [
        row for row in read_finished_matches(medium_dir) if row["winner"] in WINNERS
    ]
    outcome_counts = Counter(
        [
            *WINNERS,
            *(
                row["winner"]
                for row in labelled_matches
                if row["utc_date"] < forecast.DEFAULT_CUTOFF
            ),
        ]
    )
    holdout_labels = {
        row["id"]: row["winner"]
        for row in labelled_matches
        if row["utc_date"] >= forecast.DEFAULT_CUTOFF
    }

    forecast.publish_forecasts(warehouse, read_stored_tables(spark, medium_dir).matches)
    rows = warehouse.table(forecast.FORECASTS).collect()
    assert (
        len(rows) == len(holdout_labels)
        and {row.match_id: row.winner for row in rows} == holdout_labels
    )
    predictions = [
        dict(zip(HOME_SCORE_BY_WINNER, (row.p_home, row.p_draw, row.p_away)))
        for row in rows
    ]
    assert all(
        min(probs.values()) > 0 and math.isclose(sum(probs.values()), 1)
        for probs in predictions
    )

    log_loss = np.mean(
        [-math.log(probs[row.winner]) for row, probs in zip(rows, predictions)]
    )
    baseline_loss = np.mean(
        [
            -math.log(outcome_counts[winner] / outcome_counts.total())
            for winner in holdout_labels.values()
        ]
    )
    assert log_loss < 0.99 * baseline_loss
    assert_same_rows(
        warehouse.table(forecast.FORECAST_SCORES),
        [(len(holdout_labels), float(log_loss), float(baseline_loss))],
    )


def test_forecast_ignores_results_on_or_after_cutoff(spark, small_dir):
    matches_df = read_stored_tables(spark, small_dir).matches.filter(
        "winner IS NOT NULL"
    )
    is_before_cutoff = col("utc_date") < lit(forecast.DEFAULT_CUTOFF)
    fake_result = {"winner": "AWAY_TEAM", "home_goals": 0, "away_goals": 9}
    altered_df = matches_df.withColumns(
        {
            column: when(is_before_cutoff, col(column)).otherwise(fake_result[column])
            for column in fake_result
        }
    )
    expected = collect_tuples(
        forecast.forecast_outcomes(matches_df).drop("winner", "p_baseline")
    )
    assert_same_rows(
        forecast.forecast_outcomes(altered_df).drop("winner", "p_baseline"),
        expected,
        1e-6,
    )


def test_forecast_is_uniform_without_training_data(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, stored_matches=[make_match(1, 1, 2)])
    assert_same_rows(
        forecast.match_outcome_forecast(spark, data_dir),
        [(1, "HOME_TEAM", 1 / 3, 1 / 3, 1 / 3)],
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_style_clusters_are_compact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    home_scores = defaultdict(list)
    away_scores = defaultdict(list)
    for row in read_finished_matches(data_dir):
        if None not in (score := (row["home_goals"], row["away_goals"])):
            home_scores[row["home_team_id"]].append(score)
            away_scores[row["away_team_id"]].append(score[::-1])
    eligible_teams = [
        team
        for team in home_scores
        if min(len(home_scores[team]), len(away_scores[team])) >= 5
    ]
    clustered_df = styles.team_style_clusters(spark, data_dir)
    expected_features = [
        (
            team,
            *np.mean(home_scores[team], 0).tolist(),
            *np.mean(away_scores[team], 0).tolist(),
        )
        for team in eligible_teams
    ]
    assert_same_rows(clustered_df.drop("cluster"), expected_features)

    rows = np.array(collect_tuples(clustered_df))
    features = rows[:, 1:5]
    labels = rows[:, 5].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(0) for label in range(4)])
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert np.mean(nearest_labels == labels) >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (
        (features - features.mean(0)) ** 2
    ).sum()
