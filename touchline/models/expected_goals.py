"""Poisson goals model: expected goals = base * exp(attack + opponent's leak), where leak is defensive weakness."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from touchline.functions.results import IS_FINISHED, POINTS_FOR_DRAW, POINTS_FOR_WIN
from touchline.functions.sql import to_columns, sum_aggs
from touchline.operators.fixed_point import solve_fixed_point
from touchline.operators.joins import lookup, repeated_lookup, union_all
from touchline.operators.sides import explode_match_sides
from touchline.plans.marts import ROSTER_KEY
from touchline.schema import League
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.sources.tables import read_stored_tables
from touchline.sources.warehouse import Snapshot, Warehouse

TEAM_STRENGTHS = "team_strengths"

IS_UPCOMING = "status IN ('SCHEDULED', 'TIMED')"

_MAX_NEWTON_STEPS = 25
_NEWTON_TOLERANCE = 1e-10


@dataclass(frozen=True)
class GoalsModel:
    """A fitted Poisson goals model.

    Attributes:
        strengths: `team_id`, `attack` and `leak` of the teams seen in training. Unseen teams default to 0 for both.
        home_base: Mean home goals, or None if the training set was empty.
        away_base: Mean away goals, or None if the training set was empty.
    """

    strengths: DataFrame
    home_base: float | None
    away_base: float | None

    def predict(self, fixtures: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the expected home and away goals for each match, followed by `extra_cols`."""
        prediction_cols = []
        for side, opponent, base in (
            ("home", "away", self.home_base),
            ("away", "home", self.away_base),
        ):
            strengths = self.strengths.toDF(
                f"{side}_team_id", f"{side}_attack", f"{side}_leak"
            )
            fixtures = lookup(fixtures, strengths, f"{side}_team_id", "left")
            factor = expr(
                f"exp(coalesce({side}_attack, 0) + coalesce({opponent}_leak, 0))"
            )
            prediction_cols.append((factor * lit(base)).alias(f"expected_{side}_goals"))
        return fixtures.select(
            col("id").alias("match_id"),
            "home_team_id",
            "away_team_id",
            *prediction_cols,
            *extra_cols,
        )

    def save(self, warehouse: Warehouse) -> None:
        with warehouse.transaction() as txn:
            txn.replace(TEAM_STRENGTHS, self.strengths)
            txn.mark(home_base=self.home_base, away_base=self.away_base)

    @classmethod
    def load(cls, snapshot: Snapshot) -> GoalsModel:
        return cls(
            snapshot.table(TEAM_STRENGTHS),
            snapshot.marks["home_base"],
            snapshot.marks["away_base"],
        )


def fit_goals_model(
    matches: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-8,
    stall_tolerance: float = 0.0,
) -> GoalsModel:
    """Maximise the log-likelihood of the finished scores, minus `penalty` times the sum of squared coefficients (L2).

    With the defence (`leak`) coefficients fixed, each attack coefficient is a one-dimensional problem, and vice versa.
    The fit alternates between the two until convergence, using one row per ordered pair of teams. See
    `solve_fixed_point` for the tolerances.
    """
    training = matches.filter(
        f"{IS_FINISHED} AND home_team_id <> away_team_id AND home_goals >= 0 AND away_goals >= 0"
    )
    home_base, away_base = training.selectExpr(
        "avg(home_goals)", "avg(away_goals)"
    ).first()
    pairs = materialize(
        explode_match_sides(training)
        .groupBy(*to_columns("team_id AS attacker", "opponent_id AS defender"))
        .agg(
            *to_columns(
                "sum(goals_for) AS goals",
                f"sum(IF(at_home, {home_base or 0}D, {away_base or 0}D)) AS base",
            )
        )
    )
    aggs = to_columns("sum(goals) AS goals", "sum(base * exp(value)) AS expected")
    optimum = f"{_penalised_optimum_sql(2 * penalty)} AS value"
    initial, metrics = materialize_with_metrics(
        pairs.selectExpr("defender", "0D AS value").distinct(), "count(*) AS teams"
    )
    with (
        repeated_lookup(pairs, ["defender"], metrics["teams"]) as join_defences,
        repeated_lookup(pairs, ["attacker"], metrics["teams"]) as join_attacks,
    ):

        def fit_attacks(defences: DataFrame) -> DataFrame:
            return (
                join_defences(defences)
                .groupBy("attacker")
                .agg(*aggs)
                .selectExpr("attacker", optimum)
            )

        def fit_defences(attacks: DataFrame) -> DataFrame:
            return (
                join_attacks(attacks)
                .groupBy("defender")
                .agg(*aggs)
                .selectExpr("defender", optimum)
            )

        def update_defences(defences: DataFrame) -> DataFrame:
            return fit_defences(fit_attacks(defences))

        defences = solve_fixed_point(
            initial,
            update_defences,
            ["defender"],
            tolerance,
            stall_tolerance=stall_tolerance,
        )
        strengths = (
            fit_attacks(defences)
            .toDF("team_id", "attack")
            .join(defences.toDF("team_id", "leak"), "team_id")
        )
        return GoalsModel(materialize(strengths), home_base, away_base)


def _penalised_optimum_sql(slope: float) -> str:
    """Build SQL that solves goals = expected * exp(x) + slope * x by Newton's method and raises on non-convergence."""
    initial_guess = f"ln((goals + {slope}D) / (expected + {slope}D))"
    delta = (
        f"(goals - expected * exp(x) - {slope}D * x) / (expected * exp(x) + {slope}D)"
    )
    checked = f"IF(abs({delta}) < {_NEWTON_TOLERANCE}D, x, raise_error('The strength of a team did not converge.'))"
    return f"aggregate(sequence(1, {_MAX_NEWTON_STEPS}), {initial_guess}, (x, step) -> x + {delta}, x -> {checked})"


def expected_points_sql(xg_for: str, xg_against: str) -> str:
    """Build SQL for a team's expected points, modelling goals for and against as independent Poisson variables.

    The sum is truncated to the goal counts whose probability is significant at double precision, and is computed
    from log probabilities to avoid underflow. These are initialised with Stirling's approximation, whose error
    cancels on normalisation. The sum is skipped if the two truncated ranges do not overlap.
    """
    xg_for, xg_against = (f"({mean} + 1e-300D)" for mean in (xg_for, xg_against))

    def lower_bound(mean: str) -> str:
        return f"greatest(floor({mean} - 9 * sqrt({mean})), 0)"

    def upper_bound(mean: str) -> str:
        return f"ceil({mean} + 9 * sqrt({mean}) + 20)"

    min_goals = lower_bound(f"least({xg_for}, {xg_against})")
    max_goals = upper_bound(f"greatest({xg_for}, {xg_against})")

    def log_prob(mean: str) -> str:
        return f"{min_goals} * (1 + ln({mean}) - ln(greatest({min_goals}, 1))) - {mean}"

    initial = f"struct({log_prob(xg_for)} AS own, {log_prob(xg_against)} AS other, 0D AS total, 0D AS below, 0D AS points)"
    points_term = f"exp(at.own) * ({POINTS_FOR_WIN} * at.below + {POINTS_FOR_DRAW} * exp(at.other))"
    update = f"""struct(at.own + ln({xg_for} / (goals + 1)) AS own, at.other + ln({xg_against} / (goals + 1)) AS other,
        at.total + exp(at.own) AS total, at.below + exp(at.other) AS below, at.points + {points_term} AS points)"""
    return f"""CASE
        WHEN {xg_for} + {xg_against} IS NULL THEN NULL
        WHEN {lower_bound(xg_for)} > {upper_bound(xg_against)} THEN {POINTS_FOR_WIN}
        WHEN {lower_bound(xg_against)} > {upper_bound(xg_for)} THEN 0
        ELSE aggregate(
            sequence({min_goals}, {max_goals}), {initial}, (at, goals) -> {update}, at -> at.points / at.total / at.below)
    END"""


def project_standings(league: League, model: GoalsModel) -> DataFrame:
    """Project each roster team's final points (current plus expected) for seasons with upcoming fixtures."""
    fixtures = league.matches.filter(IS_UPCOMING)
    active_seasons = fixtures.select("season_id").distinct()
    unpivot_sides = """stack(2, home_team_id, expected_home_goals, expected_away_goals,
        away_team_id, expected_away_goals, expected_home_goals) AS (team_id, scoring, conceding)"""
    expected_points = (
        model.predict(fixtures, "season_id")
        .selectExpr("season_id", unpivot_sides)
        .selectExpr(
            *ROSTER_KEY,
            "1 AS remaining",
            f"{expected_points_sql('scoring', 'conceding')} AS expected",
        )
    )
    results = explode_match_sides(
        lookup(league.matches.filter(IS_FINISHED), active_seasons, "season_id", "semi"),
        "season_id",
    )
    totals = (
        union_all([results.select(*ROSTER_KEY, "points"), expected_points])
        .groupBy(*ROSTER_KEY)
        .agg(*sum_aggs("points", "remaining", "expected"))
    )
    return (
        lookup(league.roster, active_seasons, "season_id", "semi")
        .join(totals, ROSTER_KEY, "left")
        .fillna(0, ["points", "remaining"])
        .selectExpr(
            *ROSTER_KEY,
            "points",
            "remaining",
            "points + IF(remaining = 0, 0, expected) AS projected_points",
        )
    )


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the goals model and project the final points of each team in an active season."""
    league = read_stored_tables(spark, data_dir)
    return project_standings(league, fit_goals_model(league.matches))


def expected_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each team's `attack` and `leak` coefficients, and return expected goals for upcoming matches."""
    matches = read_stored_tables(spark, data_dir).matches
    warehouse = Warehouse.fresh(spark, "goals-model")
    fit_goals_model(matches).save(warehouse)
    return GoalsModel.load(warehouse.snapshot()).predict(matches.filter(IS_UPCOMING))
