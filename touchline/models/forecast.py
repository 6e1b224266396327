"""Home win, draw and away win probabilities, trained and evaluated on a time-based train/test split."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from touchline.functions.numbers import floor_div
from touchline.functions.results import IS_DECIDED
from touchline.functions.sql import to_columns
from touchline.operators.joins import lookup
from touchline.operators.sides import explode_match_sides
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.sources.tables import read_stored_tables
from touchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FORECASTS = "outcome_forecasts"
FORECAST_SCORES = "outcome_forecast_scores"

DEFAULT_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)

# Each outcome's probability column, in the order of the classifier's labels.
_OUTCOMES = {"HOME_TEAM": "p_home", "DRAW": "p_draw", "AWAY_TEAM": "p_away"}

_YEAR_SECONDS = 365 * 86_400
_YEARLY_DECAY = 0.7

# Pseudo-count of drawn matches, which shrinks the averages of teams with little history towards zero.
_PRIOR_MATCHES = 15

_FEATURES = (
    "home_margin - away_margin",
    "home_balance - away_balance",
    "abs(home_margin - away_margin)",
)


def _add_historical_strength(matches: DataFrame, max_margin: int) -> DataFrame:
    """Add both teams' time-decayed mean goal margin and win-loss balance over all years before the match's `year`.

    Test matches form year 0 and are excluded from the averages to avoid leakage. Training features likewise use
    only earlier years, so the model learns how well past performance predicts future results.
    """
    clipped_margin = f"greatest(least(coalesce(goal_difference, win - loss), {max_margin}), -{max_margin})"
    weight = f"pow({_YEARLY_DECAY}, age - 1)"
    strengths = materialize(
        explode_match_sides(matches.filter("year < 0"), "year")
        .groupBy("team_id", "year")
        .agg(
            *to_columns(
                "count(*) AS played",
                f"sum({clipped_margin}) AS margin",
                "sum(win - loss) AS balance",
            )
        )
        .selectExpr("*", "explode(sequence(1, CAST(-year AS INT))) AS age")
        .groupBy(*to_columns("team_id", "year + age AS year"))
        .agg(
            *(
                expr(
                    f"sum({weight} * {metric}) / (sum({weight} * played) + {_PRIOR_MATCHES}) AS {metric}"
                )
                for metric in ("margin", "balance")
            )
        )
    )
    for side in ("home", "away"):
        columns = [f"{side}_margin", f"{side}_balance"]
        side_strengths = strengths.toDF(f"{side}_team_id", "year", *columns)
        matches = lookup(
            matches, side_strengths, [f"{side}_team_id", "year"], "left"
        ).fillna(0.0, columns)
    return matches


def forecast_outcomes(
    matches: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, max_margin: int = 6
) -> DataFrame:
    """Train a multinomial logistic regression on the decided matches before `cutoff`, and apply it to the rest.

    Args:
        max_margin: Goal margins are clipped to this value so that one outlier does not dominate a team's average.

    Returns:
        One row per test match: `match_id`, the actual `winner`, `p_home`, `p_draw`, `p_away`, and `p_baseline`, the
        probability of the actual outcome based only on class frequencies in the training set.
    """
    year = floor_div(
        f"unix_seconds(utc_date) - {int(cutoff.timestamp())}", _YEAR_SECONDS
    )
    decided = matches.filter(IS_DECIDED).selectExpr("*", f"least({year}, 0) AS year")
    examples, class_counts = materialize_with_metrics(
        _add_historical_strength(decided, max_margin).selectExpr(
            "id AS match_id",
            "winner",
            "year < 0 AS is_training",
            f"array({', '.join(_FEATURES)}) AS inputs",
        ),
        *(
            f"count_if(is_training AND winner = '{winner}') + 1 AS {winner}"
            for winner in _OUTCOMES
        ),
    )
    # Add-one smoothing: one all-zero example per outcome keeps every probability positive, even with little data.
    smoothing = matches.sparkSession.sql(
        f"SELECT explode(array{tuple(_OUTCOMES)}) AS winner, array_repeat(0D, {len(_FEATURES)}) AS inputs"
    )
    training = (
        examples.filter("is_training").select("winner", "inputs").unionByName(smoothing)
    )
    features = array_to_vector(col("inputs"))
    label = expr(f"array_position(array{tuple(_OUTCOMES)}, winner) - 1")
    training_size = sum(class_counts.values())
    model = LogisticRegression(
        family="multinomial", regParam=10 / training_size, tol=1e-5
    ).fit(training.withColumns({"features": features, "label": label}))
    baseline = ", ".join(
        f"'{winner}', {count / training_size}D"
        for winner, count in class_counts.items()
    )
    return (
        model.transform(
            examples.filter("NOT is_training").withColumn("features", features)
        )
        .withColumn("chances", vector_to_array(col("probability")))
        .selectExpr(
            "match_id",
            "winner",
            *(
                f"chances[{index}] AS {column}"
                for index, column in enumerate(_OUTCOMES.values())
            ),
            f"decode(winner, {baseline}) AS p_baseline",
        )
    )


def compute_log_losses(forecasts: DataFrame) -> DataFrame:
    """Return one row with the test match count and the mean log loss of the model and the baseline."""
    outcome_cases = ", ".join(
        f"'{winner}', {column}" for winner, column in _OUTCOMES.items()
    )
    return forecasts.selectExpr(
        "count(*) AS test_matches",
        f"avg(-ln(decode(winner, {outcome_cases}))) AS log_loss",
        "avg(-ln(p_baseline)) AS baseline_log_loss",
    )


def publish_forecasts(
    warehouse: Warehouse, matches: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> None:
    """Write the forecasts and their evaluation metrics, and log the metrics."""
    with warehouse.transaction() as txn:
        txn.replace(FORECASTS, forecast_outcomes(matches, cutoff))
        txn.replace(FORECAST_SCORES, compute_log_losses(txn.table(FORECASTS)))
        logger.info(
            "%d test matches: log loss %s, baseline %s",
            *txn.table(FORECAST_SCORES).first(),
        )


def match_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for matches from July 2025 onwards, using a model trained only on earlier ones."""
    warehouse = Warehouse.fresh(spark, "forecasts")
    publish_forecasts(warehouse, read_stored_tables(spark, data_dir).matches)
    return warehouse.table(FORECASTS).drop("p_baseline")
