"""Playing styles: teams clustered by the goals they score and concede at home and away."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from touchline.functions.results import HAS_SCORE, IS_FINISHED
from touchline.functions.sql import to_columns
from touchline.operators.sides import explode_match_sides
from touchline.sources.scratch import materialize_with_metrics
from touchline.sources.tables import read_stored_tables

_PROFILE_FEATURES = {
    "home_scored": "IF(at_home, goals_for, NULL)",
    "home_conceded": "IF(at_home, goals_against, NULL)",
    "away_scored": "IF(at_home, NULL, goals_for)",
    "away_conceded": "IF(at_home, NULL, goals_against)",
}


def build_goal_profiles(matches: DataFrame, min_matches: int = 5) -> DataFrame:
    """Compute mean home and away goals for and against, for teams with at least `min_matches` results at each venue."""
    scored_matches = matches.filter(
        f"{IS_FINISHED} AND home_team_id <> away_team_id AND {HAS_SCORE}"
    )
    mean_exprs = (
        f"avg({goals}) AS {name}" for name, goals in _PROFILE_FEATURES.items()
    )
    return (
        explode_match_sides(scored_matches)
        .groupBy("team_id")
        .agg(
            *to_columns(
                *mean_exprs,
                "least(count_if(at_home), count_if(NOT at_home)) AS evidence",
            )
        )
        .filter(f"evidence >= {min_matches}")
        .drop("evidence")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means `cluster`. All four features are goals per match, so no scaling is applied."""
    profiles, metrics = materialize_with_metrics(profiles, "count(*) AS teams")
    if not metrics["teams"]:
        return profiles.selectExpr("*", "0 AS cluster")
    features = VectorAssembler(
        inputCols=list(_PROFILE_FEATURES), outputCol="features"
    ).transform(profiles)
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=2e-3, predictionCol="cluster"
    ).fit(features)
    return model.transform(features).drop("features")


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into four clusters by goals scored and conceded at home and away."""
    return cluster_profiles(
        build_goal_profiles(read_stored_tables(spark, data_dir).matches)
    )
