"""Reshape matches into one row per participating team."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.results import HOME_MARGIN, points_for

_OWN_SIDE = "IF(at_home, 'HOME_TEAM', 'AWAY_TEAM')"
_OPPONENT_SIDE = "IF(at_home, 'AWAY_TEAM', 'HOME_TEAM')"


def explode_match_sides(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each match into a home row and an away row in a single scan.

    `win`, `draw` and `loss` are 0 or 1, and all three are 0 if the winner is null or unknown.

    Args:
        extra_columns: Additional match columns or SQL expressions to select. They may reference `at_home`.
    """
    return matches.selectExpr("*", "explode(array(true, false)) AS at_home").selectExpr(
        *extra_columns,
        "at_home",
        "IF(at_home, home_team_id, away_team_id) AS team_id",
        "IF(at_home, away_team_id, home_team_id) AS opponent_id",
        "IF(at_home, home_goals, away_goals) AS goals_for",
        "IF(at_home, away_goals, home_goals) AS goals_against",
        f"IF(at_home, 1, -1) * {HOME_MARGIN} AS goal_difference",
        f"IF(winner = {_OWN_SIDE}, 1, 0) AS win",
        "IF(winner = 'DRAW', 1, 0) AS draw",
        f"IF(winner = {_OPPONENT_SIDE}, 1, 0) AS loss",
        f"{points_for(_OWN_SIDE)} AS points",
    )
