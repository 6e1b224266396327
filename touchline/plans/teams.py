"""Team analytics across all competitions: head-to-head records, form and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.dates import to_utc_date
from touchline.functions.results import (
    IS_DECIDED,
    IS_FINISHED,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
)
from touchline.functions.sql import to_columns
from touchline.operators.ordering import OrderedGroups
from touchline.operators.sides import explode_match_sides
from touchline.sources.tables import read_stored_tables

# Streak types, each named after the results that extend it ("WD" is an unbeaten streak).
_STREAK_KINDS = ("W", "D", "L", "WD")


def build_head_to_head_records(matches: DataFrame) -> DataFrame:
    """Return the record and latest match for each pair of teams that have met. `team_a` has the lower id."""
    return (
        explode_match_sides(matches.filter(IS_FINISHED), "id", "utc_date")
        .filter("team_id < opponent_id")
        .groupBy(*to_columns("team_id AS team_a", "opponent_id AS team_b"))
        .agg(
            *to_columns(
                "count(*) AS meetings",
                "sum(win) AS a_wins",
                "sum(draw) AS draws",
                "sum(loss) AS b_wins",
                "coalesce(sum(goals_for), 0) AS a_goals",
                "coalesce(sum(goals_against), 0) AS b_goals",
                "max(struct(utc_date, id)).id AS last_match_id",
                "max(utc_date) AS last_played",
            )
        )
    )


def _build_match_histories(matches: DataFrame) -> OrderedGroups:
    """Group decided matches by team in chronological order, with a `result` of W, D or L."""
    results = explode_match_sides(
        matches.filter(IS_DECIDED), "id", "utc_date"
    ).selectExpr(
        "team_id",
        "utc_date",
        "id AS match_id",
        "CASE WHEN win = 1 THEN 'W' WHEN draw = 1 THEN 'D' ELSE 'L' END AS result",
    )
    return OrderedGroups(results, ["team_id"], ["utc_date", "match_id"])


def compute_pre_match_form(matches: DataFrame, lookback: int = 5) -> DataFrame:
    """Return the previous `lookback` results, their points and the rest days for both teams of each decided match."""
    histories = _build_match_histories(matches)
    results_with_day = histories.rows.selectExpr(
        "*", f"{to_utc_date('utc_date')} AS day"
    )

    def count_result_sql(result: str) -> str:
        return f"(length(form) - length(replace(form, '{result}')))"

    return (
        histories.recent(results_with_day, ["result", "day"], lookback, "earlier")
        .selectExpr("*", "array_join(earlier.result, '') AS form")
        .selectExpr(
            "match_id",
            "team_id",
            "result",
            "form",
            f"{POINTS_FOR_WIN} * {count_result_sql('W')} + {POINTS_FOR_DRAW} * {count_result_sql('D')} AS form_points",
            "datediff(day, try_element_at(earlier, -1).day) AS rest_days",
        )
    )


def compute_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak of identical results.

    Uses a gaps-and-islands approach: the running count of streak-breaking results is constant within a streak, so it
    serves as the grouping key.
    """
    histories = _build_match_histories(matches)
    break_flags = {
        f"breaks_{kind}": f"IF(contains('{kind}', result), 0, 1)"
        for kind in _STREAK_KINDS
    }
    stack_args = ", ".join(f"'{kind}', breaks_{kind}" for kind in _STREAK_KINDS)
    streaks = (
        histories.running_totals(histories.rows, {"turn": "1", **break_flags})
        .selectExpr(
            "team_id",
            "match_id",
            "turn",
            "result",
            f"stack({len(break_flags)}, {stack_args}) AS (kind, streak)",
        )
        .filter("contains(kind, result)")
        .groupBy("team_id", "kind", "streak")
        .agg(
            *to_columns(
                "count(*) AS length",
                "min_by(match_id, turn) AS start_id",
                "max(turn) AS last_turn",
            )
        )
    )
    recency_expr = "IF(kind = 'WD', NULL, last_turn)"
    return streaks.groupBy("team_id").agg(
        *to_columns(
            "max(last_turn) AS played",
            "max(IF(kind = 'W', length, 0)) AS longest_winning",
            "max(IF(kind = 'WD', length, 0)) AS longest_unbeaten",
            "max(IF(kind = 'L', length, 0)) AS longest_losing",
            "max_by(start_id, IF(kind = 'W', struct(length, -last_turn), NULL)) AS winning_start_id",
            f"max_by(kind, {recency_expr}) AS current_result",
            f"max_by(length, {recency_expr}) AS current_length",
        )
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, draws and goals for each pair of teams that have met."""
    return build_head_to_head_records(read_stored_tables(spark, data_dir).matches)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results and rest days before every decided match."""
    return compute_pre_match_form(read_stored_tables(spark, data_dir).matches)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest streaks and its current streak."""
    return compute_streaks(read_stored_tables(spark, data_dir).matches)
