"""Edge case tests for the SQL expression builders."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from tests.comparison import collect_tuples
from touchline.functions import dates, names, numbers, sql


def evaluate_expression(spark, expression: str, inputs) -> dict:
    """Map each input string to the result of the SQL expression, which reads it from the `text` column."""
    return dict(
        collect_tuples(
            spark.createDataFrame(pa.table({"text": list(inputs)})).selectExpr(
                "text", expression
            )
        )
    )


def test_percentage_is_exact_and_rounds_half_away_from_zero(spark):
    pairs_df = spark.range(-200, 201).selectExpr(
        "id AS n", "explode(sequence(0, 160)) AS d"
    )
    for n, d, ratio in collect_tuples(
        pairs_df.selectExpr("*", numbers.percentage("n", "d"))
    ):
        assert ratio == (
            (Decimal(100 * n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if d
            else None
        )


def test_floor_division(spark):
    assert collect_tuples(
        spark.range(-7, 7).selectExpr(numbers.floor_div("id", 3))
    ) == [(n // 3,) for n in range(-7, 7)]


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    invalid_inputs = [
        "2025-02-29",
        "2025",
        "2025-1-1",
        "2025-01-01 ",
        "2025-01-01\n",
        "2025-01-01T00",
        "0000-01-01",
        "",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        None: None,
        **dict.fromkeys(invalid_inputs),
    }
    assert evaluate_expression(spark, dates.parse_date("text"), expected) == expected


def test_parse_timestamp_ignores_session_time_zone(spark):
    invalid_inputs = [
        "2026",
        "2026-03-08",
        "2026-03-08 02:30:00Z",
        "2026-03-08T24:00:00Z",
        "2026-02-30T10:00:00+01:00",
    ]
    expected = {
        # This local time does not exist in the session time zone.
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "2026-03-08T02:30:00.9999999999Z": datetime(
            2026, 3, 8, 2, 30, 0, 999_999, tzinfo=UTC
        ),
        "2026-03-08T02:30:00-00:30": datetime(2026, 3, 8, 3, 0, tzinfo=UTC),
        "2026-03-08T22:30:00+20:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        **dict.fromkeys(
            [*invalid_inputs, "2026-03-08T02:30:00+0100", "2026-03-08T02:30:60Z", None]
        ),
    }
    assert (
        evaluate_expression(spark, dates.parse_timestamp("text"), expected) == expected
    )


def test_quoted_string_round_trips(spark):
    text = r"it's a \n \\ 100% \_ é"
    assert spark.sql(f"SELECT {sql.quote(text)}").first()[0] == text


def test_team_name_variants_produce_same_tokens(spark):
    variants = ["FC Zürich Town", " zu\u0308rich  TOWN", "Town, Zurich F.C."]
    tokens = evaluate_expression(
        spark,
        f"sort_array({names.tokenise_name('text')})",
        [*variants, "Zurich City", "FC", "?"],
    )
    other_tokens = {"Zurich City": ["city", "zurich"], "FC": [], "?": []}
    assert tokens == dict.fromkeys(variants, ["town", "zurich"]) | other_tokens
