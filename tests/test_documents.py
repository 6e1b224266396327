"""Tests for response parsing, repair and unit validation, one fault type at a time. Malformed bodies are synthetic."""

from tests.builders import (
    make_competition_document,
    make_match_document,
    make_response,
    write_data_dir,
)
from tests.comparison import collect_tuples
from touchline.ingest import responses


def test_classifies_response_bodies_and_counts_items(spark, tmp_path):
    expected = {
        ' {"teams" : [1, null, {}]}\n': ("ok", 3),
        '{"teams": 5, "teams": []}': ("ok", 0),
        '{"teams": [], "teams": 5}': ("no_list", None),
        '{"Teams": []}': ("no_list", None),
        '{"teams": "[]"}': ("no_list", None),
        '[{"teams": []}]': ("not_object", None),
        "null": ("not_object", None),
        '{"teams": []} x': ("invalid_json", None),
        '{"teams": []}]': ("invalid_json", None),
        '{"teams": []}, 1': ("invalid_json", None),
        '{"teams": [NaN]}': ("invalid_json", None),
        '{"teams": [1,]}': ("invalid_json", None),
        "[1": ("invalid_json", None),
        " ": ("invalid_json", None),
        None: ("invalid_json", None),
    }
    data_dir = write_data_dir(
        tmp_path, responses=[make_response("teams", body) for body in expected]
    )
    checked_df = responses.check_responses(spark, data_dir).orderBy("response_id")
    assert collect_tuples(checked_df.select("verdict", "item_count")) == list(
        expected.values()
    )


def test_oversized_valid_body_is_classified_as_too_large(spark):
    elements_sql = """repeat('"' || repeat('x', 999) || '",', 140000 + int(id))"""
    responses_df = spark.range(0, 1, 1, 1).selectExpr(
        "'teams' AS kind",
        "200 AS http_status",
        f"""'{{"teams": [' || {elements_sql} || '1]}}' AS body""",
    )
    assert (
        responses.parse_response_bodies(responses_df)
        .select("verdict")
        .collect()[0]
        .verdict
        == "too_large"
    )
