"""Deduplicate, parse and validate landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from touchline.functions.json_values import (
    DOCUMENT_PATH,
    array_length,
    corrupts_non_ascii,
    is_object,
    is_oversized,
    parse_json_with_checksum,
    has_valid_checksum,
)
from touchline.functions.sql import count_if_aggs, to_columns, struct_of, sum_aggs
from touchline.operators.joins import lookup, materialise_filter_keys
from touchline.schema import LOAD_UNIT_KEY
from touchline.session import ALLOW_DUPLICATE_KEYS_SETTING
from touchline.sources.tables import read_responses

# Response kinds. The two list kinds hold their records in an array under a key named after the kind.
COMPETITION = "competition"
TEAM_LIST = "teams"
MATCH_LIST = "matches"
REFRESH = "match"
LIST_KINDS = (TEAM_LIST, MATCH_LIST)

REQUEST_KEY = (*LOAD_UNIT_KEY, "kind", "match_id", "attempt")


def normalise_request_keys(responses: DataFrame) -> DataFrame:
    """Set `match_id` and `attempt` to null except on refreshes, the only requests keyed by them."""
    match_id, attempt = to_columns(
        *(
            f"IF(kind = '{REFRESH}', {column}, NULL)"
            for column in ("match_id", "attempt")
        )
    )
    return responses.withColumns({"match_id": match_id, "attempt": attempt})


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response to each request, without duplicates.

    Bodies dominate the data size and most requests have a single row, so superseded and duplicate responses are
    identified from the key columns alone. All other rows go straight from the scan to downstream parsing.
    """
    responses = normalise_request_keys(responses)
    response_counts = responses.groupBy(
        *to_columns("response_id", request=struct_of(REQUEST_KEY))
    ).count()
    latest_ids = response_counts.groupBy("request").agg(
        *to_columns(last_id="max(response_id)")
    )
    flagged_ids = lookup(response_counts, latest_ids, "request").selectExpr(
        "response_id", "count", "response_id = last_id AS is_last"
    )
    duplicate_or_stale_ids = materialise_filter_keys(
        flagged_ids.filter("count > 1 OR NOT is_last")
    )
    unique_responses = lookup(responses, duplicate_or_stale_ids, "response_id", "anti")
    deduplicated = lookup(
        responses,
        materialise_filter_keys(duplicate_or_stale_ids.filter("is_last")),
        "response_id",
        "semi",
    ).distinct()
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < parallelism:
        return unique_responses.unionByName(deduplicated).repartition(
            parallelism, "response_id"
        )
    return unique_responses.unionByName(deduplicated)


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Parse each body once and add `sealed`, `item_count` and `verdict`. Malformed bodies never raise an error.

    `sealed` is a variant with the document at `DOCUMENT_PATH`. `item_count` is the length of a list response's
    array. `verdict` is ok, or the first that applies of no_connection, http_error, invalid_json, not_object and
    no_list. Valid JSON that exceeds Spark's variant size limit (about 128 MiB) is too_large.
    `body` is set to null, unless `corrupts_non_ascii` is true on this executor and text must be read from it later.

    Raises:
        RuntimeError: If the session was not configured with `session.configure_response_parsing`.
    """
    if responses.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) != "true":
        raise RuntimeError(
            f"Parsing responses needs {ALLOW_DUPLICATE_KEYS_SETTING}; see session.prepare_for_responses."
        )
    parsed_body = parse_json_with_checksum("body")
    length_cases = " ".join(
        f"WHEN '{kind}' THEN {array_length('sealed', f'{DOCUMENT_PATH}.{kind}')}"
        for kind in LIST_KINDS
    )
    validation_status = f"""CASE
        WHEN http_status IS NULL THEN 'no_connection'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN NOT intact THEN IF({is_oversized("body")}, 'too_large', 'invalid_json')
        WHEN NOT {is_object("sealed", DOCUMENT_PATH)} THEN 'not_object'
        WHEN kind IN {LIST_KINDS} AND item_count IS NULL THEN 'no_list'
        ELSE 'ok'
    END"""
    # explode(array(...)) stops the optimizer from inlining the parse into every filter on its result.
    return (
        responses.selectExpr(
            "*", f"explode(array(IF(http_status = 200, {parsed_body}, NULL))) AS sealed"
        )
        .selectExpr("*", f"{has_valid_checksum('sealed', 'body')} AS intact")
        .selectExpr(
            "*", f"IF(intact, CASE kind {length_cases} END, NULL) AS item_count"
        )
        .selectExpr("*", f"{validation_status} AS verdict")
        .withColumn("body", expr(f"IF({corrupts_non_ascii('sealed')}, body, NULL)"))
        .drop("intact")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response's validation status, item count and whether it is its request's latest."""
    latest_ids = (
        normalise_request_keys(responses)
        .groupBy(*REQUEST_KEY)
        .agg(*to_columns("max(response_id) AS response_id"))
    )
    return (
        parse_response_bodies(responses.dropDuplicates(["response_id"]))
        .join(
            latest_ids.selectExpr("response_id", "true AS is_last"),
            "response_id",
            "left",
        )
        .selectExpr(
            "response_id",
            *LOAD_UNIT_KEY,
            "kind",
            "verdict",
            "CAST(item_count AS BIGINT) AS item_count",
            "is_last IS NOT NULL AS is_answer",
        )
    )


def compute_request_statistics(responses: DataFrame) -> DataFrame:
    """Count retried requests, failed tries by cause, and final failures per run and response kind.

    The `body` column is never read, so this is cheap regardless of response size.
    """
    tries = (
        normalise_request_keys(responses)
        .select(*REQUEST_KEY, "response_id", "http_status")
        .distinct()
    )
    failure_conditions = {
        "rate_limited_tries": "http_status = 429",
        "server_error_tries": "http_status >= 500",
        "unconnected_tries": "http_status IS NULL",
    }
    requests = tries.groupBy(*REQUEST_KEY).agg(
        *count_if_aggs(tries="true", **failure_conditions),
        *to_columns("max_by(http_status, response_id) AS last_status"),
    )
    return requests.groupBy("load_seq", "kind").agg(
        *count_if_aggs(
            requests="true",
            repeated_requests="tries > 1",
            failed_requests="NOT last_status <=> 200",
        ),
        *sum_aggs("tries", *failure_conditions),
    )


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results API's reliability per run: retries, rate limits, errors and final failures."""
    return compute_request_statistics(read_responses(spark, data_dir))


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed response is usable, with the failure reason if it is not."""
    return validate_responses(read_responses(spark, data_dir))
