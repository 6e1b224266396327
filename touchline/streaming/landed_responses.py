"""Streaming jobs that ingest landed response files and join matches flagged `doubtful` to their refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.dates import seconds_between
from touchline.functions.results import HAS_KNOWN_STATUS
from touchline.ingest.records import typed_records
from touchline.ingest.responses import MATCH_LIST, REFRESH
from touchline.jobs.ingestion import ingestion_succeeded, stage_ingestion
from touchline.operators.joins import lookup
from touchline.schema import MATCHES, RESPONSE_DDL, LOAD_UNIT_KEY
from touchline.session import configure_response_parsing
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_league_tables, get_input_path, read_landing
from touchline.sources.warehouse import INCREMENTAL_PATCHES, Transaction, Warehouse
from touchline.streaming.runner import (
    LandingSource,
    commit_batches,
    filter_to_batch_range,
)

REFRESH_PAIRS = "refresh_pairs"
PAIRING_SIDES = "refresh_pairing_sides"

MAX_REFRESH_DELAY = "INTERVAL 1 HOUR"

_PAIR_DDL = (
    "list_response_id bigint, list_position int, refresh_response_id bigint, match_id bigint, attempt int, "
    "wait_seconds bigint, status string"
)
_SIDE_DDL = (
    "response_id bigint, list_position int, load_seq bigint, competition_code string, kind string, match_id bigint, "
    "attempt int, fetched_at timestamp, status string"
)


def ingest_as_landed(warehouse: Warehouse, landing: LandingSource) -> bool:
    """Ingest response files as they land, applying each run on top of the results of earlier runs.

    A micro-batch is only used to identify the runs with new data. Those runs, and any earlier ones not yet ingested,
    are then read from the full landing folder, where the `load_seq` filter skips all other Parquet files. File
    arrival order and per-batch file limits therefore cannot split or reorder runs, and no data is buffered.

    Returns:
        Whether all units were loaded; see `ingestion_succeeded`.
    """
    create_league_tables(warehouse)
    ingested_runs: list[int] = []

    def apply_batch(change: Transaction, batch: DataFrame) -> None:
        min_seq, max_seq = batch.selectExpr("min(load_seq)", "max(load_seq)").first()
        if max_seq is None:
            return
        responses_df = read_landing(
            warehouse.spark, landing.path, landing.file_format
        ).filter(f"load_seq <= {max_seq}")
        if "ingested_seq" in change.before.marks:
            responses_df = responses_df.filter(
                f"load_seq >= {min(min_seq, change.before.marks['ingested_seq'])}"
            )
        ingested_runs.extend(
            stage_ingestion(
                change, responses_df, reported_from=min(ingested_runs, default=None)
            )
        )

    load_seqs_df = landing.stream(warehouse.spark, RESPONSE_DDL).select("load_seq")
    commit_batches("ingestion", load_seqs_df, landing, warehouse, apply_batch)
    return ingestion_succeeded(warehouse.snapshot())


def pair_refreshes(warehouse: Warehouse, landing: LandingSource) -> None:
    """Join each `doubtful` match list entry to all of its refreshes fetched within the following hour.

    Pairs are appended to `refresh_pairs`. Either side can arrive first, so both are stored as join state in
    `refresh_pairing_sides`, without their response bodies.
    """
    with warehouse.transaction() as txn:
        txn.create(REFRESH_PAIRS, _PAIR_DDL)
        txn.create(PAIRING_SIDES, _SIDE_DDL)
    responses_df = landing.stream(
        configure_response_parsing(warehouse.spark), RESPONSE_DDL
    )
    match_responses_df = responses_df.filter(
        f"http_status = 200 AND kind IN {(MATCH_LIST, REFRESH)}"
    )
    commit_batches(
        REFRESH_PAIRS, match_responses_df, landing, warehouse, _append_refresh_pairs
    )


def _append_refresh_pairs(change: Transaction, batch: DataFrame) -> None:
    records_df = typed_records(
        batch.dropDuplicates(["response_id"]), [MATCH_LIST, REFRESH]
    )
    incoming_df = materialize(
        records_df.filter(
            f"IF(kind = '{REFRESH}', verdict = 'ok', doubtful)"
        ).selectExpr(
            "response_id",
            "list_position",
            *LOAD_UNIT_KEY,
            "kind",
            f"IF(kind = '{REFRESH}', match_id, id) AS match_id",
            "attempt",
            "fetched_at",
            f"IF({HAS_KNOWN_STATUS}, status, NULL) AS status",
        )
    )
    state_df = filter_to_batch_range(
        change.before.table(PAIRING_SIDES), incoming_df, "load_seq"
    )
    new_df = incoming_df.join(state_df, ["response_id", "list_position"], "anti")
    change.append(PAIRING_SIDES, new_df)
    # Each pair is emitted exactly once, in the micro-batch where its second side arrives.
    change.append(
        REFRESH_PAIRS,
        _join_refresh_pairs(new_df, state_df.unionByName(new_df)).unionByName(
            _join_refresh_pairs(state_df, new_df)
        ),
    )


def _join_refresh_pairs(
    list_side_df: DataFrame, refresh_side_df: DataFrame
) -> DataFrame:
    list_entries_df = list_side_df.filter(f"kind = '{MATCH_LIST}'").selectExpr(
        *LOAD_UNIT_KEY,
        "match_id",
        "response_id AS list_response_id",
        "list_position",
        "fetched_at AS listed_at",
    )
    refreshes_df = refresh_side_df.filter(f"kind = '{REFRESH}'").drop("list_position")
    return (
        lookup(refreshes_df, list_entries_df, [*LOAD_UNIT_KEY, "match_id"])
        .filter(f"fetched_at BETWEEN listed_at AND listed_at + {MAX_REFRESH_DELAY}")
        .selectExpr(
            "list_response_id",
            "list_position",
            "response_id AS refresh_response_id",
            "match_id",
            "attempt",
            f"{seconds_between('listed_at', 'fetched_at')} AS wait_seconds",
            "status",
        )
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into the stored tables in run order and return the resulting matches."""
    warehouse = Warehouse.fresh(spark, "streamed-ingestion", INCREMENTAL_PATCHES)
    create_league_tables(warehouse, data_dir)
    ingest_as_landed(warehouse, LandingSource(get_input_path(data_dir, "responses")))
    return warehouse.table(MATCHES.name)


def stream_refresh_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses and return each `doubtful` match joined to its subsequent refreshes."""
    warehouse = Warehouse.fresh(spark, "refresh-pairs")
    pair_refreshes(warehouse, LandingSource(get_input_path(data_dir, "responses")))
    return warehouse.table(REFRESH_PAIRS)
