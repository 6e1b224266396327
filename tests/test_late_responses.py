"""Test that file ordering, file limits, league filters and late responses never cause a run or unit to be dropped."""

import os
import threading
import time

import pytest
from tests.builders import (
    make_competition_document,
    make_match_document,
    make_response,
    make_unit_responses,
    write_parquet_input,
)
from tests.comparison import collect_tuples
from touchline.cli import main
from touchline.streaming.landed_responses import ingest_as_landed
from touchline.streaming.runner import LandingSource


def make_league_a_responses(run: int, *matches: dict) -> list[dict]:
    return make_unit_responses(
        run, "AAA", make_competition_document(), [1, 2], list(matches)
    )


def make_league_b_responses(run: int, away: int = 4) -> list[dict]:
    return make_unit_responses(
        run,
        "BBB",
        make_competition_document(2, "BBB", 20),
        [3, 4],
        [make_match_document(50, 3, away, 20)],
    )


def get_match_ids(warehouse) -> list[int]:
    return sorted(
        match_id
        for (match_id,) in collect_tuples(warehouse.table("matches").select("id"))
    )


def test_running_stream_does_not_defer_latest_run(spark, warehouse, tmp_path):
    write_parquet_input(
        tmp_path / "landing" / "0.parquet",
        "responses",
        make_league_a_responses(1, make_match_document(1)),
    )
    source = LandingSource(
        str(tmp_path / "landing"), max_files=100, interval="1 second"
    )
    stream_thread = threading.Thread(target=ingest_as_landed, args=(warehouse, source))
    stream_thread.start()
    deadline = time.monotonic() + 120
    while (
        "ingested_seq" not in warehouse.snapshot().marks
        and stream_thread.is_alive()
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    stream_thread.join()
    assert get_match_ids(warehouse) == [1]


def test_leagues_can_be_ingested_sequentially(spark, warehouse, tmp_path):
    write_parquet_input(
        tmp_path / "landing" / "0.parquet",
        "responses",
        [
            *make_league_a_responses(1, make_match_document(1)),
            *make_league_b_responses(1),
        ],
    )
    command = [
        "daily",
        "--stage",
        "ingest",
        "--landing",
        str(tmp_path / "landing"),
        "--warehouse",
        warehouse.root,
    ]
    assert main([*command, "--competitions", "AAA"], spark) == 0 and get_match_ids(
        warehouse
    ) == [1]
    assert main([*command, "--competitions", "BBB"], spark) == 0 and get_match_ids(
        warehouse
    ) == [1, 50]
