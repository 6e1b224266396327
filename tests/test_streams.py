"""Streaming results are independent of micro-batch boundaries, restarts, replays and late duplicates."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import read_rows, write_parquet_input
from tests.comparison import assert_matches_sql
from tests.stated_in_sql import SQL_BY_QUERY
from touchline.sources.files import FileSystem
from touchline.sources.tables import create_league_tables
from touchline.streaming import events, landed_responses, live_tables, monitors
from touchline.streaming.runner import LandingSource


def table(name: str):
    return lambda snapshot: snapshot.table(name)


# Query name -> (streaming job, result reader, input dataset, whether the input must arrive in order).
STREAMS = {
    "stream_upsert_matches": (
        live_tables.keep_matches_current,
        table("current_matches"),
        "match_feed",
        False,
    ),
    "stream_live_standings": (
        live_tables.keep_totals_current,
        table("live_totals"),
        "match_feed",
        False,
    ),
    "stream_validate_matches": (
        monitors.route_match_rows,
        monitors.route_counts,
        "match_feed",
        False,
    ),
    "stream_feed_activity": (
        monitors.track_activity,
        table("feed_activity"),
        "match_feed",
        False,
    ),
    "stream_status_changes": (
        events.emit_status_changes,
        table("status_changes"),
        "match_feed",
        True,
    ),
    "stream_new_results": (
        events.announce_results,
        table("result_announcements"),
        "match_feed",
        True,
    ),
    "stream_refresh_pairing": (
        landed_responses.pair_refreshes,
        table("refresh_pairs"),
        "responses",
        False,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_replay_and_restart(
    warehouse, rough_dir, tmp_path: Path, monkeypatch, name
):
    job, read_result, source, requires_order = STREAMS[name]
    rows = read_rows(rough_dir, source)
    if requires_order:
        rows.sort(key=lambda row: row["feed_id"])
    batch_size = len(rows) // 4 + 1
    landing = LandingSource(str(tmp_path / "landing"), max_files=1)

    def write_batch(index: int) -> None:
        late_duplicates = rows[: index * batch_size : 7]
        write_parquet_input(
            Path(landing.path) / f"{index}.parquet",
            source,
            rows[index * batch_size :][:batch_size] + late_duplicates,
        )

    publish_text = FileSystem.publish_text

    def stop_after_first_batch(fs, path, text):
        publish_text(fs, path, text)
        if '_batch"' in text:
            raise InterruptedError(
                "stopped between the warehouse's commit and the stream's"
            )

    create_league_tables(warehouse, rough_dir)
    write_batch(0)
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped between"
    ):
        patch.setattr(FileSystem, "publish_text", stop_after_first_batch)
        job(warehouse, landing)
    job(warehouse, landing)
    write_batch(2)
    write_batch(3)
    job(warehouse, landing)
    version = warehouse.snapshot().version
    job(warehouse, landing)

    assert warehouse.snapshot().version == version
    assert_matches_sql(read_result(warehouse.snapshot()), rough_dir, SQL_BY_QUERY[name])
