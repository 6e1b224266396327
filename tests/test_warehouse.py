"""Warehouse commits are atomic, and scratch tables are stored in the shared folder."""

import shutil
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import input_file_name

from tests.builders import make_match, write_data_dir, write_parquet_input
from tests.comparison import assert_same_rows, collect_tuples
from touchline.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from touchline.sources.tables import create_league_tables
from touchline.sources.warehouse import Warehouse


def rows(spark, first_id: int, last_id: int, value: str):
    return spark.range(first_id, last_id + 1, 1, 1).selectExpr(
        "id", f"'{value}' AS value"
    )


def test_failed_write_rolls_back_transaction(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("left", rows(spark, 1, 1, "old"))
    with pytest.raises(Exception, match="made to fail"), warehouse.transaction() as txn:
        txn.replace("left", rows(spark, 1, 1, "new"))
        txn.replace(
            "right",
            spark.range(1).selectExpr(
                "CAST(raise_error('made to fail') AS INT) AS value"
            ),
        )
        txn.mark(done=True)
    snapshot = warehouse.snapshot()
    assert (snapshot.version, snapshot.marks, "right" in snapshot) == (1, {}, False)
    assert_same_rows(snapshot.table("left"), [(1, "old")])


def test_readers_have_snapshot_isolation(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("numbers", rows(spark, 1, 1, "old"))
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace("numbers", rows(spark, 2, 2, "new"))
        assert_same_rows(txn.table("numbers"), [(2, "new")])
        assert_same_rows(warehouse.table("numbers"), [(1, "old")])
    assert_same_rows(warehouse.table("numbers"), [(2, "new")])
    assert_same_rows(old_snapshot.table("numbers"), [(1, "old")])


def test_upsert_compacts_when_patch_limit_is_exceeded(spark, warehouse):
    expected, patch_counts = {}, []
    for i, value in enumerate("abcde"):
        with warehouse.transaction() as txn:
            txn.upsert("numbers", rows(spark, i, i + 2, value), ["id"])
        expected.update(dict.fromkeys(range(i, i + 3), value))
        assert_same_rows(warehouse.table("numbers"), expected.items())
        patch_counts.append(len(warehouse.snapshot().tables["numbers"].patches))
    assert patch_counts == [0, 1, 2, 0, 1]


def test_upsert_deletes_removed_keys(spark, warehouse):
    for i, expected in enumerate([{0, 1, 2}, {1, 2, 3}, {2, 3, 4}, {3, 4, 5}]):
        with warehouse.transaction() as txn:
            txn.upsert(
                "numbers",
                rows(spark, i, i + 2, "a"),
                ["id"],
                removed=spark.range(i + 1),
            )
        assert_same_rows(warehouse.table("numbers"), [(key, "a") for key in expected])


def test_upsert_rewrites_only_affected_month_partitions(spark, tmp_path):
    def make_dated_match(match_id: int, month: int) -> dict:
        return make_match(match_id, 1, 2, utc_date=datetime(2025, month, 1, tzinfo=UTC))

    def upsert(*matches: dict) -> dict[int, str]:
        """Upsert the matches and return the data file path for each match ID in the table."""
        with warehouse.transaction() as txn:
            incoming = [{**row, "load_seq": 1} for row in matches]
            txn.upsert(
                "matches",
                spark.createDataFrame(incoming, txn.table("matches").schema),
                ["id"],
            )
        match_files = collect_tuples(
            warehouse.table("matches").select("id", input_file_name())
        )
        assert sorted(match_id for match_id, _ in match_files) == [1, 2, 3, 4]
        return dict(match_files)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    create_league_tables(
        warehouse,
        write_data_dir(
            tmp_path / "data",
            stored_matches=[make_dated_match(n, n) for n in (1, 2, 3)],
        ),
    )
    old_files = upsert(make_dated_match(2, 2), make_dated_match(4, 4))
    old_snapshot = warehouse.snapshot()
    new_files = upsert(make_dated_match(3, 4))
    assert (
        "stored_matches" in new_files[1]
        and new_files[2] == old_files[2]
        and new_files[3] == new_files[4] != old_files[4]
    )
    changed_df = (
        warehouse.snapshot()
        .changed_since(old_snapshot, "matches")
        .select("id", "utc_date")
    )
    assert_same_rows(
        changed_df,
        [
            (3, make_dated_match(3, 3)["utc_date"]),
            (3, make_dated_match(3, 4)["utc_date"]),
        ],
    )
    assert (
        upsert() == new_files
        and warehouse.snapshot().version == old_snapshot.version + 1
    )


def test_append_compacts_folders_and_skips_empty_writes(spark, warehouse):
    for i in range(40):
        with warehouse.transaction() as txn:
            txn.append("numbers", rows(spark, i, i, "a").filter("id % 8 > 0"))
        assert len(warehouse.snapshot().tables["numbers"].folders) <= 8
    assert warehouse.snapshot().version == 36
    assert_same_rows(warehouse.table("numbers"), [(i, "a") for i in range(40) if i % 8])


def test_branch_and_source_change_independently(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("source", rows(spark, 1, 2, "a"))
    with warehouse.transaction() as txn:
        txn.branch("copy", "source", "id bigint, value string, note string")
        txn.append("source", rows(spark, 3, 3, "b"))
    assert_same_rows(warehouse.table("copy"), [(1, "a", None), (2, "a", None)])
    assert_same_rows(warehouse.table("source"), [(1, "a"), (2, "a"), (3, "b")])


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_txn:
        slow_txn.mark(writer="slower")
        with warehouse.transaction() as fast_txn:
            fast_txn.mark(writer="faster")
    assert warehouse.snapshot().marks == {"writer": "faster"}


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    with warehouse.transaction() as txn:
        txn.replace("numbers", rows(spark, 1, 1, "a"))
    copy_path = shutil.copytree(tmp_path / "warehouse", tmp_path / "copy of it")
    df = Warehouse(spark, str(copy_path)).table("numbers")
    assert_same_rows(df, [(1, "a")])
    assert all("copy" in path for path in df.inputFiles())


def test_league_tables_are_seeded_from_available_inputs(warehouse, tmp_path):
    data_dir = tmp_path / "data"
    with pytest.raises(FileNotFoundError):
        create_league_tables(warehouse, str(data_dir))
    write_parquet_input(
        data_dir / "stored_teams.parquet", "stored_teams", [{"id": 1, "name": "Ash"}]
    )
    create_league_tables(warehouse, str(data_dir))
    assert_same_rows(
        warehouse.table("teams").select("id", "name", "load_seq"), [(1, "Ash", None)]
    )
    assert warehouse.table("matches").isEmpty()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            scoped_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            and scoped_path.exists()
        )
    assert not scoped_path.exists() and outer_df.count() == 3


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
