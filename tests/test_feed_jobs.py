"""Test the warehouse output of the feed and publishing jobs, including reruns and incremental loads."""

from tests.builders import make_feed_row, make_match, make_season, write_data_dir
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_tuples,
)
from tests.stated_in_sql import SQL_BY_QUERY
from touchline.jobs import feed_loads, points_refresh
from touchline.schema import MATCHES, SEASON_TEAMS, TABLES
from touchline.sources.tables import (
    create_league_tables,
    read_league_tables,
    read_feeds,
)
from touchline.sources.warehouse import Warehouse


def test_repeated_feed_merge_rewrites_no_files_and_quarantines_rows_once(
    spark, warehouse, rough_dir
):
    create_league_tables(warehouse, rough_dir)
    feed_df = read_feeds(spark, rough_dir).matches
    feed_loads.merge_feed(warehouse, MATCHES, feed_df)
    files = warehouse.snapshot().tables["matches"]
    feed_loads.merge_feed(warehouse, MATCHES, feed_df)
    assert warehouse.snapshot().tables["matches"] == files

    quarantined_df = warehouse.table(
        feed_loads.quarantine_table_name(MATCHES)
    ).selectExpr("feed_id", "explode(broken_rules)")
    violations_sql = f"SELECT feed_id, rule FROM ({SQL_BY_QUERY['row_rule_violations']}) WHERE feed_name = 'match_feed'"
    assert_same_rows(quarantined_df, collect_tuples(run_sql(rough_dir, violations_sql)))


def test_unit_with_superseded_invalid_row_is_rejected_entirely(
    spark, warehouse, tmp_path
):
    data_dir = write_data_dir(
        tmp_path / "data",
        competition_feed=[
            make_feed_row(n, {"id": n, "name": "League"}, n) | {"code": f"C{n}"}
            for n in (1, 2)
        ],
        season_feed=[make_feed_row(n, make_season(10 * n, n), n) for n in (1, 2)],
        team_feed=[
            make_feed_row(n, {"id": n, "name": "Club"}, (n + 1) // 2)
            for n in (1, 2, 3, 4)
        ],
        roster_feed=[
            make_feed_row(n, {"season_id": 10 * n, "team_id": 2 * n}, n) for n in (1, 2)
        ],
        match_feed=[
            make_feed_row(1, make_match(1, 1, 2), 1),
            make_feed_row(2, make_match(2, 3, 4, season_id=20, matchday=0), 2),
            make_feed_row(3, make_match(2, 3, 4, season_id=20), 2),
        ],
    )
    for _ in range(2):
        assert not feed_loads.load_units(warehouse, read_feeds(spark, data_dir))
        load_seqs = {
            table.name: [row.load_seq for row in warehouse.table(table.name).collect()]
            for table in TABLES
        }
        assert load_seqs == {
            "competitions": [1],
            "seasons": [1],
            "teams": [1, 1],
            "season_teams": [1],
            "matches": [1],
        }
        assert collect_tuples(warehouse.table(feed_loads.QUARANTINED_FEED_UNITS)) == [
            (2, "AAA", ["matches:valid_matchday"])
        ]


def test_incremental_history_matches_full_build(spark, warehouse, rough_dir):
    create_league_tables(warehouse, rough_dir)
    feed_df = read_feeds(spark, rough_dir).matches
    for batch_df in (
        feed_df.filter("feed_id < 100"),
        feed_df.filter("feed_id < 200"),
        feed_df,
    ):
        feed_loads.record_history(warehouse, batch_df)
    version = warehouse.snapshot().version
    feed_loads.record_history(warehouse, feed_df)
    assert warehouse.snapshot().version == version
    assert_matches_sql(
        warehouse.table(feed_loads.MATCH_HISTORY),
        rough_dir,
        SQL_BY_QUERY["match_history"],
    )


def test_refresh_writes_only_affected_seasons_and_matches_full_rebuild(
    spark, warehouse, tmp_path
):
    stored_matches = [make_match(1, 1, 2), make_match(2, 1, 2, season_id=30)]
    data_dir = write_data_dir(
        tmp_path / "data",
        stored_season_teams=[
            {"season_id": season_id, "team_id": team}
            for season_id in (10, 20, 30)
            for team in (1, 2)
        ],
        stored_matches=stored_matches,
        match_feed=[
            make_feed_row(1, make_match(1, 1, 2, season_id=20)),
            make_feed_row(2, stored_matches[1]),
        ],
    )
    create_league_tables(warehouse, data_dir)
    points_refresh.refresh_points(warehouse, read_feeds(spark, data_dir).matches)

    snapshot = warehouse.snapshot()
    (patch,) = snapshot.tables[points_refresh.POINTS_TABLES].patches
    assert_same_rows(
        spark.read.parquet(f"{warehouse.root}/{patch}").select("season_id").distinct(),
        [(10,), (20,)],
    )
    league = read_league_tables(snapshot)
    rebuilt_df = points_refresh.points_tables(league.roster, league.matches)
    assert_same_rows(
        snapshot.table(points_refresh.POINTS_TABLES), collect_tuples(rebuilt_df)
    )


def test_refresh_skips_unaffected_seasons_and_picks_up_changes_from_other_jobs(
    spark, warehouse, tmp_path
):
    data_dir = write_data_dir(
        tmp_path / "data",
        stored_season_teams=[
            {"season_id": season_id, "team_id": team}
            for season_id in (10, 20, 30)
            for team in (1, 2)
        ],
        stored_matches=[
            make_match(2, 1, 2, season_id=20),
            make_match(3, 1, 2, season_id=30),
        ],
        match_feed=[make_feed_row(n, make_match(1, 1, 2, (n, 5))) for n in range(10)]
        + [make_feed_row(10, make_match(2, 1, 2, (0, 1), season_id=20))],
        roster_feed=[make_feed_row(1, {"season_id": 40, "team_id": 1})],
    )
    create_league_tables(warehouse, data_dir)
    feeds = read_feeds(spark, data_dir)

    def refresh(condition: str) -> set[int]:
        affected_df = points_refresh.refresh_points(
            warehouse, feeds.matches.filter(condition)
        )
        return {row.season_id for row in affected_df.collect()}

    def list_points_files() -> set[str]:
        return set(warehouse.table(points_refresh.POINTS_TABLES).inputFiles())

    points_refresh.publish_points(warehouse)
    published_files = list_points_files()
    assert (
        all(refresh(f"feed_id = {n}") == {10} for n in range(10))
        and published_files < list_points_files()
    )
    assert_same_rows(
        spark.read.parquet(*list_points_files() - published_files)
        .select("season_id")
        .distinct(),
        [(10,)],
    )
    refreshed_files = list_points_files()
    assert refresh("feed_id = 9") == set() and list_points_files() == refreshed_files

    feed_loads.merge_feed(warehouse, MATCHES, feeds.matches)
    feed_loads.merge_feed(warehouse, SEASON_TEAMS, feeds.season_teams)
    assert refresh("true") == {20, 40}
    expected = [
        (10, 1, 1, 3),
        (10, 2, 1, 0),
        (20, 1, 1, 0),
        (20, 2, 1, 3),
        (30, 1, 1, 3),
        (30, 2, 1, 0),
        (40, 1, 0, 0),
    ]
    assert_same_rows(warehouse.table(points_refresh.POINTS_TABLES), expected)
    warehouse.compact()
    assert not any(table.patches for table in warehouse.snapshot().tables.values())
    assert_same_rows(warehouse.table(points_refresh.POINTS_TABLES), expected)


def test_closed_versions_of_earlier_months_are_not_rewritten(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    feed_rows = [
        make_feed_row(n, make_match(1, 1, 2, (n, 0)), run=40 * n) for n in (2, 3)
    ]
    data_dir = write_data_dir(
        tmp_path / "data", stored_matches=[make_match(1, 1, 2)], match_feed=feed_rows
    )
    create_league_tables(warehouse, data_dir)
    files_per_run = []
    for max_feed_id in (2, 3):
        feed_loads.record_history(
            warehouse,
            read_feeds(spark, data_dir).matches.filter(f"feed_id <= {max_feed_id}"),
        )
        files_per_run.append(
            dict(
                collect_tuples(
                    warehouse.table(feed_loads.MATCH_HISTORY).selectExpr(
                        "version", "input_file_name()"
                    )
                )
            )
        )
    assert (
        files_per_run[0][1] == files_per_run[1][1]
        and len(set(files_per_run[1].values())) == 3
    )
