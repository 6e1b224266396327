"""Test that the fixture completeness audit limits the number of matches per task."""

import itertools

from tests.builders import make_match, make_season, write_data_dir
from tests.work_done import stages_run
from touchline.quality.stored_audits import fixture_completeness


def test_team_pairs_are_partitioned_to_limit_rows_per_task(spark, tmp_path, configure):
    matches = [
        make_match(match_id, *pair)
        for match_id, pair in enumerate(itertools.product(range(60), repeat=2))
    ]
    data_dir = write_data_dir(
        tmp_path,
        stored_seasons=[make_season(10, 1)],
        stored_season_teams=[{"season_id": 10, "team_id": team} for team in range(59)],
        stored_matches=[*matches, make_match(-1, 1, 2)],
    )
    configure({"spark.touchline.taskRows": "100"})
    with stages_run(spark) as stages:
        assert fixture_completeness(spark, data_dir).collect() == [
            (10, 59, 3422, 3422, 0, 1, 178, False)
        ]
    assert max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 300
