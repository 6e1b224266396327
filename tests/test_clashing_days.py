"""Test that checking candidate duplicates for schedule conflicts does not shuffle other teams' fixtures."""

from tests.work_done import stages_run
from touchline.models import duplicates


def test_shuffles_only_fixtures_of_candidate_duplicates(spark):
    kickoff_expr = "timestamp_seconds(id div 1000 * 86400) AS utc_date"
    fixtures = spark.range(20_000).selectExpr(
        "id % 1000 AS team_id", "id AS opponent_id", kickoff_expr
    )
    candidate_pairs = spark.range(1).selectExpr(
        "id + 2 AS team_id", "id + 1 AS original_id"
    )
    with stages_run(spark) as stages:
        assert duplicates._find_schedule_conflicts(
            candidate_pairs, fixtures
        ).collect() == [(2, 1, 20)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
