"""Test ingestion and the daily job against the row-by-row reference, including reruns and interruptions."""

from random import Random

import pytest

from tests import row_by_row
from tests.builders import (
    make_competition_document,
    make_match_document,
    make_unit_responses,
    write_data_dir,
)
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from touchline.jobs import daily
from touchline.plans.duckdb_sql import TEAM_STANDINGS
from touchline.streaming.landed_responses import incremental_ingest, ingest_as_landed


def generate_interdependent_runs(seed: int, num_runs: int) -> list[dict]:
    """Generate responses for units that reference each other's teams and reuse each other's codes and season dates."""
    rng = Random(seed)
    responses = []
    for run in range(1, num_runs + 1):
        for code in ("A", "B", "a"):
            document_code = rng.choice(
                ["P", "Q", "R", "S", "T" + " " * 9, "T" + " " * 15]
            )
            season_id = rng.randint(10, 14)
            competition = make_competition_document(
                rng.randint(1, 3), document_code, season_id, rng.randint(2020, 2023)
            )
            teams = rng.sample(range(1, 9), 2)
            match_document = make_match_document(
                rng.randint(1, 6),
                teams[0],
                rng.choice([*teams, *range(1, 9)]),
                season_id,
            )
            responses += make_unit_responses(
                run, code, competition, teams, [match_document] * rng.randint(0, 1)
            )
    return responses


@pytest.fixture
def three_runs(tmp_path):
    """Write three runs: the first and last are valid, and one of two competitions fails in the second."""
    responses = [
        *make_unit_responses(
            1, "AAA", make_competition_document(), [1, 2], [make_match_document(1)]
        ),
        *make_unit_responses(
            2, "AAA", make_competition_document(), [3], [make_match_document(2, 3, 1)]
        ),
        *make_unit_responses(
            2,
            "BBB",
            make_competition_document(2, "BBB", 20),
            [4],
            [make_match_document(3, 4, 99, 20)],
        ),
        *make_unit_responses(
            3,
            "AAA",
            make_competition_document(),
            [],
            [make_match_document(4, 3, 2, status="EXTRA_TIME")],
        ),
    ]
    return write_data_dir(tmp_path / "data", responses=responses)


def test_incremental_ingest_matches_reference(spark, small_dir):
    assert_same_rows(
        incremental_ingest(spark, small_dir),
        row_by_row.ingest(small_dir).rows("matches"),
    )


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir"])
def test_daily_query_returns_latest_published_standings(
    spark, tmp_path, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = row_by_row.ingest(data_dir)
    published_tables = {
        f"stored_{name}": list(rows.values())
        for name, rows in expected.published.items()
    }
    columns = "season_id, team_id, team_name, position, played, points, goals_for, goal_difference"
    standings = run_sql(
        write_data_dir(tmp_path, **published_tables),
        f"SELECT {columns} FROM ({TEAM_STANDINGS})",
    )
    assert_same_rows(
        daily.daily_run(spark, data_dir),
        [(*row, expected.published_seq) for row in collect_tuples(standings)],
    )
