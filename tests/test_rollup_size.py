"""Test that the rollup counts distinct teams without shuffling one row per team and matchday."""

import itertools

from tests.builders import make_match, make_season, write_data_dir
from tests.comparison import assert_same_rows
from tests.work_done import stages_run
from touchline.plans.reports import results_rollup


def test_rollup_counts_teams_for_any_matchday_with_bounded_shuffle(spark, tmp_path):
    matchdays = [None, -(2**31), 2**31 - 1, *range(-2, 95)]
    fixtures = enumerate(itertools.product(matchdays, range(0, 60, 2)))
    matches = [
        make_match(match_id, home, home + 1, matchday=matchday)
        for match_id, (matchday, home) in fixtures
    ]
    data_dir = write_data_dir(
        tmp_path, stored_seasons=[make_season(10, 1)], stored_matches=matches
    )
    expected = [("matchday", matchday, 30, 60) for matchday in matchdays]
    expected += [(level, None, 3000, 60) for level in ("season", "competition", "all")]
    with stages_run(spark) as stages:
        totals_df = results_rollup(spark, data_dir).select(
            "level", "matchday", "match_count", "team_count"
        )
        assert_same_rows(totals_df, expected)
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(matches) / 2
