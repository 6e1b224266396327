"""Test duplicate team detection against a brute-force reference, and the archive backfill against hand-computed results."""

import itertools
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

from tests.builders import START, make_match, read_rows, make_season, write_data_dir
from tests.comparison import assert_same_rows, collect_tuples
from tests.work_done import stages_run
from touchline.jobs import archive
from touchline.models import duplicates
from touchline.schema import ARCHIVED_TABLES
from touchline.sources.tables import (
    create_league_tables,
    read_archive,
    read_stored_tables,
)


def deletion_variants(word: str) -> set[str]:
    return {
        word,
        *(word[:i] + word[i + 1 :] for i in range(len(word)) if len(word) >= 5),
    }


def is_abbreviation(short: str, long: str) -> bool:
    letters = iter(long)
    return (
        2 <= len(short) <= min(4, len(long) - 2)
        and short[0] == long[0]
        and all(char in letters for char in short)
    )


def reference_duplicates(
    names: dict[int, str], roster: list[tuple], fixtures: list[tuple], league_size: int
) -> list:
    """Find duplicates by scoring every pair of teams. Assumes lowercase names without markers or initials."""
    tokens = {team: name.split() for team, name in names.items()}
    token_counts = Counter(itertools.chain(*tokens.values()))
    blocks = defaultdict(set)
    schedules = defaultdict(dict)
    for season_id, team in roster:
        blocks[team].add(("season", season_id))
    for *pair, day in fixtures:
        for team, opponent in itertools.permutations(pair):
            blocks[team].add(("opponent", opponent))
            schedules[team][day] = min(opponent, schedules[team].get(day, opponent))
    block_sizes = Counter(itertools.chain(*blocks.values()))

    def total_weight(block_keys: set) -> float:
        return sum(min(league_size / block_sizes[key], 1) for key in block_keys)

    def name_similarity(left: list[str], right: list[str]) -> float:
        unmatched_weights, exact_flags = [], []
        for source, target in ((left, right), (right, left)):
            exact_flags += [
                token in target
                for token in source
                if any(
                    deletion_variants(token) & deletion_variants(other)
                    for other in target
                )
            ]
            unmatched = (
                token
                for token in source
                if not any(
                    deletion_variants(token) & deletion_variants(other)
                    or is_abbreviation(token, other)
                    or is_abbreviation(other, token)
                    for other in target
                )
            )
            unmatched_weights.append(
                sum(1 / token_counts[token] for token in unmatched)
            )
        match_ratio = 1 - sum(unmatched_weights) / sum(
            1 / token_counts[token] for token in left + right
        )
        return round(
            bool(exact_flags)
            * match_ratio
            * (1 if all(exact_flags) else 0.75)
            * (0.75 if all(unmatched_weights) else 1),
            9,
        )

    best_by_team = {}
    for original, team in itertools.combinations(sorted(names), 2):
        team_blocks = blocks[team]
        original_blocks = blocks[original]
        overlap = round(
            total_weight(team_blocks & original_blocks)
            / max(min(total_weight(team_blocks), total_weight(original_blocks)), 1),
            9,
        )
        conflicts = sum(
            schedules[original].get(day, opponent) != opponent
            for day, opponent in schedules[team].items()
        )
        similarity = name_similarity(tokens[team], tokens[original])
        if (
            similarity >= 0.6
            and overlap >= 0.25
            and conflicts <= 2
            and ("opponent", original) not in team_blocks
        ):
            best_by_team[team] = min(
                best_by_team.get(team, (0, 0)), (-similarity * overlap, original)
            )
    return [
        (team, original, -neg_score)
        for team, (neg_score, original) in best_by_team.items()
        if not any(
            ("opponent", other_team) in blocks[team]
            and other_best[1] == original
            and (other_best[0], other_team) < (neg_score, team)
            for other_team, other_best in best_by_team.items()
        )
    ]


def test_duplicates_match_brute_force_reference(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    rng = Random(5)
    places = [
        "northfield",
        "northfeild",
        "eastham",
        "westham",
        "estham",
        "ash",
        "oak",
        "",
    ]
    names = {
        team: f"{rng.choice(places)} {rng.choice(['united', 'utd', 'rovers', 'rov'])}"
        for team in range(1, 120)
    }
    fixtures = [
        (home, home + rng.randint(1, 12), rng.randint(0, 14))
        for home in rng.choices(range(1, 110), k=260)
    ]
    fixtures += [(0, team, 20) for team in names if team % 2]
    roster = [(team // 10, team) for team in names] + [
        (99, team) for team in names if team % 3
    ]
    data_dir = write_data_dir(
        tmp_path,
        stored_teams=[{"id": team, "name": name} for team, name in names.items()],
        stored_season_teams=[
            {"season_id": season_id, "team_id": team} for season_id, team in roster
        ],
        stored_matches=[
            make_match(n, *pair, utc_date=START + timedelta(day))
            for n, (*pair, day) in enumerate(fixtures)
        ],
    )
    monkeypatch.setattr(duplicates, "LEAGUE_SIZE", 6)
    expected = reference_duplicates(names, roster, fixtures, 6)
    duplicates_df = duplicates.find_probable_duplicates(
        read_stored_tables(spark, data_dir), least_overlap=0.25
    )
    assert len(expected) > 20
    assert_same_rows(duplicates_df.select("team_id", "original_id", "score"), expected)


def test_detects_name_variants_but_not_distinct_teams(spark, tmp_path):
    duplicate_pairs = [
        ("Northfield Rovers", "Northfeild Rovers"),
        ("Eastham United", "Eastham Utd"),
        ("Élan Vale FC", " VALE-ELAN 1908"),
        ("Brook Old Boys", "Brook O.B."),
    ]
    distinct_pairs = [
        ("Harbour Town", "Harbour Town II"),
        ("Millbank City", "Oakhurst City"),
        ("?", "!"),
    ]
    teams = [
        {"id": 10 + n, "name": name}
        for n, name in enumerate(itertools.chain(*duplicate_pairs, *distinct_pairs))
    ]
    teams += [
        {"id": 30 + n, "name": "Sporting Club", "short_name": short_name}
        for n, short_name in enumerate(["Dale", "Moor"])
    ]
    # Teams 8 and 9 are duplicates. Older teams 1 and 2 have the same name, but each shares only half of their opponents.
    teams += [{"id": team, "name": "Lakeside"} for team in (1, 2, 8, 9)]
    opponents = {team["id"]: range(100, 110) for team in teams} | {
        1: range(95, 105),
        2: range(105, 115),
    }
    fixtures = [(team, opponent) for team in opponents for opponent in opponents[team]]
    matches = [make_match(match_id, *pair) for match_id, pair in enumerate(fixtures)]
    data_dir = write_data_dir(tmp_path, stored_teams=teams, stored_matches=matches)
    duplicates_df = duplicates.duplicate_team_detection(spark, data_dir)
    assert_same_rows(
        duplicates_df.select("team_id", "original_id"),
        [(11, 10), (13, 12), (15, 14), (17, 16), (9, 8), (8, 1)],
    )


def test_high_frequency_name_generates_candidates_only_within_leagues(
    spark, tmp_path, monkeypatch
):
    teams = range(1, 3001)
    candidate_counts = []
    find_candidates = duplicates._candidates
    data_dir = write_data_dir(
        tmp_path,
        stored_teams=[{"id": team, "name": "Sporting Club"} for team in teams],
        stored_season_teams=[
            {"season_id": season_id, "team_id": team}
            for team in teams
            for season_id in (-1, team // 2)
        ],
        stored_matches=[make_match(team, team, 0) for team in teams],
    )

    def spy_on_candidates(*args):
        candidates_df = find_candidates(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(duplicates, "_candidates", spy_on_candidates)
    assert duplicates.duplicate_team_detection(
        spark, data_dir
    ).count() == 1499 and candidate_counts == [2 * 1499]


def test_detects_team_split_across_two_ids(spark, small_dir, tmp_path):
    teams = read_rows(small_dir, "stored_teams")
    matches = read_rows(small_dir, "stored_matches")
    duplicate_ids = {team["id"]: team["id"] + 10**9 for team in teams[5:45:8]}
    duplicate_teams = [
        {"id": duplicate_ids[t["id"]], "name": f" {t['name'].upper()} F.C."}
        for t in teams
        if t["id"] in duplicate_ids
    ]
    for row in matches[::2]:
        row.update(
            {
                column: duplicate_ids.get(row[column], row[column])
                for column in ("home_team_id", "away_team_id")
            }
        )
    data_dir = write_data_dir(
        tmp_path,
        stored_teams=teams + duplicate_teams,
        stored_matches=matches,
        stored_season_teams=read_rows(small_dir, "stored_season_teams"),
    )
    duplicates_df = duplicates.duplicate_team_detection(spark, data_dir)
    assert_same_rows(
        duplicates_df.select("original_id", "team_id"), duplicate_ids.items()
    )


def test_backfill_matches_expected_rows_and_is_idempotent(spark, warehouse, tmp_path):
    archive_date = START - timedelta(800)

    def make_archived_match(
        match_id: int, home: int, away: int, season_id: int = 9, **overrides
    ) -> dict:
        return make_match(
            match_id,
            home,
            away,
            season_id=season_id,
            utc_date=archive_date,
            **overrides,
        )

    # Team 7 duplicates 6, which is a misspelling of stored team 50. Team 8 is new, and 4 exceeds the name length limit.
    archived_names = {
        50: "Renamed",
        6: "Northfeild Rovers",
        7: "NORTHFEILD ROVERS",
        8: "Cedar",
        4: "x" * 151,
    }
    archived_roster = [(9, 6), (9, 7), (9, 8), (9, 8), (10, 6), (8, 8), (9, 4)]
    data_dir = write_data_dir(
        tmp_path / "data",
        stored_competitions=[{"id": 1, "code": "AAA", "name": "Alpha"}],
        stored_seasons=[make_season(10, 1)],
        stored_teams=[
            {"id": 50, "name": "Northfield Rovers"},
            {"id": 51, "name": "Birch"},
            {"id": 52, "name": "Idle"},
        ],
        stored_season_teams=[{"season_id": 10, "team_id": team} for team in (50, 51)],
        stored_matches=[make_match(1, 50, 51), make_match(2, 51, 51)],
        archive_seasons=[
            make_season(9, 1, 2023),
            make_season(8, 2),
            make_season(7, 1) | {"end_date": date.min},
            make_season(10, 1, 1990),
        ],
        archive_teams=[
            {"id": team, "name": name} for team, name in archived_names.items()
        ],
        archive_season_teams=[
            {"season_id": season_id, "team_id": team}
            for season_id, team in archived_roster
        ],
        archive_matches=[
            make_archived_match(1, 8, 51),
            make_archived_match(3, 6, 51),
            make_archived_match(4, 51, 7),
            make_archived_match(5, 8, 7),
            make_archived_match(6, 8, 51, 7),
            make_archived_match(7, 7, 7),
        ],
    )
    create_league_tables(warehouse, data_dir)
    before = warehouse.snapshot()
    for _ in range(2):
        archive.backfill(warehouse, read_archive(spark, data_dir))
        after = warehouse.snapshot()
        assert_same_rows(after.table(archive.MERGED_TEAMS), [(6, 50), (7, 50)])
        assert_same_rows(
            archive.build_team_inventory(before, after),
            [
                (50, False, 2, 2, 4, archive_date),
                (51, False, 0, 1, 4, archive_date),
                (52, False, 0, 0, 0, None),
            ]
            + [(8, True, 0, 1, 1, archive_date)],
        )
        assert [after.table(table.name).count() for table in ARCHIVED_TABLES] == [
            2,
            4,
            4,
            5,
        ]
        quarantine_dfs = {
            table: after.table(archive.quarantine_table_name(table))
            for table in ARCHIVED_TABLES
        }
        assert [
            sorted(collect_tuples(df.select(*table.key, "reasons")))
            for table, df in quarantine_dfs.items()
        ] == [
            [(7, ["valid_season_dates"]), (8, ["not_found:competition_id"])],
            [(4, ["length:name"])],
            [(8, 8, ["not_found:season_id"]), (9, 4, ["not_found:team_id"])],
            [(6, ["not_found:season_id"]), (7, ["different_teams"])],
        ]
    assert collect_tuples(after.table("teams").filter("id = 50").select("name")) == [
        ("Northfield Rovers",)
    ]


def test_backfill_query_drops_archived_teams_detected_as_duplicates(spark, small_dir):
    stored_ids, archived_ids = (
        {row["id"] for row in read_rows(small_dir, name)}
        for name in ("stored_teams", "archive_teams")
    )
    dropped_ids = {
        row.team_id
        for row in duplicates.duplicate_team_detection(spark, small_dir).collect()
    } - stored_ids
    teams = archive.archive_backfill(spark, small_dir).collect()
    assert dropped_ids and sum(team.merged_ids for team in teams) == len(dropped_ids)
    remaining_ids = stored_ids | archived_ids - dropped_ids
    assert {team.team_id: team.is_new for team in teams} == {
        team_id: team_id not in stored_ids for team_id in remaining_ids
    }


def test_candidate_generation_shuffles_block_tokens_once(spark, no_broadcasts):
    tokens_df = spark.range(4000).selectExpr(
        "id % 100 AS team_id", "string(id) AS word"
    )
    members_df = spark.range(2000).selectExpr(
        "id % 100 AS team_id", "id < 500 AS is_season", "id div 5 AS circle_id"
    )
    with stages_run(spark) as stages:
        assert not duplicates._candidates(
            tokens_df, members_df.selectExpr("*", "1D AS weight"), 0.1
        ).collect()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * 40 * 2000
