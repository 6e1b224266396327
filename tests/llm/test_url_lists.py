"""Test the temporal URL list join against hand-written cases and a per-capture replay. All sites are fictional."""

from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa

from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    make_df,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from touchline.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def timestamp_at_day(day: int | None) -> datetime | None:
    return (
        None if day is None else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day)
    )


def make_url_lists_df(spark, entries: list[tuple]):
    rows = [
        (*entry, timestamp_at_day(listed_day), timestamp_at_day(expiry_day))
        for *entry, listed_day, expiry_day in entries
    ]
    string_columns = dict.fromkeys(("list_name", "pattern", "action"), pa.string())
    return make_df(
        spark,
        rows,
        **string_columns,
        listed_at=TIMESTAMP_TYPE,
        expires_at=TIMESTAMP_TYPE,
    )


def make_captures_df(spark, captures: list[tuple]):
    return make_df(
        spark,
        [(url, timestamp_at_day(fetch_day)) for url, fetch_day in captures],
        url=pa.string(),
        fetched_at=TIMESTAMP_TYPE,
    )


URL_LIST_ENTRIES = [
    ("spam", "bad.example", "block", 10, None),
    ("spam", "*.BAD.example", "remove", 20, None),
    ("spam", "bad.example", "block", 30, 40),
    ("spam", "bad.example", "allow", 30, None),
    (None, "https://www.bad.example/help/", "allow", 0, None),
    ("hosts", "3.4", "block", 0, None),
    ("hosts", "[::1]", "block", 0, None),
    ("spam", None, "block", 0, None),
    ("spam", "fine.example", "frown", 0, None),
    ("spam", "fine.example", "block", None, None),
]


def test_builds_consecutive_validity_intervals(spark):
    intervals = build_validity_intervals(
        make_url_lists_df(spark, URL_LIST_ENTRIES * 2)
    ).filter("list_name <> 'hosts'")
    expected = [
        ("spam", "bad.example", 1, "block", timestamp_at_day(10), timestamp_at_day(20)),
        (
            "spam",
            "bad.example",
            2,
            "remove",
            timestamp_at_day(20),
            timestamp_at_day(30),
        ),
        ("spam", "bad.example", 3, "block", timestamp_at_day(30), timestamp_at_day(40)),
        ("", "www.bad.example/help", 1, "allow", timestamp_at_day(0), None),
    ]
    assert_same_rows(intervals, expected)


def test_captures_get_expected_verdicts(spark):
    verdict_by_day = {
        9: "unlisted",
        10: "blocked",
        19: "blocked",
        20: "unlisted",
        30: "blocked",
        40: "unlisted",
    }
    expected = {
        ("http://bad.example/", fetch_day): verdict
        for fetch_day, verdict in verdict_by_day.items()
    } | {
        ("HTTPS://me:pw@WWW.Bad.Example.:8080?next=/help", 15): "blocked",
        ("https://www.bad.example/help/faq#top", 15): "allowed",
        ("https://www.bad.example/helpless", 15): "blocked",
        ("https://" + "a." * 50_000 + "bad.example" + "/b" * 50_000, 15): "blocked",
        ("https://notbad.example/bad.example", 15): "unlisted",
        ("https://bad.example@fine.example/", 15): "unlisted",
        ("http://1.2.3.4/", 15): "unlisted",
        ("http://[::1]:80/", 15): "blocked",
        ("http://bad.example/", None): "unknown",
        ("no url at all", 15): "unknown",
        ("", 15): "unknown",
        (None, 15): "unknown",
    }
    captures_df = with_conflicting_columns(
        make_captures_df(spark, list(expected) * 2), "verdict", "pattern"
    )
    rows = collect_and_check_passthrough(
        classify_captures(
            captures_df,
            with_conflicting_columns(
                make_url_lists_df(spark, URL_LIST_ENTRIES), "version"
            ),
        )
    )
    assert len(rows) == 2 * len(expected)
    assert {(row["url"], row["fetched_at"]): row["verdict"] for row in rows} == {
        (url, timestamp_at_day(fetch_day)): verdict
        for (url, fetch_day), verdict in expected.items()
    }


def test_hot_patterns_with_long_histories_match_reference_replay(
    spark, sliced_groups, no_broadcasts
):
    rng = Random(1)
    patterns = [
        "w.hot.example/a",
        "w.hot.example",
        "hot.example/a/b",
        "hot.example/a",
        "hot.example",
        "cold.example",
    ]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + lifetime]),
        )
        for start, lifetime in zip(
            rng.choices(range(60), k=250), rng.choices(range(4), k=250)
        )
    ]
    sorted_entries = sorted(
        entries,
        key=lambda entry: (
            entry[3],
            ACTIONS.index(entry[2]),
            entry[4] is None,
            entry[4] or 0,
        ),
    )
    captures = [
        (f"http://{rng.choice(patterns)}/page", rng.randint(-2, 70)) for _ in range(300)
    ]

    expected = []
    for url, fetch_day in captures:
        history = [entry for entry in sorted_entries if entry[3] <= fetch_day]
        host, _, path = url.removeprefix("http://").partition("/")
        active = sorted(
            (patterns.index(pattern), action != "block", name, pattern)
            for name, pattern, action, _, expiry_day in {
                entry[:2]: entry for entry in history
            }.values()
            if action != "remove" and (expiry_day is None or fetch_day < expiry_day)
            if host.endswith(pattern.partition("/")[0])
            and path.startswith(pattern.partition("/")[2])
        )
        verdict = (
            ("allowed" if active[0][1] else "blocked", *active[0][2:])
            if active
            else ("unlisted", None, None)
        )
        expected.append((url, timestamp_at_day(fetch_day), len(active), *verdict))
    result = classify_captures(
        make_captures_df(spark, captures), make_url_lists_df(spark, entries)
    )
    assert_same_rows(
        result.select(
            "url", "fetched_at", "n_entries", "verdict", "list_name", "pattern"
        ),
        expected,
    )


def test_empty_tables(spark):
    unlisted_df = classify_captures(
        make_captures_df(spark, [("http://bad.example/", 15)]),
        make_url_lists_df(spark, []),
    )
    assert_same_rows(
        unlisted_df.select("host", "verdict"), [("bad.example", "unlisted")]
    )
    assert classify_captures(
        make_captures_df(spark, []), make_url_lists_df(spark, URL_LIST_ENTRIES)
    ).isEmpty()
