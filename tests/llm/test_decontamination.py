"""Test decontamination against hand-written cases and a naive n-gram search. The benchmark items are synthetic."""

import re
from random import Random

import pyarrow as pa

from tests.builders import read_rows
from tests.llm.made_up import (
    make_df,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)
from touchline.llm.decontamination import drop_contaminated, flag_contamination
from touchline.llm.queries import benchmark_leaks

QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} near the old bridge. How many {} does {} walk on the way back?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Mira", 12, "miles", "Oskar", "miles", "Mira")),
    (9, QUESTION_TEMPLATE.format("Mira", 12, "miles", "Oskar", "miles", "Mira")),
    (2, "Which river flows through Lendava today?"),
    (3, "Is it so?"),
    (4, "長い川はどの町を通って海に流れますか"),
    (5, "Anna Berta Carl Dora Emil 1 2 3 4 5 6 7 8 9"),
    (
        None,
        "an item without any id that is long enough to be looked for in the documents",
    ),
    (6, None),
    (7, ""),
]
UNCONTAMINATED_RESULT = (False, 0, None, 0, False)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_df(spark, items, item_id=pa.int64(), text=pa.string())
    )


def test_flags_copies_and_variants_but_not_near_misses(spark, no_broadcasts):
    filler = random_text(Random(1), 200_000)
    cases = [
        (BENCHMARK_ITEMS[0][1], (True, 1, 1, 24, False)),
        (
            f"{filler} {BENCHMARK_ITEMS[0][1].upper()}\n{filler}",
            (True, 1, 1, 24, False),
        ),
        (
            QUESTION_TEMPLATE.format("Jon", "1,250.5", "km", "Ada", "km", "Jon"),
            (True, 1, 1, 24, True),
        ),
        (
            QUESTION_TEMPLATE.format(
                "Oskar", "seven", "yards", "Mira", "yards", "Oskar"
            ),
            (True, 1, 1, 24, True),
        ),
        # Near misses: the question asks about the other person, both names are the same, or the units differ.
        (
            QUESTION_TEMPLATE.format("Jon", 3, "km", "Ada", "km", "Ada"),
            UNCONTAMINATED_RESULT,
        ),
        (
            QUESTION_TEMPLATE.format("Jon", 3, "km", "Jon", "km", "Jon"),
            UNCONTAMINATED_RESULT,
        ),
        (
            QUESTION_TEMPLATE.format("Jon", 3, "km", "Ada", "hours", "Jon"),
            UNCONTAMINATED_RESULT,
        ),
        (
            "Mira walks 12 miles to the market and meets Oskar near the old",
            (True, 1, 1, 13, False),
        ),
        (
            "Mira walks 12 miles to the market and meets Oskar near the " * 3,
            UNCONTAMINATED_RESULT,
        ),
        (
            f"Quiz: which river flows through Graz today? {BENCHMARK_ITEMS[0][1]}",
            (True, 2, 1, 24, False),
        ),
        ("Which river flows through Graz?", UNCONTAMINATED_RESULT),
        ("Is it so?", UNCONTAMINATED_RESULT),
        (f"質問：{BENCHMARK_ITEMS[4][1]}。", (True, 1, 4, 18, False)),
        ("Uma Vera Walt Xeno Yuri 9 8 7 6 5 4 3 2 1", UNCONTAMINATED_RESULT),
        (BENCHMARK_ITEMS[6][1], (True, 1, None, 16, False)),
        (None, UNCONTAMINATED_RESULT),
        ("", UNCONTAMINATED_RESULT),
    ]
    rows = [(index, text) for index, (text, _) in enumerate(cases)] + [
        (None, cases[2][0]),
        (0, cases[0][0]),
    ]
    result = collect_and_check_passthrough(
        flag_contamination(
            with_conflicting_columns(make_df(spark, rows)), make_benchmark_df(spark)
        )
    )
    assert len(result) == len(rows)
    for doc_id, text, *actual in (row.values() for row in result):
        assert tuple(actual) == dict(cases)[text], doc_id


def test_clean_rows_are_unchanged_and_empty_benchmark_drops_nothing(spark):
    docs = with_conflicting_columns(
        make_df(
            spark, [(1, BENCHMARK_ITEMS[0][1]), (2, "nothing of the kind"), (3, None)]
        ),
        "item_id",
    )
    clean_rows = collect_and_check_passthrough(
        drop_contaminated(docs, make_benchmark_df(spark))
    )
    assert sorted((row["doc_id"], row["item_id"]) for row in clean_rows) == [
        (2, "item_id"),
        (3, "item_id"),
    ]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 3


def test_query_flags_documents_with_13_gram_overlap(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(medium_dir, "benchmark"))
    )
    expected = {
        doc["doc_id"]: bool(extract_ngrams(doc["text"]) & benchmark_ngrams)
        for doc in read_rows(medium_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_leaks(spark, medium_dir).collect()
    } == expected
