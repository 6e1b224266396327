"""Test that sparse table joins match a plain join under the broadcast, pre-filter and shuffle strategies."""

from random import Random

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up import (
    make_df,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)
from touchline.llm import sparse_join
from touchline.llm.decontamination import flag_contamination
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.sanitisation import sanitise
from touchline.llm.sparse_join import SparseTable
from touchline.operators.limits import BROADCAST_SETTING


def make_hashed_key_df(spark, end: int, step: int, value_column: str):
    return spark.range(0, end, step, 3).selectExpr(
        "IF(id > 0, xxhash64(id), NULL) AS key", f"id AS {value_column}"
    )


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the input row count of each join with a sparse table."""
    counts, lookup = [], sparse_join.lookup

    def counting_lookup(df, *args):
        counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(sparse_join, "lookup", counting_lookup)
    return counts


@pytest.mark.parametrize("broadcast_rows", ["1000", "4", "0"])
def test_each_join_type_matches_plain_join(
    spark, configure, only_native_steps, broadcast_rows
):
    configure({BROADCAST_SETTING: broadcast_rows})
    left_df = make_hashed_key_df(spark, 2000, 1, "own").union(
        make_hashed_key_df(spark, 50, 1, "own")
    )
    sparse_df = make_hashed_key_df(spark, 2100, 10, "found")
    table = SparseTable(sparse_df, "key")
    for how in ("inner", "left", "semi", "anti"):
        assert_same_rows(
            table.joined_to(left_df, how),
            collect_tuples(left_df.join(sparse_df, "key", how)),
        )


def test_empty_table_matches_no_rows(spark, no_broadcasts):
    table = SparseTable(make_hashed_key_df(spark, 0, 1, "found"), "key")
    left_df = make_hashed_key_df(spark, 5, 1, "own")
    assert (
        table.joined_to(left_df).isEmpty()
        and table.joined_to(left_df, "anti").count() == 5
    )


def test_prefilter_has_low_false_positive_rate(spark, configure, joined_rows):
    configure({BROADCAST_SETTING: "100"})
    SparseTable(make_hashed_key_df(spark, 100_000, 100, "found"), "key").joined_to(
        make_hashed_key_df(spark, 100_000, 1, "own"), "left"
    )
    assert 999 <= joined_rows[0] < 2500


def test_clean_documents_skip_decontamination_join(spark, configure, joined_rows):
    configure({BROADCAST_SETTING: "4"})
    rng = Random(1)
    benchmark_text = random_text(rng, 20)
    texts = (
        [f"{random_text(rng, 5)} {benchmark_text}" for _ in range(20)]
        + [random_text(rng, 30) for _ in range(400)]
        + [None, ""]
    )
    docs = with_conflicting_columns(make_df(spark, enumerate(texts)), "_word", "_bits")
    flagged_df = flag_contamination(
        docs,
        make_df(spark, [(1, benchmark_text)], item_id=pa.int64(), text=pa.string()),
    )
    flags = sorted(
        (row["doc_id"], row["contaminated"])
        for row in collect_and_check_passthrough(flagged_df)
    )
    assert (
        flags == [(doc_id, doc_id < 20) for doc_id in range(len(texts))]
        and joined_rows[0] < 40
    )


def test_deduplication_uses_prefilter(spark, configure, joined_rows):
    configure({BROADCAST_SETTING: "4"})
    rng = Random(2)
    texts = [random_text(rng, 30) for _ in range(300)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, enumerate(texts + texts[:40])))
    )
    assert (
        sorted(row["doc_id"] for row in collect_and_check_passthrough(deduplicated_df))
        == list(range(300))
        and joined_rows[-1] < 60
    )


def test_disclosing_term_redaction_uses_prefilter(spark, configure, joined_rows):
    configure({BROADCAST_SETTING: "4"})
    rng = Random(3)
    # The name and email address are synthetic test data.
    texts = [f"{n} Zorblat zq@example.org" for n in range(12)] + [
        random_text(rng, 10, "abcdef") for _ in range(300)
    ]
    redacted_df = (
        sanitise(make_df(spark, enumerate(texts)))
        .filter("text <> sanitised_text")
        .select("sanitised_text")
    )
    assert_same_rows(redacted_df, [(f"{n} [REMOVED] [EMAIL]",) for n in range(12)])
    assert joined_rows[0] < 30
