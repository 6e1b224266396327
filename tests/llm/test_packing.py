"""Test sequence packing against a brute-force best-fit search, and token counts against the tokenizer."""

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa

from tests.builders import read_rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up import make_df, with_conflicting_columns
from touchline.llm.packing import best_fit, pack
from touchline.llm.queries import training_sequences
from touchline.llm.token_counts import build_encoding, read_ranks, token_count

ITEM_TYPES = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "cluster": pa.int64(),
    "n_tokens": pa.int64(),
}


def assert_valid_sequences(chunks: list[dict], capacity: int) -> int:
    """Assert that no sequence has gaps, overflows or repeats a source or cluster, and return the sequence count."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append(chunk)
    assert all(chunk["n_tokens"] == 0 for chunk in sequences.pop(None, []))
    for sequence in sequences.values():
        offset = 0
        for chunk in sorted(sequence, key=lambda chunk: chunk["sequence_offset"]):
            assert chunk["sequence_offset"] == offset
            offset += chunk["n_tokens"]
        assert offset <= capacity
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in sequence if chunk[column] is not None]
            assert len(values) == len(set(values))
    return len(sequences)


def test_best_fit_skips_tighter_bins_with_conflicts():
    placements = best_fit(
        [8, 7, 6, 2, 2, 2], ["a", "b", "c", "a", None, "b"], [1, 2, 3, 2, None, 3], 10
    )
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 6), (0, 8), (3, 0)]


def test_best_fit_matches_brute_force():
    rng = Random(1)
    chunks = [
        (rng.randint(1, 50), rng.choice("aaabcdefg"), rng.randint(1, 150))
        for _ in range(600)
    ]
    bins, expected = [], []
    for size, source, cluster in chunks:
        bin_loads = {
            bin_id: sum(chunk[0] for chunk in bin_chunks)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if all(source != chunk[1] and cluster != chunk[2] for chunk in bin_chunks)
        }
        best_bin = max(
            (bin_id for bin_id in bin_loads if bin_loads[bin_id] + size <= 50),
            key=bin_loads.get,
        )
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append((size, source, cluster))
        expected.append((best_bin, bin_loads[best_bin]))
    assert best_fit(*zip(*chunks), 50) == expected


def test_token_counts_match_tokenizer(spark):
    rng = Random(2)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "word",
        "'s",
        "'",
        "é",
        "12",
        "!?",
        "語",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)
    ] + [None, "long text " * 500_000]
    encoding = build_encoding(read_ranks())
    expected = [
        (doc_id, len(encoding.encode_ordinary(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        make_df(spark, enumerate(texts)).select("doc_id", token_count()), expected
    )


def test_packs_every_token_once_with_high_utilization(spark, medium_dir):
    chunks = (
        training_sequences(spark, medium_dir)
        .toArrow()
        .sort_by("token_start")
        .to_pylist()
    )
    packed_tokens = Counter()
    for chunk in chunks:
        assert (
            chunk["token_start"] == packed_tokens[chunk["doc_id"]]
            and chunk["token_start"] % 2048 == 0
        )
        packed_tokens[chunk["doc_id"]] += chunk["n_tokens"]
    encode = build_encoding(read_ranks()).encode_ordinary
    assert packed_tokens == {
        row["doc_id"]: len(encode(row["text"]))
        for row in read_rows(medium_dir, "documents")
    }
    assert packed_tokens.total() > 0.95 * 2048 * assert_valid_sequences(chunks, 2048)


def test_handles_edge_cases_and_skewed_source_across_shards(spark):
    rng = Random(3)
    items = [
        (n, rng.choice(["hot", "hot", "a", "b", "c", None]), n // 3, rng.randint(1, 25))
        for n in range(300)
    ]
    items += [
        (300, "a", 1, None),
        (301, None, None, 0),
        (302, "a", 1, -4),
        (None, None, None, 20),
    ]
    items += [(303, "b", 999, 3)] * 150
    df = with_conflicting_columns(
        make_df(spark, items, **ITEM_TYPES), "shard", "piece", "sequence_id"
    )
    result = pack(df, 10, shard_pieces=64).toArrow()
    chunks = result.to_pylist()

    assert_valid_sequences(chunks, 10)
    expected = Counter(
        (doc_id, start, max(min((length or 0) - start, 10), 0))
        for doc_id, _, _, length in items
        for start in range(0, max(length or 0, 1), 10)
    )
    assert (
        Counter(
            (chunk["doc_id"], chunk["token_start"], chunk["n_tokens"])
            for chunk in chunks
        )
        == expected
    )
    assert (
        len({chunk["sequence_id"] >> 24 for chunk in chunks if chunk["doc_id"] == 303})
        > 5
    )
    assert_same_rows(
        pack(df.repartition(5, "n_tokens"), 10, shard_pieces=64), collect_tuples(result)
    )
