"""Test the Hamming distance search against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import make_df
from touchline.llm import hamming

COLUMN_TYPES = dict.fromkeys(("simhash", "band", "crowd"), pa.int64())


@pytest.mark.parametrize("max_bits", [0, 10, 15])
def test_finds_all_pairs_within_max_distance_with_small_cells(
    spark, monkeypatch, max_bits
):
    rng, rows = Random(max_bits), []
    for base_hash in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]:
        for distance in (0, max_bits, max_bits + 1):
            flipped_hash = base_hash ^ sum(
                1 << bit for bit in rng.sample(range(64), distance)
            )
            rows.append(
                (flipped_hash - 2**63, rng.randrange(3), rng.choice([0, 0, 0, 7]))
            )
    for name, value in {
        "_HASHES_PER_CELL": 0.02,
        "_HASHES_PER_CHUNK": 64,
        "_CHUNKS_PER_TILE": 2,
    }.items():
        monkeypatch.setattr(hamming, name, value)

    hashes, bands, group_ids = np.array(rows).T
    is_match = np.bitwise_count((hashes[:, None] ^ hashes).view(np.uint64)) <= max_bits
    is_match &= (abs(bands[:, None] - bands) <= 1) & (
        (group_ids[:, None] != group_ids) | (group_ids == 0)
    )
    expected = {
        frozenset((rows[left], rows[right]))
        for left, right in np.argwhere(np.triu(is_match, 1))
    }
    actual = hamming.find_hamming_pairs(
        make_df(spark, rows, **COLUMN_TYPES), max_bits
    ).collect()
    assert (
        len(expected) > 100
        and {frozenset((pair[:3], pair[3:])) for pair in actual} == expected
    )
