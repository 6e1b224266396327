"""Test document builders. All texts, names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row row_key text_key size hash count line lines words removed start starts verdict_ set root time a.b c`d"
).split()


def random_words(
    rng: Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)]


def random_text(
    rng: Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    return " ".join(random_words(rng, n_words, alphabet))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(words)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions. The columns default to `doc_id` and `text`."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `output_columns` to test name collisions. Each column holds its own name."""
    return rows.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Assert that `CONFLICTING_COLUMNS` passed through unchanged and return the rows without those columns."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def reference_component_roots(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the first node, in input order, of its connected component."""
    components = {node: [node] for node in nodes}
    rank = {node: index for index, node in enumerate(components)}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] + components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members, key=rank.get) for node, members in components.items()}
