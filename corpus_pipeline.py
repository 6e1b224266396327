"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names.

Texts are never truncated, ties are broken by the smallest `doc_id` (nulls last), and empty input produces empty
output. The first stage drops null and empty texts; the other filters would keep them, and packing would emit them
without a sequence. The third stage also removes duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from touchline.llm.corpus import read_table, unwrap_rows, workspace, wrap_rows
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.language_id import train_identifier
from touchline.llm.line_dedup import remove_repeated_lines
from touchline.llm.packing import pack_documents
from touchline.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language."""
    return train_identifier(docs).drop_rejected(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result.

    If the `n_chars` column exists, it is recomputed for documents that had lines removed.
    """
    deduped_df = remove_repeated_lines(wrap_rows(docs, "doc_id", "text"))
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = expr(
            "IF(n_removed_lines > 0, length(text), row.n_chars)"
        )
    return unwrap_rows(
        deduped_df.filter((col("n_removed_lines") == 0) | col("text").rlike(r"\S")),
        **column_updates,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in the data directory."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2,048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output in the checkpoint directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
