"""Queries that run the operators on full tables. Each takes a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.llm.corpus import is_held_out, read_table
from touchline.llm.decontamination import flag_contamination
from touchline.llm.jaccard_join import cluster_by_similarity
from touchline.llm.language_id import train_identifier
from touchline.llm.line_dedup import remove_repeated_lines
from touchline.llm.maxscore import quantise, top_k
from touchline.llm.packing import pack_documents
from touchline.llm.quality import train_classifier
from touchline.llm.repeated_spans import remove_repeated_spans
from touchline.llm.sanitisation import GENERALISED, PII_ENTITY_KINDS, REMOVED, sanitise

# DuckDB equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected PII, the terms that could disclose it, and the sanitised text.

    `spans` lists kind:start:stop entries ordered by kind and start. `base_sha256` hashes only the PII entity entries.
    """
    entity_kinds = [kind.name for kind in PII_ENTITY_KINDS]

    def filter_spans_sql(kind: str) -> str:
        return f"filter(spans, span -> span.kind = '{kind}')"

    def format_spans_sql(*kinds: str) -> str:
        spans_sql = f"concat({', '.join(map(filter_spans_sql, kinds))})"
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"

    return sanitise(_read_texts(spark, sf_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_spans_sql(kind)})) AS n_{kind}"
            for kind in entity_kinds
        ),
        f"sha2({format_spans_sql(*entity_kinds)}, 256) AS base_sha256",
        f"{format_spans_sql(*entity_kinds, GENERALISED, REMOVED)} AS spans",
        "sanitised_text",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with components quantised to 1/64."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("weights")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus from every document."""
    return remove_repeated_lines(_read_texts(spark, sf_dir))


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences in which no two documents have the same source or text."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of them. The rest are `held_out` for testing."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out(4, 2).alias("held_out")
    )
    predictions = train_identifier(docs.filter("NOT held_out")).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, training on two thirds of the labels. The rest are `held_out` for testing."""
    docs = _read_texts(spark, sf_dir)
    held_out = is_held_out(3, 1)
    classifier = train_classifier(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the remaining bytes."""
    return remove_repeated_spans(_read_texts(spark, sf_dir), min_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.85."""
    return cluster_by_similarity(_read_texts(spark, sf_dir), words=4, threshold=0.85)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).drop("text")
