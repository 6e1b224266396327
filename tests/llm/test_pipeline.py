"""Test that each pipeline stage removes only the records it targets and that every query handles empty tables."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    make_df,
    random_text,
    with_conflicting_columns,
)
from touchline.llm import queries
from touchline.llm.corpus import workspace
from touchline.sources.scratch import CHECKPOINT_SETTING, materialize

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    **dict.fromkeys(("text", "lang", "source"), pa.string()),
    "n_chars": pa.int64(),
}


@pytest.fixture(scope="module")
def empty_corpus(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "embeddings", "benchmark", "labels"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_targeted_records(spark, tmp_path, monkeypatch):
    rng = Random(1)
    footer, benchmark_text, *clean_texts = (
        random_text(rng, 100, "abcdefgh") for _ in range(42)
    )
    texts = dict(enumerate(clean_texts)) | {
        0: f"{clean_texts[0]}\n{footer}",
        1: f"{clean_texts[1]}\n{footer}",
        2: random_text(rng, 30_000, "abcdefgh"),
        50: random_text(rng, 100, "stuvwxyz"),
        51: None,
        52: "",
        53: clean_texts[3],
        54: clean_texts[4].replace(" ", "\n", 50),
        55: f"{random_text(rng, 100, 'abcdefgh')} {benchmark_text}",
        None: random_text(rng, 100, "abcdefgh"),
    }
    rows = [
        (doc_id, text, None if doc_id == 50 else "xx", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[5]], **DOCUMENT_TYPES), "score", "n_lines"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    inputs = []

    def capture_input(stage):
        return lambda spark, df, data_dir: inputs.append(df.toArrow()) or stage(
            spark, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    ids = [set(table["doc_id"].to_pylist()) for table in inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {50, 51, 52},
        {53},
        {54},
        {55},
    ]
    assert all(table.schema == inputs[0].schema for table in inputs) and inputs[
        -1
    ].num_rows == len(ids[-1])
    for row in inputs[-1].to_pylist():
        assert row["text"] == (
            clean_texts[1] if row["doc_id"] == 1 else texts[row["doc_id"]]
        )
        assert row["n_chars"] == len(row["text"]) and all(
            row[name] == name for name in (*CONFLICTING_COLUMNS, "score", "n_lines")
        )
    assert {chunk.doc_id for chunk in chunks} == ids[-1]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.personal_data,
        queries.nearest_vectors,
        queries.document_languages,
        queries.document_quality,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.near_duplicate_classes,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_workspace_leaves_only_final_result_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    original_settings = spark.conf.getAll
    with workspace(spark) as persist_result:
        result = persist_result(materialize(spark.range(5)).filter("id > 1"))
    assert (
        result.count() == 3
        and len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1
    )
    assert all(spark.conf.get(key) == value for key, value in original_settings.items())
