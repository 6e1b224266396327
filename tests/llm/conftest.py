"""Fixtures for the corpus tests."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def only_native_steps(monkeypatch, capsys) -> Iterator[None]:
    """Fail the test if the plan of any Parquet write or explained query contains a Python UDF or a cross join."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    yield
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and not re.search(
        "Python|InArrow|InPandas|NestedLoop|Cartesian", plans
    )
