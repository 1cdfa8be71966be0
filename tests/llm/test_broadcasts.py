"""Test that text is never broadcast, even when duplicates compress to tiny Parquet files."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.llm.corpora import create_documents_df, generate_random_text
from tillworks.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    packing,
    substring_dedup,
    tables,
)
from tillworks.llm.tokens import get_tokenizer_path

WIDE_COLUMN = re.compile(r"\w*text|row|ids")

OPERATORS = {
    "exact": exact_dedup.drop_exact_duplicates,
    "lines": line_dedup.remove_repeated_lines,
    "passages": substring_dedup.remove_repeated_passages,
    "mix": lambda docs: mixing.mix_sources(docs, [1], budget=1.5),
    "pack": lambda docs: packing.pack_pieces(
        packing.split_documents(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=1)
    ),
}


def get_broadcast_columns(df: DataFrame) -> set[str]:
    """Return the columns broadcast in the initial plan of ``df``, before runtime statistics."""
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain_string(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) BroadcastExchange\nInput.*", plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


@pytest.mark.parametrize("name", OPERATORS)
def test_texts_are_never_broadcast(spark, monkeypatch, name):
    duplicates_df = create_documents_df(
        spark, [(i, generate_random_text(0, 100), "web") for i in range(300)], "source"
    )
    docs = tables.store(duplicates_df.select("doc_id", "text", "source"), "copies")
    broadcast_columns = set()
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, path):
        broadcast_columns.update(get_broadcast_columns(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
    assert not tables.store(OPERATORS[name](docs), "result").isEmpty()
    assert not any(map(WIDE_COLUMN.fullmatch, broadcast_columns)), broadcast_columns


@pytest.mark.parametrize("rejected, expected", [(10, {"place"}), (11, set())])
def test_rejected_keys_are_broadcast_only_within_threshold(
    spark, monkeypatch, rejected, expected
):
    monkeypatch.setattr(tables, "_MAX_BROADCAST_PLACES", 10)
    df = spark.range(50)
    filtered_df = tables.drop_rows(df, df.id, spark.range(rejected))
    assert get_broadcast_columns(filtered_df) == expected
    assert filtered_df.count() == 50 - rejected
