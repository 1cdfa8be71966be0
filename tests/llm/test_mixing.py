"""Test source mixing against hand-computed targets and the guarantees of pivotal rounding."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    count_by_columns,
)
from tillworks.llm.mixing import mix_sources, plan_mix


def create_corpus_df(spark, sizes_by_source):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (i, "w " * size, source) for i, (source, size) in enumerate(source_size_pairs)
    ]
    return create_documents_df(spark, rows, "source")


def assert_near_targets(rows, max_copies=2):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
        assert row.taken == row.copies * row.size and 0 <= row.copies <= max_copies
        assert abs(row.copies * row.source_size - row.target) < max(row.source_size, 1)
    for source_rows in by_source.values():
        deviation = sum(row.taken for row in source_rows) - source_rows[0].target
        assert abs(deviation) <= max(row.size for row in source_rows) / 2 + 1e-6


def test_budget_above_source_cap_is_fully_redistributed(spark):
    # In code point order, Z, a, é and null get weights 5, 2, 1 and 5 for 1,500 words. Z is capped
    # at 20. Of the remaining 1,480, null's 925 is capped at 800; then a's 453 is capped at 420.
    docs = create_corpus_df(
        spark, {"é": [38] * 10, None: [40] * 10, "Z": [10], "a": [21] * 10}
    )
    rows = plan_mix(docs, (5, 2, 1), budget=1.5).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx({"Z": 20, "a": 420, "é": 260, None: 800})
    assert_near_targets(rows)


def test_named_weights_exclude_unlisted_sources_and_respect_max_copies(spark):
    docs = create_corpus_df(spark, {"web": [5, 7], "books": [3], "spam": [9]})
    mixed_df = mix_sources(docs, {"web": 1, "books": 3}, budget=99, max_copies=3)
    assert mixed_df.columns == docs.columns
    assert count_by_columns(mixed_df, "source") == {("web",): 6, ("books",): 3}


def test_deep_rounding_tree_meets_targets_and_is_partition_independent(
    spark, as_if_large
):
    docs = create_corpus_df(
        spark, {"hot": [1 + i * i % 97 for i in range(900)], "cold": range(200)}
    )
    docs = docs.union(docs.filter("doc_id < 300"))
    plans = [plan_mix(df, (5, 2), 0.8, fan_in=8) for df in (docs, docs.repartition(5))]
    assert_near_targets(plans[0].collect())
    assert count_by_columns(plans[0], "doc_id", "copies") == count_by_columns(
        plans[1], "doc_id", "copies"
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    plan = plan_mix(
        create_corpus_df(spark, {"only": [1, 4, 30] * 2000}), (1,), budget=0.3
    )
    sampling_rates = dict(plan.groupBy("size").agg(F.avg("copies")).collect())
    assert sampling_rates == pytest.approx({1: 0.3, 4: 0.3, 30: 0.3}, abs=0.035)


@pytest.mark.parametrize("count", [99, 3, 0])
def test_handles_edge_cases(spark, count):
    rows = [
        (*row, ["a", None, ""][i % 3])
        for i, row in enumerate(make_edge_case_documents()[:count])
    ]
    plan = plan_mix(create_documents_df(spark, rows, "source"), (5, 2, 1), budget=1.5)
    expected_sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert count_by_columns(plan, "doc_id", "size") == expected_sizes
    assert_near_targets(plan.collect())
