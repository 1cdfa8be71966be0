"""Test exact deduplication against brute force across micro-batches, restarts and collisions."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    count_by_columns,
)
from tillworks.llm import exact_dedup
from tillworks.streaming.sinks import DRAIN

GROUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
TEXT_VARIANTS = [
    (61, "a b"),
    (63, "a\tb\v\f"),
    (62, " ab\r\n"),
    (64, "A b"),
    (65, "a\xa0b"),
    (9, "ab"),
]


def brute_force_exact_dedup(rows):
    groups, results = defaultdict(list), Counter()
    for doc_id, text in rows:
        dedup_key = "".join(
            character for character in text or "" if character not in " \t\n\v\f\r"
        )
        groups[dedup_key].append((-len(text or ""), doc_id is None, doc_id))
    for members in map(sorted, groups.values()):
        results.update(
            (m[2], members[0][2], len(members), i == 0) for i, m in enumerate(members)
        )
    return results


@pytest.mark.parametrize(
    "rows", [TEXT_VARIANTS + make_edge_case_documents(), []], ids=["odd", "none"]
)
def test_groups_match_brute_force_across_micro_batches(spark, rows):
    docs = create_documents_df(spark, rows).repartition(3)
    groups_df = exact_dedup.find_exact_duplicates(docs, files_per_batch=1)
    assert count_by_columns(groups_df, *GROUP_COLUMNS) == brute_force_exact_dedup(rows)


def test_keeps_longest_variant_and_preserves_columns(spark):
    docs = create_documents_df(spark, TEXT_VARIANTS * 2)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_by_columns(deduped_df, "doc_id", "text") == Counter(TEXT_VARIANTS[2:5])


def test_hash_collisions_are_resolved_by_byte_comparison(spark):
    rows = [*TEXT_VARIANTS, (70, "cd"), (71, "c d"), (72, "e")]
    groups_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, rows), digest=lambda text: b"same"
    )
    assert count_by_columns(groups_df, *GROUP_COLUMNS) == brute_force_exact_dedup(rows)


def test_rocksdb_state_persists_across_restarts(spark, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in box", "out", "checkpoint")
    )
    batches = [
        [(5, "old news"), (6, "other")],
        [(1, "old  news"), (2, "new"), (3, "new")],
    ]
    for batch in batches:
        create_documents_df(spark, batch).select("doc_id", "text").write.mode(
            "append"
        ).parquet(input_dir)
        query = exact_dedup.start_exact_dedup(
            spark, input_dir, output_dir, checkpoint_dir, DRAIN
        )
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        assert "rocksdbPutCount" in state.customMetrics

    dedup_log_df = exact_dedup.get_dedup_log(spark, output_dir).read()
    assert count_by_columns(dedup_log_df, "doc_id", "first_id", "is_copy") == Counter(
        [(5, 5, False), (6, 6, False), (1, 5, True), (2, 2, False), (3, 2, True)]
    )
    groups_df = exact_dedup.build_duplicate_groups(dedup_log_df)
    assert count_by_columns(groups_df, *GROUP_COLUMNS) == brute_force_exact_dedup(
        batches[0] + batches[1]
    )


def test_digest_match_reads_only_required_files(spark, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "out", "checkpoint")
    )

    def ingest_batch(rows):
        create_documents_df(spark, rows).select("doc_id", "text").write.mode(
            "append"
        ).parquet(input_dir)
        exact_dedup.start_exact_dedup(
            spark, input_dir, output_dir, checkpoint_dir, DRAIN
        ).awaitTermination()

    ingest_batch([(1, "never seen again")])
    (unrelated_file,) = (tmp_path / "inbox").glob("part-*.parquet")
    # Deliberately corrupt the file so that reading it again would fail the stream.
    unrelated_file.write_bytes(b"no longer Parquet")
    ingest_batch([(2, "twice"), (3, "twice")])
    dedup_log_df = exact_dedup.get_dedup_log(spark, output_dir).read()
    assert count_by_columns(dedup_log_df.filter("is_copy"), "doc_id", "first_id") == {
        (3, 2): 1
    }
