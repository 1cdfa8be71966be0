"""Test suffix sorting against ``sorted`` and substring deduplication against brute force."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    sort_by_doc_id,
    make_edge_case_documents,
    generate_random_text,
)
from tests.work import recorded_tasks
from tillworks.llm.hashing import BASE
from tillworks.llm.substring_dedup import remove_repeated_passages
from tillworks.llm.suffix_sort import Suffixes


def brute_force_substring_dedup(rows, length):
    seen, results = set(), Counter()
    for doc_id, text in sort_by_doc_id(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[
            doc_id,
            len(data),
            tuple((run[0], run[-1] + 1) for run in runs),
            deduped_bytes,
        ] += 1
    return results


def run_substring_dedup(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept) for r in rows
    )


# With a base of 1 the hash is the sum of the bytes, so all anagrams collide.
@pytest.mark.parametrize("base", [BASE, 1])
@settings(deadline=None, database=None)
@given(text=st.text("ab\0", min_size=2, max_size=70), data=st.data())
def test_suffixes_are_sorted_within_groups_despite_hash_collisions(base, text, data):
    raw = text.encode()
    split_index = data.draw(st.integers(1, len(text) - 1))
    starts = np.arange(len(raw))
    suffixes = Suffixes(np.frombuffer(raw, np.uint8), starts, len(raw) - starts, base)
    order, lcp = suffixes.sort(np.array([0, split_index, len(raw)]))
    for group in (slice(0, split_index), slice(split_index, None)):
        expected = sorted(raw[start:] for start in starts[group])
        assert [raw[start:] for start in order[group]] == expected
        expected_lcp = [len(commonprefix(pair)) for pair in zip(expected, expected[1:])]
        assert lcp[group].tolist() == [-1, *expected_lcp]


def test_matches_require_100_bytes_and_do_not_span_document_boundaries(spark):
    passage = generate_random_text(3, 100)[:200]
    rows = [
        (1, passage[:100]),
        (2, passage[100:]),
        (3, f"<{passage[:99]}>"),
        (4, f"[{passage[:100]}]"),
        (5, passage[50:150]),
    ]
    results_by_id = {
        row[0]: row[2:] for row in run_substring_dedup(create_documents_df(spark, rows))
    }
    assert results_by_id.pop(4) == (((1, 101),), b"[]")
    assert all(removed == () for removed, _ in results_by_id.values())


@pytest.mark.parametrize(
    "length, max_anchors", [(100, 4096), (100, 3), (7, 30), (1, 40)]
)
def test_random_fragments_match_brute_force_regardless_of_seed_skew(
    spark, length, max_anchors
):
    rng = random.Random(length)
    source_texts = [generate_random_text(seed, 120, "abcé") for seed in range(4)] + [
        "the " * 200,
        "z" * 600,
    ]

    def generate_fragment():
        text = rng.choice(source_texts)
        return text[rng.randrange(400) :][: rng.randrange(260)] + generate_random_text(
            rng.random(), 2
        )

    rows = [
        (i, "".join(generate_fragment() for _ in range(4)))
        for i in rng.sample(range(999), 90)
    ]
    docs = create_documents_df(spark, rows).repartition(5)
    assert run_substring_dedup(
        docs, min_length=length, max_anchors=max_anchors
    ) == brute_force_substring_dedup(rows, length)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_handles_edge_cases(spark, rows):
    assert run_substring_dedup(
        create_documents_df(spark, rows)
    ) == brute_force_substring_dedup(rows, 100)


def test_long_run_with_anchor_at_every_byte_deduplicates_to_one_byte(spark):
    assert run_substring_dedup(create_documents_df(spark, [(1, "z" * 3_000_000)])) == {
        (1, 3e6, ((1, 3e6),), b"z"): 1
    }


def test_frequent_passage_boundaries_are_not_shuffled_per_window(spark, tmp_path):
    rng = random.Random(0)
    passages = [generate_random_text(seed, 60)[:110] for seed in range(4)]
    rows = [
        (i, passages[i % 4].join(rng.randbytes(40).hex() for _ in "<>"))
        for i in range(1200)
    ]
    with recorded_tasks(spark, tmp_path) as tasks:
        assert run_substring_dedup(
            create_documents_df(spark, rows), max_anchors=64
        ) == brute_force_substring_dedup(rows, 100)
    shuffled_rows_by_stage = Counter()
    for task in tasks:
        shuffled_rows_by_stage[task.stage] += task.rows_shuffled
    assert max(shuffled_rows_by_stage.values()) < 25 * len(rows)
