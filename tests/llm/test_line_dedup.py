"""Test line deduplication against a brute-force pairwise edit distance reference."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    sort_by_doc_id,
    make_edge_case_documents,
)
from tillworks.llm.edit_distance import (
    hash_deletion_variants,
    compute_segment_keys,
    is_within_edit_distance,
)
from tillworks.llm.line_dedup import LineMatchRule, characters, remove_repeated_lines

TOKENS = st.lists(st.sampled_from([b"a", b"b", b"cd"]), min_size=1, max_size=7)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def brute_force_line_dedup(rows, rule):
    def is_match(left, right):
        is_long_enough = (
            min(len(left), len(right)) >= rule.tokens_per_edit * rule.max_edits
        )
        is_candidate = is_long_enough and abs(len(left) - len(right)) <= rule.max_edits
        return (
            left == right
            or is_candidate
            and edit_distance(left, right) <= rule.max_edits
        )

    seen, results = [], Counter()
    for doc_id, text in sort_by_doc_id(rows):
        lines, removed_indices = text.split("\n") if text else [], []
        for index, line in enumerate(lines):
            if tokens := rule.tokenize(line.encode()):
                removed_indices += [index] * any(
                    is_match(tokens, seen_tokens) for seen_tokens in seen
                )
                seen.append(tokens)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text and deduped_text, len(lines), tuple(removed_indices)] += 1
    return results


def run_line_dedup(docs, rule):
    return Counter(
        (*row[:3], tuple(row[3])) for row in remove_repeated_lines(docs, rule).collect()
    )


@settings(deadline=None, database=None, max_examples=1500)
@given(TOKENS, TOKENS, st.integers(1, 3))
def test_deletion_variants_match_iff_within_edit_distance(left, right, max_edits):
    is_close = edit_distance(left, right) <= max_edits
    left_variants, right_variants = (
        list(zip(*hash_deletion_variants(line, max_edits))) for line in (left, right)
    )
    has_match = any(
        a == b and len({*x, *y} - {-1}) <= max_edits
        for a, x in left_variants
        for b, y in right_variants
    )
    assert has_match == is_within_edit_distance(left, right, max_edits) == is_close
    assert (
        set(compute_segment_keys(left, max_edits))
        & set(compute_segment_keys(right, max_edits))
        or not is_close
    )


def test_keeps_first_occurrence_and_earlier_false_candidate_does_not_mask_match(spark):
    rows = [
        (3, "a b c d e y\nOne.\n\nTwo."),
        (1, "x a b c d e\nOne.\n"),
        (2, "a b  c d e z\n\n One. "),
    ]
    assert run_line_dedup(create_documents_df(spark, rows), LineMatchRule()) == Counter(
        [
            (1, rows[1][1], 3, ()),
            (2, "a b  c d e z\n", 3, (2,)),
            (3, "\nTwo.", 4, (0, 1)),
        ]
    )


@pytest.mark.parametrize(
    "rule",
    [
        LineMatchRule(),
        LineMatchRule(max_edits=2, tokens_per_edit=3),
        LineMatchRule(characters),
        LineMatchRule(max_edits=0),
    ],
    ids=["a word", "two words", "a character", "exact"],
)
def test_random_lines_match_brute_force(spark, rule):
    rng = random.Random(0)

    def generate_line():
        return " ".join(rng.choices(["a", "b", "é", "ab"], k=rng.randint(0, 9)))

    rows = [
        (i, "\n".join(generate_line() for _ in range(8)))
        for i in rng.sample(range(500), 50)
    ]
    assert run_line_dedup(
        create_documents_df(spark, rows).repartition(4), rule
    ) == brute_force_line_dedup(rows, rule)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_handles_edge_cases(spark, rows):
    assert run_line_dedup(
        create_documents_df(spark, rows), LineMatchRule()
    ) == brute_force_line_dedup(rows, LineMatchRule())


@pytest.mark.parametrize(
    "words", [range(100_000), [0] * 100_000], ids=["distinct", "all equal"]
)
def test_removes_very_long_line_with_one_inserted_word(spark, words):
    line, longer_line = (
        " ".join(map(str, w)) for w in (words, [*words[:700], 0, *words[700:]])
    )
    docs = create_documents_df(spark, [(1, line), (2, longer_line)])
    assert run_line_dedup(docs, LineMatchRule()) == Counter(
        [(1, line, 1, ()), (2, "", 1, (0,))]
    )
