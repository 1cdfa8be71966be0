"""Test SimHash against a reference implementation and its groups against all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    count_by_columns,
)
from tillworks.llm.pigeonring import chains, link_fingerprints
from tillworks.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)


def compute_reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: frozenset(members) for node, members in components.items()}


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        "Two WORDS",
        "a b c a b c a",
        generate_random_text(0, 70_000),
    ],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == compute_reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_chains_cover_all_bit_flips_within_hamming_distance(distance):
    flip_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    ]
    flip_masks = np.array(flip_masks, np.uint64)
    is_covered = np.zeros(len(flip_masks), bool)
    for chain in chains(-1, distance):
        checks = zip((chain.key, *chain.masks), (0, *chain.budgets))
        is_covered |= np.all(
            [
                np.bitwise_count(flip_masks & mask) <= max_bits
                for mask, max_bits in checks
            ],
            0,
        )
    assert is_covered.all()


@pytest.mark.parametrize(
    "distance, max_bucket", [(3, 4096), (3, 150), (1, 10), (6, 4096)]
)
def test_connected_components_match_brute_force(spark, distance, max_bucket):
    rng, fingerprints = random.Random(distance), {0, -1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(to_signed_int64(value))
    # Skew the buckets with fingerprints that share all but 18 bits.
    fingerprints |= {rng.getrandbits(18) << 20 for _ in range(400)}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = link_fingerprints(df, distance, max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("count", [40, 0])
def test_near_duplicate_groups_match_brute_force(spark, count):
    rows = [
        (
            900 - i,
            f"{generate_random_text(i % 4, 900)} {generate_random_text(i, i // 2)}",
        )
        for i in range(count)
    ]
    rows += make_edge_case_documents()[:count]
    fingerprints = [
        to_signed_int64(compute_reference_fingerprint(text)) for _, text in rows
    ]
    components = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 3)
    )

    def get_component_id(value):
        return min(
            i
            for (i, _), v in zip(rows, fingerprints)
            if v in components[value] and i is not None
        )

    expected = Counter(
        (row[0], value, get_component_id(value))
        for row, value in zip(rows, fingerprints)
    )
    docs = create_documents_df(spark, rows)
    assert (
        count_by_columns(
            find_near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_by_columns(deduped_df, "doc_id") == Counter(
        {(component_id,) for _, _, component_id in expected}
    )
    assert any(len(members) > 2 for members in components.values()) or not count
