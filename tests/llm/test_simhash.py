"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import assert_rows, data_dir, query_duckdb, make_df
from wardsight.llm import golay, queries, simhash


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(nodes, max_distance):
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    nodes = {doc_hash for _, doc_hash in fingerprints}
    components = reference_components(nodes, find_near_pairs(nodes, 2))
    for doc_id, doc_hash in fingerprints:
        ids = [
            other_id
            for other_id, other_hash in fingerprints
            if other_hash in components[doc_hash] and other_id is not None
        ]
        yield doc_id, f"{doc_hash:016x}", min(ids, default=None)


def generate_near_duplicates():
    tokens, rows = words(1, 600), []
    for doc_id in range(40):
        tokens[doc_id * 14] = "changed"
        rows.append((100 - doc_id, " ".join(tokens)))
    return rows


def test_values_within_hamming_distance_two_share_a_codeword():
    def get_codeword_sets(values):
        positions, codeword_ids = golay.find_nearby_codewords(np.array(values))
        return [
            set(part)
            for part in np.split(codeword_ids, np.flatnonzero(np.diff(positions)) + 1)
        ]

    # The code is linear, so one representative of each of the 2,048 syndromes covers all inputs.
    codeword_sets = get_codeword_sets(range(2048))
    assert {len(codewords) for codewords in codeword_sets} == {1, 6}
    for a, b in combinations(range(24), 2):
        error_mask = (1 << a | 1 << b) % 2**23
        assert all(
            x & y
            for x, y in zip(
                codeword_sets, get_codeword_sets(np.arange(2048) ^ error_mask)
            )
        )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 16), (2, 1), (2, 10**6), (1, 1), (0, 1)]
)
def test_connected_components_match_brute_force(spark, distance, max_bucket):
    rng, nodes = random.Random(5), set()
    for size in [500] + [4] * 100:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3]))
            )
            nodes |= {
                (centre ^ flip_mask) - 2**63,
                (centre ^ flip_mask ^ 1 << rng.randrange(64)) - 2**63,
            }
    df = make_df(spark, [(node,) for node in nodes], "fingerprint bigint")
    edges = simhash.link_fingerprints(df, distance, max_bucket).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, find_near_pairs(nodes, distance)
    )


def test_near_duplicates_are_grouped_transitively(spark, either_limits):
    rows = [
        *generate_near_duplicates(),
        *enumerate(EDGE_CASE_TEXTS, 200),
        *((i, generate_text(3)) for i in range(300, 340)),
    ]
    rows += [
        (7, "One"),
        (8, "ONE"),
        (9, "two words"),
        (10, "a tie of votes"),
        (11, "É"),
        (12, "é"),
    ]
    rows += [
        (None, generate_text(3)),
        (None, "nameless"),
        (13, generate_text(4, 20_000)),
        (7, "One"),
        (7, "other"),
    ]
    groups = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in groups
    ]
    assert_rows(actual, brute_force_groups(rows))
    assert (
        len({doc_hash for _, doc_hash, component_id in actual if component_id == 61})
        > 1
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (1, "A b  c"),
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (5, "alone"),
    ]
    rows += [(None, "no id"), (None, "no id"), (7, None), (6, "")]
    docs = documents(spark, rows)
    deduplicated = assert_columns_preserved(simhash.drop_near_duplicates(docs), docs)
    assert_rows((row[:1] for row in deduplicated), [(1,), (5,), (None,), (6,)])


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="differing bits"):
        simhash.link_fingerprints(
            make_df(spark, [], "fingerprint bigint"), max_distance=3
        )


def test_query_matches_brute_force_on_sample_data(spark):
    folder = data_dir("sf0.001")
    rows = query_duckdb(folder, "documents")[["doc_id", "text"]].values
    assert_rows(
        queries.simhash_groups(spark, folder).drop("group_rows"),
        brute_force_groups(rows),
    )
