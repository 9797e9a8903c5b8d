"""Test fuzzy name matching and clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

from tests.support import assert_rows, make_df
from wardsight.operators.components import connected_components
from wardsight.operators.name_matching import cluster_similar_names, find_similar_names


def one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def hospitals(spark, name_counts):
    return make_df(spark, name_counts.items(), "hospital_cleaned string, n_rows bigint")


def test_finds_all_pairs_at_edit_distance_one(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abé😀", k=rng.randint(0, 5))) for _ in range(200)}
    # Long names are processed in chunks, so add edits at and around the chunk boundaries.
    for length in (127, 128, 256, 300):
        name = "".join(rng.choices("abé😀", k=length))
        for position in {0, 126, 127, 128, 129, 255, 256, length - 1, length}:
            head, tail = name[:position], name[position:]
            names |= {name, head + tail[1:], head + "x" + tail, head + "y" + tail[1:]}
    name_counts = {name: i for i, name in enumerate(sorted(names))}

    pairs = combinations(sorted(names - {""}), 2)
    expected = [
        (a, b, name_counts[a], name_counts[b]) for a, b in pairs if one_edit_apart(a, b)
    ]
    assert_rows(find_similar_names(hospitals(spark, name_counts)), expected)


def test_transitive_matches_cluster_under_most_frequent_name(spark):
    counts = {"Oak": 5, "Oaks": 1, "Oats": 1, "Cats": 5, "Oka": 9, "": 3}
    cluster = [(name, "Cats", 4, 12) for name in ("Oak", "Oaks", "Oats", "Cats")]
    assert_rows(
        cluster_similar_names(hospitals(spark, counts)),
        [*cluster, ("Oka", "Oka", 1, 9)],
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = spark.range(20_000).selectExpr("id AS node", "id + 1 AS other")
    star_edges = spark.range(30_000, 31_000).selectExpr("31000L AS node", "id AS other")
    components_pdf = connected_components(chain_edges.union(star_edges)).toPandas()
    members = sorted(
        sorted(nodes) for _, nodes in components_pdf.groupby("component").node
    )
    assert members == [list(range(20_001)), list(range(30_000, 31_001))]
