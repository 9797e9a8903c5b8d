"""Tests for source mixing, using a plain sort and cumulative sum as a reference."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows, make_df
from wardsight.functions.draws import DEFAULT_SEED, uniform
from wardsight.llm import mixing, queries


def make_mix_config(spark, weights, **settings):
    return mixing.MixConfig(
        make_df(spark, weights.items(), "source string, weight int"), **settings
    )


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (1.0, [30.0, 330.0, 640.0, 0.0]),
        (0.06, [30.0, 20.0, 10.0, 0.0]),
        (9.0, [30, 330, 2400, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, share, expected):
    sizes = {"a": 10, "b": 110, None: 800, "unlisted": 80}
    sizes_df = make_df(spark, sizes.items(), "source string, source_size bigint")
    targets_df = mixing.compute_source_targets(
        sizes_df, make_mix_config(spark, {"a": 3, "b": 2, None: 1}, share=share)
    )
    assert_rows(targets_df.drop("source_size"), zip(sizes, map(float, expected)))


def test_weights_cycle_over_sources_in_code_point_order(spark):
    sources_df = make_df(
        spark, [(s,) for s in ["é", None, "b", "B", "s10", "s2", "b"]], "source string"
    )
    expected = [("B", 1), ("b", 2), ("s10", 3), ("s2", 1), ("é", 2), (None, 3)]
    assert_rows(mixing.cyclic_weights(sources_df), expected)


def test_plan_takes_full_epochs_then_smallest_sampling_keys(spark, either_limits):
    sources = ["hot"] * 6 + ["small", None, None]
    rows = [
        (i, generate_text(i, 1 + i % 40), sources[i % 9], 1.0 + i % 5)
        for i in range(450)
    ]
    docs = documents(spark, rows, "source string, stars double")
    config = make_mix_config(
        spark, {"hot": 2, "small": 1, None: 1}, quality=col("stars")
    )
    plan = {row.doc_id: row for row in mixing.plan_mix(docs, config).collect()}

    random_draws = docs.select(
        "doc_id", uniform(DEFAULT_SEED, "doc_id", "text"), "stars"
    ).collect()
    sampling_keys = {
        doc_id: -math.log1p(-draw) / stars for doc_id, draw, stars in random_draws
    }
    cumulative_size = Counter()
    for row in map(plan.get, sorted(sampling_keys, key=sampling_keys.get)):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_size[row.source] + row.size / 2 < remainder
        )
        cumulative_size[row.source] += row.size
    assert {row.copies for row in plan.values()} == {0, 1, 2, 3}


def test_sampling_prefers_prose_over_repetitive_text(spark):
    rows = [
        (i, generate_text(i, 40) if i % 2 else "buy now " * 20, "web")
        for i in range(400)
    ]
    config = make_mix_config(spark, {"web": 1}, share=0.4)
    sampled_rows = mixing.mix_sources(
        documents(spark, rows, "source string"), config
    ).collect()
    assert len(sampled_rows) == 160
    assert sum(row.doc_id % 2 for row in sampled_rows) > 150


def test_mix_matches_plan_for_edge_cases_regardless_of_partitioning(spark):
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "odd")
    ]
    rows += [(10, "twice", "tied")] * 2 + [
        (11, generate_text(1, 20_000), "long"),
        (12, "", "void"),
    ]
    docs = documents(spark, rows, "source string")
    config = mixing.MixConfig(
        mixing.cyclic_weights(docs), quality=expr("try_divide(1, doc_id - 5)")
    )
    plan = (
        mixing.plan_mix(docs.repartition(5), config)
        .select("doc_id", "size", "copies")
        .collect()
    )
    empty_doc_rows = [(0, 0, 0), (1, 0, 0), (2, 0, 0), (12, 0, 0)]
    capped_rows = [
        (3, 1, 3),
        (4, 2, 3),
        (5, 3, 3),
        (None, 2, 3),
        (10, 1, 3),
        (10, 1, 3),
    ]
    assert_rows(plan, [*empty_doc_rows, *capped_rows, (11, 20_000, 1)])
    mixed_rows = assert_columns_preserved(mixing.mix_sources(docs, config), docs)
    assert_rows(
        (row[:1] for row in mixed_rows),
        [row[:1] for row in plan for _ in range(row.copies)],
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "source string")
    assert (
        mixing.mix_sources(docs, mixing.MixConfig(mixing.cyclic_weights(docs))).count()
        == 0
    )


def test_query_is_within_half_a_document_of_each_source_target(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).toPandas()
    source_stats = plan.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(plan["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (plan.taken <= 3 * plan["size"]).all()
