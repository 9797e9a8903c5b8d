"""Test that joins, ranks and quantiles stay correct under skew and split hot keys across tasks."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, repeat, spark_partition_id

from tests.support import assert_rows, configured, make_df
from wardsight.operators import joins, ranking
from wardsight.operators.joins import join_lookup
from wardsight.queries import anomalies, inputs, quality
from wardsight.session import MAX_BROADCAST_BYTES

_rng = random.Random(3)
VALUES = {
    "spread": [_rng.lognormvariate(5, 2) * _rng.choice([1, 1, -1]) for _ in range(301)],
    "narrow": [1e9 + _rng.randrange(10**6) / 1e4 for _ in range(200)],
    "one hot value": [7.0] * 150 + [7 + _rng.uniform(-1e-7, 1e-7) for _ in range(150)],
    "zeros": [0.0, -0.0, 5e-324, -5e-324] * 10,
    "extremes": [-1e300, 1e300, 3.0, 4.0],
    "single": [2.5],
    None: [1.0, 2.0],
}


@pytest.fixture
def values(spark):
    rows = [(key, value) for key, group in VALUES.items() for value in group]
    return make_df(
        spark, [(i, *row) for i, row in enumerate(rows)], "id int, key string, x double"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_preserves_duplicates_and_matches_null_keys(
    spark, either_limits, how
):
    keys = [1] * 90 + [None] * 30 + [2] * 25 + [3]
    lookup = {1: "one", None: "none", 3: "three", 4: "unused"}
    df = make_df(spark, [("row", key) for key in keys], "payload string, key int")
    lookup_df = make_df(spark, lookup.items(), "key bigint, entry string")
    expected = {
        "inner": [("row", key, lookup[key]) for key in keys if key in lookup],
        "left": [("row", key, lookup.get(key)) for key in keys],
        "semi": [("row", key) for key in keys if key in lookup],
        "anti": [("row", key) for key in keys if key not in lookup],
    }
    assert_rows(join_lookup(df, lookup_df, ["key"], how), expected[how])


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(100)
    with configured(spark, {MAX_BROADCAST_BYTES: "10000"}):
        for width, expect_broadcast in [(1, True), (200, False)]:
            lookup_df = df.withColumn("text", repeat(lit("x"), width))
            assert (
                "SortMergeJoin"
                not in get_executed_plan(join_lookup(df, lookup_df, ["id"]))
            ) == expect_broadcast


def test_join_spreads_duplicate_rows_across_partitions(spark, tight_limits):
    df = spark.range(0, 1600, 1, 16).selectExpr("id DIV 2000 AS key")
    joined_df = join_lookup(
        df, make_df(spark, [(0, "entry")], "key bigint, entry string"), ["key"]
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1600
    assert max(sizes) <= 600


def test_salts_all_hot_keys_regardless_of_count(spark, tight_limits):
    df = spark.range(0, 12_000 * 16, 1, 4).selectExpr("id % 12000 AS key")
    _, salted_lookup_df = joins._salt_hot_keys(
        df, spark.range(12_000).toDF("key"), ["key"], None
    )
    assert salted_lookup_df.count() == 2 * 12_000


def test_detects_hot_key_without_full_aggregation(spark):
    df = spark.range(0, 3_000_000, 1, 8).selectExpr("if(id % 3 = 0, -1, id) AS key")
    _, salted_lookup_df = joins._salt_hot_keys(
        df, spark.range(-1, 2).toDF("key"), ["key"], None
    )
    salt_counts = dict(salted_lookup_df.groupBy("key").count().collect())
    assert salt_counts[-1] in (4, 5) and salt_counts[0] == salt_counts[1] == 1


def test_histogram_bins_are_small_or_single_valued(values, tight_limits):
    binned_rows = ranking.with_histogram_bins(values, ["key"], "x").collect()
    assert len(binned_rows) == sum(map(len, VALUES.values()))
    for row in binned_rows:
        assert row.cell_rows <= 10 or row.cell_low == row.cell_high
        assert row.below == sum(value < row.cell_low for value in VALUES[row.key])


def test_quantiles_are_exact(values, either_limits):
    levels = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.75, "greatest": 1.0}
    expected = [
        (key, len(group), *map(float, np.quantile(group, list(levels.values()))))
        for key, group in VALUES.items()
    ]
    assert_rows(
        ranking.exact_quantiles(values, ["key"], "x", levels),
        expected,
        tolerance=1e-300,
    )


def test_higher_values_are_counted_exactly(values, either_limits):
    rows = ranking.with_higher_count(values, ["key"], "x", "id").collect()
    assert len(rows) == sum(map(len, VALUES.values()))
    for row in rows:
        assert row.n_higher == sum(value > row.x for value in VALUES[row.key])


def test_finds_previous_row_across_partition_boundaries(values, either_limits):
    rows = sorted(ranking.with_previous(values, ["key"], ["id"]).collect())
    assert rows[0].previous is None
    for prev_row, row in zip(rows, rows[1:]):
        assert row.previous == ((prev_row.id,) if prev_row.key == row.key else None)


def test_global_row_numbers_follow_sort_order(values, either_limits):
    rows = ranking.with_global_row_number(values, [desc("id")], "place").collect()
    assert {row.id + row.place for row in rows} == {len(rows)}


@pytest.mark.parametrize("limit", [3, 1500])
def test_returns_top_n_rows_per_group(spark, limit):
    df = spark.range(0, 8000, 1, 2).selectExpr("id", "id % 2 AS key")
    top_n_df = ranking.top_n_per_group(df, ["key"], ["id"], limit, "place")
    assert_rows(top_n_df, [(i, i % 2, i // 2 + 1) for i in range(2 * limit)])


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(anomalies.top_anomalies_per_region(spark, sample_dir))
    assert "Partial" in plan.partition("Exchange hashpartitioning")[2]


def test_scoring_prunes_columns_and_does_not_shuffle_bills(spark, sample_dir):
    plan = get_executed_plan(
        inputs.read_scored_bills(spark, sample_dir).select("z_score")
    )
    assert "hashpartitioning" not in plan
    assert "ReadSchema: struct<region:string,admission_date:date,amount:double>" in plan


def test_lines_are_split_once_without_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        quality.parse_transaction_lines(spark, sample_dir).filter("amount > 0")
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan
