"""Tests for substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, xxhash64

from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_preserved, documents, words
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    data_dir,
    query_duckdb,
)
from wardsight.llm import queries, substring_dedup
from wardsight.llm.count_min import build_sketch
from wardsight.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)


def brute_force_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            first_doc_ids.setdefault(tuple(tokens[start : start + window]), doc_id)
    for doc_id, tokens in tokenized:
        removed_indices = set()
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[tuple(tokens[start : start + window])] < doc_id:
                removed_indices.update(range(start, start + window))
        yield doc_id, len(tokens), len(removed_indices), [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]


def assert_equals_brute_force(spark, rows, window):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in find_repeated_passages(documents(spark, rows), window).collect()
    ]
    assert_rows(actual, brute_force_dedup(rows, window))


def test_removes_repeated_passages_from_all_but_first_document(spark, either_limits):
    passage, long_doc = words(1, 70), words(2, 30_000)
    texts = [
        [*words(3, 20), *passage],
        [*passage[:49], "|", *words(4, 10)],
        ["|", *passage[20:], "|"],
        [*passage, "|", *passage],
        long_doc,
        [*long_doc[:20_000], "|", *long_doc[-50:]],
        ["again"] * 500,
        ["again"] * 51,
        words(5, 60) * 3,
        *([*words(seed, 5), *passage, *words(seed, 5)] for seed in range(100, 160)),
    ]
    rows = [(doc_id - 3, "\t \n".join(text)) for doc_id, text in enumerate(texts)]
    rows += [rows[0], rows[3], (1, " ".join(words(5, 60))), (None, " ".join(passage))]
    rows += [(None, " ".join(words(6, 50))), (900, " ".join(words(6, 50)))]
    assert_equals_brute_force(
        spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 1000)], window=50
    )


@pytest.mark.parametrize("window", [1, 9])
def test_dense_repeats_with_custom_window_sizes(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(30), " ".join(rng.choices("ab", k=n))) for n in range(0, 150, 4)
    ]
    assert_equals_brute_force(spark, rows, window)


@pytest.mark.parametrize("n_windows", [1, 300])
def test_results_are_independent_of_slice_size(spark, monkeypatch, n_windows):
    monkeypatch.setattr(substring_dedup, "_SPLIT_BYTES", 64)
    monkeypatch.setattr(substring_dedup, "_SETTLED_WINDOWS", n_windows)
    rng = random.Random(n_windows)
    rows = [
        (rng.randrange(30), " ".join(rng.choices("ab", k=n))) for n in range(0, 150, 4)
    ]
    assert_equals_brute_force(spark, [row for row in rows for _ in range(2)], window=12)


def test_preserves_columns_and_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\na  b c\nz\n\nw"),
        (3, "a b\nc "),
        (4, None),
        (5, " a b "),
    ]
    docs = documents(spark, rows)
    deduplicated = assert_columns_preserved(
        remove_repeated_passages(docs, window=3), docs
    )
    expected = [(1, "a b c"), (2, " x\ty\nz\n\nw"), (4, None), (5, " a b ")]
    assert_rows((row[:2] for row in deduplicated), expected)


def test_empty_input(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(0, 330_000, 1, 7).select(
        xxhash64(col("id") % 300_000).alias("hash")
    )
    sketch = build_sketch(
        hashes_df.select(array("hash").alias("hashes")), "hashes", 330_000
    )
    probe_df = spark.range(300_000).withColumn("hash", xxhash64("id"))
    candidates_df = sketch.maybe_repeated(probe_df, "hash")
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 30000)", "count_if(id >= 30000)"
    ).first()
    assert true_positives == 30_000
    assert false_positives < 0.02 * 270_000


def test_query_matches_reference_sql(spark, tmp_path):
    sample = query_duckdb(data_dir("sf0.001"), "documents")[
        ["doc_id", "text"]
    ].values.tolist()
    table = make_arrow_table(
        [*sample, *enumerate(EDGE_CASE_TEXTS, 1000)], "doc_id bigint, text string"
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    result = queries.substring_dedup(spark, str(tmp_path))
    assert_matches_sql(result, queries.REPEATED_PASSAGES_SQL, str(tmp_path))
