"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import make_arrow_table, assert_rows, data_dir
from wardsight.workspace import write_aside

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars bigint"


def test_each_stage_transforms_previous_stage_output(spark):
    passage = generate_text(1000, 80)
    clean_docs = {i: generate_text(i) for i in range(60)} | {
        60: generate_text(60, 10_000),
        None: generate_text(61),
    }
    overlapping_docs = {
        70: f"{generate_text(70, 300)} {passage}",
        71: f"{passage}\n{generate_text(71, 300)}",
    }
    duplicate_docs = [
        (80, clean_docs[1]),
        (81, clean_docs[2].replace(" ", "  ")),
        (3, clean_docs[3]),
    ]
    low_quality_docs = [
        (90, "spam " * 100),
        (91, generate_text(91, 10)),
        *enumerate(EDGE_CASE_TEXTS, 92),
    ]
    rows = [
        (doc_id, text, "xx", "rare" if doc_id == 0 else None, text and len(text) or 0)
        for doc_id, text in [
            *clean_docs.items(),
            *overlapping_docs.items(),
            *duplicate_docs,
            *low_quality_docs,
        ]
    ]
    stage_dfs = [documents(spark, rows, EXTRA_COLUMNS_SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(write_aside(stage(spark, stage_dfs[-1], "")))
    filtered, deduped, substring_deduped, mixed = (
        assert_columns_preserved(df, stage_dfs[0]) for df in stage_dfs[1:5]
    )

    assert_rows(
        (row[:2] for row in filtered),
        [*clean_docs.items(), *overlapping_docs.items(), *duplicate_docs],
    )
    assert_rows((row[:2] for row in deduped), (clean_docs | overlapping_docs).items())
    assert_rows(
        (row[:2] for row in substring_deduped),
        (clean_docs | overlapping_docs | {71: generate_text(71, 300)}).items(),
    )
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    assert set(mixed) <= set(substring_deduped)
    assert Counter(row.doc_id for row in mixed).most_common(1) == [(0, 3)]
    expected_checksums = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert_rows(stage_dfs[-1].select("doc_id", "decoded_sha256"), expected_checksums)


@pytest.mark.chaos
def test_output_is_unchanged_by_executor_loss_and_group_splitting(spark, request):
    expected = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    for fixture in ("tight_limits", "losing_executors"):
        request.getfixturevalue(fixture)
    assert_rows(corpus_pipeline.run(spark, data_dir("sf0.001")), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_table = make_arrow_table(
        [], f"doc_id bigint, text string, {EXTRA_COLUMNS_SCHEMA}"
    )
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
