"""Tests for the quality and toxicity classifiers: gradients, text coverage and held-out accuracy.

The toxic words used here are synthetic.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import query_duckdb, make_df
from wardsight.llm import queries
from wardsight.llm.quality_classifier import ByteNetwork, fit_quality_classifier
from wardsight.llm.toxicity import WordNetwork, _WordFeatures, fit_toxicity_classifier
from wardsight.llm.training import TrainingConfig, Windows, draw_sample

TOXIC_WORDS = ("grobnak", "zwurf", "plonkhead")
FIT_FUNCTIONS = (fit_quality_classifier, fit_toxicity_classifier)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


def fit_on_examples(spark, fit, examples):
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(examples)])
    return fit(
        docs,
        make_labels_df(spark, [(i, label) for i, (_, label) in enumerate(examples)]),
    )


def scores(spark, network, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", network.score())
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    "network",
    [ByteNetwork.untrained(1), WordNetwork.untrained((b"ka", b"lo", b"mi"), 1)],
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    for name, values in network.weights.items():
        network.weights[name] = values + rng.normal(0, 0.2, values.shape)
    texts = pa.array(
        [generate_text(seed, n).encode() for seed, n in enumerate([0, 3, 40, 90])]
    )
    labels = np.array([0, 1, 0, 1])

    def compute_loss(name, perturbation):
        network.weights[name] += perturbation
        probs = network.probabilities(texts)
        network.weights[name] -= perturbation
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    gradients = network.gradients(texts, labels)
    for name, values in network.weights.items():
        step = rng.normal(0, 1e-7, values.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_diff and (gradients[name] * step).sum() == pytest.approx(
            central_diff, rel=1e-4, abs=0
        ), name


def test_windows_cover_every_span_of_overlap_plus_one():
    lengths = np.array([0, 1, 8, 9, 13, 14, 100])
    windows = Windows(lengths, size=8, overlap=3)
    window_positions = [set(column) - {-1} for column in windows.places(slice(None)).T]
    for text_idx, (stop, length) in enumerate(zip(np.cumsum(lengths), lengths)):
        text_windows = [
            positions
            for positions, owner in zip(window_positions, windows.owners)
            if owner == text_idx
        ]
        assert (
            set().union(*text_windows) == set(range(stop - length, stop))
            and text_windows
        )
        for start in range(stop - length, stop - 3):
            assert any(
                positions >= set(range(start, start + 4)) for positions in text_windows
            )


def test_training_sample_is_bounded_and_deterministic(spark):
    rows = [(i, generate_text(i, 20)) for i in range(300)] + [
        (5, generate_text(5, 20))
    ] * 50
    edge_case_labels = [(0, 0), (1, None), (None, 1)]
    labels = make_labels_df(
        spark, [(i, int(i < 30)) for i in range(300)] + edge_case_labels
    )
    docs = documents(spark, rows)
    sample = draw_sample(docs, labels, TrainingConfig(max_rows=50))
    assert np.bincount(sample.labels).tolist() == [50, 29]
    assert sample.log_odds == pytest.approx(np.log(30 / 271))
    assert (
        draw_sample(docs.repartition(7), labels, TrainingConfig(max_rows=50)).texts
        == sample.texts
    )
    byte_limited_sample = draw_sample(docs, labels, TrainingConfig(max_bytes=2000))
    assert 3000 < sum(map(len, byte_limited_sample.texts.to_pylist())) <= 4000


def test_detects_single_toxic_word_anywhere_in_long_text(spark):
    def generate_toxic_text(seed):
        rng, tokens = random.Random(seed), words(seed, 80)
        tokens[rng.randrange(80)] = rng.choice(TOXIC_WORDS)
        return " ".join(tokens)

    examples = [
        (generate_toxic_text(i), 1) if i % 4 == 0 else (generate_text(i, 80), 0)
        for i in range(300)
    ]
    network = fit_on_examples(spark, fit_toxicity_classifier, examples)
    long_text = generate_text(1000, 30_000)
    toxic_texts = [
        f"Zwurf! {long_text}",
        f"{long_text} (GROBNAK) {long_text}",
        f"{long_text} plonkhead",
        "zwurf",
    ]
    actual = scores(
        spark, network, [*toxic_texts, long_text, long_text, *EDGE_CASE_TEXTS]
    )
    assert min(actual[:4]) > 0.5 > max(actual[4:])
    assert actual[4] == pytest.approx(actual[5]) and actual[6] == pytest.approx(
        actual[7]
    )


def test_half_window_phrase_fits_in_one_window_at_any_offset():
    windows = _WordFeatures(
        pa.array([" ".join(words(0, 150))]), WordNetwork.untrained((), 1)
    ).windows
    window_positions = [set(window) for window in windows.places(slice(None)).T]
    for start in range(150 - 16):
        assert any(
            window.issuperset(range(start, start + 17)) for window in window_positions
        )


def test_quality_score_uses_full_text(spark):
    def generate_spam_text(seed, n_words):
        return "$$$ ".join(words(seed, n_words))

    examples = [
        (generate_spam_text(i, 60), 0) if i % 4 == 0 else (generate_text(i, 60), 1)
        for i in range(200)
    ]
    network = fit_on_examples(spark, fit_quality_classifier, examples)
    long_text = generate_text(1000, 30_000)
    actual = scores(
        spark,
        network,
        [
            long_text,
            long_text + generate_spam_text(1, 60_000),
            long_text,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert actual[0] > 0.7 > actual[1]
    assert actual[0] == pytest.approx(actual[2]) and actual[3] == pytest.approx(
        actual[4]
    )
    assert all(0 <= score <= 1 for score in actual)


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    ("examples", "share"), [([], 0.5), ([("a", 1), (None, 1)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, fit, examples, share):
    network = fit_on_examples(spark, fit, examples)
    assert scores(spark, network, [generate_text(1), None]) == pytest.approx(
        [share] * 2
    )
    assert scores(spark, network, []) == []


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_fit_handles_all_empty_texts(spark, fit):
    network = fit_on_examples(spark, fit, [(None, 0), ("", 1)])
    assert scores(spark, network, [""]) == pytest.approx([0.5], abs=0.05)


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.quality_scores, "quality", (4, 2)),
        (queries.toxicity_scores, "toxic", (5, 0)),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, sample_dir, query, label, fold
):
    labels = query_duckdb(sample_dir, "labels")
    scored_pdf = query(spark, sample_dir).toPandas().sort_values("doc_id")
    held_out_ids = scored_pdf.doc_id[
        [zlib.crc32(b"%d" % i) % fold[0] == fold[1] for i in scored_pdf.doc_id]
    ]
    assert list(scored_pdf.doc_id[scored_pdf.held_out]) == list(held_out_ids)
    eval_pdf = scored_pdf[scored_pdf.held_out].merge(labels)
    assert (eval_pdf.predicted == eval_pdf[label]).mean() >= 0.95

    labels.loc[labels.doc_id.isin(held_out_ids), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    query_duckdb(sample_dir, "documents")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    rescored_pdf = query(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert list(rescored_pdf.score) == pytest.approx(list(scored_pdf.score))
