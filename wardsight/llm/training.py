"""Shared utilities for the neural classifiers: bounded sampling, sliding windows and Adam."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length, row_number
from xxhash import xxh3_64_intdigest

from wardsight.functions.draws import DEFAULT_SEED, ticket
from wardsight.llm.texts import lengths_to_offsets, per_text, spread, to_utf8_bytes
from wardsight.workspace import create_snapshot

Weights = dict[str, np.ndarray]

_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training a classifier.

    Training runs in a single process on a sample capped per class at ``max_rows`` untruncated texts
    and ``max_bytes`` in total. Texts longer than a tenth of ``max_bytes`` are excluded. These
    limits do not apply to scoring.
    """

    max_rows: int = 4000
    max_bytes: int = 12 * 2**20
    steps: int = 250
    batch_rows: int = 24
    learning_rate: float = 0.02
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class TrainingSample:
    """Sampled texts with binary labels, and the positive-class log odds before sampling."""

    texts: pa.Array
    labels: np.ndarray
    log_odds: float

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


def draw_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> TrainingSample:
    """Draw a deterministic sample of the documents with a ``doc_id, label`` row in ``labels``.

    Null labels, labels other than 0 and 1, and IDs with conflicting labels are ignored. Within each
    class, texts are deduplicated by MinHash to remove near-duplicates.
    """
    valid = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    bounds = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    clean_labels = create_snapshot(
        bounds.filter("label = top").drop("top"), ones=expr("count_if(label = 1)")
    )
    sort_keys = [ticket(config.seed, "doc_id"), "doc_id"]
    negatives, positives = (
        clean_labels.rows.filter(col("label") == label)
        .orderBy(*sort_keys)
        .limit(config.max_rows)
        for label in (0, 1)
    )
    deduplicated = (
        docs.select("doc_id", to_utf8_bytes().alias("text"))
        .join(broadcast(negatives.union(positives)), "doc_id")
        .filter(length("text") <= config.max_bytes // 10)
        .withColumn("family", per_text(_compute_minhash, "bigint")("text"))
        .groupBy("label", "family")
        .agg(expr("min(struct(doc_id, text)) AS first"))
        .select("label", "first.*")
    )
    label_window = Window.partitionBy("label").orderBy(*sort_keys, "text")
    within_limits = (F.sum(length("text")).over(label_window) <= config.max_bytes) & (
        row_number().over(label_window) <= config.max_rows
    )
    table = deduplicated.withColumn("fits", within_limits).filter("fits").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    n_pos = clean_labels.measures["ones"]
    log_odds = math.log((n_pos + 1) / (clean_labels.n_rows - n_pos + 1))
    return TrainingSample(
        table["text"].combine_chunks(), table["label"].to_numpy(), log_odds
    )


def _compute_minhash(text: bytes) -> int:
    words = text.split()
    shingles = zip(
        *(words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words))))
    )
    return min(map(xxh3_64_intdigest, map(b" ".join, shingles)), default=0) // 2


def optimize_with_adam(
    weights: Weights,
    gradient_fn: Callable[[pa.Array, np.ndarray], Weights],
    sample: TrainingSample,
    config: TrainingConfig,
) -> None:
    """Update the weights in place using Adam on class-balanced mini-batches."""
    rng = np.random.default_rng(config.seed)
    class_indices = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, config.steps + 1):
        batch = np.concatenate(
            [rng.choice(idx, config.batch_rows // 2) for idx in class_indices]
        )
        decay = min(1.0, 2 * (1 - (step - 1) / config.steps))
        step_size = (
            config.learning_rate * decay * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(
            sample.texts.take(batch), sample.labels[batch]
        ).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-4)
            )


def random_weights(seed: int, **specs: tuple[float, tuple[int, ...]]) -> Weights:
    """Initialize normally distributed weights from a ``(std, shape)`` pair for each name."""
    rng = np.random.default_rng(seed)
    return {
        name: rng.normal(0, std, shape).astype(np.float32)
        for name, (std, shape) in specs.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by their target ``indices`` into an array of ``size`` rows."""
    return np.stack([np.bincount(indices, column, size) for column in rows.T], axis=1)


class Windows:
    """Fixed-size sliding windows over concatenated sequences of the given lengths.

    The last window is aligned to the sequence end. Only sequences shorter than a window are padded.
    """

    def __init__(self, lengths: np.ndarray, size: int, overlap: int):
        stride = size - overlap
        self.size = size
        self.counts = np.maximum(-(-(lengths - overlap) // stride), 1)
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        self.owners, window_indices = spread(self.counts)
        offsets = lengths_to_offsets(lengths)
        self._stops = offsets[1:][self.owners]
        max_starts = np.maximum(lengths - size, 0)[self.owners]
        self._starts = offsets[self.owners] + np.minimum(
            window_indices * stride, max_starts
        )

    def in_blocks(
        self, func: Callable[[np.ndarray], np.ndarray], block_size: int
    ) -> np.ndarray:
        """Apply ``func`` to the positions of each block of windows and concatenate the results."""
        starts = range(0, len(self.owners), block_size)
        return np.concatenate(
            [func(self.places(slice(s, s + block_size))) for s in starts]
        )

    def places(self, window_indices: slice | np.ndarray) -> np.ndarray:
        """Return one column of positions per selected window, with -1 for padding."""
        positions = self._starts[window_indices] + np.arange(self.size)[:, None]
        return np.where(positions < self._stops[window_indices], positions, -1)

    def argmax(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each sequence's highest-valued window (per column)."""
        groups = np.split(values, self.firsts[1:])
        return np.array(
            [start + group.argmax(axis=0) for start, group in zip(self.firsts, groups)]
        )
