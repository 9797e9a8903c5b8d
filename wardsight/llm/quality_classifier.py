"""Score document quality with a small byte-level convolutional network.

Each text is split into overlapping chunks. The bytes of each chunk are embedded, convolved,
max-pooled and passed through a hidden layer. Mean and max pooling of that layer over all chunks
produce one probability, so both typical content and outlier passages affect the score. Scoring is a
single pass without a shuffle; the weights take 20 kB.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from wardsight.llm.texts import per_slice, unpack_binary_array, to_utf8_bytes
from wardsight.llm.training import (
    TrainingConfig,
    Weights,
    Windows,
    optimize_with_adam,
    draw_sample,
    random_weights,
    sigmoid,
)

_CHUNK_BYTES, _OVERLAP = 128, 8
_EMBEDDING = 8
_WIDTH = 4
_FILTERS = 32
_HIDDEN = 16
_PADDING_ID = 256
_CHUNKS_PER_BLOCK = 32


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Fit a text-only classifier to ``doc_id, label`` rows, on a sample bounded by ``training``.

    Unless the sample contains both classes, every text is scored as the smoothed positive rate.
    """
    sample = draw_sample(docs, labels, training)
    network = ByteNetwork.untrained(training.seed, sample.log_odds)
    if sample.has_both_labels:
        optimize_with_adam(network.weights, network.gradients, sample, training)
    return network


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN trained on class-balanced batches; ``log_odds`` restores the class prior."""

    weights: Weights
    log_odds: float

    @classmethod
    def untrained(cls, seed: int, log_odds: float = 0.0) -> ByteNetwork:
        weights = random_weights(
            seed,
            embedding=(1.0, (_PADDING_ID + 1, _EMBEDDING)),
            filters=(0.1, (_WIDTH * _EMBEDDING, _FILTERS)),
            hidden=(0.1, (_FILTERS, _HIDDEN)),
            hidden_bias=(0.0, (_HIDDEN,)),
            output=(0.0, (2 * _HIDDEN,)),
            output_bias=(0.0, (1,)),
        )
        return cls(weights, log_odds)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, computed over the full text without truncation.

        A null or empty text is scored as one chunk of padding. Identical texts get the same score,
        independent of other columns and rows.
        """
        return per_slice(self.probabilities, "double")(to_utf8_bytes(text))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        data, chunks = _chunk_texts(texts)
        pooled = chunks.in_blocks(
            lambda indices: self._respond(data[indices]).max(axis=0), _CHUNKS_PER_BLOCK
        )
        return sigmoid(self._combine(pooled, chunks)[-1] + self.log_odds)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Return mean logistic loss gradients, which flow only through the max-pooled patches."""
        w = self.weights
        data, chunks = _chunk_texts(texts)

        def select_max_patches(indices: np.ndarray) -> np.ndarray:
            max_positions = self._respond(data[indices]).argmax(axis=0)
            chunk_indices = np.arange(len(max_positions))[:, None, None]
            return data[
                indices[max_positions[..., None] + np.arange(_WIDTH), chunk_indices]
            ]

        patch_bytes = chunks.in_blocks(select_max_patches, _CHUNKS_PER_BLOCK)
        patches = (
            w["embedding"]
            .take(patch_bytes, axis=0)
            .reshape(len(patch_bytes), _FILTERS, -1)
        )
        pooled = np.einsum("cfp,fp->cf", patches, w["filters"].T.copy())
        hidden, features, logits = self._combine(pooled, chunks)

        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_mean, d_max = np.split(np.outer(d_logits, w["output"]), 2, axis=1)
        d_hidden = (d_mean / chunks.counts[:, None])[chunks.owners]
        d_hidden[chunks.argmax(hidden), np.arange(_HIDDEN)] += d_max
        d_preactivation = (d_hidden * (1 - hidden**2)).astype(pooled.dtype)
        d_pooled = d_preactivation @ w["hidden"].T
        # Accumulate the gradient by byte value, filter and position in the patch.
        flat_indices = patch_bytes * (_FILTERS * _WIDTH) + np.arange(
            _FILTERS * _WIDTH
        ).reshape(-1, _WIDTH)
        byte_grads = np.bincount(
            flat_indices.ravel(),
            d_pooled.repeat(_WIDTH),
            (_PADDING_ID + 1) * flat_indices[0].size,
        )
        return {
            "embedding": byte_grads.reshape(_PADDING_ID + 1, -1)
            @ w["filters"].T.reshape(-1, _EMBEDDING),
            "filters": np.einsum("cfp,cf->fp", patches, d_pooled).T,
            "hidden": pooled.T @ d_preactivation,
            "hidden_bias": d_preactivation.sum(axis=0),
            "output": d_logits @ features,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _respond(self, chunk_bytes: np.ndarray) -> np.ndarray:
        """Embed and convolve (position, chunk) bytes into (position, chunk, filter) activations."""
        patches = sliding_window_view(chunk_bytes, _WIDTH, axis=0)
        embedded = self.weights["embedding"].take(patches, axis=0)
        activations = (
            embedded.reshape(-1, _WIDTH * _EMBEDDING) @ self.weights["filters"]
        )
        return activations.reshape(*patches.shape[:2], _FILTERS)

    def _combine(self, pooled: np.ndarray, chunks: Windows) -> tuple[np.ndarray, ...]:
        """Return the hidden activations per chunk, and the pooled features and logit per text."""
        w = self.weights
        hidden = np.tanh(pooled.astype(np.float64) @ w["hidden"] + w["hidden_bias"])
        mean = np.add.reduceat(hidden, chunks.firsts) / chunks.counts[:, None]
        features = np.hstack([mean, np.maximum.reduceat(hidden, chunks.firsts)])
        return hidden, features, features @ w["output"] + w["output_bias"]


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, Windows]:
    """Return the concatenated text bytes with the padding id appended, and their chunk windows."""
    data, offsets = unpack_binary_array(texts)
    return np.append(data, np.uint16(_PADDING_ID)), Windows(
        np.diff(offsets), _CHUNK_BYTES, _OVERLAP
    )
