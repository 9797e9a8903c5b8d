"""Score document toxicity with a recurrent network over word and character features.

Each word is represented by its word embedding, if it is in the vocabulary, and by the mean
embedding of its character trigrams, which also covers unseen and obfuscated spellings. A
bidirectional gated recurrent network with attention scores overlapping windows of words. The
document score is the maximum window score, so a single insult is not diluted by a long, benign
text. Training likewise backpropagates only through each document's highest-scoring window. Scoring
takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from wardsight.llm.recurrent import ForwardPass, weight_shapes
from wardsight.llm.texts import (
    per_slice,
    unpack_binary_array,
    slices,
    split_tokens,
    spread,
    to_utf8_bytes,
)
from wardsight.llm.training import (
    TrainingSample,
    TrainingConfig,
    Weights,
    Windows,
    optimize_with_adam,
    draw_sample,
    random_weights,
    sigmoid,
    scatter_add_rows,
)

# Windows overlap by half, so any phrase of up to 17 words is fully contained in some window.
_WINDOW_WORDS, _OVERLAP = 32, 16
_WORD_FEATURES, _CHARACTER_FEATURES = 8, 4
_COMMON_WORDS, _TELLING_WORDS = 512, 4096
_TRIGRAM_BUCKETS = 8191
_WINDOWS_PER_BLOCK = 256


def fit_toxicity_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> WordNetwork:
    """Fit a text-only classifier to ``doc_id, label`` rows, on a sample bounded by ``training``.

    If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    sample = draw_sample(
        docs.select("doc_id", lower("text").alias("text")), labels, training
    )
    if not sample.has_both_labels:
        return WordNetwork.untrained((), training.seed, sample.log_odds)
    vocabulary, word_scores = _select_vocabulary(sample)
    network = WordNetwork.untrained(vocabulary, training.seed, sample.log_odds)
    network.weights["words"][: len(vocabulary), 0] = word_scores
    optimize_with_adam(network.weights, network.gradients, sample, training)
    return network


@dataclass(frozen=True)
class WordNetwork:
    """Toxicity model trained on class-balanced batches; ``log_odds`` restores the class prior."""

    vocabulary: tuple[bytes, ...]
    weights: Weights
    log_odds: float

    @classmethod
    def untrained(
        cls, vocabulary: tuple[bytes, ...], seed: int, log_odds: float = 0.0
    ) -> WordNetwork:
        weights = random_weights(
            seed,
            words=(0.02, (len(vocabulary) + 1, _WORD_FEATURES)),
            trigrams=(0.02, (_CHARACTER_FEATURES, _TRIGRAM_BUCKETS)),
            **weight_shapes(_WORD_FEATURES + _CHARACTER_FEATURES),
        )
        return cls(vocabulary, weights, log_odds)

    def score(self, text: Column | str = "text") -> Column:
        """Return the positive-class probability of a text, ignoring case and without truncation.

        A null or empty text is scored as a single window of padding. Identical texts get the same
        score, independent of other rows and columns.
        """
        return per_slice(self.probabilities, "double")(to_utf8_bytes(lower(text)))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _WordFeatures(texts, self)
        max_logits = np.maximum.reduceat(
            self._window_logits(features), features.windows.firsts
        )
        return sigmoid(max_logits.astype(np.float64) + self.log_odds)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean logistic loss."""
        features = _WordFeatures(texts, self)
        positions = features.windows.places(
            features.windows.argmax(self._window_logits(features))
        )
        fwd = ForwardPass(
            self.weights, features.inputs(positions), positions >= 0, remember=True
        )
        gradients, d_inputs = fwd.differentiate(
            (sigmoid(fwd.logits) - labels) / len(labels)
        )
        return gradients | features.differentiate(positions, d_inputs)

    def _window_logits(self, features: _WordFeatures) -> np.ndarray:
        def compute_logits(positions: np.ndarray) -> np.ndarray:
            return ForwardPass(
                self.weights, features.inputs(positions), positions >= 0
            ).logits

        return features.windows.in_blocks(compute_logits, _WINDOWS_PER_BLOCK)


class _WordFeatures:
    """Input features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array, network: WordNetwork):
        tokens, n_tokens = split_tokens(texts, with_marks=False)
        encoded = tokens.dictionary_encode()
        self.windows = Windows(n_tokens, _WINDOW_WORDS, _OVERLAP)
        # The padding position (-1) maps to an extra row of zeros.
        self.distinct = np.append(encoded.indices.to_numpy(), len(encoded.dictionary))

        self.n_known = len(network.vocabulary)
        vocab_ids = pc.index_in(
            encoded.dictionary, pa.array(network.vocabulary, pa.binary())
        )
        self.word_ids = vocab_ids.fill_null(self.n_known).to_numpy()
        self.trigram_ids, self.lengths = _hash_trigrams(encoded.dictionary)
        self.owners = spread(self.lengths)[0]
        trigram_emb = network.weights["trigrams"].take(self.trigram_ids, axis=1)
        char_emb = (
            scatter_add_rows(self.owners, trigram_emb.T, len(self.lengths))
            / self.lengths[:, None]
        )
        word_emb = network.weights["words"].take(self.word_ids, axis=0)
        self.features = np.pad(
            np.hstack([word_emb, char_emb], dtype=word_emb.dtype), ((0, 1), (0, 0))
        )

    def inputs(self, positions: np.ndarray) -> np.ndarray:
        return self.features.take(self.distinct[positions], axis=0)

    def differentiate(self, positions: np.ndarray, d_inputs: np.ndarray) -> Weights:
        mask = positions >= 0
        d_features = scatter_add_rows(
            self.distinct[positions[mask]], d_inputs[mask], len(self.lengths)
        )
        d_word_emb, d_char_emb = np.split(d_features, [_WORD_FEATURES], axis=1)
        d_trigram_emb = (d_char_emb / self.lengths[:, None]).take(self.owners, axis=0)
        return {
            "words": scatter_add_rows(self.word_ids, d_word_emb, self.n_known + 1),
            "trigrams": scatter_add_rows(
                self.trigram_ids, d_trigram_emb, _TRIGRAM_BUCKETS
            ).T,
        }


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the within-word trigram around each byte, and the word lengths."""
    data, offsets = unpack_binary_array(words)
    data = data.astype(np.int32)
    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = 0
    return (prev_bytes << 16 | data << 8 | next_bytes) % _TRIGRAM_BUCKETS, np.diff(
        offsets
    )


def _select_vocabulary(sample: TrainingSample) -> tuple[tuple[bytes, ...], np.ndarray]:
    """Return the most frequent and most predictive words, with positive-class association scores.

    A word is predictive if the positive rate of texts containing it is significantly high after
    correcting for multiple comparisons. Embeddings are initialized from these scores because any
    given rare insult appears in few batches.
    """
    partial_counts = pa.concat_tables(
        _count_document_frequencies(sample.texts[batch], sample.labels[batch])
        for batch in slices(sample.texts)
    )
    counts = partial_counts.group_by("word", use_threads=False).aggregate(
        [("n", "sum"), ("ones", "sum")]
    )
    counts = counts.filter(pc.field("n_sum") > 1)
    n_docs = counts["n_sum"].to_numpy()
    n_pos = counts["ones_sum"].to_numpy()
    prior = (n_pos.sum() + 1) / (n_docs.sum() + 2)
    pos_rate = (n_pos + prior) / (n_docs + 1)
    llr = n_pos * np.log(pos_rate / prior) + (n_docs - n_pos) * np.log(
        (1 - pos_rate) / (1 - prior)
    )
    confidence = sigmoid(llr - np.log(len(n_docs) + 1) * 0.7)
    word_scores = confidence * np.maximum(
        np.log(pos_rate / (1 - pos_rate) * (1 - prior) / prior), 0
    )
    top_predictive = np.argsort(-word_scores, kind="stable")[:_TELLING_WORDS]
    top_frequent = np.argsort(-n_docs, kind="stable")[:_COMMON_WORDS]
    selected = np.union1d(
        top_predictive[word_scores[top_predictive] > 0.5], top_frequent
    )
    return tuple(counts["word"].take(selected).to_pylist()), word_scores[selected]


def _count_document_frequencies(texts: pa.Array, labels: np.ndarray) -> pa.Table:
    """Return each word's document frequency, overall and within the positive class."""
    tokens, n_tokens = split_tokens(texts, with_marks=False)
    encoded = tokens.dictionary_encode()
    token_ids = encoded.indices.to_numpy().astype(np.int64)
    word_doc_pairs = pc.unique(token_ids * len(texts) + spread(n_tokens)[0])
    word_ids, doc_indices = np.divmod(word_doc_pairs.to_numpy(), len(texts))
    n_pos = np.bincount(
        word_ids[labels[doc_indices] == 1], minlength=len(encoded.dictionary)
    )
    return pa.table(
        {"word": encoded.dictionary, "n": np.bincount(word_ids), "ones": n_pos}
    )
