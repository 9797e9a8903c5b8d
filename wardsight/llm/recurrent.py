"""Bidirectional GRU (Cho et al., 2014) with attention pooling over the hidden states.

Inputs have shape (step, window, feature). The two directions are stacked along a separate axis,
as are the three gates: update, reset and candidate.
"""

from __future__ import annotations

import numpy as np

from wardsight.llm.training import Weights, sigmoid

_HIDDEN_SIZE = 16


def weight_shapes(n_features: int) -> dict[str, tuple[float, tuple[int, ...]]]:
    """Return the initial standard deviation and shape of each weight, for ``random_weights``."""
    return {
        "input": (0.3, (3, 2, n_features, _HIDDEN_SIZE)),
        "recurrent": (0.1, (3, 2, _HIDDEN_SIZE, _HIDDEN_SIZE)),
        "gate_bias": (0.0, (3, 2, 1, _HIDDEN_SIZE)),
        "attention": (0.1, (2, _HIDDEN_SIZE)),
        "output": (0.0, (2, _HIDDEN_SIZE)),
        "output_bias": (0.0, (1,)),
    }


class ForwardPass:
    """Forward pass that computes ``logits`` for a batch of windows.

    Steps where ``attention_mask`` is false get zero attention. Set ``remember=True`` to cache the
    gate activations, which ``differentiate`` requires.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        attention_mask: np.ndarray,
        remember: bool = False,
    ):
        w = self.weights = weights
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self.states = np.zeros(
            (len(inputs) + 1, 2, inputs.shape[1], _HIDDEN_SIZE), inputs.dtype
        )
        self.gates = []
        for step, features in enumerate(self.inputs):
            state = self.states[step]
            input_proj = features @ w["input"] + w["gate_bias"]
            hidden_proj = state @ w["recurrent"]
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            self.states[step + 1] = state + update * (candidate - state)
            if remember:
                self.gates.append((update, reset, candidate, hidden_proj[2]))

        # The output layer is linear, so it can be applied to the states before they are pooled.
        self.heads = np.stack([w["attention"], w["output"]], axis=-1)
        head_outputs = self.states[1:] @ self.heads
        scores, self.values = np.moveaxis(
            head_outputs[:, 0] + head_outputs[::-1, 1], -1, 0
        )
        scores = np.where(attention_mask, scores, -1e4)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention *= attention_mask / self.attention.sum(axis=0)
        self.pooled = (self.attention * self.values).sum(axis=0)
        self.logits = self.pooled + w["output_bias"]

    def differentiate(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the weight and input gradients."""
        w = self.weights
        d_values = self.attention * d_logits.astype(self.logits.dtype)
        d_heads = np.stack([d_values * (self.values - self.pooled), d_values], axis=-1)
        d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)
        d_states = d_heads @ self.heads.mT
        d_input_proj = np.empty((len(d_states), 3, *d_states.shape[1:]), d_states.dtype)
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = 0
        for step in reversed(range(len(d_states))):
            update, reset, candidate, hidden_proj = self.gates[step]
            d_state = d_state + d_states[step]
            d_update = d_state * (candidate - self.states[step]) * update * (1 - update)
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[step] = d_update, d_reset, d_candidate
            d_hidden_proj[step] = d_update, d_reset, d_candidate * reset
            d_state = d_state * (1 - update) + (
                d_hidden_proj[step] @ w["recurrent"].mT
            ).sum(axis=0)

        d_attention, d_output = np.moveaxis(
            (self.states[1:].mT @ d_heads).sum(axis=0), -1, 0
        )
        gradients = {
            "input": (self.inputs[:, None].mT @ d_input_proj).sum(axis=0),
            "recurrent": (self.states[:-1, None].mT @ d_hidden_proj).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": d_attention,
            "output": d_output,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = (d_input_proj @ w["input"].mT).sum(axis=1)
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
