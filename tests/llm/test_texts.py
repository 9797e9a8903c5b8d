"""Tests for the array utilities shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pytest

from wardsight.llm import texts


@pytest.mark.parametrize("n_keys", [0, 1, 256, 1000])
def test_distinct_handles_hash_prefix_collisions(n_keys):
    hashes = np.random.default_rng(0).integers(300, size=n_keys, dtype=np.uint64)
    keys = hashes * np.uint64(pow(int(texts._HASH_MULTIPLIER), -1, 2**64))
    inverse_indices, unique_indices = texts.distinct(keys)
    assert sorted(keys[unique_indices]) == sorted(set(keys))
    assert keys[unique_indices][inverse_indices].tolist() == keys.tolist()
