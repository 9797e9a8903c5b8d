"""Fuzzy hashing with the binary Golay code.

This is a perfect code with 4,096 codewords of 23 bits: every 23-bit word is within Hamming distance
3 of exactly one codeword. Two words at distance 2 or less are both within distance 1 of an
intermediate word, and thus within distance 4 of its codeword. Listing all codewords within distance
4 of a word (either one or six) therefore guarantees that similar words share an index (Berkovich
and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from wardsight.llm.texts import lengths_to_offsets, spread

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_BITS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_RADIUS = 4


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Reduce words modulo the generator. Words that differ by a codeword share a syndrome."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _errors_by_syndrome() -> tuple[np.ndarray, np.ndarray]:
    """Return all error patterns of weight <= 4 sorted by syndrome, and each syndrome's offset."""
    bit_masks = [1 << position for position in range(WORD_BITS)]
    errors = np.array(
        [
            sum(flipped_bits)
            for n in range(_RADIUS + 1)
            for flipped_bits in combinations(bit_masks, n)
        ]
    )
    syndromes = _compute_syndromes(errors)
    return errors[np.argsort(syndromes, kind="stable")], lengths_to_offsets(
        np.bincount(syndromes)
    )


_ERRORS, _OFFSETS = _errors_by_syndrome()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word and codeword indices for pairs within Hamming distance 4."""
    syndromes = _compute_syndromes(words)
    word_indices, error_indices = spread(np.diff(_OFFSETS)[syndromes])
    codewords = (
        words[word_indices] ^ _ERRORS[_OFFSETS[syndromes][word_indices] + error_indices]
    )
    return word_indices, codewords >> _CHECK_BITS
