"""Count unigram tokenizer tokens without materializing the token sequence.

An Aho-Corasick automaton finds every vocabulary piece in a text, ordered by end position. The
Viterbi recursion stores only the best score and its token count at each position, so it needs no
lattice and no backtracking.

Semantics match SentencePiece and Hugging Face's ``Unigram``. A path is replaced only by a strictly
better one, so ties go to the longer final piece. An out-of-vocabulary character scores ten below
the lowest-scoring piece. With byte fallback it counts as one token per UTF-8 byte; otherwise a run
of such characters is a single token. Scores are summed in double precision, as in ``Unigram``.

A byte-pair encoding (BPE) model segments text differently from its Viterbi path. Its token count
is derived from the same matches: of the pieces ending at a position, exactly one forms a stable
pair with the preceding token, meaning that BPE-encoding their concatenation returns the same two
pieces (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from __future__ import annotations

import heapq
import math
import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardsight.llm.findings import expand_struct
from wardsight.llm.texts import per_slice, sanitize_text

SPACE_MARK = "▁"

# (index of the last matched character, (piece, length, score))
Match = tuple[int, tuple[str, int, float]]

_UNKNOWN_PENALTY = 10.0
_WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)
_WORD_CACHE_SIZE = 2**19
# The unigram and BPE counts are packed into one integer so that a single sum aggregates both.
_COUNT_PACKING_BASE = 2**32


def mark_spaces(text: str) -> str:
    """Apply the default normalization: prepend ``SPACE_MARK`` and replace each space with it."""
    return text and SPACE_MARK + text.replace(" ", SPACE_MARK)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces, their log probabilities, and the normalizer applied before matching."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the non-special pieces, their scores and the normalizer from a SentencePiece model.

        Scores are interpreted as unigram scores regardless of the training algorithm.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, piece_ids)), model.normalize)


def token_count(text: Column | str, vocabulary: UnigramVocabulary) -> Column:
    """Return the token count of a text without truncation, or 0 if it is null or empty."""
    return per_slice(_TokenCounter(vocabulary).count_texts, "bigint")(
        sanitize_text(text)
    )


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, also_merged: bool = False
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, including duplicates and null IDs.

    ``also_merged`` adds ``n_merged_tokens``, the BPE token count using scores as merge priorities.
    Null and empty texts count as 0, empty input yields empty output, and other columns are ignored.
    """
    counter = _TokenCounter(vocabulary, also_merged)

    def count_batch(texts: pa.Array) -> list[tuple[int, int]]:
        return [
            divmod(packed, _COUNT_PACKING_BASE)[::-1]
            for packed in counter.count_texts(texts)
        ]

    counts = per_slice(count_batch, "n_tokens bigint, n_merged_tokens bigint")(
        sanitize_text()
    )
    n_bytes = expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes")
    counts_df = docs.select("doc_id", n_bytes, expand_struct(counts))
    return counts_df if also_merged else counts_df.drop("n_merged_tokens")


def aggregate_token_counts(
    docs: DataFrame, vocabulary: UnigramVocabulary, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_docs`` and ``n_tokens`` grouped by ``group_cols``, including null keys."""
    counts_df = docs.select(
        *group_cols, token_count("text", vocabulary).alias("n_tokens")
    )
    agg_exprs = expr("count(*) AS n_docs"), expr("sum(n_tokens) AS n_tokens")
    return counts_df.groupBy(*group_cols).agg(*agg_exprs)


def _build_split_pattern(vocabulary: UnigramVocabulary) -> re.Pattern:
    """Build a pre-tokenization regex that splits only at boundaries no piece can span."""
    pieces = [piece for piece in vocabulary.scores if len(piece) > 1]
    has_multiword_pieces = any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
    )
    if has_multiword_pieces or SPACE_MARK not in vocabulary.scores:
        return _WHOLE_TEXT_PATTERN
    if not vocabulary.byte_fallback or any("\n" in piece for piece in pieces):
        return re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
    chars_after_letter = re.findall("(?<=[A-Za-z]).", "\n".join(pieces))
    delimiters = re.escape(
        "".join(c for c in string.punctuation if c not in chars_after_letter)
    )
    word_pattern = (
        rf"\w++(?<=[A-Za-z])(?=[{SPACE_MARK}{delimiters}])|[^{SPACE_MARK}\n]+"
    )
    return re.compile(f"{SPACE_MARK}*+(?:{word_pattern})|{SPACE_MARK}+|\n")


class _TokenCounter:
    """Counts tokens word by word, caching each word's count within a task."""

    def __init__(self, vocabulary: UnigramVocabulary, also_merged: bool = False):
        self.vocabulary = vocabulary
        self.stay_apart = _StablePairs(vocabulary.scores) if also_merged else None
        self.alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self.units = _build_split_pattern(vocabulary)
        self.known: dict[str, int] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.vocabulary.scores.items():
            automaton.add_word(piece, (piece, len(piece), score))
        automaton.make_automaton()
        return automaton

    def count_texts(self, texts: pa.Array) -> list[int]:
        if len(self.known) > _WORD_CACHE_SIZE or self.units == _WHOLE_TEXT_PATTERN:
            self.known.clear()
        word_lists = [
            self.units.findall(self.vocabulary.normalize(t)) for t in texts.to_pylist()
        ]
        uncached_words = sorted(set().union(*word_lists).difference(self.known))
        self.known.update(zip(uncached_words, self._count_sorted(uncached_words)))
        return [sum(map(self.known.__getitem__, words)) for words in word_lists]

    def _count_sorted(self, words: Sequence[str]) -> Iterator[int]:
        """Yield packed counts, reusing the state of the prefix shared with the previous word."""
        # Indexed by prefix length: the best score, and (token count, last piece) for each path.
        scores, viterbi, bpe = [0.0], [(0, "")], [(0, "")]
        stable_pairs = self.stay_apart
        unknown_score = self.unknown_score
        prev_word = ""
        for word in words:
            prefix_len = len(commonprefix((prev_word, word)))
            prev_word = word
            suffix_len = len(word) - prefix_len
            scores[prefix_len + 1 :] = [-math.inf] * suffix_len
            viterbi[prefix_len + 1 :] = bpe[prefix_len + 1 :] = [None] * suffix_len
            for last_idx, (piece, length, score) in self._matches(word):
                if last_idx < prefix_len:
                    continue
                start, end = last_idx + 1 - length, last_idx + 1
                if (path_score := scores[start] + score) > scores[end]:
                    count, prev_piece = viterbi[start]
                    count += (
                        1 if score > unknown_score else self._unknown(prev_piece, piece)
                    )
                    scores[end], viterbi[end] = path_score, (count, piece)
                if bpe[end] is None and stable_pairs is not None:
                    count, prev_piece = bpe[start]
                    if stable_pairs[prev_piece, piece]:
                        count += (
                            1
                            if score > unknown_score
                            else self._unknown(prev_piece, piece)
                        )
                        bpe[end] = count, piece
            yield viterbi[-1][0] + (bpe[-1][0] * _COUNT_PACKING_BASE if bpe[-1] else 0)

    def _matches(self, text: str) -> Iterator[Match]:
        """Return matches by end position, then longest first, with an unknown character last."""
        matches = self.automaton.iter(text)
        if self.alphabet.issuperset(text):
            return matches
        unknown_chars = (
            (idx, char) for idx, char in enumerate(text) if char not in self.alphabet
        )
        unknown_matches = (
            (idx, (char, 1, self.unknown_score)) for idx, char in unknown_chars
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))

    def _unknown(self, prev_piece: str, char: str) -> int:
        """Return the number of tokens that an unknown character adds."""
        if self.vocabulary.byte_fallback:
            return len(char.encode())
        return int(not prev_piece or prev_piece in self.vocabulary.scores)


class _StablePairs(dict):
    """Caches whether BPE-encoding two concatenated pieces returns them. The first may be empty."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        symbols = [*"".join(pair)]
        get_score = self.scores.get
        no_merge = -math.inf
        merge_scores = [get_score(a + b, no_merge) for a, b in pairwise(symbols)]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            idx = merge_scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(
                    symbols[idx - 1] + symbols[idx], no_merge
                )
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(symbols[idx] + symbols[idx + 1], no_merge)
        is_stable = self[pair] = symbols == [piece for piece in pair if piece]
        return is_stable
