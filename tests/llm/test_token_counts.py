"""Tests for token counts against two independent unigram tokenizers."""

from __future__ import annotations

import os
import random
from itertools import product
from pathlib import Path

import pytest
import sentencepiece
from tokenizers.models import Unigram

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, data_dir, query_duckdb
from wardsight.llm import queries
from wardsight.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    aggregate_token_counts,
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def reference_token_counts(rows, vocabulary):
    fallback_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in fallback_pieces), *vocabulary.scores.items()]
    model = Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    return [
        (i, len(model.tokenize(vocabulary.normalize(text or "")))) for i, text in rows
    ]


def counts(spark, rows, vocabulary):
    return count_tokens(documents(spark, rows), vocabulary).drop("n_bytes")


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("within_words", [False, True])
def test_ties_and_unknown_characters(spark, byte_fallback, within_words):
    rng = random.Random(1)
    pieces = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab▁é", repeat=n)
    ]
    pieces = [
        p
        for p in rng.sample(pieces, 150)
        if not within_words or "▁" not in p.lstrip("▁")
    ]
    # Scores are nearly proportional to piece length, so most segmentations tie.
    scores = {
        piece: -len(piece) - rng.choice([0.0, 0.0, 1.0]) for piece in [*pieces, *"ab▁"]
    }
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    rows = [(i, "".join(rng.choices("aaabbb é漢", k=i % 40))) for i in range(1500)]
    assert_rows(
        counts(spark, rows, vocabulary), reference_token_counts(rows, vocabulary)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens(spark):
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0, "b": -9.0}
    assert_rows(counts(spark, [(1, "abc")], UnigramVocabulary(scores)), [(1, 3)])


def test_edge_cases_long_texts_and_duplicate_rows(spark, model_path):
    vocabulary = UnigramVocabulary.from_sentencepiece(model_path)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "x" * 50_000, "  two  spaces "]
        )
    ]
    rows += [(None, "no id"), (3, "twice"), (3, "twice")]
    assert_rows(
        counts(spark, rows, vocabulary), reference_token_counts(rows, vocabulary)
    )


def test_counts_match_sentencepiece_in_unigram_mode(spark, model_path):
    # Later protobuf fields override earlier ones, so this sets trainer_spec.model_type to UNIGRAM.
    unigram_proto = Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    model = sentencepiece.SentencePieceProcessor(model_proto=unigram_proto)
    rows = [(seed, generate_text(seed, 30).replace("\n", " ")) for seed in range(200)]
    expected = [(doc_id, len(model.encode(text))) for doc_id, text in rows]
    assert_rows(
        counts(spark, rows, UnigramVocabulary.from_sentencepiece(model_path)), expected
    )


def test_aggregated_counts_and_empty_input(spark):
    vocabulary = UnigramVocabulary({"▁": -1.0, "▁a": -1.0})
    docs = documents(
        spark, [(1, "a a", "x"), (2, None, "x"), (3, "a", None)], "source string"
    )
    assert_rows(
        aggregate_token_counts(docs, vocabulary, ["source"]),
        [("x", 2, 2), (None, 1, 1)],
    )
    assert counts(spark, [], vocabulary).collect() == []


def test_bpe_counts_match_sentencepiece(spark, model_path):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "e",
        "in",
        "the",
        " ",
        "   ",
        "\n",
        "-",
        "=",
        "1",
        "é",
        "😀",
        "\U00020000",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(char * n for char in " a=" for n in range(70)),
        generate_text(3, 20_000),
    ]
    vocabulary = UnigramVocabulary.from_sentencepiece(model_path)
    actual = count_tokens(
        documents(spark, enumerate(texts)), vocabulary, also_merged=True
    )
    encode = sentencepiece.SentencePieceProcessor(model_file=model_path).encode
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)]
    assert_rows(actual.select("doc_id", "n_merged_tokens"), expected)


def test_query_matches_reference_tokenizers_on_sample_data(spark, model_path):
    folder = data_dir("sf0.001")
    rows = query_duckdb(folder, "documents")[["doc_id", "text"]].values
    unigram_counts = dict(
        reference_token_counts(rows, UnigramVocabulary.from_sentencepiece(model_path))
    )
    encode = sentencepiece.SentencePieceProcessor(model_file=model_path).encode
    expected = [
        (i, len(text.encode()), unigram_counts[i], len(encode(text)))
        for i, text in rows
    ]
    assert_rows(queries.token_counts(spark, folder), expected)
