"""Tests for byte-level BPE, using tiktoken as a reference and checking lossless round trips."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, query_duckdb
from wardsight.llm import byte_bpe, queries

# Synthetic chunk-boundary edge cases: contractions, whitespace runs and multi-byte characters.
TEXT_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "r",
    "e",
    "l",
    " ",
    "  ",
    "\n",
    "a",
    "1",
    "!",
    "é",
    "😀",
    "࢏",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(spark, rows, vocabulary, expected_ids, **chunk_options):
    encoded_df = byte_bpe.encode(documents(spark, rows), vocabulary, **chunk_options)
    decoded_df = encoded_df.withColumn(
        "decoded", byte_bpe.decode("token_ids", vocabulary)
    )
    assert_rows(
        decoded_df,
        [(i, expected_ids(text or ""), (text or "").encode()) for i, text in rows],
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(2**15, 256), (16, 8), (5, 1), (1, 0)]
)
def test_token_ids_are_independent_of_chunking(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        "<|endoftext|>",
        "a" * 99,
        f"x{' ' * 70}y{'0' * 70} ",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, texts[2]),
    ]
    chunk_options = {"chunk_chars": chunk_chars, "overlap": overlap}
    assert_round_trip(spark, rows, vocabulary, expected_ids, **chunk_options)


def test_round_trips_very_long_texts_and_pretokens(spark, vocabulary, expected_ids):
    texts = [
        generate_text(2, 40_000),
        "ab" * 60_000,
        "a😀" * 40_000,
        " " * 70_000 + "x",
    ]
    assert_round_trip(spark, list(enumerate(texts)), vocabulary, expected_ids)


def test_matches_tiktoken_across_all_unicode_planes(spark, vocabulary, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[part::30])
        for part in range(30)
    ]
    assert_round_trip(spark, list(enumerate(texts)), vocabulary, expected_ids)


def test_decode_returns_raw_bytes(spark, vocabulary, expected_ids):
    partial_ids = expected_ids("😀")[:1]
    ids_df = spark.range(2).select(when(col("id") == 0, lit(partial_ids)).alias("ids"))
    assert_rows(
        ids_df.select(byte_bpe.decode("ids", vocabulary)),
        [("😀".encode()[:3],), (b"",)],
    )


def test_invalid_bytes_are_replaced(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")
    assert byte_bpe.round_trip(docs, vocabulary).first().decoded == b"a\xef\xbf\xbd"


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir, expected_ids):
    def compute_count_and_checksums(text):
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    rows = query_duckdb(sample_dir, "documents")[["doc_id", "text"]].values
    expected = [(doc_id, *compute_count_and_checksums(text)) for doc_id, text in rows]
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected)
