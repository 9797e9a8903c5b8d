"""Helpers for building small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = ("ka", "lo", "mi", "nu", "pé", "ras", "to", "vin", "sch", "a", "ü", "el")
WORDS = ["".join(parts) for n in range(1, 5) for parts in product(SYLLABLES, repeat=n)]
_ZIPF_WEIGHTS = [1 / (rank + 2) for rank in range(len(WORDS))]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc text_hash n_words n_removed pages remainder fingerprint leads copies key size target "
    "score kept model entropy tokens verdict host rank shard start _salt odd.name"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\x00",
    "no\xa0break\x1cor\x85other space",
    "😀 漢字 É",
)


def words(seed: int, n_words: int) -> list[str]:
    """Sample words from a Zipf distribution to approximate natural-language frequencies."""
    return random.Random(seed).choices(WORDS, _ZIPF_WEIGHTS, k=n_words)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate text from Zipf-distributed words with random punctuation and line breaks."""
    separators = random.Random(seed).choices(
        [" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=2 * n_words
    )
    return "".join(
        word + sep for word, sep in zip(words(seed, n_words), separators[n_words:])
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id, text``, extra and conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_conflicting_columns(make_df(spark, rows, schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and leave unchanged."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that the schema and conflicting columns are unchanged, and return the result rows."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows
