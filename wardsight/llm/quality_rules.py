"""Filter out documents that are too short, too repetitive, or atypical for their language.

In addition to passing the surface rules, a document must have a perplexity within its language's
band. Menus, lists and runs of symbols are highly predictable and fall below the band; gibberish
falls above it. This perplexity is computed over frequent words and word classes, so it measures
structure. A second, word-level perplexity uses the full vocabulary and flags scrambled, misspelt or
foreign words. It has no lower bound: at the word level, menus are as hard to predict as prose, and
prose with many near-duplicates is as predictable as junk.

The models and bands are fitted on the whole corpus. No passage is scored with counts that include
it or its duplicates, so good text is not rejected for being frequently duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, xxhash64

from wardsight.llm.findings import DOC_KEY_COLUMNS, identity, join_findings
from wardsight.llm.kneser_ney import (
    LanguageModels,
    EncodedTexts,
    build_alphabet_from_counts,
    build_alphabet,
    count_tokens,
    fit_models,
    encode_texts,
    with_entropy,
)
from wardsight.llm.texts import (
    distinct,
    lengths_to_offsets,
    unpack_binary_array,
    split_words,
    translate_bytes,
    to_utf8_bytes,
)
from wardsight.llm.word_model import (
    build_vocabulary,
    to_spelled_texts,
    tokenize_and_store_blocks,
    compute_word_entropies,
)
from wardsight.operators.joins import join_lookup
from wardsight.operators.ranking import exact_quantiles
from wardsight.workspace import scratch_tables, create_snapshot, write_aside

SURFACE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Entropies are tightly clustered, so finding their median needs fine-grained buckets.
_BUCKET_RESOLUTION = 1024
_OUTLINE_BASE = 2**21 + 17
_IS_SYMBOL_BYTE = np.isin(np.arange(256), list(b"#*$%&|<>"))
# UTF-8 continuation bytes.
_IS_CONTINUATION_BYTE = np.arange(256) >> 6 == 2


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and language model hyperparameters.

    A language's band ranges from its median perplexity raised to ``lower_power`` to the same median
    raised to ``upper_power``. The maximum word perplexity is its own median raised to
    ``word_power``. The structure model's vocabulary starts at ``min_vocabulary`` words and grows
    with the corpus; the word model uses the full vocabulary.

    A language with fewer than ``min_documents`` texts containing words is too small to model. Its
    texts fall back to a structure model pooled over all languages and skip the word-level check, as
    all their words may be out of vocabulary. No band applies only if the whole corpus is that small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    lower_power: float = 0.65
    upper_power: float = 2.0
    min_documents: int = 10
    order: int = 3
    min_vocabulary: int = 128
    word_power: float = 1.7


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``SURFACE_COUNTS``, ``base_failed``, ``kept`` and perplexities per row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts the words covered by repeated trigrams. Long texts are not truncated. Null and empty
    texts have no words and fail. A null ``lang`` is treated as its own language. Perplexity bounds
    are inclusive. Duplicate rows are all counted and returned, empty input gives empty output, and
    other columns are ignored.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_id",
        *SURFACE_COUNTS,
        "base_failed",
        "kept",
        exp("entropy").alias("perplexity"),
        exp("low").alias("min_perplexity"),
        exp("high").alias("max_perplexity"),
        exp("word_entropy").alias("word_perplexity"),
        exp("word_high").alias("max_word_perplexity"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns."""
    rejected = (
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .select(*DOC_KEY_COLUMNS, "lang")
        .distinct()
    )
    return join_findings(docs, rejected, "anti", ["lang"]).select("doc.*")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    model_id = xxhash64("lang").alias("model")
    texts = docs.select(*identity(), "lang", model_id, to_utf8_bytes().alias("text"))
    scored = _compute_text_metrics(texts, rules)

    thresholds = _compute_entropy_thresholds(
        scored, "entropy", rules, low=rules.lower_power, high=rules.upper_power
    )
    word_thresholds = _compute_entropy_thresholds(
        scored, "word_entropy", rules, word_high=rules.word_power
    )
    with_thresholds = join_lookup(
        join_lookup(scored, thresholds, ["lang"], "left"),
        word_thresholds,
        ["lang"],
        "left",
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    with_thresholds = with_thresholds.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )
    if not with_thresholds.filter("low IS NULL AND NOT base_failed").isEmpty():
        with_thresholds = _with_pooled_band(with_thresholds, texts, rules)
    in_range = "entropy BETWEEN low AND high AND word_entropy <= word_high"
    return with_thresholds.withColumn(
        "kept", expr(f"NOT base_failed AND nvl({in_range}, true)")
    )


def _compute_text_metrics(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace ``model, text`` with the ``SURFACE_COUNTS``, ``entropy`` and ``word_entropy``.

    Both models read the same stored tokens. Each scratch table is dropped after its last use.
    """
    spark = texts.sparkSession
    keys = [*DOC_KEY_COLUMNS, "lang"]
    with scratch_tables(spark) as store:
        counts = count_tokens(texts, store)
        alphabet = build_alphabet_from_counts(
            counts, rules.min_vocabulary, rules.order, in_halves=True
        )
        vocabulary = build_vocabulary(counts)
    with scratch_tables(spark) as store:
        # The word model needs the most temporary disk space, so run it before storing more data.
        with scratch_tables(spark) as store_words:
            blocks = tokenize_and_store_blocks(
                texts,
                rules.order,
                vocabulary,
                store_words,
                alphabet,
                _compute_surface_counts,
            )
            grouped_by_doc = compute_word_entropies(blocks, spark).groupBy(*keys)
            encoded = to_spelled_texts(blocks, alphabet, store)
        scored = write_aside(
            with_entropy(encoded, _form_models(encoded)).drop("model"), spark
        )
    word_entropies = create_snapshot(
        grouped_by_doc.agg(F.max("word_entropy").alias("word_entropy")), write_aside
    )
    return write_aside(join_lookup(scored, word_entropies, keys))


def _form_models(encoded: EncodedTexts) -> LanguageModels:
    return fit_models(encoded, encoded.alphabet)


def _with_pooled_band(
    with_thresholds: DataFrame, texts: DataFrame, rules: QualityRules
) -> DataFrame:
    """For rows without a band, use the entropy and band from a model pooled over all texts."""
    texts = texts.withColumns({"lang": lit("all"), "model": xxhash64(lit("all"))})
    alphabet = build_alphabet(texts, rules.min_vocabulary, rules.order, in_halves=True)
    with scratch_tables(texts.sparkSession) as store:
        encoded = encode_texts(texts, alphabet, store)
        scored = write_aside(
            with_entropy(encoded, _form_models(encoded)), texts.sparkSession
        )
    with_word_counts = join_lookup(
        scored,
        with_thresholds.select(*DOC_KEY_COLUMNS, "n_words").distinct(),
        DOC_KEY_COLUMNS,
    )
    thresholds = _compute_entropy_thresholds(
        with_word_counts,
        "entropy",
        rules,
        low=rules.lower_power,
        high=rules.upper_power,
    )
    fallback_rows = with_thresholds.filter("low IS NULL")
    pooled_cols = ("entropy", "low", "high")
    grouped_by_doc = join_lookup(scored, thresholds, ["lang"], "left").groupBy(
        *DOC_KEY_COLUMNS
    )
    pooled = grouped_by_doc.agg(*(F.max(name).alias(name) for name in pooled_cols))
    fallback_rows = join_lookup(
        fallback_rows.drop(*pooled_cols), pooled, DOC_KEY_COLUMNS
    )
    return with_thresholds.filter("low IS NOT NULL").unionByName(fallback_rows)


def _compute_entropy_thresholds(
    scored: DataFrame, entropy_col: str, rules: QualityRules, **powers: float
) -> DataFrame:
    """Return the named multiples of the median entropy for each ``lang`` with enough texts."""
    nonempty = scored.filter("n_words > 0")
    medians = exact_quantiles(
        nonempty, ["lang"], entropy_col, {"median": 0.5}, _BUCKET_RESOLUTION
    )
    return medians.filter(col("n_rows") >= rules.min_documents).select(
        "lang", *((col("median") * power).alias(name) for name, power in powers.items())
    )


def _compute_surface_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack_binary_array(texts)
    words, n_words = split_words(texts)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(translate_bytes(data, byte_mask)), offsets)
        )

    word_bytes = np.diff(unpack_binary_array(words)[1][lengths_to_offsets(n_words)])
    counts = [
        n_words,
        word_bytes - count_bytes(_IS_CONTINUATION_BYTE),
        count_bytes(_IS_SYMBOL_BYTE),
        np.fromiter(map(_count_duplicate_lines, texts.to_pylist()), np.int64),
        _count_repeated_words(words, n_words),
    ]
    return dict(zip(SURFACE_COUNTS, counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by trigrams repeated within that text."""
    data, offsets = unpack_binary_array(words)
    text_indices = np.repeat(np.arange(len(n_words)), n_words)
    # A cheap word fingerprint (length, first and last byte) rules out most trigrams as unique.
    fingerprints = np.diff(offsets).astype(np.int64) << 8 | data.take(offsets[:-1])
    fingerprints = fingerprints << 8 | data.take(offsets[1:] - 1)
    keys = text_indices[:-2]
    for shifted in (fingerprints[:-2], fingerprints[1:-1], fingerprints[2:]):
        keys = keys * _OUTLINE_BASE + shifted
    starts = _find_duplicate_keys(keys)[0]
    starts = starts[text_indices[starts] == text_indices[starts + 2]]

    group_ids = text_indices[starts]
    for position in range(3):
        encoded = words.take(starts + position).dictionary_encode()
        duplicate_indices, group_ids = _find_duplicate_keys(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        starts = starts[duplicate_indices]
    covered = np.zeros(len(text_indices), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[covered], minlength=len(n_words))


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys that occur more than once, and group ids shared by equal keys."""
    group_ids = distinct(keys)[0]
    indices = np.flatnonzero((np.bincount(group_ids) > 1).take(group_ids))
    return indices, group_ids[indices]
