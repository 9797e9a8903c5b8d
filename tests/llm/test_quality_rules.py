"""Tests for surface heuristics, Kneser-Ney models and perplexity thresholds."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    assert_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import (
    Stopped,
    assert_rows,
    query_duckdb,
    make_df,
    count_parquet_rows,
)
from wardsight.llm import kneser_ney, quality_rules, queries, word_model
from wardsight.llm.quality_rules import (
    SURFACE_COUNTS,
    filter_by_quality,
    evaluate_quality,
)
from wardsight.llm.texts import unpack_binary_array, split_tokens, to_utf8_bytes
from wardsight.workspace import write_aside


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney trigram model, computed without backoff tables."""

    def __init__(self, texts, alphabet):
        self.alphabet = alphabet
        self.counts = {
            3: Counter(gram for text in texts for gram in self.trigrams(text))
        }
        for length in (2, 1):
            self.counts[length] = Counter(gram[1:] for gram in self.counts[length + 1])
        self.discounts = {
            length: self.estimate(counts) for length, counts in self.counts.items()
        }

    def trigrams(self, text):
        tokens = re.findall(rb"[,.]|[^\s,.]+", text.encode())
        symbols = ["<s>", "<s>", *map(self.symbol, tokens), "</s>"]
        return list(zip(symbols, symbols[1:], symbols[2:]))

    def symbol(self, token):
        if token in self.alphabet.words:
            return token
        has_known_suffix = token[-2:] in self.alphabet.endings
        return has_known_suffix, (
            min(len(token), 16)
            if has_known_suffix
            else (257 * token[-1] + token[-2:][0]) % 509
        )

    @staticmethod
    def estimate(counts):
        n = Counter(counts.values())
        if n[1] and n[2] and n[3]:
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1.0, 1.5]

    def probability(self, gram):
        if not gram:
            return 1 / self.alphabet.n_outcomes
        counts = self.counts[len(gram)]
        discounts = self.discounts[len(gram)]
        successor_counts = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not successor_counts:
            return self.probability(gram[1:])
        backoff_mass = sum(discounts[min(n, 3)] for n in successor_counts)
        discounted_count = counts[gram] - discounts[min(counts[gram], 3)]
        return (discounted_count + backoff_mass * self.probability(gram[1:])) / sum(
            successor_counts
        )

    def entropy(self, text):
        grams = self.trigrams(text)
        return -sum(math.log(self.probability(gram)) for gram in grams) / len(grams)


class ReferenceWordModel(ReferenceKneserNeyModel):
    """Kneser-Ney model over the given word n-grams that backs off to pooled word counts."""

    def __init__(self, grams, order, pooled_counts):
        self.pooled = pooled_counts
        self.counts = {order: Counter(grams)}
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(gram[1:] for gram in self.counts[length + 1])
        self.discounts = {
            length: self.estimate(counts) for length, counts in self.counts.items()
        }

    def probability(self, gram):
        if not gram:
            return self.share
        pseudocount = 1 / word_model.POSSIBLE_WORDS
        self.share = (self.pooled[gram[-1]] + pseudocount) / (self.pooled.total() + 1)
        return super().probability(gram)


@pytest.mark.parametrize("order", [1, 3])
def test_word_entropy_matches_reference_model(spark, monkeypatch, order):
    def get_ngrams_with_folds(text):
        tokens, n_tokens = split_tokens(pa.array([text or ""]), with_marks=True)
        symbols = [*["<s>"] * (order - 1), *tokens.to_pylist(), "</s>"]
        folds = kneser_ney.assign_folds(*unpack_binary_array(tokens), n_tokens, order)
        return list(zip(zip(*(symbols[start:] for start in range(order))), folds))

    def get_out_of_fold_ngrams(fold, texts):
        return [
            gram
            for text in texts
            for gram, gram_fold in get_ngrams_with_folds(text)
            if gram_fold != fold
        ]

    large_corpus = [
        *(generate_text(seed % 30, 60) for seed in range(36)),
        "ka " * 700,
        *EDGE_CASE_TEXTS,
    ]
    corpora = {-7: large_corpus, 0: ["ka lo ka"], 1: [""]}
    expected = []
    pooled_counts = [
        Counter(g[-1] for g in get_out_of_fold_ngrams(fold, sum(corpora.values(), [])))
        for fold in (0, 1)
    ]
    for model_id, texts in corpora.items():
        fold_models = [
            ReferenceWordModel(
                get_out_of_fold_ngrams(fold, texts), order, pooled_counts[fold]
            )
            for fold in (0, 1)
        ]
        for text in texts:
            log_probs = [
                math.log(fold_models[fold].probability(gram))
                for gram, fold in get_ngrams_with_folds(text)
            ]
            expected.append((model_id, text, -sum(log_probs) / len(log_probs)))

    monkeypatch.setattr(word_model, "_SHARD_SYMBOLS", 500)
    df = make_df(
        spark, [row[:2] for row in expected], "model bigint, raw string"
    ).repartition(3)
    actual = word_model.with_word_entropy(
        df.withColumn("text", to_utf8_bytes("raw")), order
    )
    assert_rows(actual, expected, tolerance=1e-9)


@pytest.mark.parametrize("order", [2, 4])
def test_word_entropy_is_independent_of_wave_and_shard_sizes(spark, monkeypatch, order):
    raw_texts = [
        *(generate_text(seed % 30, 60) for seed in range(40)),
        "ka lo " * 300,
        *EDGE_CASE_TEXTS,
    ]
    df = make_df(spark, enumerate(raw_texts), "id int, text string").repartition(3)
    texts = df.select(
        "id", expr("bigint(id % 4 DIV 3) AS model"), to_utf8_bytes().alias("text")
    )
    expected = word_model.with_word_entropy(texts, order).collect()

    common_words = word_model._common_words
    monkeypatch.setattr(
        word_model, "_common_words", lambda blocks: common_words(blocks)[3:40]
    )
    monkeypatch.setattr(word_model, "_SHARD_SYMBOLS", 200)
    monkeypatch.setattr(word_model, "_WAVE_SHARDS", 8)
    assert_rows(word_model.with_word_entropy(texts, order), expected)


def test_hot_contexts_are_distributed_across_shards():
    batch = pa.record_batch({"model": [7], "text": [b"ka " * 1000]})
    (block,) = word_model._encode_block(batch, order=3, share=0.1).to_pylist()
    hot_contexts = np.unique(block["contexts"]).view(np.uint64)
    layout = word_model._ShardLayout(3, 1, np.empty(0, np.uint64), hot_contexts)
    shard_sizes = Counter()
    for block_id in range(100):
        (sharded_batch,) = layout.deal(
            block | {"block": block_id, "wave_shards": 20}, wave=0
        )
        for row in sharded_batch.to_pylist():
            shard_sizes[row["shard"]] += word_model._unpack(row["marks"]).size
    assert (
        shard_sizes.total() == 100 * 1001
        and max(shard_sizes.values()) < 0.15 * shard_sizes.total()
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_counting_batch_has_same_counts_as_scoring_batch_in_fewer_bytes(order):
    raw_texts = [
        *(generate_text(seed % 90) for seed in range(100)),
        "ka lo " * 300,
        *EDGE_CASE_TEXTS,
    ]
    batch = pa.record_batch(
        {"model": [7] * len(raw_texts), "text": [(t or "").encode() for t in raw_texts]}
    )
    tokens = split_tokens(batch["text"], with_marks=True)[0]
    common_words = pd.Index(word_model._hash_words(tokens.unique())[:-20])
    (block,) = word_model._encode_block(batch, order, 0.1, common_words).to_pylist()
    contexts, context_counts = np.unique(
        np.array(block["contexts"], np.int64), return_counts=True
    )
    layout = word_model._ShardLayout(
        order, 1, common_words, contexts[context_counts > 9].view(np.uint64)
    )
    block |= {"block": 0, "wave_shards": 3}
    (scoring_batch,), (counting_batch,) = (
        layout.deal(block, 0, by_text) for by_text in (True, False)
    )

    def count_per_shard(sharded_batch):
        shards = (
            word_model._NgramShard(pa.table(sharded_batch.slice(i, 1)))
            for i in range(len(sharded_batch))
        )
        return [list(shard.tallies(n_bins=2)) for shard in shards]

    assert count_per_shard(counting_batch) == count_per_shard(scoring_batch)
    assert not any(counting_batch["texts"].to_pylist())
    assert counting_batch["grams"].nbytes < scoring_batch["grams"].nbytes


def test_ngram_texts_column_is_shuffled_only_once(spark, monkeypatch):
    def spy_map_in_arrow(input_df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                shuffled_rows.add(len(batch))
                rows_with_texts.add(sum(map(bool, batch["texts"].to_pylist())))
                yield batch

        return map_in_arrow(
            input_df,
            count_output_rows if schema == word_model._NGRAMS_SCHEMA else func,
            schema,
        )

    df = make_df(
        spark,
        [(0, generate_text(0)), (0, generate_text(0)), (1, None)],
        "model bigint, text string",
    )
    shuffled_rows, rows_with_texts = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    assert (
        word_model.with_word_entropy(
            df.withColumn("text", to_utf8_bytes()), order=3
        ).count()
        == 3
    )
    assert shuffled_rows.value == 2 * rows_with_texts.value > 0


def test_word_model_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = {path.parent for path in checkpoint_dir.rglob("*.parquet")}
    df = make_df(
        spark,
        [(0, generate_text(seed)) for seed in range(20)],
        "model bigint, text string",
    )
    result = word_model.with_word_entropy(
        df.withColumn("text", to_utf8_bytes()), order=3
    )
    new_tables = {
        path.parent for path in checkpoint_dir.rglob("*.parquet")
    } - existing_tables
    assert [count_parquet_rows(table) for table in new_tables] == [20]
    assert result.sparkSession is spark and result.count() == 20


def test_entropy_matches_reference_model(spark, either_limits):
    def make_texts_df(rows):
        df = make_df(spark, rows, "name string, raw string").repartition(3)
        return df.withColumns(
            {"model": xxhash64("name"), "text": col("raw").cast("binary")}
        )

    corpora = {
        "large": [generate_text(seed, 60) for seed in range(40)],
        "tiny": ["ka lo ka"],
        "none": [],
    }
    training_df = make_texts_df(
        (name, text) for name, texts in corpora.items() for text in texts
    )
    alphabet = kneser_ney.build_alphabet(training_df, size=8, order=3)
    assert {b"ka", b"lo", b".", b","} < set(alphabet.words)

    eval_rows = [
        (name, text)
        for name in corpora
        for text in [generate_text(0, 60), generate_text(99), "", "x", "x"]
    ]
    actual = kneser_ney.with_entropy(
        make_texts_df(eval_rows), kneser_ney.fit_models(training_df, alphabet)
    )
    models = {
        name: ReferenceKneserNeyModel(texts, alphabet)
        for name, texts in corpora.items()
    }
    expected = [(name, text, models[name].entropy(text)) for name, text in eval_rows]
    assert_rows(actual.drop("model"), expected, tolerance=1e-5)


def test_blockwise_scoring_matches_broadcast_scoring(spark, monkeypatch):
    raw_texts = [
        *(generate_text(seed) for seed in range(20)),
        *EDGE_CASE_TEXTS,
        *["ka lo " * 150_000] * 4,
    ]
    df = make_df(
        spark,
        [(i or None, text) for i, text in enumerate(raw_texts)],
        "id int, text string",
    )
    texts = df.repartition(3).select(
        "id", lit(7 << 40).alias("model"), to_utf8_bytes().alias("text")
    )
    alphabet = kneser_ney.Alphabet((b"ka", b"lo"), (b"ka",), order=3, in_halves=True)
    models = kneser_ney.fit_models(texts, alphabet)
    expected = kneser_ney.with_entropy(texts, models).collect()

    monkeypatch.setattr(kneser_ney, "max_broadcast_bytes", lambda spark: 0)
    monkeypatch.setattr(kneser_ney, "_BLOCK_SLICES", 1)
    assert_rows(kneser_ney.with_entropy(texts, models), expected)
    assert kneser_ney.with_entropy(texts.where("id < 0"), models).count() == 0


def test_vocabulary_grows_with_corpus_size(spark):
    def get_vocabulary(n_texts):
        text = lit(" ".join(WORDS[:1000])).cast("binary").alias("text")
        texts = spark.range(n_texts).select(xxhash64(lit("any")).alias("model"), text)
        return kneser_ney.build_alphabet(texts, size=8, order=3).words

    assert [len(get_vocabulary(n_texts)) for n_texts in (1, 16, 128)] == [8, 10, 20]


@pytest.mark.parametrize("order", range(1, 6))
def test_ngram_keys_do_not_overflow_for_large_corpus(order):
    n_words = kneser_ney.max_vocabulary_size(10**15, order)
    assert 500 < n_words < 40_000
    assert order * kneser_ney.Alphabet((b"",) * n_words, (), order).bits <= 62


def test_surface_counts_and_thresholds(spark):
    distinct_words = WORDS[:100]
    cases = [
        (None, (0, 0, 0, 0, 0), True),
        ("", (0, 0, 0, 0, 0), True),
        ("é\xa0漢 😀\x0b#*$%&|<>@", (3, 13, 8, 0, 0), True),
        ("a\n \n \na\na\r\n\n\na", (4, 4, 0, 2, 4), True),
        ("a b c x a b\nc y a b", (10, 10, 0, 0, 6), True),
        (" ".join("x" * n for n in range(1, 50)), (49, 1225, 0, 0, 0), True),
        (" ".join("x" * n for n in range(1, 51)), (50, 1275, 0, 0, 0), False),
        ("long " * 100_000, (100_000, 400_000, 0, 0, 100_000), True),
    ]
    for n_unrepeated, should_fail in [(50, False), (49, True)]:
        text = " ".join([*distinct_words[: 25 + n_unrepeated], *distinct_words[:25]])
        cases.append(
            (
                text,
                (50 + n_unrepeated, len(text.replace(" ", "")), 0, 0, 50),
                should_fail,
            )
        )
    ids = [*range(len(cases)), 2, 2]
    docs = documents(
        spark, [(i or None, cases[i][0], f"lang{i % 3}") for i in ids], "lang string"
    )
    actual = evaluate_quality(docs).select(
        "doc_id", *SURFACE_COUNTS, "base_failed", "kept"
    )
    assert_rows(
        actual, [(i or None, *cases[i][1], cases[i][2], not cases[i][2]) for i in ids]
    )


def test_thresholds_are_per_language_and_duplicates_are_not_penalized(spark):
    def generate_menu_text(seed):
        return " | ".join(f"{word}###" for word in words(seed, 60))

    valid_rows = [(i, generate_text(i), None) for i in range(150)]
    valid_rows += [
        (i, f"{generate_text(1000)} {WORDS[i]}", None) for i in range(200, 280)
    ]
    valid_rows += [(i, generate_menu_text(i), "menus") for i in range(300, 340)] + [
        (None, generate_text(2000), None)
    ] * 2
    invalid_rows = [(0, generate_menu_text(1), None), (1, generate_text(1), "menus")]
    invalid_rows += [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS, 500)]
    docs = documents(spark, valid_rows + invalid_rows, "lang string")
    assert_rows(
        (row[:3] for row in assert_columns_preserved(filter_by_quality(docs), docs)),
        valid_rows,
    )


def test_gibberish_exceeds_max_perplexity(spark, sample_dir):
    gibberish = "".join(
        random.Random(1).choices(string.printable[:95] + " " * 9, k=900)
    )
    gibberish_df = make_df(
        spark, [(-1, gibberish, "en")], "doc_id bigint, text string, lang string"
    )
    docs = queries.read_corpus_table(spark, sample_dir, "documents").select(
        gibberish_df.columns
    )
    row = evaluate_quality(docs.union(gibberish_df)).where("doc_id = -1").first()
    assert row.perplexity > row.max_perplexity and not row.base_failed and not row.kept


def test_scrambled_words_exceed_max_word_perplexity(spark):
    # Corrupt one synthetic text by scrambling its words, preserving length, prefix and suffix.
    rng = random.Random(0)
    vocabulary = ["".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(1000)]
    texts = [rng.choices(vocabulary, k=120) for _ in range(100)]
    texts.append([word[0] + word[-3:0:-1] + word[-2:] for word in texts[0]])
    rows = [(i, " ".join(tokens), "xx") for i, tokens in enumerate(texts)]
    (row,) = (
        evaluate_quality(documents(spark, rows, "lang string"))
        .where("NOT kept")
        .collect()
    )
    assert (
        row.doc_id == 100 and row.min_perplexity < row.perplexity < row.max_perplexity
    )
    assert row.word_perplexity > row.max_word_perplexity


def test_rare_languages_are_evaluated_against_pooled_languages(spark):
    # Synthetic boilerplate and a misspelled language code.
    menu_text = " | ".join(f"{word}###" for word in words(1, 60))
    valid_rows = [(i, generate_text(i), "xx") for i in range(60)] + [
        (60, generate_text(60), "xz"),
        (61, generate_text(61), None),
    ]
    docs = documents(
        spark,
        [*valid_rows, (62, menu_text, "xz"), (None, menu_text, None)],
        "lang string",
    )
    assert_rows(
        (row[:3] for row in assert_columns_preserved(filter_by_quality(docs), docs)),
        valid_rows,
    )


def test_word_model_intermediates_are_removed_before_form_models_are_stored(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = {path.parent for path in checkpoint_dir.rglob("*.parquet")}
    docs = documents(
        spark, [(seed, generate_text(seed), "xx") for seed in range(12)], "lang string"
    )
    with patch.object(
        quality_rules, "_form_models", side_effect=Stopped
    ), pytest.raises(Stopped):
        evaluate_quality(docs)
    new_tables = {
        path.parent for path in checkpoint_dir.rglob("*.parquet")
    } - existing_tables
    assert {count_parquet_rows(table) for table in new_tables} == {12}


def test_empty_input(spark):
    assert filter_by_quality(documents(spark, [], "lang string")).count() == 0


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).toPandas()
    labelled = verdicts.merge(query_duckdb(sample_dir, "labels"))
    pass_rate = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1


def test_input_is_scanned_only_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_input_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [(seed, generate_text(seed), "xx") for seed in range(12)]
    docs = make_df(spark, rows, "doc_id bigint, text string, lang string")
    assert (
        len(evaluate_quality(docs.mapInArrow(count_input_rows, docs.schema)).collect())
        == 12
    )
    assert rows_read.value == 2 * 12


def test_reencoding_stored_blocks_matches_direct_encoding(spark):
    def decompress_rows(encoded_texts):
        slices = kneser_ney._decompress_block(encoded_texts.slices.rows.toArrow())
        return {row["id"]: row for batch in slices for row in batch.to_pylist()}

    raw_texts = [
        *(generate_text(seed) for seed in range(20)),
        *EDGE_CASE_TEXTS,
        "ka " * 254,
        "",
    ]
    df = make_df(spark, enumerate(raw_texts), "id int, text string").repartition(3)
    texts = df.select(
        "id", expr("bigint(greatest(id, 24)) AS model"), to_utf8_bytes().alias("text")
    )
    alphabet = kneser_ney.Alphabet((b"ka", b"lo"), (b"ka",), order=3, in_halves=True)
    vocabulary = word_model.build_vocabulary(kneser_ney.count_tokens(texts))
    blocks = word_model.tokenize_and_store_blocks(
        texts, 3, vocabulary, write_aside, alphabet
    )
    actual = decompress_rows(word_model.to_spelled_texts(blocks, alphabet, write_aside))
    assert len(actual) == len(raw_texts) and actual == decompress_rows(
        kneser_ney.encode_texts(texts, alphabet)
    )


def test_vectorized_surface_counts_match_per_text_reference():
    def compute_reference_counts(text):
        tokens = text.encode().split()
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        repeat_starts = [
            start
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
        ]
        return (
            len(tokens),
            len(b"".join(tokens).decode()),
            sum(character in "#*$%&|<>" for character in text),
            len(lines) - len(set(lines)),
            len({start + offset for start in repeat_starts for offset in range(3)}),
        )

    # Synthetic words, some of which differ only in their middle character.
    rng, fragments = random.Random(0), ["axb ", "ayb ", "azb\n", "é", "#", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    actual = quality_rules._compute_surface_counts(
        pa.array(texts).cast(pa.binary())[1:]
    )
    assert list(zip(*actual.values())) == list(map(compute_reference_counts, texts[1:]))
