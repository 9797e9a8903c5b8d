"""Corpus operators exposed as ``(spark, data_dir)`` queries over a directory of Parquet tables.

Vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
The SQL constants are equivalent DuckDB queries for the operators that can be expressed in SQL.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
)

from wardsight.llm import byte_bpe, mixing, neighbours, url_filter
from wardsight.llm.quality_classifier import fit_quality_classifier
from wardsight.llm.quality_rules import evaluate_quality
from wardsight.llm.simhash import find_near_duplicate_groups
from wardsight.llm.substring_dedup import find_repeated_passages
from wardsight.llm.token_counts import UnigramVocabulary, count_tokens
from wardsight.llm.toxicity import fit_toxicity_classifier
from wardsight.sources.tables import table_path

LISTED_URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT row_no, place, word,
        passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows),
kept AS (
    SELECT * FROM judged
    QUALIFY bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
        IS NOT TRUE),
joined AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN joined USING (row_no)
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_byte_vocabulary(folder: str | None = None) -> byte_bpe.ByteVocabulary:
    """Load the 50,000-token byte-level BPE vocabulary."""
    return byte_bpe.ByteVocabulary.from_rank_file(
        _get_vocabulary_path(folder, "byte_bpe_50k.tiktoken")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a checksum of the remaining text."""
    deduplicated = find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, applying the static rules before rules mined from the labels.

    The first number in a page's URL path is its document id. A page counts as bad if that
    document is labelled toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id = regexp_extract(url_filter.url_path(), "/([0-9]+)", 1).try_cast("bigint")
    labels_by_doc = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    doc_flags = labels_by_doc.agg(expr("any(quality = 0 OR toxic = 1) AS is_bad"))
    mined_rules = url_filter.mine_rules(
        pages.select("url", doc_id.alias("doc_id")).join(doc_flags, "doc_id")
    )
    static_rules = spark.createDataFrame(pa.Table.from_pylist(list(LISTED_URL_RULES)))
    return url_filter.evaluate_urls(pages, static_rules, mined_rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics, perplexity and the quality verdict for each document."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_with_checksums(docs, load_byte_vocabulary(folder)).drop("token_ids")


def encode_with_checksums(
    docs: DataFrame, vocabulary: byte_bpe.ByteVocabulary
) -> DataFrame:
    """Return each row's ``token_ids``, token count, and checksums of the ids and decoded bytes."""
    return byte_bpe.round_trip(docs, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the labels and predict the probability that each document is high quality."""
    held_out = _assign_fold(4) == 2
    return _classify(
        spark, data_dir, "quality", fit_quality_classifier, held_out, threshold=0.7
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.MixConfig(mixing.cyclic_weights(docs)))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and predict the probability that each document is toxic."""
    held_out = _assign_fold(5) == 0
    return _classify(
        spark, data_dir, "toxic", fit_toxicity_classifier, held_out, threshold=0.5
    )


def token_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each document's unigram and BPE token counts using the 32,000-piece model."""
    path = _get_vocabulary_path(folder, "piece_bpe_32k.model")
    vocabulary = UnigramVocabulary.from_sentencepiece(path)
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, vocabulary, also_merged=True)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter("vec_id % 20 = 0"), k=20)


def _get_vocabulary_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _classify(
    spark: SparkSession,
    data_dir: str,
    label_column: str,
    fit_model: Callable,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_model(
        docs, train_labels.select("doc_id", col(label_column).alias("label"))
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
