"""Preprocess raw documents into a tokenized training mix.

    python corpus_pipeline.py TABLES OUTPUT

Reads ``TABLES/documents.parquet`` and writes one row of token ids per document in the mix. Each
stage takes ``(spark, docs, sf_dir)``, and its output is materialized as Parquet for the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardsight.llm import mixing, quality_rules, simhash, substring_dedup
from wardsight.llm.queries import (
    load_byte_vocabulary,
    encode_with_checksums,
    read_corpus_table,
)
from wardsight.session import get_session
from wardsight.workspace import write_aside


def reject_poor_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out null, empty, short and repetitive documents, and perplexity outliers."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a lower-id document; update ``n_chars``."""
    deduped_df = substring_dedup.remove_repeated_passages(docs, window=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with cyclic source weights 1, 2, 3, 1, ... (null counts as a source)."""
    return mixing.mix_sources(docs, mixing.MixConfig(mixing.cyclic_weights(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and add checksums for verification. Null text yields no token ids."""
    return encode_with_checksums(docs, load_byte_vocabulary())


STAGES = [
    ("quality_rules", reject_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input yields an empty DataFrame."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_aside(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare documents for training.")
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
