"""Helpers for joining per-document findings back to the source rows.

Corpus-wide steps run on narrow tables keyed by document id and text hash. This key tolerates null
or duplicate ids and is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, xxhash64

from wardsight.operators.joins import join_lookup
from wardsight.workspace import Snapshot

DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def identity() -> list[Column]:
    """Return the expressions that compute a document's ``DOC_KEY_COLUMNS``."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns without letting filter pushdown evaluate it twice."""
    return inline(array(struct))


def join_findings(
    docs: DataFrame,
    findings: DataFrame | Snapshot,
    how: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join documents to findings, nesting document columns in ``doc`` to avoid name collisions."""
    keyed_docs = docs.select(F.struct("*").alias("doc"), *identity(), *extra_keys)
    return join_lookup(keyed_docs, findings, [*DOC_KEY_COLUMNS, *extra_keys], how)
