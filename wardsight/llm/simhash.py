"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Exact duplicates share a fingerprint, so only distinct fingerprints are linked. Each is split into
three segments. If two fingerprints differ in at most two bits, at least one segment matches exactly
and the next differs in at most two bits, so their nearby Golay codewords overlap. An LSH key
therefore combines one exact segment with a codeword index of the next: about 33 bits per key and
16 keys per fingerprint. A self-join on the keys generates candidate pairs, which are then verified.
Oversized buckets use an exact fallback that avoids pairwise comparison.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from wardsight.llm import golay
from wardsight.llm.findings import DOC_KEY_COLUMNS, identity, join_findings
from wardsight.llm.texts import to_list_array, per_text, to_utf8_bytes
from wardsight.operators.components import connected_components
from wardsight.operators.joins import join_lookup
from wardsight.workspace import checkpoint, create_snapshot, write_aside

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SEGMENT_STARTS = np.array([0, 21, 42])
_SEGMENT_BITS = np.array([21, 21, 22])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``group_rows``.

    A group is a connected component, identified by its smallest id (null if all ids are null).
    ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle, and
    long texts are not truncated. Null and empty texts have fingerprint 0. A bit that is set in
    exactly half of the shingle hashes resolves to 0. Duplicate rows are preserved, empty input
    gives empty output, and other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id", "group_rows"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``find_near_duplicate_groups`` group.

    All columns are preserved. Identical rows are also deduplicated.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group_rows > 1"
    )
    doc_status = members.groupBy(*DOC_KEY_COLUMNS).agg(
        expr("any(doc_id <=> leader.doc_id AND text_hash = leader.text_hash) AS leads"),
        expr("count(*) AS copies"),
    )
    duplicates = create_snapshot(
        doc_status.filter("NOT leads OR copies > 1"), tied=count_if("leads")
    )
    flagged = join_findings(docs, duplicates, "left")
    deduplicated = flagged.filter("leads IS NULL")
    if duplicates.measures["tied"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(list(DOC_KEY_COLUMNS))
        )
    return deduplicated.select("doc.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket_size: int = 16
) -> DataFrame:
    """Return ``node, other`` edges connecting distinct fingerprints within ``max_distance`` bits.

    ``max_bucket_size`` is the size of the largest LSH bucket that is compared pairwise. It affects
    performance but not the resulting connected components.
    """
    if not 0 <= max_distance <= golay.TOLERATED_BITS:
        raise ValueError(
            f"the keys tolerate from 0 to {golay.TOLERATED_BITS} differing bits"
        )
    lsh_keys = arrow_udf(_compute_lsh_keys, "array<bigint>")("fingerprint")
    keyed = fingerprints.select(
        col("fingerprint").alias("node"), explode(lsh_keys).alias("key")
    )
    bucket_sizes = create_snapshot(
        keyed.groupBy("key").agg(expr("count(*) AS n_rows")).filter("n_rows > 1")
    )
    members = checkpoint(
        join_lookup(keyed, bucket_sizes, ["key"], key_sizes=bucket_sizes.rows)
    )

    small_buckets = members.filter(col("n_rows") <= max_bucket_size)
    pairs = small_buckets.join(
        small_buckets.selectExpr("key", "node AS other"), "key"
    ).filter("node < other")
    large_bucket_nodes = (
        members.filter(col("n_rows") > max_bucket_size).select("node").distinct()
    )
    candidates = pairs.select("node", "other").unionByName(
        _link_by_one_bit_neighbours(large_bucket_nodes)
    )
    return candidates.filter(
        expr("bit_count(node ^ other)").between(1, max_distance)
    ).distinct()


def _link_by_one_bit_neighbours(nodes: DataFrame) -> DataFrame:
    """Link fingerprints that are within Hamming distance 1 of a common value.

    At most 65 fingerprints are within one bit of a value, and all are within two bits of each
    other, so linking them to a single hub gives the same connectivity as linking every pair. The
    value itself is the preferred hub, which also covers the pairs that are one bit apart.
    """
    bit_masks = "transform(sequence(0, 63), place -> shiftleft(1L, place))"
    neighbours = nodes.selectExpr(
        "node", f"explode(concat(array(0L), {bit_masks})) AS flip"
    )
    hub = expr("min(struct(flip <> 0, node))").over(
        Window.partitionBy(expr("node ^ flip"))
    )
    return neighbours.select("node", hub["node"].alias("other"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint, group size and canonical document (``leader``)."""
    fingerprint = per_text(
        partial(_compute_simhash, shingle_words=shingle_words), "bigint"
    )(to_utf8_bytes())
    hashed_docs = write_aside(
        docs.select(*identity(), fingerprint.alias("fingerprint"))
    )
    doc_key = struct(isnull("doc_id").alias("nameless"), *DOC_KEY_COLUMNS)
    distinct_fingerprints = write_aside(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(doc_key).alias("leader"), count("*").alias("n_rows")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    component_lookup = components.withColumnRenamed("node", "fingerprint")
    duplicates = checkpoint(
        distinct_fingerprints.join(component_lookup, "fingerprint", "left")
        .filter("component IS NOT NULL OR n_rows > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    groups = duplicates.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("n_rows").alias("group_rows")
    )
    membership = join_lookup(
        duplicates.select("fingerprint", "component"), groups, ["component"]
    )
    return join_lookup(
        hashed_docs, membership, ["fingerprint"], "left", duplicates
    ).withColumns(
        {
            "leader": coalesce("leader", doc_key),
            "group_rows": coalesce("group_rows", lit(1)),
        }
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _compute_lsh_keys(fingerprints: pa.Array) -> pa.Array:
    n_segments = len(_SEGMENT_STARTS)
    segments = fingerprints.to_numpy()[:, None] >> _SEGMENT_STARTS & (
        2**_SEGMENT_BITS - 1
    )
    key_prefixes = (segments * n_segments + np.arange(n_segments)).ravel()
    segment_idx, codeword_idx = golay.find_nearby_codewords(
        np.roll(segments, -1, axis=1).ravel()
    )
    key_counts = np.bincount(segment_idx // n_segments, minlength=len(fingerprints))
    return to_list_array(
        key_prefixes[segment_idx] << golay.INDEX_BITS | codeword_idx, key_counts
    )
