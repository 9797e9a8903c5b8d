"""A count-min sketch for finding candidate duplicates among 64-bit hashes.

The width of the sketch (Cormode and Muthukrishnan, 2005) scales with the input, so it is stored as
a table of blocks, each with four rows of 64 counters. A hash maps to one block and to one counter
in each of its rows. The minimum of the four is the estimated count, which never undercounts, except
that counters saturate at two because that is enough to detect duplicates.

Each partition emits only the counters it incremented, and these are summed per shard. This limits
skew: a hash present in every row costs no more than one that appears twice per partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import getbit, shiftright, shiftrightunsigned

from wardsight.llm.texts import to_list_array
from wardsight.operators.joins import join_lookup
from wardsight.workspace import Snapshot, create_snapshot

_DEPTH = 4
_COUNTER_INDEX_BITS = 6
_COUNTERS_PER_ROW = 2**_COUNTER_INDEX_BITS
_PACKED_INDEX_BITS = _DEPTH * _COUNTER_INDEX_BITS
_BLOCKS_PER_SHARD = 2**12
_MASK_COLUMNS = [f"mask_{row}" for row in range(_DEPTH)]


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch stored as one bitmask per ``block`` and row, marking counters that reached two.

    Blocks where no hash can have an estimated count of two are omitted.
    """

    blocks: Snapshot
    n_blocks: int

    def maybe_repeated(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose hash in ``column`` has an estimated count of at least two."""
        block_id = shiftrightunsigned(column, _PACKED_INDEX_BITS) % self.n_blocks
        candidates = join_lookup(
            df.withColumn("block", block_id), self.blocks, ["block"]
        )
        for row, mask_column in enumerate(_MASK_COLUMNS):
            counter_index = shiftright(column, row * _COUNTER_INDEX_BITS).bitwiseAND(
                _COUNTERS_PER_ROW - 1
            )
            candidates = candidates.filter(
                getbit(mask_column, counter_index.cast("int")) == 1
            )
        return candidates.drop("block", *_MASK_COLUMNS)


def build_sketch(
    df: DataFrame, column: str, n_hashes: int, hashes_per_block: int = 24
) -> CountMinSketch:
    """Build a sketch of the ``n_hashes`` hashes in the array column ``column``.

    At 24 hashes per block, the false positive rate for unique hashes is about 1%.
    """
    n_blocks = n_hashes // hashes_per_block + 1
    partial_sketches = df.select(column).mapInArrow(
        partial(_sketch_partition, n_blocks=n_blocks),
        "shard bigint, picks array<bigint>",
    )
    schema = ", ".join(f"{name} bigint" for name in ["block", *_MASK_COLUMNS])
    merged = partial_sketches.groupBy("shard").applyInArrow(_merge_shard, schema)
    return CountMinSketch(create_snapshot(merged), n_blocks)


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Build a sparse sketch of packed block and counter indices, each listed at most twice."""
    packed_indices = np.empty(0, np.uint64)
    for batch in batches:
        hashes = batch.column(0).flatten().to_numpy().view(np.uint64)
        high_bits, counter_bits = np.divmod(hashes, 2**_PACKED_INDEX_BITS)
        packed_indices = np.sort(
            np.concatenate(
                [
                    packed_indices,
                    (high_bits % n_blocks) << _PACKED_INDEX_BITS | counter_bits,
                ]
            )
        )
        packed_indices = np.concatenate(
            [
                packed_indices[:2],
                packed_indices[2:][packed_indices[2:] != packed_indices[:-2]],
            ]
        )
    shards, local_indices = np.divmod(
        packed_indices, _BLOCKS_PER_SHARD << _PACKED_INDEX_BITS
    )
    shards, sizes = np.unique(shards.view(np.int64), return_counts=True)
    yield pa.record_batch(
        {"shard": shards, "picks": to_list_array(local_indices.view(np.int64), sizes)}
    )


def _merge_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_DEPTH, _BLOCKS_PER_SHARD * _COUNTERS_PER_ROW), np.uint8)
    for batch in batches:
        packed_indices = batch["picks"].flatten().to_numpy()
        for row in range(_DEPTH):
            counter_indices = (
                packed_indices >> _PACKED_INDEX_BITS
            ) * _COUNTERS_PER_ROW + (
                packed_indices >> row * _COUNTER_INDEX_BITS
            ) % _COUNTERS_PER_ROW
            counts[row] = np.minimum(
                counts[row] + np.bincount(counter_indices, None, counts.shape[1]), 2
            )
    masks = np.packbits(counts == 2, axis=1, bitorder="little").view("<i8")
    active_blocks = np.flatnonzero(masks.all(axis=0))
    block_ids = key[0].as_py() * _BLOCKS_PER_SHARD + active_blocks
    yield pa.record_batch(
        {"block": block_ids, **dict(zip(_MASK_COLUMNS, masks[:, active_blocks]))}
    )
