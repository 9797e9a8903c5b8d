"""Deterministic pseudo-random values derived by hashing a row's key columns.

Unlike ``rand``, they are independent of row order and partitioning, so a task that is retried
after executor loss produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def ticket(seed: int, *key_cols: str) -> Column:
    """Return a seeded 64-bit hash of the key columns, usable as a random sort key."""
    return xxhash64(lit(seed).cast("bigint"), *key_cols)


def uniform(seed: int, *key_cols: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(ticket(seed, *key_cols), 11) / float(2**53)
