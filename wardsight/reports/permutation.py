"""Permutation test comparing each region against random assignments of hospitals to regions.

Bills from one hospital are correlated, so whole hospitals are permuted instead of single bills.
Hospitals are partitioned into blocks of bounded size. Sampling without replacement from all of them
is equivalent to drawing a sample count per block and then permuting each block independently. Each
block derives its count by bisecting the block range, using seeds shared by all blocks.
"""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline, lit, pmod, posexplode

from wardsight.functions.draws import DEFAULT_SEED, ticket
from wardsight.operators.evaluation import Histogram, solve_per_group
from wardsight.operators.joins import join_lookup
from wardsight.workspace import checkpoint, create_snapshot

_TOTAL_COLUMNS = ("n_rows", "n_flagged", "total_amount")
_POOLS_SCHEMA = """pools array<struct<n_hospitals: bigint, n_rows: array<double>, n_flagged: array<double>,
                               total_amount: array<double>>>"""
_PERMUTATION_BATCH_SIZE = 250
# Tolerance, relative to the amounts, within which pooled means count as tied.
_TIE_TOLERANCE = 1e-12


def run_regional_permutation_test(
    scored: DataFrame,
    weights: DataFrame,
    draws: int = 4000,
    seed: int = DEFAULT_SEED,
    block_units: int = 4096,
) -> DataFrame:
    """Compute each listed region's mean amount and anomaly rate, with one-sided p-values.

    A unit is one hospital's scored bills in one region. Each draw samples as many units as the
    region has. A p-value is the fraction of ``draws`` whose pooled statistic is at least the
    region's observed value.
    """
    hospital_bills = scored.filter("hospital IS NOT NULL")
    listed_bills = join_lookup(
        hospital_bills, weights.select("region"), ["region"], "semi"
    )
    units = create_snapshot(
        listed_bills.groupBy("region", "hospital").agg(
            expr("count(*) AS n_rows"),
            expr("count_if(is_anomaly) AS n_flagged"),
            expr("sum(amount) AS total_amount"),
        )
    )
    observed = checkpoint(
        units.rows.groupBy("region").agg(
            expr("count(*) AS n_hospitals"),
            expr("sum(n_rows) AS n_rows"),
            expr("sum(total_amount) / sum(n_rows) AS mean_amount"),
            expr("sum(n_flagged) / sum(n_rows) AS anomaly_rate"),
            expr(f"{_TIE_TOLERANCE}D * sum(abs(total_amount)) / sum(n_rows) AS slack"),
        )
    )
    n_blocks = units.n_rows // block_units + 1
    bucketed = units.rows.select(
        *_TOTAL_COLUMNS, ticket(seed, "region", "hospital").alias("ticket")
    )
    bucketed = bucketed.withColumn("block", pmod("ticket", lit(n_blocks)))
    block_sizes = dict(bucketed.groupBy("block").count().collect())
    block_totals = solve_per_group(
        bucketed,
        ["block"],
        "ticket",
        _sample_block_totals,
        _POOLS_SCHEMA,
        offsets=np.cumsum(
            [0, *(block_sizes.get(block, 0) for block in range(n_blocks))]
        ),
        sizes=sorted(
            row.n_hospitals
            for row in observed.select("n_hospitals").distinct().collect()
        ),
        draws=draws,
        seed=seed % 2**64,
    )
    null_distribution = (
        block_totals.select(inline("pools"))
        .select(
            "n_hospitals", posexplode(arrays_zip(*_TOTAL_COLUMNS)).alias("draw", "part")
        )
        .groupBy("n_hospitals", "draw")
        .agg(
            expr("sum(part.total_amount) / sum(part.n_rows) AS pool_mean"),
            expr("sum(part.n_flagged) / sum(part.n_rows) AS pool_rate"),
        )
    )
    return (
        join_lookup(null_distribution, observed, ["n_hospitals"])
        .groupBy(observed.drop("slack").columns)
        .agg(
            expr(
                "count_if(pool_mean >= mean_amount - slack) / count(*) AS mean_p_value"
            ),
            expr("count_if(pool_rate >= anomaly_rate) / count(*) AS rate_p_value"),
        )
    )


def _sample_block_totals(
    units: Histogram, offsets: np.ndarray, sizes: list[int], draws: int, seed: int
) -> dict[str, Any]:
    """Compute one block's partial totals for every draw and sample size."""
    start, stop = 0, len(offsets) - 1
    block = int(units["ticket"][0]) % stop
    sample_counts = np.tile(sizes, (draws, 1))
    while stop - start > 1:
        mid = (start + stop) // 2
        half_sizes = offsets[mid] - offsets[start], offsets[stop] - offsets[mid]
        left_counts = np.random.default_rng([seed, start, stop]).hypergeometric(
            *half_sizes, sample_counts
        )
        if block < mid:
            stop, sample_counts = mid, left_counts
        else:
            start = mid
            sample_counts = sample_counts - left_counts

    rng = np.random.default_rng([seed, start, stop])
    values = np.column_stack([units[name] for name in _TOTAL_COLUMNS])
    totals = []
    for counts in np.split(
        sample_counts, range(_PERMUTATION_BATCH_SIZE, draws, _PERMUTATION_BATCH_SIZE)
    ):
        indices = rng.permuted(
            np.tile(np.arange(len(values)), (len(counts), 1)), axis=1
        )
        prefix_sums = np.pad(
            values.take(indices, axis=0).cumsum(axis=1), ((0, 0), (1, 0), (0, 0))
        )
        totals.append(prefix_sums[np.arange(len(counts))[:, None], counts])
    by_size = np.concatenate(totals).transpose(1, 2, 0).tolist()
    return {
        "pools": [
            {"n_hospitals": n, **dict(zip(_TOTAL_COLUMNS, t))}
            for n, t in zip(sizes, by_size)
        ]
    }
