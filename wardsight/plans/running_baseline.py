"""A persistent baseline updated incrementally from batches of lines, without rereading old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardsight.operators.detection import (
    BASELINE_KEYS,
    aggregate_moments,
    with_statistics,
)
from wardsight.operators.moments import MOMENTS_TYPE, pool
from wardsight.operators.parsing import parse_transactions
from wardsight.sources.stored_table import StoredTable

_SCHEMA = f"""region string, year_month string, n_lines bigint, n_added bigint, mean double,
              stddev double, status string, moments {MOMENTS_TYPE}"""


class RunningBaseline:
    """The cumulative baseline over all ingested batches.

    ``n_added`` and ``status`` record how the latest batch affected each row. The unrounded
    ``moments`` are also stored, so that rounding errors do not accumulate across batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, _SCHEMA)

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Merge a batch's valid lines into the baseline. No-op if ``batch_id`` was already applied."""
        self.table.merge(
            batch_id, aggregate_moments(parse_transactions(lines)), _merge_baselines
        )


def _merge_baselines(stored: DataFrame, added: DataFrame) -> DataFrame:
    existing = stored.selectExpr(*added.columns, "0L AS n_added")
    incoming = added.selectExpr("*", "moments.n AS n_added")
    pooled = pool(
        existing.union(incoming), BASELINE_KEYS, expr("sum(n_added) AS n_added")
    )
    status_expr = "CASE n_added WHEN 0 THEN 'unchanged' WHEN n_lines THEN 'inserted' ELSE 'updated' END"
    return with_statistics(pooled, "n_lines").withColumn("status", expr(status_expr))
