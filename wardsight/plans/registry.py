"""A persistent, append-only mapping of hospitals to regions.

Rerunning the random assignment on a longer list of names would move many existing hospitals to
another region, invalidating all previously built baselines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardsight.functions.draws import DEFAULT_SEED
from wardsight.operators.enrichment import assign_new_hospitals
from wardsight.sources.stored_table import StoredTable

_SCHEMA = "hospital string, region string, intake int"


class HospitalRegistry:
    """A table of ``hospital, region, intake``, where ``intake`` numbers each load from 0."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, _SCHEMA, "intake")

    def initialize(self, assignments: DataFrame) -> None:
        """Write the initial ``hospital, region`` assignments. No-op if already initialized."""
        self._add("initial", assignments, intake=0)

    def extend(
        self,
        batch_id: str,
        records: DataFrame,
        weights: DataFrame,
        seed: int = DEFAULT_SEED,
    ) -> None:
        """Assign regions to a batch's new hospitals, preserving existing assignments."""
        change_id = f"delivery-{batch_id}"
        if self.table.needs(change_id):
            existing = self.table.read()
            intake = existing.selectExpr("coalesce(max(intake), 0) + 1").first()[0]
            self._add(
                change_id,
                assign_new_hospitals(records, existing, weights, seed),
                intake,
            )

    def _add(self, change_id: str, assignments: DataFrame, intake: int) -> None:
        self.table.rewrite(
            change_id, lambda _: assignments.withColumn("intake", lit(intake)), [intake]
        )
