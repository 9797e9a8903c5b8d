"""Streaming enrichment of raw admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardsight.functions.names import DEFAULT_RULES, NameRules
from wardsight.operators.enrichment import count_spellings, look_up_regions
from wardsight.operators.joins import salted_join
from wardsight.sources.stored_table import KeyedTable
from wardsight.sources.writers import write_part
from wardsight.streaming.job import StreamJob
from wardsight.workspace import checkpoint, create_snapshot

_UNMATCHED_HOSPITALS_SCHEMA = (
    "hospital_cleaned string, n_rows bigint, example_spelling string"
)


def enrich_admissions(
    admissions: DataFrame,
    registry: DataFrame,
    folder: str,
    rules: NameRules = DEFAULT_RULES,
) -> StreamJob:
    """Add the cleaned hospital name and registry region to each row and append it to ``enriched``.

    The job's result lists the hospital names that have no match in the registry yet.

    Names use a shuffle join. A broadcast join would collect the whole registry on the driver for
    every batch, and both the registry and the number of batches grow with the feed.
    """
    spark = admissions.sparkSession
    unmatched_table = KeyedTable(
        spark,
        f"{folder}/waiting",
        _UNMATCHED_HOSPITALS_SCHEMA,
        ["hospital_cleaned"],
        _aggregate_by_hospital,
    )
    registry_snapshot = create_snapshot(registry.select("hospital", "region"))

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        spelling_counts = checkpoint(count_spellings(batch, rules))
        spellings = checkpoint(
            look_up_regions(spelling_counts, registry_snapshot, by_shuffle=True)
        )
        enriched = salted_join(batch, spellings, ["hospital"], key_sizes=spellings)
        write_part(
            enriched.drop("n_rows", "is_unmapped"), f"{folder}/enriched", batch_name
        )
        unmatched = spellings.filter("is_unmapped AND hospital IS NOT NULL").selectExpr(
            "hospital_cleaned", "n_rows", "hospital AS example_spelling"
        )
        unmatched_table.add(batch_name, unmatched)

    return StreamJob(admissions, folder, process_batch, unmatched_table.read)


def _aggregate_by_hospital(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("hospital_cleaned").agg(
        expr("sum(n_rows) AS n_rows"), expr("min(example_spelling) AS example_spelling")
    )
