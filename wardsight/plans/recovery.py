"""Recovery of lines rejected by a baseline run, so that their anomalies are not missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.detection import DEFAULT_THRESHOLD, label
from wardsight.operators.repairs import repair_lines, get_most_frequent_regions
from wardsight.plans.phases import rejects_beside
from wardsight.sources import files, readers, writers
from wardsight.workspace import checkpoint


def recover_lines(
    spark: SparkSession,
    input_path: str,
    baseline_path: str,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Repair the lines rejected by a baseline run and write them for resubmission.

    ``input_path`` and ``baseline_path`` must match that run. Unrepairable lines are written
    unchanged to ``<output_path>_rejected``. Returns all rejected lines, with repaired ones labelled.
    """
    rejects_path = rejects_beside(baseline_path)
    unrepaired_path = rejects_beside(output_path)
    files.check_outputs(
        spark, [input_path, baseline_path, rejects_path], [output_path, unrepaired_path]
    )
    baseline = readers.read_written_baseline(spark, baseline_path)
    rejects = readers.read_rejects(spark, rejects_path)
    repair_results = repair_lines(
        rejects, get_most_frequent_regions(readers.read_lines(spark, input_path))
    )
    scored = checkpoint(
        label(repair_results, baseline, threshold=threshold, keep_unmatched=True)
    )
    writers.write_lines(
        scored.filter("is_repaired").select("repaired_line"), output_path
    )
    writers.write_rejects(
        scored.filter("NOT is_repaired").select(rejects.columns), unrepaired_path
    )
    return scored
