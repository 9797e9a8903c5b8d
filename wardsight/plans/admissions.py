"""Jobs that process the raw admissions file."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardsight.functions.draws import DEFAULT_SEED
from wardsight.operators.detection import DEFAULT_THRESHOLD, label
from wardsight.operators.enrichment import EnrichmentResult, attach_population, enrich
from wardsight.operators.parsing import (
    filter_accepted,
    check_ragged_lines,
    check_records,
    rejected,
)
from wardsight.operators.quality import BASELINE_PHASE, COUNT_PHASE, LABEL_PHASE
from wardsight.plans.detect import log_counters, running
from wardsight.plans.phases import (
    Counters,
    rejects_beside,
    store_baseline,
    store_labels,
)
from wardsight.sources import files, readers, writers
from wardsight.sources.weights import get_default_weights
from wardsight.workspace import checkpoint, create_snapshot

ENRICHMENT_PHASE = "ENRICHMENT"
SHORT_ROW_MODES = ("fail", "pad", "reject")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AdmissionsRun:
    """The stored ``counts`` per region, and the same anomalies broken down by hospital."""

    counts: DataFrame
    hospitals: DataFrame


def enrich_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    *,
    weights: DataFrame | None = None,
    multi_line: bool = False,
    short_rows: str = "fail",
    columns: Sequence[str] | None = None,
    with_population: bool = False,
    report: Callable[[str, Counters], None] = log_counters,
) -> EnrichmentResult:
    """Append the cleaned hospital name and region to each input row and write the result as CSV.

    Set ``multi_line`` if values contain line breaks; each file is then read by a single task.
    ``with_population`` also appends the region's population. The input is read in full before any
    existing output is overwritten.

    By default, a row that does not match the header fails the job. With ``short_rows`` set to
    ``pad`` or ``reject``, the input is parsed line by line: short rows are padded with nulls or
    quarantined in ``<output_path>_rejected``, rows with extra fields are always quarantined, and
    headers and empty lines are skipped. In these modes, ``columns`` supplies the column names for
    an export that may have no header.
    """
    if short_rows not in SHORT_ROW_MODES or (multi_line and short_rows != "fail"):
        raise ValueError(
            f"short_rows must be one of {SHORT_ROW_MODES}, and 'fail' with multi_line"
        )
    files.check_outputs(spark, [input_path], [output_path])
    weights = get_default_weights(spark) if weights is None else weights
    if short_rows == "fail":
        records = readers.read_records(
            spark, input_path, ["hospital"], multiLine=multi_line
        )
        columns = records.columns
    else:
        columns = (
            columns or readers.read_records(spark, input_path, ["hospital"]).columns
        )
        records = _parse_and_quarantine_lines(
            spark, input_path, output_path, columns, short_rows == "pad", report
        )

    enrichment = enrich(records, weights, seed)
    if with_population:
        records_with_population = attach_population(
            enrichment.records.drop("population"), weights
        )
        enrichment = replace(enrichment, records=records_with_population)
    metadata_columns = [name for name in records.columns if name not in columns]
    writers.write_records(enrichment.records.drop(*metadata_columns), output_path)

    _log.info("%d distinct hospitals", enrichment.assignment.n_hospitals)
    for region in sorted(
        enrichment.assignment.quotas.collect(), key=lambda row: row.ord
    ):
        _log.info("%s gets %d hospitals", region.region, region.quota)
    _log.info("%d rows have no hospital and so no region", enrichment.n_unmapped)
    return enrichment


def _parse_and_quarantine_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    columns: Sequence[str],
    pad_short_rows: bool,
    report: Callable[[str, Counters], None],
) -> DataFrame:
    """Parse a malformed export once, quarantine and count rejects, and return the valid records."""
    files.check_outputs(spark, [input_path], [rejects_beside(output_path)])
    is_accepted = "reason IS NULL AND NOT is_skipped"
    validated = create_snapshot(
        check_ragged_lines(
            readers.read_lines(spark, input_path), columns, pad_short_rows
        ),
        COMPLETE=expr(f"count_if({is_accepted} AND n_fields = {len(columns)})"),
        PADDED=expr(f"count_if({is_accepted} AND n_fields < {len(columns)})"),
        SKIPPED=expr("count_if(is_skipped)"),
        SET_ASIDE=expr("count(reason)"),
    )
    writers.write_rejects(rejected(validated.rows), rejects_beside(output_path))
    report(ENRICHMENT_PHASE, validated.measures)
    return filter_accepted(validated.rows).filter("NOT is_skipped").drop("is_skipped")


def detect_in_admissions(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    *,
    weights: DataFrame | None = None,
    multi_line: bool = False,
    threshold: float = DEFAULT_THRESHOLD,
    report: Callable[[str, Counters], None] = log_counters,
) -> AdmissionsRun:
    """Enrich raw admissions and label them against a baseline computed from the same data.

    Overwrites the folders ``enriched``, ``rejected``, ``baseline``, ``labels`` and ``counts`` in
    ``output_folder``.
    """
    subfolders = ("enriched", "rejected", "baseline", "labels", "counts")
    output_paths = [f"{output_folder}/{name}" for name in subfolders]
    files.check_outputs(spark, [input_path], output_paths)
    enriched_path, rejects_path, baseline_path, labels_path, counts_path = output_paths

    with running(ENRICHMENT_PHASE):
        records = enrich_file(
            spark,
            input_path,
            enriched_path,
            seed,
            weights=weights,
            multi_line=multi_line,
        ).records
    with running(BASELINE_PHASE):
        validated = checkpoint(check_records(records, "hospital_cleaned"))
        report(BASELINE_PHASE, store_baseline(validated, baseline_path, rejects_path))
    with running(LABEL_PHASE):
        baseline = readers.read_written_baseline(spark, baseline_path)
        scored = label(validated, baseline, threshold=threshold, keep_unmatched=True)
        report(LABEL_PHASE, store_labels(scored, labels_path))
    with running(COUNT_PHASE):
        hospital_counts = checkpoint(
            scored.groupBy("hospital_cleaned", "region").agg(
                expr("count(*) AS n_rows"),
                expr("count_if(reason IS NULL) AS n_valid"),
                expr("count_if(reason IS NULL AND is_anomaly) AS anomaly_count"),
            )
        )
        region_counts = hospital_counts.groupBy("region").agg(
            expr("sum(anomaly_count) AS anomaly_count")
        )
        writers.write_counts(region_counts.filter("anomaly_count > 0"), counts_path)
    return AdmissionsRun(readers.read_counts(spark, counts_path), hospital_counts)
