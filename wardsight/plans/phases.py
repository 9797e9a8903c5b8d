"""The three phases of detection on text files: baseline, labels and counts.

Each phase parses its input once, overwrites its output folder, writes rejected lines to a separate
folder (by default ``<output>_rejected``) and reports line counters. With ``resume``, a phase is
skipped if its outputs are complete and were produced from the same files and settings.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from wardsight.operators.detection import (
    DEFAULT_THRESHOLD,
    compute_baseline,
    count_anomalies,
    label,
)
from wardsight.operators.parsing import filter_accepted, check_transactions, rejected
from wardsight.operators.quality import (
    BASELINE_PHASE,
    COUNT_PHASE,
    LABEL_PHASE,
    counter_columns,
)
from wardsight.sources import files, readers, writers
from wardsight.workspace import cached, checkpoint, get_observed_metrics

Counters = dict[str, int]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PhaseResult:
    """The output rows of a phase and its line counts by outcome."""

    rows: DataFrame
    counters: Counters


def rejects_beside(output_path: str) -> str:
    """Return the default rejects folder for an output path."""
    return f"{output_path.rstrip('/')}_rejected"


def build_baseline(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    rejects_path: str | None = None,
    resume: bool = False,
) -> PhaseResult:
    """Write the mean and standard deviation of amounts per region and month from enriched lines."""
    rejects_path = rejects_path or rejects_beside(output_path)

    def run_phase() -> Counters:
        with cached(
            check_transactions(readers.read_lines(spark, input_path))
        ) as validated:
            return store_baseline(validated, output_path, rejects_path)

    counters = _run_resumable(
        spark, run_phase, [input_path], [output_path, rejects_path], resume
    )
    return PhaseResult(readers.read_written_baseline(spark, output_path), counters)


def label_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    baseline_path: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    rejects_path: str | None = None,
    resume: bool = False,
    read_baseline: Callable[[SparkSession, str], DataFrame] = readers.read_baseline,
) -> PhaseResult:
    """Write a z-score and an anomaly flag for each valid line with a match in the stored baseline.

    The returned rows have unrounded scores and retain extra input columns such as ``line_no``.
    """
    rejects_path = rejects_path or rejects_beside(output_path)
    validated = check_transactions(readers.read_lines(spark, input_path))
    baseline = read_baseline(spark, baseline_path)
    scored = label(validated, baseline, threshold=threshold, keep_unmatched=True)

    def run_phase() -> Counters:
        with cached(validated):
            writers.write_rejects(rejected(validated), rejects_path)
            return store_labels(scored, output_path)

    input_paths = [input_path, baseline_path]
    output_paths = [output_path, rejects_path]
    counters = _run_resumable(
        spark, run_phase, input_paths, output_paths, resume, threshold=threshold
    )
    return PhaseResult(filter_labelled(scored), counters)


def count_labels(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    rejects_path: str | None = None,
    resume: bool = False,
    check_labels: Callable[[SparkSession, str], DataFrame] = readers.check_label_files,
) -> PhaseResult:
    """Write the number of lines labelled as anomalies per region."""
    rejects_path = rejects_path or rejects_beside(output_path)

    def run_phase() -> Counters:
        return _write_with_counters(
            check_labels(spark, input_path), COUNT_PHASE, write_outputs
        )

    def write_outputs(validated: DataFrame) -> None:
        anomalies_and_rejects = checkpoint(
            validated.filter("is_anomaly OR reason IS NOT NULL")
        )
        writers.write_rejects(rejected(anomalies_and_rejects), rejects_path)
        writers.write_counts(
            count_anomalies(filter_accepted(anomalies_and_rejects)), output_path
        )

    counters = _run_resumable(
        spark, run_phase, [input_path], [output_path, rejects_path], resume
    )
    return PhaseResult(readers.read_counts(spark, output_path), counters)


def filter_labelled(scored: DataFrame) -> DataFrame:
    """Filter rows scored with ``keep_unmatched`` to the valid ones that matched the baseline."""
    return (
        filter_accepted(scored)
        .filter("stddev IS NOT NULL")
        .drop("n_baseline", "mean", "stddev")
    )


def store_baseline(
    validated: DataFrame, output_path: str, rejects_path: str
) -> Counters:
    """Write the baseline and the rejects from validated transactions."""
    counters = _store_rejects(validated, BASELINE_PHASE, rejects_path)
    writers.write_baseline(compute_baseline(filter_accepted(validated)), output_path)
    return counters


def store_labels(scored: DataFrame, path: str) -> Counters:
    """Write the labels of validated transactions that were scored with ``keep_unmatched``."""
    return _write_with_counters(
        scored, LABEL_PHASE, lambda df: writers.write_labels(filter_labelled(df), path)
    )


def _store_rejects(validated: DataFrame, phase: str, path: str) -> Counters:
    return _write_with_counters(
        validated, phase, lambda df: writers.write_rejects(rejected(df), path)
    )


def _write_with_counters(
    validated: DataFrame, phase: str, write: Callable[[DataFrame], None]
) -> Counters:
    """Collect counters during a shuffle-free write, where a retried task is counted only once."""
    observation = Observation()
    write(validated.observe(observation, *counter_columns(phase)))
    return get_observed_metrics(observation, validated, counter_columns(phase))


def _run_resumable(
    spark: SparkSession,
    run_phase: Callable[[], Counters],
    input_paths: Sequence[str],
    output_paths: Sequence[str],
    resume: bool,
    **settings: float,
) -> Counters:
    """Call ``run_phase``, unless ``resume`` is set and its outputs are complete and up to date."""
    files.check_outputs(spark, input_paths, output_paths)
    if not resume:
        return run_phase()
    provenance = {
        "inputs": files.fingerprint(spark, input_paths),
        "outputs": list(output_paths),
        **settings,
    }
    # A marker file is written last and deleted on overwrite, so it proves its folder is complete.
    markers = [
        files.read_json_metadata(spark, f"{path}/_ORIGIN") for path in output_paths
    ]
    if all(marker and marker["origin"] == provenance for marker in markers):
        _log.info("%s is up to date", output_paths[0])
        return markers[0]["counters"]
    counters = run_phase()
    for path in output_paths:
        files.write_note(
            spark, f"{path}/_ORIGIN", {"origin": provenance, "counters": counters}
        )
    return counters
