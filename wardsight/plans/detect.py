"""The detection pipeline: build a baseline from one input, label another, and count anomalies."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.operators.detection import DEFAULT_THRESHOLD
from wardsight.operators.parsing import check_transactions
from wardsight.operators.quality import BASELINE_PHASE, COUNT_PHASE, LABEL_PHASE
from wardsight.plans.phases import (
    Counters,
    PhaseResult,
    build_baseline,
    count_labels,
    label_lines,
    rejects_beside,
)
from wardsight.sources import files, readers
from wardsight.workspace import cached

_log = logging.getLogger(__name__)


class PhaseFailed(RuntimeError):
    """Raised when a run fails in ``phase``. Later phases are not started."""

    def __init__(self, phase: str, cause: Exception) -> None:
        super().__init__(f"{phase} failed: {cause}")
        self.phase = phase


@dataclass(frozen=True)
class DetectionRun:
    """The result of each phase of a run. ``counts`` is None if no counts output was requested."""

    baseline: PhaseResult
    labels: PhaseResult
    counts: PhaseResult | None


@contextmanager
def running(phase: str) -> Iterator[None]:
    """Wrap any exception in a ``PhaseFailed`` that identifies the phase."""
    try:
        yield
    except Exception as error:
        raise PhaseFailed(phase, error) from error


def log_counters(phase: str, counters: Counters) -> None:
    """Log the counters of a completed phase."""
    _log.info(
        "%s %s", phase, " ".join(f"{name}={count}" for name, count in counters.items())
    )


def detect(
    spark: SparkSession,
    training_path: str,
    baseline_output: str,
    scoring_path: str,
    labels_output: str,
    counts_output: str | None = None,
    supplied_baseline: str | None = None,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    resume: bool = False,
    report: Callable[[str, Counters], None] = log_counters,
) -> DetectionRun:
    """Run the phases in order, each reading the committed output of the previous one.

    A fresh baseline is always written. If ``supplied_baseline`` is given, scoring uses that file
    instead. ``report`` is called with each phase's counters on completion. An interrupted run can
    be retried with the same arguments; ``resume`` then skips phases that are complete and up to
    date.
    """
    required_paths = [training_path, baseline_output, scoring_path, labels_output]
    if not all(required_paths):
        raise ValueError(
            "a run needs two inputs, a baseline output and a labels output"
        )
    input_paths = [
        path for path in (training_path, scoring_path, supplied_baseline) if path
    ]
    output_paths = [
        path for path in (baseline_output, labels_output, counts_output) if path
    ]
    files.check_outputs(
        spark, input_paths, [*output_paths, *map(rejects_beside, output_paths)]
    )

    with ExitStack() as stack:
        with running(BASELINE_PHASE):
            if training_path == scoring_path:
                # Both phases start with this query plan, so cache it to parse the input only once.
                lines = readers.read_lines(spark, training_path)
                stack.enter_context(cached(check_transactions(lines)))
            baseline = build_baseline(
                spark, training_path, baseline_output, resume=resume
            )
        report(BASELINE_PHASE, baseline.counters)

        with running(LABEL_PHASE):
            reader = (
                readers.read_baseline
                if supplied_baseline
                else readers.read_written_baseline
            )
            labels = label_lines(
                spark,
                scoring_path,
                labels_output,
                supplied_baseline or baseline_output,
                threshold=threshold,
                resume=resume,
                read_baseline=reader,
            )
    report(LABEL_PHASE, labels.counters)
    if not counts_output:
        return DetectionRun(baseline, labels, None)

    with running(COUNT_PHASE):
        reader = readers.check_written_labels
        counts = count_labels(
            spark, labels_output, counts_output, resume=resume, check_labels=reader
        )
    report(COUNT_PHASE, counts.counters)
    return DetectionRun(baseline, labels, counts)


def summarize_outputs(
    spark: SparkSession, baseline_output: str, labels_output: str, counts_output: str
) -> DataFrame:
    """Summarize a run's outputs as ``baseline_rows, label_rows, anomaly_count`` per region."""
    baseline = readers.read_written_baseline(spark, baseline_output)
    labels = readers.check_written_labels(spark, labels_output)
    counts = readers.read_counts(spark, counts_output)
    combined = (
        baseline.selectExpr(
            "region", "1 AS baseline_rows", "0 AS label_rows", "0 AS anomaly_count"
        )
        .union(labels.selectExpr("region", "0", "1", "0"))
        .union(counts.selectExpr("region", "0", "0", "anomaly_count"))
    )
    return combined.groupBy("region").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
