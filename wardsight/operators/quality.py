"""Data quality counters and column profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from wardsight.functions.text import quoted
from wardsight.operators.parsing import (
    INVALID_BILLING_AMOUNT,
    INVALID_FIELDS,
    MALFORMED_LINE,
)

BASELINE_PHASE = "PHASE1"
LABEL_PHASE = "PHASE2"
COUNT_PHASE = "PHASE3"


def _line_counters(*reasons: str) -> dict[str, str]:
    return {"TOTAL_LINES": "true"} | {
        reason: f"reason = '{reason}'" for reason in reasons
    }


_TRANSACTION_COUNTERS = _line_counters(
    MALFORMED_LINE, INVALID_FIELDS, INVALID_BILLING_AMOUNT
)
_SCORING_COUNTERS = {
    "NO_BASELINE_FOUND": "reason IS NULL AND stddev IS NULL",
    "ZERO_STD_DEV": "reason IS NULL AND stddev = 0",
    "ANOMALIES": "reason IS NULL AND stddev <> 0 AND is_anomaly",
}

# Counters for each phase, mapped to the SQL predicate a validated line must match to be counted.
_COUNTERS = {
    BASELINE_PHASE: _TRANSACTION_COUNTERS,
    LABEL_PHASE: _TRANSACTION_COUNTERS | _SCORING_COUNTERS,
    COUNT_PHASE: _line_counters(MALFORMED_LINE),
}


def counter_columns(phase: str) -> list[Column]:
    """Return a phase's counters as aggregates over validated lines, for ``agg`` or ``observe``."""
    return [
        expr(f"count_if({predicate}) AS {name}")
        for name, predicate in _COUNTERS[phase].items()
    ]


def compute_quality_counters(validated: DataFrame, phase: str) -> DataFrame:
    """Return ``phase, counter, n_lines`` for every counter in the phase, including zero counts.

    For the labelling phase, pass validated lines that were labelled with ``keep_unmatched``.
    """
    totals = validated.agg(lit(phase).alias("phase"), *counter_columns(phase))
    return totals.unpivot("phase", None, "counter", "n_lines")


def profile(df: DataFrame) -> DataFrame:
    """Compute ``column_name, data_type, n_non_null, n_rows`` for every column in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            expr(f"count({quoted(name)}) AS n_non_null"),
        )
        for name, data_type in df.dtypes
    ]
    totals = df.agg(array(*column_stats).alias("columns"), expr("count(*) AS n_rows"))
    return totals.select(inline("columns"), "n_rows")
