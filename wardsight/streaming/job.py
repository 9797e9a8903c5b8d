"""Shared streaming job runner with an output directory, a checkpoint and idempotent batches.

No job sets a watermark: rows can arrive more than a year late and must still be counted, and state
per day, month or region stays small. Per-bill data is kept in a table instead of the state store.
Lookups are joined inside each micro-batch, where large ones can use a salted join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _noop() -> None:
    """Do nothing. This is the default callback for jobs with no deferred work."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a reader for its stored result.

    On restart, Spark replays the uncommitted batch through ``store`` under the same name. Sinks
    deduplicate by batch name, so they share ``folder`` with the checkpoint and must move with it.

    ``settle`` runs the work that ``store`` defers because the next batch might invalidate it. It
    runs after every batch with ``start``, but only once, at the end, with ``catch_up``.
    """

    rows: DataFrame
    folder: str
    store: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    settle: Callable[[], None] = _noop

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="10 minutes"``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.store(batch, f"batch-{batch_id}")
            self.settle()

        writer = self.rows.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        replace(self, settle=_noop).start(availableNow=True).awaitTermination()
        self.settle()
        return self.result()
