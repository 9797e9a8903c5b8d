"""Spark session setup, and the broadcast and group size limits used by operators."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.wardsight.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.wardsight.maxGroupRows"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full queue drops observed sizes and counters, and recomputing them takes an extra pass.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # Keep a sketch per region and month in memory, instead of sorting the rows after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. No operator depends on them."""
    builder = SparkSession.builder.appName("wardsight").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session with the same settings plus ``conf`` overrides, isolated from other jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf}.items():
        if inherited_conf.get(key) != value:
            # Application-wide settings cannot be set per session, and already apply.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split before a sort or join."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))
