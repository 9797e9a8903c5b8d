"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType

from wardsight.functions.text import quoted
from wardsight.session import max_broadcast_bytes, create_isolated_session

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_OBSERVATION_SECONDS = 30
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder until Python exits.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured_dir or _get_temp_dir(context.master))
    return configured_dir or context.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="wardsight-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_checkpoint_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def write_aside(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Checkpoint ``rows`` through a Parquet table, for use in iterative self-joins.

    A regular checkpoint inherits its plan's size estimate. Joins multiply these estimates, so after
    a dozen iterations they have millions of digits and query planning stalls. The result is bound
    to the ``reader`` session if given, otherwise to the session of ``rows``.
    """
    folder = new_checkpoint_path(rows.sparkSession, "step")
    rows.write.parquet(folder)
    return _read_checkpoint(reader or rows.sparkSession, folder, rows.schema)


def _read_checkpoint(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    # Disable vectored reads: they use a thread pool in which each thread retains an off-heap
    # buffer as large as the longest range it has read.
    return spark.read.option(_VECTORED_READS, False).schema(schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``write_aside`` that writes to a temporary directory deleted on exit.

    Each write cleans up its own shuffle files. The returned DataFrames are bound to an isolated
    session that enables shuffle cleanup for all other actions too.
    """
    session = create_isolated_session(spark, {_SHUFFLE_CLEANUP: "true"})
    folder = new_checkpoint_path(spark, "scratch")

    def materialize(rows: DataFrame) -> DataFrame:
        table_path = f"{folder}/{uuid.uuid4().hex}"
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            rows.write.parquet(table_path)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
        return _read_checkpoint(session, table_path, rows.schema)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block. Lost partitions are recomputed.

    A DataFrame that the caller has already cached is not unpersisted on exit.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    measures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the data is small enough to broadcast or process in a single task."""
        return self.n_bytes <= max_broadcast_bytes(self.rows.sparkSession)


def create_snapshot(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **measures: Column,
) -> Snapshot:
    """Checkpoint ``rows``, computing the row count, size and extra aggregates in the same pass."""
    aggregates = [
        expr("count(*) AS n_rows"),
        expr(f"coalesce(sum({_row_size_sql(rows.schema)}), 0) AS n_bytes"),
        *(measure.alias(name) for name, measure in measures.items()),
    ]
    observation = Observation()
    materialized = store(rows.observe(observation, *aggregates))
    metrics = get_observed_metrics(observation, materialized, aggregates)
    return Snapshot(
        materialized, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def get_observed_metrics(
    observation: Observation, rows: DataFrame, aggregates: Sequence[Column]
) -> dict[str, Any]:
    """Return the metrics observed by a completed action.

    Metrics arrive in a listener event, which Spark may drop under load. On timeout, they are
    recomputed from ``rows``.
    """
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    future = observation._jo.future()
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return rows.agg(*aggregates).first().asDict()
        time.sleep(0.002)
    return dict(observation.get)


def ensure_snapshot(table: DataFrame | Snapshot) -> Snapshot:
    """Return ``table`` if it is already a snapshot, otherwise create one from it."""
    return table if isinstance(table, Snapshot) else create_snapshot(table)


def _row_size_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    variable_size_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in schema
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType))
    ]
    return " + ".join(
        [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)}L", *variable_size_exprs]
    )
