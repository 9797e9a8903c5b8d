"""Test checkpointing, caching and scratch storage of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from wardsight import workspace


def session_stub(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_snapshots_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    snapshot = workspace.create_snapshot(spark.range(5), total=F.sum("id"))
    assert (snapshot.n_rows, snapshot.measures) == (5, {"total": 10})
    assert set(checkpoint_dir.glob("*/rdd-*")) - paths_before
    assert Path(workspace.new_checkpoint_path(spark, "output")).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session_stub("yarn", None))


def test_cluster_uses_configured_checkpoint_dir():
    session = session_stub("yarn", "hdfs:///shared")
    assert workspace.get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = session_stub("local[2]", None)
    workspace.get_checkpoint_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), workspace.cached(df):
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_dataframe_cached_by_caller_stays_cached(spark):
    with workspace.cached(spark.range(4)) as df:
        with workspace.cached(spark.range(4)):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_metrics_are_recomputed_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_OBSERVATION_SECONDS", 0.01)
    df = spark.range(5)
    total = F.sum("id").alias("total")
    observation = Observation()
    df.observe(observation, total)
    assert workspace.get_observed_metrics(observation, df, [total]) == {"total": 10}


def test_scratch_table_write_restores_session_conf(spark):
    original_setting = spark.conf.get(workspace._SHUFFLE_CLEANUP)
    with workspace.scratch_tables(spark) as materialize:
        assert materialize(spark.range(5).repartition(2)).count() == 5
    assert spark.conf.get(workspace._SHUFFLE_CLEANUP) == original_setting


def test_reading_materialized_table_retains_no_large_off_heap_buffer(spark):
    direct_pool = getattr(
        getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$"), "MODULE$"
    )
    # One file with 48 MB of incompressible hashes.
    df = spark.range(0, 6 * 2**20, 1, 1).selectExpr("xxhash64(id) AS hash")
    checksum = df.selectExpr("bit_xor(hash)").first()
    with workspace.scratch_tables(spark) as materialize:
        for materialized_df in (materialize(df), workspace.write_aside(df)):
            bytes_before = direct_pool.getMetricValue(None)
            assert materialized_df.selectExpr("bit_xor(hash)").first() == checksum
            assert direct_pool.getMetricValue(None) - bytes_before < 24 * 2**20
