"""Readers for the two views of the ``billings`` table that most queries use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.bills import score_bills, filter_usable_bills
from wardsight.sources.tables import read_table


def read_usable_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bills that can be scored."""
    return filter_usable_bills(read_table(spark, data_dir, "billings"))


def read_scored_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable bills and add their monthly z-score and anomaly flag."""
    return score_bills(read_usable_bills(spark, data_dir))
