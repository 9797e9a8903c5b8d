"""Writers for job outputs. Each writer overwrites its target directory."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from wardsight.functions.text import STANDARD_CSV_OUTPUT, six_decimals
from wardsight.workspace import Snapshot, ensure_snapshot


def _create_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(**STANDARD_CSV_OUTPUT)


def _sort_for_output(table: DataFrame | Snapshot, *keys: str) -> DataFrame:
    """Sort by ``keys`` so that part files follow key order, using one file for a small table."""
    table = ensure_snapshot(table)
    if table.is_small:
        return table.rows.coalesce(1).sortWithinPartitions(*keys)
    return table.rows.orderBy(*keys)


def _with_six_decimals(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: six_decimals(col(name)) for name in columns})


def write_records(records: DataFrame, path: str) -> None:
    """Write CSV with a header, encoding nulls as empty fields and empty strings as ``""``."""
    _create_csv_writer(records).csv(path, header=True)


def write_baseline(baseline: DataFrame | Snapshot, path: str) -> None:
    """Lines of ``region,year_month,mean,stddev`` in key order."""
    df = _sort_for_output(baseline, "region", "year_month")
    df = df.select("region", "year_month", "mean", "stddev")
    _create_csv_writer(_with_six_decimals(df, "mean", "stddev")).csv(path)


def write_labels(labels: DataFrame, path: str) -> None:
    """Write ``region,year_month,amount,z,flag`` lines for both normal and anomalous rows."""
    df = labels.select("region", "year_month", "amount", "z_score", "is_anomaly")
    _create_csv_writer(_with_six_decimals(df, "amount", "z_score")).csv(path)


def write_counts(counts: DataFrame | Snapshot, path: str) -> None:
    """Write tab-separated region and anomaly count lines, sorted by region."""
    df = _sort_for_output(counts, "region").select("region", "anomaly_count")
    _create_csv_writer(df).csv(path, sep="\t", emptyValue="")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text lines."""
    lines.write.mode("overwrite").text(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write one JSON object per rejected line, preserving its quotes and whitespace exactly."""
    rejects.write.json(path, mode="overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def part_path(folder: str, name: str) -> str:
    """Return the path that ``write_part`` uses for the named partition."""
    return f"{folder}/part={quote(name, safe='')}"


def write_part(df: DataFrame, folder: str, name: str) -> None:
    """Append ``df`` to a Parquet directory idempotently by overwriting the named partition."""
    df.write.parquet(part_path(folder, name), mode="overwrite")
