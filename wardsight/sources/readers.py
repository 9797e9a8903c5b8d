"""Readers for the delimited text formats.

A path may be a file, a directory or a glob pattern. Paths ending in ``.parquet`` are read as tables
with the same content, so the jobs also run on text that has already been landed in a data lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardsight.operators.parsing import check_labels, parse_baseline, parse_labels
from wardsight.sources.files import exists, check_write_complete

# Quotes are escaped by doubling and backslashes are literal. With a null marker made of Unicode
# noncharacters, an empty field is read as null and a quoted empty field as the empty string.
_STANDARD_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": "\uffffnull\uffff",
    "mode": "FAILFAST",
}

# The writers quote embedded line breaks and produce many files, so reads still run in parallel.
MULTILINE_CSV_OPTIONS = {"multiLine": True, "lineSep": "\n"}


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_records(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    **csv_options: str | bool,
) -> DataFrame:
    """Read CSV with a header, loading all columns as strings.

    Raises if the input is missing, is empty or lacks a required column (case-insensitive). A row
    that does not match the header fails the first job that reads it, whichever columns it selects.
    ``csv_options`` such as ``multiLine`` and ``inferSchema`` are passed to Spark's reader.
    """
    check_write_complete(spark, path)
    if _is_parquet_path(path):
        records = spark.read.parquet(path)
    else:
        reader = spark.read.options(
            header=True, enforceSchema=False, columnPruning=False
        )
        records = reader.options(**(_STANDARD_CSV_OPTIONS | csv_options)).csv(path)
    actual_cols = {name.lower() for name in records.columns}
    if not actual_cols:
        raise ValueError(f"{path} is empty")
    missing_cols = [name for name in required if name.lower() not in actual_cols]
    if missing_cols:
        raise ValueError(f"{path} has no column named {', '.join(missing_cols)}")
    return records


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per text line into the ``line`` column. Parquet keeps its other columns too."""
    check_write_complete(spark, path)
    if _is_parquet_path(path):
        return spark.read.parquet(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read a possibly hand-edited baseline. Later lines and later files by name take precedence."""
    lines = read_lines(spark, path)
    if not _is_parquet_path(path):
        position_sql = "_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()"
        lines = lines.withColumn("line_no", expr(f"struct({position_sql})"))
    return parse_baseline(lines)


def read_written_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_baseline``, preserving every row and leaving keys unchanged."""
    schema = "region string, year_month string, mean double, stddev double"
    check_write_complete(spark, path)
    return spark.read.csv(
        path, schema, **_STANDARD_CSV_OPTIONS, **MULTILINE_CSV_OPTIONS
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read stored labels as typed rows. A header becomes a row without month, numbers or flag."""
    return parse_labels(read_lines(spark, path))


def check_label_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate label lines from any source, extracting ``region, is_anomaly``."""
    return check_labels(read_lines(spark, path))


def check_written_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_labels`` with the same schema as ``check_label_files``.

    Every record is preserved, regardless of its key values.
    """
    schema = "region string, year_month string, amount string, z_score string, is_anomaly boolean"
    check_write_complete(spark, path)
    labels = spark.read.csv(
        path, schema, **_STANDARD_CSV_OPTIONS, **MULTILINE_CSV_OPTIONS
    )
    null_reject_cols = "string(NULL) AS reason", "string(NULL) AS raw_line"
    return labels.selectExpr("region", "is_anomaly", *null_reject_cols)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_counts``."""
    schema = "region string, anomaly_count bigint"
    check_write_complete(spark, path)
    counts = spark.read.csv(
        path, schema, sep="\t", **_STANDARD_CSV_OPTIONS, **MULTILINE_CSV_OPTIONS
    )
    return counts.fillna({"region": ""})


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_rejects``. ``line_no`` is null for lines from text files."""
    check_write_complete(spark, path)
    return spark.read.json(
        path, "line_no bigint, raw_line string, reason string", mode="FAILFAST"
    )


def read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all data appended to a directory by ``write_part``. The result may be empty."""
    reader = spark.read.schema(schema)
    return (
        reader.parquet(folder).drop("part")
        if exists(spark, folder)
        else reader.parquet()
    )
