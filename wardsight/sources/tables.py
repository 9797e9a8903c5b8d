"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MAX_FILES_PER_TRIGGER = 16

_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "admissions": """
        patient_name string, age string, gender string, blood_type string,
        medical_condition string, admission_date string, doctor string, hospital string,
        insurer string, billing_amount string, room_number string, admission_type string,
        discharge_date string, medication string, test_result string""",
    "history_lines": _LINES_SCHEMA,
    "incoming_lines": f"{_LINES_SCHEMA}, received_at timestamp_ntz",
    "baseline_lines": _LINES_SCHEMA,
    "label_lines": _LINES_SCHEMA,
    "region_weights": "region string, ord bigint, population bigint",
    "hospital_registry": "hospital string, region string",
    "billings": """
        row_id bigint, bill_id bigint, patient_id bigint, age int, gender string,
        medical_condition string, admission_type string, insurer string, hospital string,
        region string, admission_date date, discharge_date date, amount double,
        received_at timestamp_ntz""",
    "billing_corrections": """
        correction_id bigint, bill_id bigint, change_type string, hospital string,
        region string, admission_date date, amount double, issued_at timestamp_ntz""",
    "audit_reviews": "bill_id bigint, reviewed_on date, is_improper boolean",
    "region_factors": "region string, factor string, valid_from date, reading double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a table as a file stream, with at most ``batch_files`` files per micro-batch."""
    # The file stream source needs a directory or a glob; a glob also matches a single-file table.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", batch_files
    )
    return reader.parquet(pattern)
