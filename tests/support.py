"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
import statistics
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardsight.sources import files

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
    return connection


def query_duckdb(folder: str, relation: str) -> pd.DataFrame:
    """Read a table or parenthesized subquery over ``folder`` into pandas using DuckDB."""
    with connect_duckdb(folder) as connection:
        return connection.sql(f"FROM {relation}").df()


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that no Python worker is needed."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a flat Spark DDL schema string."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files in an output folder, in filename order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def count_parquet_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under ``folder``."""
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so they must not already be set."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at_note(ending: str) -> Iterator[None]:
    """Simulate a crash just before writing a metadata file whose path ends with ``ending``."""
    original_write_note = files.write_note

    def write_or_raise(spark: SparkSession, path: str, metadata: dict) -> None:
        if path.endswith(ending):
            raise Stopped(path)
        original_write_note(spark, path, metadata)

    with patch.object(files, "write_note", write_or_raise):
        yield


def compute_exact_stats(amounts: Sequence[float]) -> tuple[int, float, float]:
    """Return the count, mean and population stddev in decimal arithmetic, rounded half up."""
    values = [Decimal(repr(amount)) for amount in amounts]
    stats = statistics.mean(values), statistics.pstdev(values)
    return len(values), *(
        float(x.quantize(Decimal("1e-6"), ROUND_HALF_UP)) for x in stats
    )


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert rows match in any order. Floats may differ by ``tolerance`` or a relative 1e-11."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query over ``folder``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query).to_arrow_table()
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in actual.dtypes])
    assert schema == expected.schema, f"{schema}\ninstead of\n{expected.schema}"
    assert_rows(actual, (row.values() for row in expected.to_pylist()))


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
    return a == b


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)
