"""Query discovery and execution by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardsight import queries
from wardsight.sources.files import check_outputs
from wardsight.sources.tables import MAX_FILES_PER_TRIGGER, SCHEMAS, table_path
from wardsight.sources.writers import write_table

Query = Callable[..., DataFrame]

_HELPER_MODULES = ("catalog", "inputs", "sql")


def find_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def store_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run the named query on the tables in ``data_dir`` and write the result as Parquet."""
    check_outputs(
        spark, [table_path(data_dir, table) for table in SCHEMAS], [output_path]
    )
    return write_table(find_queries()[name](spark, data_dir), output_path)


def find_streams() -> list[str]:
    """Return the names of the streaming queries."""
    return [name for name in find_queries() if name.startswith("stream_")]


def resume_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    folder: str,
    output_path: str | None = None,
    batch_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Resume the streaming job in ``folder`` on new input, optionally exporting it as Parquet."""
    if output_path:
        check_outputs(spark, [data_dir, folder], [output_path])
    result = find_queries()[name](spark, data_dir, folder, batch_files)
    return write_table(result, output_path) if output_path else result
