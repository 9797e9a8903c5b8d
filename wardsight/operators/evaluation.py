"""Control where expensive expressions and numeric routines are evaluated."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Histogram = dict[str, np.ndarray]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, evaluating each expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that references it, e.g. splitting a
    line once per field tested. Generator output is not inlined, so the columns are wrapped in one.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline_outer(array(values)))


def solve_per_group(
    histogram_df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    solver: Callable[..., dict[str, Any]],
    schema: str,
    **solver_kwargs: Any,
) -> DataFrame:
    """Apply ``solver`` to each group and return one row per group with keys and ``schema`` fields.

    ``solver`` receives one array per non-key column, sorted by ``order_column``, plus
    ``solver_kwargs``. Each group runs in a single task, so pass a histogram, never raw rows.
    """
    # Pickle the solver by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[solver.__module__])
    output_schema = StructType(
        [*histogram_df.select(*keys).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)
    value_columns = [name for name in histogram_df.columns if name not in keys]

    def solve_group(group: pa.Table) -> pa.Table:
        key_values = {name: group[name][0].as_py() for name in keys}
        sort_indices = np.argsort(group[order_column].to_numpy())
        result = solver(
            {name: group[name].to_numpy()[sort_indices] for name in value_columns},
            **solver_kwargs,
        )
        return pa.Table.from_pylist([key_values | result], arrow_schema)

    # Histograms are small but CPU-intensive, so repartition across all cores to prevent coalescing.
    n_partitions = histogram_df.sparkSession.sparkContext.defaultParallelism
    return (
        histogram_df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(solve_group, output_schema)
    )
