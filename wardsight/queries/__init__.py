"""All jobs and reports, as functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. Where a result is fully
specified, a ``*_SQL`` constant next to the function provides an independent DuckDB reference
query, and the tests compare the two.
"""
