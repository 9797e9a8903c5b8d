"""Path validation and small JSON metadata files, on any file system that Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from fnmatch import fnmatchcase
from itertools import chain, combinations, product
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of files and directories matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a JSON file atomically by renaming a temporary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_json_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON metadata file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def check_write_complete(spark: SparkSession, path: str) -> None:
    """Raise if a path or glob, or its parent, matches the directory of an incomplete write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path).toString()
    for dir_glob in (qualified_path, qualified_path.rpartition("/")[0]):
        for status in (
            fs.globStatus(_get_fs_and_path(spark, f"{dir_glob}/_temporary")[1]) or ()
        ):
            output_dir = status.getPath().getParent()
            if not fs.exists(output_dir.suffix("/_SUCCESS")):
                raise ValueError(
                    f"{output_dir.toString()} is the output of a run that did not finish"
                )


def check_outputs(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if overwriting an output would delete anything but a previous result at that path."""
    output_paths = [_qualify_path(spark, path) for path in outputs]
    input_paths = [_qualify_path(spark, path) for path in inputs]
    for output, other in chain(
        product(output_paths, input_paths), combinations(output_paths, 2)
    ):
        if _paths_overlap(output, other):
            raise ValueError(f"the output {output} overlaps {other}")
    for output in output_paths:
        if _has_non_spark_files(spark, output):
            raise ValueError(f"the output {output} exists and is not an earlier result")


def _has_non_spark_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the path is a file, or a directory containing anything but Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return False
    spark_files = fs.globStatus(hadoop_path.suffix("/{part-*,_*,.*.crc}")) or ()
    return len(fs.listStatus(hadoop_path)) > len(spark_files)


def _qualify_path(spark: SparkSession, path: str) -> str:
    if not path:
        raise ValueError("a required path is missing")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _paths_overlap(path: str, pattern: str) -> bool:
    """Return whether ``path`` equals, contains or is nested under a path matching ``pattern``."""
    # Treat brace alternatives as a wildcard.
    segments = re.sub(r"\{.*", "*", pattern).split("/")
    return all(a == b or fnmatchcase(a, b) for a, b in zip(path.split("/"), segments))


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the paths, sizes and modification times of all files without reading their contents."""
    listing = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    digest_sql = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return listing.selectExpr(digest_sql).first()[0]
