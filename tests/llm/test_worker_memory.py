"""Tests for a Python worker's peak memory during a task and retained memory afterwards."""

from __future__ import annotations

import platform
import subprocess
import sys
from pathlib import Path

import pytest

# In a fresh process, free 128 MB of arrays interleaved with a few live ones, then finish a task.
TASK_SCRIPT = """
import mmap, pathlib, numpy
from wardsight.llm import kneser_ney, word_model

def resident():
    return int(pathlib.Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

before = resident()
kept = [numpy.ones(2**13) for _ in range(2048)][::64]
list({task}(iter([])))
print(resident() - before)
"""

# Free the same arrays inside an Arrow UDF, which is called as a plain function outside Spark.
COLUMN_FUNCTION_SCRIPT = """
import mmap, pathlib, numpy, pyarrow
from pyspark.sql.types import LongType
from wardsight.llm import texts

def resident():
    return int(pathlib.Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

def compute(column):
    kept.extend([numpy.ones(2**13) for _ in range(int(column[0].as_py()))][::64])
    return [0]

texts.F.arrow_udf, texts.DataType.fromDDL = (lambda run, _: run), (lambda _: LongType())
kept, run = [], texts.per_slice(compute, "bigint")
run(pyarrow.array(["0"]))
before = resident()
run(pyarrow.array(["2048"]))
print(resident() - before)
"""

# List every window in 4 MB of synthetic text in which all words are distinct.
ALL_WINDOWS_SCRIPT = """
import tracemalloc, pyarrow
from wardsight.llm import substring_dedup

texts = [b" ".join(b"%07d" % (1000 * doc + word) for word in range(1000)) for doc in range(500)]
runs, ids = [[{"start": 0, "size": 951}]] * 500, list(range(500))
batch = pyarrow.record_batch({"doc_id": ids, "text_hash": ids, "text": texts, "runs": runs})
tracemalloc.start()
assert sum(map(len, substring_dedup._list_candidates(iter([batch]), 50))) == 500 * 951
print(tracemalloc.get_traced_memory()[1] + pyarrow.default_memory_pool().max_memory())
"""


def measure_script_memory_mb(script: str) -> float:
    command = [sys.executable, "-c", script]
    return int(subprocess.check_output(command, cwd=Path(__file__).parents[2])) / 2**20


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other heaps cannot be trimmed"
)
@pytest.mark.parametrize(
    "task",
    ["kneser_ney._count_tokens", "kneser_ney._pack_slices", "word_model._each_row"],
)
def test_tasks_release_freed_memory_to_os(task):
    command = [sys.executable, "-c", TASK_SCRIPT.format(task=task)]
    assert (
        int(subprocess.check_output(command, cwd=Path(__file__).parents[2]))
        < 32 * 2**20
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other heaps cannot be trimmed"
)
def test_udfs_release_freed_memory_to_os():
    assert measure_script_memory_mb(COLUMN_FUNCTION_SCRIPT) < 32


def test_listing_all_windows_has_bounded_peak_memory():
    assert measure_script_memory_mb(ALL_WINDOWS_SCRIPT) < 64
