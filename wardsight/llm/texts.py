"""Utilities for processing text columns with Arrow and NumPy in slices of bounded size."""

from __future__ import annotations

import ctypes
import string
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**21

# Multiplication by an odd number is a bijection on 64-bit keys, so hashes never collide.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _LETTER, _MARK = range(3)
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE
_BYTE_KINDS[list(string.punctuation.encode())] = _MARK


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to bytes, treating null as empty. Use ``bytes.split`` to split them into words."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text decodable in Python by replacing invalid UTF-8 and treating null as empty."""
    return make_valid_utf8(coalesce(text, lit("")))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``, not counting each one's first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    bounds = pairwise([0, *split_points.tolist(), len(texts)])
    return (slice(start, stop) for start, stop in bounds if start < stop)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy back to the operating system.

    Spark reuses Python workers across tasks and often keeps more workers than there are cores.
    Without this, each worker would stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    # NumPy allocates on the C heap, where glibc retains freed blocks until it is trimmed.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def per_slice(
    func: Callable[..., Any], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to Arrow arrays, one slice of rows at a time.

    The first UDF argument must be a non-null text column. ``func`` must return a list or array
    with one value of the SQL type ``return_type`` per row.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        row_slices = slices(columns[0], max_bytes)
        results = (func(*(column[rows] for column in columns)) for rows in row_slices)
        arrays = [pa.array(result, arrow_type) for result in results]
        release_memory()
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return arrow_udf(run, return_type)


def slice_by_slice(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Like ``per_slice``, but stream each slice's result. Use for outputs as large as the input."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in (batch.flatten() for batch in batches):
            for rows in slices(columns[0]):
                yield func(*(column[rows] for column in columns))
        release_memory()

    return lambda *columns: arrow_udf(run, return_type)(struct(*columns))


def per_text(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Like ``per_slice``, but call ``func`` once per row with Python values."""

    def run(*columns: pa.Array) -> list:
        return list(map(func, *(column.to_pylist() for column in columns)))

    return per_slice(run, return_type)


def lengths_to_offsets(lengths: Any) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand range lengths into each element's range index and its offset within that range."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return range_idx, np.arange(len(range_idx)) - lengths_to_offsets(lengths)[range_idx]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize 64-bit keys, returning a code per element and one input index per distinct key.

    Sorting is several times faster than ``argsort`` or a hash table that exceeds the CPU cache, so
    each key is hashed and its original index is packed into the low bits before sorting.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    hashes = keys.view(np.uint64) * _HASH_MULTIPLIER
    order = hashes & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        # Some hashes differ only in the bits used for the index, so re-sort on the full hash.
        exact_order = np.argsort(hashes, stable=True)
        order = order.take(exact_order)
        hashes = hashes.take(exact_order)
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = hashes[1:] != hashes[:-1]
    ranks = np.cumsum(is_group_start, dtype=np.min_scalar_type(len(keys)))
    codes = np.empty_like(ranks)
    codes[order] = ranks
    return np.subtract(codes, 1, dtype=np.int64), order.compress(is_group_start)


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling ``np.minimum`` or ``np.maximum`` over windows of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered += step
    return values


def to_list_array(values: Any, lengths: Any) -> pa.ListArray:
    """Split flat values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a flat byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of ``texts``. Inverse of ``to_binary_array``."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_tokens(
    texts: pa.Array, with_marks: bool
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize texts, returning a flat token array and the token count of each text.

    Tokens are delimited by whitespace and ASCII punctuation. If ``with_marks`` is true, each
    punctuation mark is also emitted as a token.
    """
    data, offsets = unpack_binary_array(texts)
    kinds = translate_bytes(data, _BYTE_KINDS)
    is_letter = kinds == _LETTER
    return _pieces(
        data, offsets, kinds != _SPACE if with_marks else is_letter, is_letter
    )


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Like ``split_tokens``, but split on whitespace only."""
    data, offsets = unpack_binary_array(texts)
    word_mask = translate_bytes(data, _BYTE_KINDS) != _SPACE
    return _pieces(data, offsets, word_mask, word_mask)


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a 256-byte lookup table without upcasting bytes to indices."""
    return np.frombuffer(bytearray(data.data).translate(table.tobytes()), table.dtype)


def _pieces(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize the ``token_mask`` bytes, merging only adjacent ``word_mask`` bytes of one text."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    positions = np.flatnonzero(token_mask)
    token_offsets = np.flatnonzero(np.append(~is_continuation.take(positions), True))
    first_token_idx = np.searchsorted(
        token_offsets, np.searchsorted(positions, offsets)
    )
    return to_binary_array(data.take(positions), token_offsets), np.diff(
        first_token_idx
    )
