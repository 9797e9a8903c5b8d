"""Substring deduplication: remove passages that already occur in an earlier document.

A window is a sequence of consecutive words. A word is removed if it is in a window that also occurs
in a document with a smaller id. Grouping all windows would shuffle several times the corpus size,
so deduplication runs in two stages:

1. A count-min sketch gives an upper bound on each window's frequency. Windows are keyed by their
   *anchor*: the minimum hash of their n-grams, where n is a third of the window length. Identical
   windows have identical anchors, so there are no false negatives. Adjacent windows usually share
   an anchor, so a whole run of windows costs one update and one lookup.
2. Only the candidate duplicates are grouped, by 128-bit digests of all their words. Whole runs are
   grouped first, which resolves exact copies and the middle of long passages. Individual windows
   are compared only where different runs share an anchor.

Both groupings pre-aggregate map-side to limit skew: even if a passage occurs in a third of all
documents, only one copy per input slice is shuffled to the same partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, expr, inline, xxhash64
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wardsight.llm.count_min import build_sketch
from wardsight.llm.findings import (
    DOC_KEY_COLUMNS,
    expand_struct,
    identity,
    join_findings,
)
from wardsight.llm.texts import (
    to_list_array,
    lengths_to_offsets,
    per_slice,
    per_text,
    release_memory,
    slices,
    sliding_extreme,
    spread,
    to_utf8_bytes,
)
from wardsight.operators.joins import join_lookup, salted_join
from wardsight.workspace import create_snapshot, write_aside

WINDOW_WORDS = 50

# Standard Fibonacci hashing multiplier: the odd integer nearest to 2**64 / golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# As Python objects, words and their digests use up to 100 times the memory of the raw text.
_SPLIT_BYTES = 2**17
_SETTLED_WINDOWS = 2**17
# Windows are stored in bitmap pages: bit b of page p marks the window starting at word 64 * p + b.
_WINDOWS_PER_PAGE = 64
_RUNS_SCHEMA = "array<struct<anchor: bigint, start: int, size: int, digest: binary>>"
_CANDIDATE_SCHEMA = (
    "doc_id bigint, text_hash bigint, high bigint, low bigint, page int, bits bigint"
)
_REMOVAL_SCHEMA = """n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>,
          remainder binary"""


def find_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id, n_words, n_removed``, ``removed`` word ranges and the remaining ``text``.

    Windows are matched against the original input, not the deduplicated text. Null, empty and short
    texts have no windows and are unchanged; long texts are not truncated. Repeats within a document
    or between rows with the same id are kept. Rows with a null id are excluded from matching.
    Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    deduplicated = _deduplicate_passages(docs.select("doc_id", "text"), window)
    return deduplicated.select("doc_id", "n_words", "n_removed", "removed", "text")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``.

    Documents that have every word removed are dropped. Whitespace between the remaining words and
    all other columns are preserved.
    """
    remaining = _deduplicate_passages(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return remaining.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def _deduplicate_passages(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.filter("doc_id IS NOT NULL").select(
        *identity(), to_utf8_bytes().alias("text")
    )
    duplicate_runs, unresolved_runs = _group_runs(_find_candidate_runs(texts, window))
    duplicate_bitmaps = (
        _runs_to_bitmap_pages(duplicate_runs)
        .union(_find_duplicate_windows(texts, unresolved_runs, window))
        .groupBy(*DOC_KEY_COLUMNS, "page")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(expr("collect_list(struct(page, bits)) AS pages"))
    )
    removal = per_text(partial(_remove_windows, window=window), _REMOVAL_SCHEMA)(
        to_utf8_bytes("doc.text"), "pages"
    )
    return (
        join_findings(docs, duplicate_bitmaps, "left")
        .select("doc", "doc_id", expand_struct(removal))
        .withColumn("text", coalesce(col("remainder").cast("string"), "doc.text"))
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows that the count-min sketch flags as possible duplicates."""
    find_runs = per_slice(
        partial(_anchor_runs, window=window), _RUNS_SCHEMA, _SPLIT_BYTES
    )
    snapshot = create_snapshot(
        texts.select(*DOC_KEY_COLUMNS, find_runs("text").alias("runs")),
        write_aside,
        n_runs=expr("coalesce(sum(size(runs)), 0)"),
    )
    sketch = build_sketch(snapshot.rows, "runs.anchor", snapshot.measures["n_runs"])
    return sketch.maybe_repeated(
        snapshot.rows.select(*DOC_KEY_COLUMNS, inline("runs")), "anchor"
    )


def _group_runs(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the confirmed duplicate runs and the runs that need window-level comparison.

    A duplicate run occurs in full in a document with a smaller id. The second result holds the
    first occurrences of runs that share an anchor with a different run. Identical windows have
    identical anchors, so an anchor with only one distinct run needs no further comparison.
    """
    candidates = write_aside(candidates)
    distinct_runs = write_aside(
        candidates.groupBy("anchor", "digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    shared_anchors = (
        distinct_runs.groupBy("anchor")
        .agg(expr("count(*) > 1 AS varies"))
        .filter("varies")
    )
    run_lookup = join_lookup(distinct_runs, shared_anchors, ["anchor"], "left").filter(
        "n_rows > 1 OR varies"
    )
    matched = salted_join(
        candidates, run_lookup.drop("anchor"), ["digest"], key_sizes=distinct_runs
    )
    flagged = write_aside(
        matched.filter("first_id < doc_id OR varies").select(
            *DOC_KEY_COLUMNS, "start", "size", expr("first_id < doc_id AS is_copy")
        )
    )
    return flagged.filter("is_copy"), flagged.filter("NOT is_copy")


def _runs_to_bitmap_pages(runs: DataFrame) -> DataFrame:
    page_expr = f"explode(sequence(int(start DIV {_WINDOWS_PER_PAGE}), int((start + size - 1) DIV {_WINDOWS_PER_PAGE})))"
    left_shift = f"greatest(start - page * {_WINDOWS_PER_PAGE}, 0)"
    right_shift = f"greatest((page + 1) * {_WINDOWS_PER_PAGE} - start - size, 0)"
    bits_expr = (
        f"shiftleft(-1L, {left_shift}) & shiftrightunsigned(-1L, {right_shift}) AS bits"
    )
    return runs.withColumn("page", expr(page_expr)).selectExpr(
        *DOC_KEY_COLUMNS, "page", bits_expr
    )


def _find_duplicate_windows(
    texts: DataFrame, runs: DataFrame, window: int
) -> DataFrame:
    """Return bitmap pages of the windows in ``runs`` that occur in a document with a smaller id."""
    runs_by_doc = runs.groupBy(*DOC_KEY_COLUMNS).agg(
        expr("collect_set(struct(start, size)) AS runs")
    )
    candidates = join_lookup(texts, runs_by_doc, DOC_KEY_COLUMNS).mapInArrow(
        partial(_list_candidates, window=window), _CANDIDATE_SCHEMA
    )
    # Duplicates confirmed map-side have a null digest, so partition them by document instead.
    by_digest = Window.partitionBy(coalesce("high", xxhash64(*DOC_KEY_COLUMNS)), "low")
    with_first_id = candidates.withColumn("first_id", F.min("doc_id").over(by_digest))
    return with_first_id.filter("low IS NULL OR first_id < doc_id").select(
        *DOC_KEY_COLUMNS, "page", "bits"
    )


class _TokenizedTexts:
    """A batch of texts split into one flat word list, with per-text counts and offsets."""

    def __init__(self, texts: Iterable[bytes]):
        tokenized = [text.split() for text in texts]
        self.counts = np.array([len(words) for words in tokenized])
        self.firsts = lengths_to_offsets(self.counts)
        self.all = list(chain.from_iterable(tokenized))

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return a 128-bit digest of each word range."""
        joined = b" ".join(self.all)
        offsets = lengths_to_offsets(np.fromiter(map(len, self.all), np.int64) + 1)
        bounds = zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist())
        return [xxh3_128_digest(joined[begin:end]) for begin, end in bounds]


def _anchor_runs(texts: pa.Array, window: int) -> pa.ListArray:
    """Group each text's consecutive windows into runs that share an anchor."""
    words = _TokenizedTexts(texts.to_pylist())
    doc_idx, starts = spread(np.maximum(words.counts - window + 1, 0))
    positions = words.firsts[doc_idx] + starts
    hashes = np.fromiter(map(xxh3_64_intdigest, words.all), np.uint64)
    anchors = _compute_anchors(np.pad(hashes, (0, window)), window)[positions]
    run_starts = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
    sizes = np.diff(run_starts, append=len(anchors))
    runs = {
        # Minimum hashes skew low, so mix their bits before the sketch maps them to counters.
        "anchor": (
            (anchors[run_starts] ^ anchors[run_starts] >> 32) * _HASH_MULTIPLIER
        ).view(np.int64),
        "start": starts[run_starts].astype(np.int32),
        "size": sizes.astype(np.int32),
        "digest": words.digests(
            positions[run_starts], positions[run_starts] + sizes + window - 1
        ),
    }
    n_runs = np.bincount(doc_idx[run_starts], minlength=len(texts))
    return to_list_array(pa.record_batch(runs).to_struct_array(), n_runs)


def _compute_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor (minimum n-gram hash) of each window in a sequence of word hashes."""
    ngram_size = max(window // 3, 1)
    ngram_hashes = np.zeros(len(words) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= words[offset : offset + len(ngram_hashes)]
    return sliding_extreme(np.minimum, ngram_hashes, window - ngram_size + 1)


def _list_candidates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = []
        for windows in _digested_windows(batch, window):
            buffer.append(windows)
            if sum(map(len, buffer)) >= _SETTLED_WINDOWS:
                yield from _settle(np.concatenate(buffer)).to_batches()
                buffer.clear()
        if buffer:
            yield from _settle(np.concatenate(buffer)).to_batches()
    release_memory()


def _digested_windows(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Yield one array per slice, with a row for each window in the runs.

    Each row holds the ``DOC_KEY_COLUMNS``, the start position and both halves of the digest.
    Documents with the same key are processed only once per batch.
    """
    seen = set()
    for rows in slices(batch["text"], _SPLIT_BYTES):
        keyed = (
            ((doc["doc_id"], doc["text_hash"]), doc) for doc in batch[rows].to_pylist()
        )
        docs = {key: doc for key, doc in keyed if key not in seen}
        if not docs:
            continue
        seen.update(docs)
        words = _TokenizedTexts(doc["text"] for doc in docs.values())
        runs_by_doc = enumerate(doc["runs"] for doc in docs.values())
        runs = [
            (i, run["start"], run["size"])
            for i, doc_runs in runs_by_doc
            for run in doc_runs
        ]
        doc_idx, starts, sizes = np.array(runs).T
        run_idx, offsets = spread(sizes)
        doc_idx = doc_idx[run_idx]
        starts = starts[run_idx] + offsets
        positions = words.firsts[doc_idx] + starts
        digests = np.frombuffer(
            b"".join(words.digests(positions, positions + window)), np.int64
        )
        yield np.column_stack(
            [np.array(list(docs))[doc_idx], starts, digests.reshape(-1, 2)]
        )


def _settle(windows: np.ndarray) -> pa.Table:
    """Build candidate rows, nulling the digest of windows that occur locally with a smaller id."""
    (doc_ids, text_hashes, starts, high, low), digests = windows.T, windows[:, -2:]
    order = np.lexsort((doc_ids, low, high))
    is_group_start = np.concatenate(
        [[True], np.diff(digests[order], axis=0).any(axis=1)]
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (
        doc_ids[order] > doc_ids[order][is_group_start][np.cumsum(is_group_start) - 1]
    )
    keys = {
        "doc_id": doc_ids,
        "text_hash": text_hashes,
        "high": pa.array(high, mask=is_duplicate),
        "low": pa.array(low, mask=is_duplicate),
        "page": (starts // _WINDOWS_PER_PAGE).astype(np.int32),
    }
    # Each window appears once, so summing the bits is equivalent to a bitwise OR.
    window_bits = pa.table({**keys, "bit": 1 << starts % _WINDOWS_PER_PAGE})
    pages = window_bits.group_by(list(keys), use_threads=False).aggregate(
        [("bit", "sum")]
    )
    return pages.select([*keys, "bit_sum"]).rename_columns([*keys, "bits"])


def _remove_windows(text: bytes, pages: list[dict] | None, window: int) -> tuple:
    """Remove the flagged windows from ``text`` and return the ``_REMOVAL_SCHEMA`` fields.

    The remainder is null for unchanged text, which avoids sending it back to the JVM.
    """
    words = text.split()
    if not pages:
        return len(words), 0, [], None
    masks = np.array([page["bits"] for page in pages])
    page_idx, bit_idx = np.nonzero(masks[:, None] >> np.arange(_WINDOWS_PER_PAGE) & 1)
    starts = np.sort(
        np.array([page["page"] for page in pages])[page_idx] * _WINDOWS_PER_PAGE
        + bit_idx
    )
    gaps = np.flatnonzero(np.diff(starts) > window) + 1
    removed = [
        (starts[a], starts[b - 1] + window)
        for a, b in pairwise([0, *gaps, len(starts)])
    ]

    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [0, *word_offsets[np.ravel(removed)], len(text)]
    remainder = b"".join(
        text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
    )
    n_removed = sum(stop - start for start, stop in removed)
    return len(words), n_removed, removed, remainder.rstrip()
