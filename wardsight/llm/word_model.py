"""Word-level Kneser-Ney entropy for the texts in a corpus, with a distinct symbol for every word.

The estimator and the two folds are the same as in ``kneser_ney``, but there is no vocabulary limit
and there are no word classes: words and n-grams are identified by 64-bit hashes, and all of them
are counted. Each model backs off to the word counts pooled across all models, so a quotation in
another language is penalized far less than words that occur nowhere else.

Such a model is larger than the corpus, so most of it is never materialized. Texts are stored in
blocks, and their n-grams are partitioned into shards by the second-to-last word. A shard then holds
all continuations of its contexts and can count and score them independently. To avoid skew, a hot
context is split by the preceding word, and ultimately by block, so shards stay small however common
a phrase is. Only unigrams and the continuations of hot contexts are shared between shards. Their
partial counts are aggregated in bins, longest n-grams first, and the totals returned to the shards.

The n-grams are shuffled twice, once for counting and once for scoring, each time in waves. A wave's
shuffle files are deleted when it finishes, so only a fraction of the n-grams is on disk at any
time. The indices of their source texts are included only in the scoring shuffle.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, explode, expr, monotonically_increasing_id
from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from wardsight.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    Alphabet,
    EncodedTexts,
    assign_folds,
    count_tokens,
    store_slices,
)
from wardsight.llm.texts import (
    distinct,
    lengths_to_offsets,
    unpack_binary_array,
    release_memory,
    slices,
    split_tokens,
)
from wardsight.operators.joins import join_lookup
from wardsight.workspace import (
    Snapshot,
    Store,
    scratch_tables,
    create_snapshot,
    write_aside,
)

# One pseudocount is spread over this many words, so unseen words get a nonzero probability.
POSSIBLE_WORDS = 2**32

_BLOCK_BYTES = 2**22
_SHARD_SYMBOLS = 3 * 2**18
_BIN_SHARDS = 6
_WAVE_SHARDS = 24
_MAX_WAVES = 8
# A context is hot once it fills this fraction of a shard. This only affects partitioning, so it is
# estimated from a sample in which such a context appears about ``_SAMPLES_PER_HOT_CONTEXT`` times.
_HOT_CONTEXT_FRACTION = 1 / 4
_SAMPLES_PER_HOT_CONTEXT = 32
_BEGIN, _END, _FIRST_WORD = range(3)
# Common words are encoded as short IDs below this value, which marks a hash stored in full.
_ESCAPE_ID = 2**16 - 1
_MAX_COMMON_WORD_LENGTH = 64
_EMPTY_VOCABULARY = pd.Index([], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HEADER_FORMAT = "<BQQ"

_BLOCKS_SCHEMA = """model bigint, rows binary, lengths binary, names binary, halves binary, forms binary,
             contexts array<bigint>, n_symbols bigint"""
_NGRAMS_SCHEMA = (
    "model bigint, shard bigint, block bigint, grams binary, marks binary, texts binary"
)
_COUNTS_SCHEMA = "model bigint, shard bigint, length bigint, bin bigint, grams binary, tallies binary"
_LOG_PROBS_SCHEMA = "block bigint, shard bigint, texts binary, logs binary"
_LOG_PROBS_COLUMNS = ["block", "shard", "texts", "logs"]
# Placeholder shard ID for partial counts whose totals need not be returned to a shard.
_SENTINEL_ID = -1


@dataclass(frozen=True)
class TokenizedBlocks:
    """Texts encoded as token IDs, ``stored`` with the pass-through columns in ``carried``."""

    order: int
    common: pd.Index
    stored: Snapshot
    carried: StructType


def with_word_entropy(texts: DataFrame, order: int) -> DataFrame:
    """Replace ``text`` (bytes) with its ``word_entropy`` among all rows with the same ``model``.

    Each of the two n-gram folds is scored with the other's counts. The end of a text is predicted
    like a word, so an empty text has an entropy too. Duplicate rows are all counted and returned.
    """
    with scratch_tables(texts.sparkSession) as store:
        vocabulary = build_vocabulary(count_tokens(texts, store))
    with scratch_tables(texts.sparkSession) as store:
        return compute_word_entropies(
            tokenize_and_store_blocks(texts, order, vocabulary, store),
            texts.sparkSession,
        )


def build_vocabulary(counts: DataFrame) -> pd.Index:
    """Return the hashes of the words that get a short ID, given the output of ``count_tokens``."""
    return pd.Index(_common_words(counts))


def tokenize_and_store_blocks(
    texts: DataFrame,
    order: int,
    vocabulary: pd.Index,
    store: Store,
    alphabet: Alphabet | None = None,
    count: Callable[[pa.Array], dict[str, np.ndarray]] = lambda texts: {},
) -> TokenizedBlocks:
    """Tokenize all rows of ``model, text`` (bytes) and store them with their other columns.

    Optional work can share the same pass. With an ``alphabet``, the blocks can later be re-encoded
    by ``to_spelled_texts``. ``count`` is called on each slice of texts and returns integer columns
    to append.
    """
    sample_fraction = min(
        _SAMPLES_PER_HOT_CONTEXT / (_HOT_CONTEXT_FRACTION * _SHARD_SYMBOLS), 1.0
    )
    count_fields = [
        StructField(name, LongType()) for name in count(pa.array([], pa.binary()))
    ]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split_into_blocks(batches):
            for name, column in count(rows["text"]).items():
                rows = rows.append_column(name, pa.array(column))
            yield _encode_block(rows, order, sample_fraction, vocabulary, alphabet)

    snapshot = create_snapshot(
        texts.mapInArrow(encode_batches, _BLOCKS_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        ),
        store,
        n_symbols=expr("coalesce(sum(n_symbols), 0)"),
    )
    return TokenizedBlocks(
        order,
        vocabulary,
        snapshot,
        StructType([*texts.drop("text").schema, *count_fields]),
    )


def to_spelled_texts(
    blocks: TokenizedBlocks, alphabet: Alphabet, store: Store
) -> EncodedTexts:
    """Build the output of ``encode_texts`` from blocks stored with the same ``alphabet``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_row(batches):
            token_ids = _unpack_token_ids(block["names"])[0]
            symbol_table = _unpack(block["forms"])[0]
            token_ids = _to_short_ids(token_ids)
            token_ids = token_ids[token_ids >= _FIRST_WORD]
            symbols = symbol_table.take(token_ids, mode="clip")
            rare_indices = np.flatnonzero(token_ids == _ESCAPE_ID)
            symbols[rare_indices] = symbol_table[
                len(symbol_table) - len(rare_indices) :
            ]
            lengths = _unpack(block["lengths"])[0].astype(np.int64)
            offsets = lengths_to_offsets(lengths + 1)
            folds = np.unpackbits(_unpack(block["halves"]), count=offsets[-1])
            encoded = alphabet.join(
                symbols, lengths - 1, np.delete(folds, offsets[:-1])
            )
            yield pa.ipc.open_stream(block["rows"]).read_next_batch().append_column(
                "text", encoded
            )

    source = blocks.stored.rows.drop("contexts")
    return EncodedTexts(
        alphabet, store_slices(source, encode_batches, store), blocks.carried
    )


def compute_word_entropies(texts: TokenizedBlocks, spark: SparkSession) -> DataFrame:
    """Return each text's pass-through columns and ``word_entropy`` as a table in this session."""
    order, snapshot = texts.order, texts.stored
    output_schema = StructType(
        [*texts.carried, StructField("word_entropy", DoubleType())]
    )
    with scratch_tables(spark) as store:
        n_shards = snapshot.measures["n_symbols"] // _SHARD_SYMBOLS + 1
        n_waves = min(n_shards // _WAVE_SHARDS + 1, _MAX_WAVES)
        n_partitions = max(
            n_shards // n_waves // 2, spark.sparkContext.defaultParallelism
        )
        n_bins = n_shards // _BIN_SHARDS + 1
        layout = spark.sparkContext.broadcast(
            _ShardLayout(order, n_waves, texts.common, _find_hot_contexts(snapshot))
        )
        shards_per_wave = expr(
            f"sum(n_symbols) DIV {n_waves * _SHARD_SYMBOLS} + 1 AS wave_shards"
        )
        blocks = join_lookup(
            snapshot.rows,
            snapshot.rows.groupBy("model").agg(shards_per_wave),
            ["model"],
        )

        def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
            return rows.repartition(n_partitions, *keys).groupBy(*keys)

        def group_by_shard(wave: int, by_text: bool) -> GroupedData:
            def partition_ngrams(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for block in _each_row(batches):
                    yield from layout.value.deal(block, wave, by_text)

            symbols = blocks.drop("rows", "forms", "contexts").coalesce(n_partitions)
            return repartition_and_group(
                symbols.mapInArrow(partition_ngrams, _NGRAMS_SCHEMA), "model", "shard"
            )

        def count_ngrams(ngrams: pa.Table) -> pa.Table:
            return _release_memory_and_return(
                pa.Table.from_pylist(list(_NgramShard(ngrams).tallies(n_bins)))
            )

        def aggregate_counts(tallies: pa.Table) -> pa.Table:
            return _release_memory_and_return(
                pa.Table.from_pylist(list(_aggregate_shard_counts(tallies, n_bins)))
            )

        def score_ngrams(ngrams: pa.Table, totals: pa.Table) -> pa.Table:
            return _release_memory_and_return(
                _sum_log_probs_by_text(ngrams, _NgramShard(ngrams).logs(totals, n_bins))
            )

        with scratch_tables(spark) as store_partial_counts:
            waves = (group_by_shard(wave, by_text=False) for wave in range(n_waves))
            wave_counts = (
                shards.applyInArrow(count_ngrams, _COUNTS_SCHEMA) for shards in waves
            )
            partial_counts, aggregates = (
                _union_all(map(store_partial_counts, wave_counts)),
                [],
            )
            for length in range(order, -1, -1):
                # Most partial counts are for unigrams, so aggregate those in waves too.
                n_parts = (n_waves + 1) // 2 if length == 1 else 1
                level_counts = partial_counts.where(f"length = {length}")
                for part in range(n_parts):
                    bins = repartition_and_group(
                        level_counts.where(f"bin % {n_parts} = {part}"), "bin"
                    )
                    aggregates.append(
                        store(bins.applyInArrow(aggregate_counts, _COUNTS_SCHEMA))
                    )
                    partial_counts = partial_counts.union(
                        aggregates[-1].where(f"shard = {_SENTINEL_ID}")
                    )

        log_probs = []
        for wave in range(n_waves):
            wave_totals = _union_all(aggregates).where(
                f"shard <> {_SENTINEL_ID} AND shard % {n_waves} = {wave}"
            )
            cogrouped = group_by_shard(wave, by_text=True).cogroup(
                repartition_and_group(wave_totals, "model", "shard")
            )
            by_block = cogrouped.applyInArrow(score_ngrams, _LOG_PROBS_SCHEMA).groupBy(
                "block"
            )
            log_probs.append(
                store(by_block.applyInArrow(_merge_log_probs, _LOG_PROBS_SCHEMA))
            )
        passthrough = snapshot.rows.select("block", "rows", "lengths").groupBy("block")
        entropies = passthrough.cogroup(
            _union_all(log_probs).groupBy("block")
        ).applyInArrow(_compute_block_entropies, output_schema)
        return write_aside(entropies, spark)


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release unused Arrow memory left by earlier groups and return ``result`` unchanged."""
    pa.default_memory_pool().release_unused()
    return result


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _common_words(counts: DataFrame) -> np.ndarray:
    """Hash the most frequent words. Their short IDs only save space and do not affect results."""
    repeated = counts.where(f"n > 1 AND length(token) <= {_MAX_COMMON_WORD_LENGTH}")
    ranked = (
        repeated.groupBy("token").agg(expr("-sum(n) AS rank")).orderBy("rank", "token")
    )
    return _hash_words(ranked.limit(_ESCAPE_ID - _FIRST_WORD).toArrow()["token"])


def _hash_words(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


def _find_hot_contexts(blocks: Snapshot) -> np.ndarray:
    """Collect the keys of the hot contexts to split. There can be only a few per shard."""
    sample_counts = (
        blocks.rows.select(explode("contexts").alias("key")).groupBy("key").count()
    )
    return (
        sample_counts.where(col("count") >= _SAMPLES_PER_HOT_CONTEXT)
        .toArrow()["key"]
        .to_numpy()
        .view(np.uint64)
    )


class _ShardLayout:
    """Partitioner that assigns each n-gram to a wave and a shard."""

    def __init__(
        self, order: int, n_waves: int, vocabulary: pd.Index, crowded: np.ndarray
    ):
        self.order, self.n_waves = order, n_waves
        self.n_names = _FIRST_WORD + len(vocabulary)
        self.crowded = pd.Index(crowded)
        self.crowded_names: dict[int, np.ndarray] = {}

    def _is_crowded(self, model: int, names: np.ndarray) -> np.ndarray:
        """Flag the tokens that are hot contexts. For large blocks, cache a lookup by short ID."""

        def is_hot(names: np.ndarray) -> np.ndarray:
            return self.crowded.get_indexer(_hash_ngrams(model, names[None])) >= 0

        if model not in self.crowded_names:
            if len(names) < self.n_names:
                return is_hot(names)
            self.crowded_names[model] = is_hot(np.arange(self.n_names, dtype=np.uint64))
        hot_mask = self.crowded_names[model].take(names.view(np.int64), mode="clip")
        rare_indices = np.flatnonzero(names >= self.n_names)
        hot_mask[rare_indices] = is_hot(names.take(rare_indices))
        return hot_mask

    def deal(
        self, block: dict, wave: int, by_text: bool = True
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per shard with its n-grams, their text indices and depth/fold tags.

        The depth is the length up to which an n-gram's suffixes are shared with other shards.
        If ``by_text`` is false, text indices are omitted and the n-grams are sorted by context,
        which compresses far better.
        """
        token_ids = _unpack_token_ids(block["names"])[0]
        offsets = lengths_to_offsets(_unpack(block["lengths"])[0].astype(np.int64) + 1)
        low_bytes = token_ids.astype(np.uint8)
        # Compute the modulo with floor division, which is many times faster than % in NumPy.
        in_wave = low_bytes - low_bytes // self.n_waves * self.n_waves == wave
        in_wave[offsets[1:] - 1] = False
        positions = np.flatnonzero(in_wave) + 1
        if not len(positions):
            return
        grams = _extract_ngrams(token_ids, positions, self.order)

        keys = _hash_ngrams(block["model"], grams[1:2])
        depths = np.ones(len(positions), np.uint16)
        hot_indices = np.arange(len(positions))
        if self.order > 1:
            hot_indices = np.flatnonzero(self._is_crowded(block["model"], grams[1]))
            depths[hot_indices] = 2
        for depth, previous_tokens in enumerate(grams[2:], 3):
            keys[hot_indices] = extended_keys = _mix_hashes(
                keys.take(hot_indices) ^ previous_tokens.take(hot_indices)
            )
            hot_indices = hot_indices.compress(
                self.crowded.get_indexer(extended_keys) >= 0
            )
            depths[hot_indices] = depth
        keys[hot_indices] = _mix_hashes(keys[hot_indices] ^ np.uint64(block["block"]))
        shards = _downcast((keys >> 32) * block["wave_shards"] >> 32)

        if by_text:
            sort_order = np.argsort(shards, stable=True)
            text_indices = np.arange(len(offsets) - 1).repeat(
                np.diff(np.searchsorted(positions, offsets))
            )
            text_indices = text_indices.take(sort_order)
        else:
            sort_order = _argsort_by_context(shards, grams)
        tags = 2 * depths + np.unpackbits(_unpack(block["halves"])).take(positions)
        tags = tags.take(sort_order)
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "model": block["model"],
                    "shard": shard * self.n_waves + wave,
                    "block": block["block"],
                    "grams": _pack_token_ids(
                        grams.take(sort_order[shard_slice], axis=1)
                    ),
                    "marks": _pack(tags[shard_slice]),
                    "texts": (
                        _pack_ascending(text_indices[shard_slice]) if by_text else b""
                    ),
                }
                for shard, shard_slice in _iter_runs(shards[sort_order])
            ]
        )


@dataclass(frozen=True)
class _NgramLevel:
    """Distinct n-grams of one model and length, with their ``counts`` in each fold.

    ``grams`` has one row per word position, last word first. ``numbers`` maps each input item to
    its distinct n-gram, and ``places`` holds the index of one input item per distinct n-gram.
    """

    model: int
    grams: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, model: int, grams: np.ndarray, weights: Iterable[np.ndarray]
    ) -> _NgramLevel:
        group_ids, unique_indices = distinct(_hash_ngrams(model, grams))
        return cls(
            model,
            grams.take(unique_indices, axis=1),
            _sum_by_group(group_ids, weights),
            group_ids,
            unique_indices,
        )

    def spectrum(self, mask: np.ndarray | bool) -> tuple[np.ndarray, np.ndarray]:
        """Return this level's key and, per fold, how many n-grams have each count from 1 to 4."""
        counts_of_counts = [
            np.bincount(np.minimum(n, 5) * mask, minlength=6)[1:5] for n in self.counts
        ]
        key = _hash_ngrams(
            self.model, np.array([[_ESCAPE_ID], [len(self.grams)]], np.uint64)
        )
        return key, np.concatenate(counts_of_counts)[:, None]

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct context keys and the context index of each n-gram."""
        keys = _hash_ngrams(self.model, self.grams[1:])
        context_ids, unique_indices = distinct(keys)
        return keys.take(unique_indices), context_ids

    def followers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the context keys and their continuation statistics.

        Each fold has four values: the number of continuations with a count of 1, 2 and 3 or more,
        and the sum of their counts.
        """
        keys, context_ids = self.contexts()
        stats = np.empty((2, 4, len(keys)), np.int64)
        for fold_stats, n in zip(stats, self.counts):
            flat_indices = np.minimum(n, 3) * len(keys) + context_ids
            fold_stats[:3] = np.bincount(flat_indices, minlength=4 * len(keys)).reshape(
                4, -1
            )[1:]
            fold_stats[3] = np.bincount(context_ids, n)
        return keys, stats.reshape(8, -1)


class _NgramShard:
    """The n-grams assigned to one shard, counted at every length from unigrams up."""

    def __init__(self, ngrams: pa.Table):
        self.model = ngrams["model"][0].as_py()
        self.shard = ngrams["shard"][0].as_py()
        grams = np.hstack(
            [_unpack_token_ids(part) for part in ngrams["grams"].to_pylist()]
        )
        tags = _unpack_all(ngrams["marks"])[0]
        self.halves = tags & 1 > 0
        depths = tags >> 1
        weights = [~self.halves, self.halves]
        self.levels: list[tuple[_NgramLevel, np.ndarray]] = []
        for length in range(len(grams), 0, -1):
            level = _NgramLevel.of(self.model, grams[:length], weights)
            grams, depths = level.grams, depths[level.places]
            shared = depths >= length
            self.levels.insert(0, (level, shared))
            # A lower-order n-gram is counted once per distinct preceding symbol. For shared
            # n-grams, this happens when their bin is aggregated.
            weights = (level.counts > 0) & ~shared

    def tallies(self, n_bins: int) -> Iterator[dict]:
        """Yield partial counts for shared n-grams and summaries, plus raw counts for unigrams."""
        for level, shared in self.levels:
            grams, counts = (
                rows.compress(shared, axis=1) for rows in (level.grams, level.counts)
            )
            if len(level.grams) == 1:
                counts = np.vstack([counts, self._occurrences()])
            yield from _build_bin_rows(self.model, self.shard, grams, counts, n_bins)
        yield from _build_bin_rows(
            self.model, self.shard, *self._summaries(), n_bins, length=0
        )

    def logs(self, totals: pa.Table, n_bins: int) -> np.ndarray:
        """Return each input n-gram's log probability, interpolated from the shortest suffix up."""

        def lookup_totals(length: int, lookup_keys: np.ndarray) -> np.ndarray:
            level_totals = totals.filter(pc.equal(totals["length"], length)).sort_by(
                "bin"
            )
            positions = np.empty(lookup_keys.shape[1], np.int64)
            positions[_assign_bins(lookup_keys, n_bins)[1]] = np.arange(len(positions))
            return (
                _unpack_all(level_totals["tallies"])
                .take(positions, axis=1)
                .astype(np.int64)
            )

        summary_keys = self._summaries()[0]
        summaries = lookup_totals(0, summary_keys)
        summary_index = pd.Index(summary_keys[0])
        for length, (level, shared) in enumerate(self.levels, 1):
            if shared.any():
                shared_totals = lookup_totals(
                    length, level.grams.compress(shared, axis=1)
                )
                for counts, fold_totals in zip(level.counts, shared_totals):
                    counts.put(np.flatnonzero(shared), fold_totals)
            if length == 1:
                probs = (shared_totals[2:] + 1 / POSSIBLE_WORDS) / (
                    summaries[:2, :1] + 1.0
                )
            keys, context_ids = level.contexts()
            shared_contexts = pd.unique(context_ids.compress(shared))
            context_stats = summaries[
                :, summary_index.get_indexer(keys[shared_contexts])
            ].reshape(2, 4, len(shared_contexts))
            counts_of_counts = summaries[:, length].reshape(2, 4).tolist()
            for fold, (*continuations, shared_context_totals) in enumerate(
                context_stats
            ):
                discounts, fold_counts = (
                    np.array(_estimate_discounts(*counts_of_counts[fold])),
                    level.counts[fold],
                )
                ngram_discounts = discounts.take(fold_counts, mode="clip")
                backoff_mass = np.bincount(context_ids, ngram_discounts)
                context_totals = np.bincount(context_ids, fold_counts)
                backoff_mass[shared_contexts] = sum(
                    n * discounts[k] for k, n in enumerate(continuations, 1)
                )
                context_totals[shared_contexts] = shared_context_totals
                unseen = context_totals == 0
                # A context unseen in this fold backs off entirely to the lower order.
                probs[fold] *= (backoff_mass + unseen).take(context_ids)
                probs[fold] += fold_counts - ngram_discounts
                probs[fold] /= (context_totals + unseen).take(context_ids)
            if length < len(self.levels):
                probs = probs.take(level.numbers, axis=1)
        return np.log(probs.take(level.numbers + ~self.halves * probs.shape[1]))

    def _occurrences(self) -> np.ndarray:
        counts = self.levels[-1][0].counts
        for level, _ in reversed(self.levels[:-1]):
            counts = _sum_by_group(level.numbers, counts)
        return counts

    def _summaries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and values for fold sizes, counts of counts by length and shared contexts."""
        fold_sizes = np.zeros((8, 1), np.int64)
        fold_sizes[:2, 0] = self.levels[-1][0].counts.sum(axis=1)
        parts = [(np.zeros(1, np.uint64), fold_sizes)]
        parts += [level.spectrum(~shared) for level, shared in self.levels]
        for level, shared in self.levels:
            keys = pd.unique(
                _hash_ngrams(self.model, level.grams[1:].compress(shared, axis=1))
            )
            parts.append((keys, np.zeros((8, len(keys)), np.int64)))
        return _concat_summaries(parts)


def _aggregate_shard_counts(tallies: pa.Table, n_bins: int) -> Iterator[dict]:
    """Yield the totals for each shard's entries, plus derived summaries and lower-order counts.

    N-gram counts are summed per model; all other statistics are summed across models.
    """
    tallies, length = tallies.sort_by("model"), tallies["length"][0].as_py()
    parts = [_unpack_token_ids(part) for part in tallies["grams"].to_pylist()]
    grams = np.hstack(parts)
    offsets = lengths_to_offsets([part.shape[1] for part in parts])
    totals = _unpack_all(tallies["tallies"]).astype(np.int64)
    counts, global_stats = np.split(totals, [2 if length else 0])
    if len(global_stats):
        group_ids = distinct(grams[0])[0]
        global_stats[:] = _sum_by_group(group_ids, global_stats).take(group_ids, axis=1)
    for model, rows in _iter_runs(tallies["model"].to_numpy()) if length else ():
        model_slice = slice(offsets[rows.start], offsets[rows.stop])
        level = _NgramLevel.of(model, grams[:, model_slice], counts[:, model_slice])
        counts[:, model_slice] = level.counts.take(level.numbers, axis=1)
        summaries = _concat_summaries([level.spectrum(True), level.followers()])
        yield from _build_bin_rows(model, _SENTINEL_ID, *summaries, n_bins, length=0)
        if length > 1:
            lower_level = _NgramLevel.of(model, level.grams[:-1], level.counts > 0)
            # Pad with zeros because the shards have already reported raw unigram counts.
            padded = np.pad(lower_level.counts, [(0, 2 if length == 2 else 0), (0, 0)])
            yield from _build_bin_rows(
                model, _SENTINEL_ID, lower_level.grams, padded, n_bins
            )
    sources = tallies.drop_columns(["grams", "tallies"]).to_pylist()
    for source, (start, stop) in zip(sources, pairwise(offsets)):
        if source["shard"] != _SENTINEL_ID:
            yield source | {"grams": b"", "tallies": _pack(totals[:, start:stop])}


def _build_bin_rows(
    model: int,
    shard: int,
    grams: np.ndarray,
    tallies: np.ndarray,
    n_bins: int,
    length: int | None = None,
) -> Iterator[dict]:
    """Yield one row per bin. Summaries are identified by a single key and use ``length`` 0."""
    bins, sort_order = _assign_bins(grams, n_bins)
    for bin_id, bin_slice in _iter_runs(bins[sort_order]):
        yield {
            "model": model,
            "shard": shard,
            "length": len(grams) if length is None else length,
            "bin": bin_id,
            "grams": _pack_token_ids(grams.take(sort_order[bin_slice], axis=1)),
            "tallies": _pack(tallies.take(sort_order[bin_slice], axis=1)),
        }


def _assign_bins(grams: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct n-gram's bin and the sort order used for partial counts and totals."""
    bins = _downcast((_hash_ngrams(0, grams) >> 32) * n_bins >> 32)
    return bins, np.lexsort([*grams, bins])


def _sum_log_probs_by_text(ngrams: pa.Table, logs: np.ndarray) -> pa.Table:
    """Sum log probabilities for each text with n-grams in this shard, with one row per block."""
    texts, sums, start = [], [], 0
    for text_indices in map(_unpack_ascending, ngrams["texts"].to_pylist()):
        run_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        texts.append(_pack_ascending(text_indices[run_starts]))
        sums.append(
            np.add.reduceat(
                logs[start : start + len(text_indices)], run_starts
            ).tobytes()
        )
        start += len(text_indices)
    return pa.table(
        [ngrams["block"], ngrams["shard"], texts, sums], names=_LOG_PROBS_COLUMNS
    )


def _merge_log_probs(block: pa.Table) -> pa.Table:
    sums = _sum_block_log_probs(block)
    texts = _pack_ascending(np.arange(len(sums)))
    min_shard = pc.min(block["shard"]).as_py()
    return pa.table(
        [block["block"][:1], [min_shard], [texts], [sums.tobytes()]],
        names=_LOG_PROBS_COLUMNS,
    )


def _sum_block_log_probs(block: pa.Table) -> np.ndarray:
    block = block.sort_by("shard")
    text_indices = np.concatenate(
        [_unpack_ascending(part) for part in block["texts"].to_pylist()]
    )
    return np.bincount(text_indices, np.frombuffer(b"".join(block["logs"].to_pylist())))


def _compute_block_entropies(block: pa.Table, logs: pa.Table) -> pa.Table:
    rows = pa.ipc.open_stream(block["rows"][0].as_buffer()).read_all()
    entropies = -_sum_block_log_probs(logs) / _unpack_all(block["lengths"])[0]
    return rows.append_column("word_entropy", pa.array(entropies))


def _estimate_discounts(*n: int) -> list[float]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if min(n[:3]) > 0:
        discounts = [
            k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]
            for k in range(1, 4)
        ]
        if min(discounts) > 0:
            return [0, *discounts]
    return [0, *FALLBACK_DISCOUNTS]


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for model in pc.unique(batch["model"]):
            model_batch = batch.filter(pc.equal(batch["model"], model))
            for rows in slices(model_batch["text"], _BLOCK_BYTES):
                yield model_batch[rows]
    release_memory()


def _encode_block(
    rows: pa.RecordBatch,
    order: int,
    share: float,
    vocabulary: pd.Index = _EMPTY_VOCABULARY,
    alphabet: Alphabet | None = None,
) -> pa.RecordBatch:
    """Encode one block as token IDs, fold assignments and contexts sampled at rate ``share``.

    The ``forms`` column holds the alphabet's symbols: one per short ID, then one per full hash.
    """
    tokens, n_tokens = split_tokens(rows["text"], with_marks=True)
    encoded = tokens.dictionary_encode()
    text_starts = lengths_to_offsets(n_tokens + 1)[:-1]
    word_hashes = _hash_words(encoded.dictionary)
    dict_indices = encoded.indices.to_numpy().astype(np.int64)
    ranks = vocabulary.get_indexer(word_hashes)
    token_ids = np.where(
        ranks < 0, word_hashes, (ranks + _FIRST_WORD).astype(np.uint64)
    )
    boundaries = lengths_to_offsets(n_tokens).repeat(2)[1:-1]
    token_ids = np.insert(
        token_ids.take(dict_indices), boundaries, np.tile([_BEGIN, _END], len(n_tokens))
    )
    folds = assign_folds(
        *unpack_binary_array(encoded.dictionary), n_tokens, order, dict_indices
    )
    folds = np.insert(folds, text_starts, 0)
    symbol_table = np.zeros(_FIRST_WORD + ranks.max(initial=0) + 1, np.uint32)
    if alphabet:
        symbols = alphabet.symbols(encoded.dictionary)
        is_rare = ranks < 0
        symbol_table[ranks[~is_rare] + _FIRST_WORD] = symbols[~is_rare]
        symbol_table = np.append(
            symbol_table,
            symbols.take(dict_indices.compress(is_rare.take(dict_indices))),
        )

    rng = np.random.default_rng(xxh64_intdigest(word_hashes))
    positions = rng.integers(len(token_ids), size=rng.binomial(len(token_ids), share))
    sample = _extract_ngrams(
        token_ids, positions[token_ids[positions] != _BEGIN], order
    )
    contexts = [
        _hash_ngrams(rows["model"][0].as_py(), sample[1 : n + 1])
        for n in range(1, order)
    ]

    passthrough = rows.drop_columns("text")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, passthrough.schema) as stream:
        stream.write(passthrough)
    return pa.record_batch(
        {
            "model": rows["model"][:1],
            "rows": [sink.getvalue().to_pybytes()],
            "lengths": [_pack(n_tokens + 1)],
            "names": [_pack_token_ids(token_ids)],
            "halves": [_pack(np.packbits(folds))],
            "forms": [_pack(symbol_table)],
            "contexts": [np.array(contexts, np.uint64).ravel().view(np.int64)],
            "n_symbols": [len(token_ids)],
        }
    )


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()
    release_memory()


def _extract_ngrams(
    symbols: np.ndarray, positions: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-grams ending at ``positions`` as columns, last symbol first."""
    rows = [symbols.take(positions)]
    for _ in range(1, order):
        # Repeat the start marker as padding so that no n-gram crosses into the previous text.
        positions = positions - (rows[-1] != _BEGIN)
        rows.append(symbols.take(positions))
    return np.array(rows)


def _argsort_by_context(shards: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Argsort n-grams by shard, context and last word, using short IDs for speed."""
    last, *context = map(_to_short_ids, grams)
    return np.lexsort([last, *reversed(context), shards])


def _hash_ngrams(model: int, grams: np.ndarray) -> np.ndarray:
    """Hash each n-gram (a column of ``grams``) together with the model ID."""
    keys = _mix_hashes(np.array([model]).astype(np.uint64) + _HASH_MULTIPLIER).repeat(
        grams.shape[1]
    )
    for words in grams:
        keys ^= words
        keys = _mix_hashes(keys)
    return keys


def _mix_hashes(keys: np.ndarray) -> np.ndarray:
    keys = keys * _HASH_MULTIPLIER
    keys ^= keys >> 32
    keys *= _HASH_MULTIPLIER
    return keys


def _sum_by_group(group_ids: np.ndarray, rows: Iterable[np.ndarray]) -> np.ndarray:
    return np.array([np.bincount(group_ids, row) for row in rows], np.int64)


def _concat_summaries(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, stats = map(np.hstack, zip(*parts))
    return keys[None], stats


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of equal values."""
    run_starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    bounds = pairwise([0, *run_starts.tolist(), len(values)])
    return (
        (int(values[start]), slice(start, stop))
        for start, stop in bounds
        if start < stop
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, np.min_scalar_type(values.max(initial=0)))


def _pack(values: np.ndarray) -> bytes:
    """Compress rows of non-negative integers as byte planes, least significant byte first."""
    rows = np.atleast_2d(values)
    width = max((int(rows.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.empty((width, *rows.shape), np.uint8)
    planes[0] = rows
    for byte_index in range(1, width):
        planes[byte_index] = rows >> 8 * byte_index
    return struct.pack(_HEADER_FORMAT, *planes.shape) + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def _unpack(packed: bytes) -> np.ndarray:
    width, n_rows, n_columns = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], width * n_rows * n_columns, "zstd"
    )
    *lower_planes, highest_plane = np.frombuffer(planes, np.uint8).reshape(
        width, n_rows, n_columns
    )
    values = highest_plane.astype(np.min_scalar_type(256**width - 1))
    for plane in reversed(lower_planes):
        values *= 256
        values |= plane
    return values


def _unpack_all(parts: pa.ChunkedArray) -> np.ndarray:
    return np.hstack([_unpack(part) for part in parts.to_pylist()])


def _pack_ascending(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=0))


def _unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.int64)


def _to_short_ids(names: np.ndarray) -> np.ndarray:
    return np.minimum(names, _ESCAPE_ID).astype(np.uint16)


def _pack_token_ids(names: np.ndarray) -> bytes:
    """Compress the short IDs and append the full hashes as is, since they do not compress."""
    short_ids = _to_short_ids(names)
    packed = _pack(short_ids)
    hashes = np.extract(short_ids == _ESCAPE_ID, names)
    return struct.pack("<Q", len(packed)) + packed + hashes.tobytes()


def _unpack_token_ids(packed: bytes) -> np.ndarray:
    end = 8 + struct.unpack_from("<Q", packed)[0]
    short_ids = _unpack(packed[8:end])
    token_ids = short_ids.astype(np.uint64)
    token_ids.put(
        np.flatnonzero(short_ids == _ESCAPE_ID), np.frombuffer(packed[end:], np.uint64)
    )
    return token_ids
