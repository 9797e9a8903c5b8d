"""N-gram language models with interpolated modified Kneser-Ney smoothing, trained on Spark.

Estimation follows Chen and Goodman (1998). Many models are fitted at once, with each text assigned
to a model by a 64-bit hash. The most frequent words and punctuation marks get their own symbols.
Out-of-vocabulary words map to a class based on the type of their first byte, plus their length if
they have a common suffix, or the suffix itself otherwise. The vocabulary grows with the corpus, and
the alphabet size bounds every group used in estimation. These models capture the structure of a
text, while ``word_model`` captures its wording.

A model gives optimistic scores on its training data, especially on heavily duplicated text. To
score a corpus against itself, its n-grams can be split into two folds, each scored by the model
trained on the other. An n-gram's fold is determined by the hash of a word shortly before it, so all
copies of a passage get the same folds in any document, and the assignment is robust to most edits.

Texts are encoded once, and the stored symbols are reused for counting and scoring. A fitted model
is a table of hashes and log values, which tasks binary-search as two sorted arrays. If it is too
large to broadcast, the encoded texts are partitioned into blocks, and each block is joined to only
the entries it needs.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from wardsight.llm.texts import (
    to_binary_array,
    distinct,
    lengths_to_offsets,
    unpack_binary_array,
    release_memory,
    slices,
    sliding_extreme,
    split_tokens,
)
from wardsight.operators.joins import join_lookup
from wardsight.session import max_broadcast_bytes
from wardsight.workspace import Snapshot, Store, create_snapshot, write_aside

# Symbols start at 1 so that packed n-grams of different lengths never collide.
_BEGIN, _END, _FIRST_CLASS = 1, 2, 3
_CLASS_ENDINGS, _CLASS_LENGTHS = 509, 16
_CLASS_FORMS = _CLASS_ENDINGS + _CLASS_LENGTHS
_CLASS_KINDS = np.zeros(256, np.int64)
_CLASS_KINDS[list(string.ascii_uppercase.encode())] = 1
_CLASS_KINDS[list(string.digits.encode())] = 2
_CLASS_KINDS[list(string.punctuation.encode())] = 3
_FIRST_WORD_SYMBOL = _FIRST_CLASS + 4 * _CLASS_FORMS
_TOKENS_PER_NGRAM = 16

# Distinguishes the model hashes of the two folds. Packed n-grams never use this bit.
_FOLD_BIT = np.iinfo(np.int64).min
_FOLD_LOOKBACK = 16
_LONG_WORD_LENGTH = 5
_BYTE_HASHES = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)

_ENTRY_BYTES = 12
_ENCODED_SLICE_BYTES = 2**19
_BLOCK_SLICES = 128
# Tasks flush their buffered counts at this threshold, regardless of input size.
_MAX_BUFFERED_COUNTS = 2**20
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams for a valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Alphabet:
    """Encodes texts as symbols and packs n-grams into integers, last symbol in the low bits."""

    words: tuple[bytes, ...]
    endings: tuple[bytes, ...]
    order: int
    in_halves: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.order * self.bits <= 62:
            raise ValueError(
                "n-grams of this order and vocabulary do not fit in 62 bits"
            )

    @property
    def n_outcomes(self) -> int:
        """The number of symbols that can be predicted (all except ``_BEGIN``)."""
        return _FIRST_WORD_SYMBOL + len(self.words) - _END

    @property
    def bits(self) -> int:
        return (_FIRST_WORD_SYMBOL + len(self.words)).bit_length()

    @property
    def _code(self) -> np.dtype:
        """The smallest dtype that holds a symbol plus its fold in the lowest bit."""
        return np.min_scalar_type(2 ** (self.bits + 1) - 1)

    def spell(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as its token symbols plus an end symbol, each tagged with its fold."""
        tokens, n_tokens = split_tokens(texts, with_marks=True)
        encoded = tokens.dictionary_encode()
        words = encoded.dictionary
        word_indices = encoded.indices.to_numpy()
        folds = self.in_halves and assign_folds(
            *unpack_binary_array(words), n_tokens, self.order, word_indices
        )
        return self.join(self.symbols(words).take(word_indices), n_tokens, folds)

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol, or to its class symbol if it is out of vocabulary."""
        data, offsets = unpack_binary_array(words)
        lengths = np.diff(offsets)
        suffixes = (
            data[offsets[1:] - 1] * np.int64(257)
            + data[offsets[1:] - np.minimum(lengths, 2)]
        )
        has_common_suffix = np.isin(
            suffixes, [257 * suffix[-1] + suffix[0] for suffix in self.endings]
        )
        length_forms = _CLASS_ENDINGS + np.minimum(lengths, _CLASS_LENGTHS) - 1
        forms = np.where(has_common_suffix, length_forms, suffixes % _CLASS_ENDINGS)
        class_symbols = (
            _FIRST_CLASS + _CLASS_KINDS[data[offsets[:-1]]] * _CLASS_FORMS + forms
        )
        vocab_indices = (
            pc.index_in(words, pa.array(self.words, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            vocab_indices < 0, class_symbols, _FIRST_WORD_SYMBOL + vocab_indices
        ).astype(self._code)

    def join(
        self, symbols: np.ndarray, n_tokens: np.ndarray, halves: np.ndarray | bool
    ) -> pa.BinaryArray:
        """Build encoded texts from flattened token symbols and the n-gram folds in ``halves``."""
        codes = 2 * np.insert(
            symbols.astype(self._code, copy=False), np.cumsum(n_tokens), _END
        )
        if self.in_halves:
            codes |= halves
        return to_binary_array(
            codes, lengths_to_offsets(n_tokens + 1) * self._code.itemsize
        )

    def ngrams(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol, along with its text index and fold."""
        data, offsets = unpack_binary_array(encoded)
        codes = data.view(self._code)
        offsets = offsets // self._code.itemsize
        lagged_symbols = codes >> 1
        grams = lagged_symbols.astype(np.int64)
        for lag in range(1, self.order):
            lagged_symbols = np.roll(lagged_symbols, 1)
            lagged_symbols[offsets[:-1]] = _BEGIN
            grams |= lagged_symbols.astype(np.int64) << lag * self.bits
        text_indices = np.repeat(np.arange(len(encoded)), np.diff(offsets))
        return grams, text_indices, (codes & 1).astype(np.int64) * _FOLD_BIT

    def questions(self, encoded: pa.Array, model: pa.Array) -> tuple[np.ndarray, ...]:
        """Like ``ngrams``, but return the hash of the scoring model instead of the fold."""
        grams, text_indices, folds = self.ngrams(encoded)
        return (
            grams,
            text_indices,
            model.to_numpy()[text_indices] ^ folds ^ (_FOLD_BIT * self.in_halves),
        )


def assign_folds(
    data: np.ndarray,
    offsets: np.ndarray,
    n_tokens: np.ndarray,
    order: int,
    word_indices: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Assign each n-gram a fold from one bit of the maximum hash of the long words just before it.

    ``data`` holds either all tokens, or distinct words that ``word_indices`` maps the tokens to.
    """
    word_hashes = np.diff(
        np.insert(_BYTE_HASHES.take(data), 0, 0).cumsum(dtype=np.uint32).take(offsets)
    )
    priorities = (
        np.minimum(np.diff(offsets), _LONG_WORD_LENGTH).astype(np.uint32) << 24
        | word_hashes >> 8
    )
    # Zero-pad between texts so that the window never reaches into a previous text.
    padded = np.insert(
        priorities[word_indices], lengths_to_offsets(n_tokens).repeat(_FOLD_LOOKBACK), 0
    )
    window_folds = (
        sliding_extreme(np.maximum, padded[1:], _FOLD_LOOKBACK).astype(np.uint8) & 1
    )
    starts = lengths_to_offsets(n_tokens + _FOLD_LOOKBACK)[:-1]
    lengths = n_tokens + 1
    window_indices = np.arange(lengths.sum()) + (
        starts - lengths_to_offsets(lengths)[:-1] - order
    ).repeat(lengths)
    return window_folds.take(np.maximum(window_indices, starts.repeat(lengths)))


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models. ``entries`` holds ``hash, log`` rows of probabilities and backoff weights."""

    alphabet: Alphabet
    entries: Snapshot


@dataclass(frozen=True)
class EncodedTexts:
    """Compressed row ``slices`` with encoded ``text`` and the ``carried`` pass-through columns."""

    alphabet: Alphabet
    slices: Snapshot
    carried: StructType


def max_vocabulary_size(n_tokens: int, order: int) -> int:
    """Return the largest vocabulary size the corpus supports before n-gram counts get too sparse.

    It grows at most as a cube root: about 400 words for 10**9 tokens, and 40,000 for 10**15.
    """
    return round((n_tokens / _TOKENS_PER_NGRAM) ** (1 / max(order, 3)))


def count_tokens(texts: DataFrame, store: Store = write_aside) -> DataFrame:
    """Count tokens in ``model, text`` (bytes) rows and materialize them as ``model, token, n``."""
    partial_counts = texts.select("model", "text").mapInArrow(
        _count_tokens, "model bigint, token binary, n bigint"
    )
    return store(_sum_partial_counts(partial_counts, "model", "token"))


def build_alphabet(
    texts: DataFrame, size: int, order: int, in_halves: bool = False
) -> Alphabet:
    """Build an alphabet from ``model, text`` rows. See ``build_alphabet_from_counts``."""
    return build_alphabet_from_counts(count_tokens(texts), size, order, in_halves)


def build_alphabet_from_counts(
    counts: DataFrame, size: int, order: int, in_halves: bool = False
) -> Alphabet:
    """Build an alphabet from the most frequent tokens and suffixes in ``count_tokens`` output.

    Selects the top ``size`` of each, plus more tokens up to ``max_vocabulary_size``. Counts are
    divided by the square root of their model's token total so that small models are represented
    too. Ties are broken by byte order.
    """
    totals = create_snapshot(
        counts.groupBy("model").agg(F.sum("n").alias("total")),
        n_tokens=expr("coalesce(sum(total), 0)"),
    )
    counts_with_totals = join_lookup(counts, totals, ["model"])

    def get_top_tokens(token_counts: DataFrame, n: int) -> tuple[bytes, ...]:
        ranked = token_counts.groupBy("token").agg(
            expr("-max(n / sqrt(total)) AS rank")
        )
        return tuple(
            bytes(row.token) for row in ranked.orderBy("rank", "token").take(n)
        )

    suffix_groups = counts_with_totals.groupBy(
        "model", "total", expr("substring(token, -2) AS token")
    )
    suffix_counts = suffix_groups.agg(F.sum("n").alias("n"))
    max_vocab_size = max_vocabulary_size(totals.measures["n_tokens"], order)
    words = get_top_tokens(counts_with_totals, max(size, max_vocab_size))
    return Alphabet(words, get_top_tokens(suffix_counts, size), order, in_halves)


def encode_texts(
    texts: DataFrame, alphabet: Alphabet, store: Store = write_aside
) -> EncodedTexts:
    """Encode ``model, text`` (bytes) rows and store them along with their other columns."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = [
                alphabet.spell(batch["text"][row_slice])
                for row_slice in slices(batch["text"])
            ]
            encoded = batch.drop_columns("text").append_column(
                "text", pa.concat_arrays(parts)
            )
            # Sort by model, since texts of the same model have more n-grams in common.
            yield encoded.sort_by("model")

    return EncodedTexts(
        alphabet, store_slices(texts, encode_batches, store), texts.drop("text").schema
    )


def store_slices(
    source: DataFrame, encode_fn: Callable[..., Iterator], store: Store
) -> Snapshot:
    """Encode the batches of ``source`` with ``encode_fn`` and store them as compressed slices."""
    packed = source.mapInArrow(
        lambda batches: _pack_slices(encode_fn(batches)), "slice binary"
    )
    return create_snapshot(
        packed.withColumn("slice_id", monotonically_increasing_id()), store
    )


def fit_models(texts: DataFrame | EncodedTexts, alphabet: Alphabet) -> LanguageModels:
    """Count all n-grams in ``model, text`` (bytes) rows and fit each model."""
    if not isinstance(texts, EncodedTexts):
        texts = encode_texts(texts.select("model", "text"), alphabet)
    partial_counts = texts.slices.rows.select("slice").mapInArrow(
        partial(_count_ngrams, alphabet=alphabet), "model bigint, gram bigint, n bigint"
    )
    highest_order_counts = write_aside(
        _sum_partial_counts(partial_counts, "model", "gram")
    )
    counts_by_order = [highest_order_counts.withColumn("length", lit(alphabet.order))]
    for length in range(alphabet.order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        suffix = col("gram") % 2 ** (length * alphabet.bits)
        continuation_counts = (
            counts_by_order[-1]
            .groupBy("model", suffix.alias("gram"))
            .agg(count("*").alias("n"))
        )
        counts_by_order.append(
            write_aside(continuation_counts).withColumn("length", lit(length))
        )
    discounts = create_snapshot(
        _estimate_discounts(reduce(DataFrame.unionByName, counts_by_order))
    )

    entries, lower = [], None
    for length, counts in enumerate(reversed(counts_by_order), 1):
        counts = join_lookup(counts, discounts, ["model", "length"])
        probabilities = _interpolate_probabilities(counts, lower, length, alphabet)
        lower = write_aside(probabilities) if length < alphabet.order else probabilities
        ngram_entry = "struct(model ^ (gram * 2) AS hash, float(ln(p)) AS log)"
        backoff_entry = (
            "struct(model ^ (context * 2 + 1) AS hash, float(ln(back_off)) AS log)"
        )
        entries_expr = (
            f"if(opens, array({ngram_entry}, {backoff_entry}), array({ngram_entry}))"
        )
        entries.append(lower.selectExpr(f"inline({entries_expr})"))
    return LanguageModels(
        alphabet, create_snapshot(reduce(DataFrame.unionByName, entries), write_aside)
    )


def with_entropy(texts: DataFrame | EncodedTexts, models: LanguageModels) -> DataFrame:
    """Replace ``text`` (bytes) with its ``entropy`` (log perplexity) under ``model``.

    The end symbol is scored like any token, so entropy is also defined for empty texts. A model
    with no training data falls back to a uniform distribution.
    """
    if not isinstance(texts, EncodedTexts):
        texts = encode_texts(texts, models.alphabet)
    spark = texts.slices.rows.sparkSession
    alphabet = models.alphabet
    output_schema = StructType([*texts.carried, StructField("entropy", DoubleType())])
    if models.entries.n_rows * _ENTRY_BYTES > max_broadcast_bytes(spark):
        return _with_entropy_by_block(texts.slices, models, output_schema)
    lookup_broadcast = spark.sparkContext.broadcast(
        _to_lookup_arrays(models.entries.rows.orderBy("hash").toArrow())
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_block(batch, alphabet, lookup_broadcast.value)
        release_memory()

    return texts.slices.rows.select("slice").mapInArrow(score, output_schema)


def _with_entropy_by_block(
    encoded_slices: Snapshot, models: LanguageModels, output_schema: StructType
) -> DataFrame:
    """Hash-partition the slices into blocks and score each against only the entries it needs.

    Tasks decompress one slice at a time, so blocks can be large. Most n-grams in a large block are
    duplicates, so few model entries are fetched per text.
    """
    alphabet = models.alphabet
    block_id = pmod(
        xxhash64("slice_id"), lit(encoded_slices.n_rows // _BLOCK_SLICES + 1)
    )
    blocks = encoded_slices.rows.select("slice", block_id.alias("block")).groupBy(
        "block"
    )

    def iter_lookup_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        grams, _, model_hashes = alphabet.questions(batch["text"], batch["model"])
        for length in range(1, alphabet.order + 1):
            for keys in _hash_ngrams(grams, model_hashes, length, alphabet):
                yield _deduplicate_sorted(np.sort(keys))

    def collect_lookup_keys(block: pa.Table) -> pa.Table:
        unique_keys = np.empty(0, np.int64)
        for batch in _decompress_block(block):
            # A stable sort only has to merge these sorted runs.
            merged = np.sort(
                np.concatenate([unique_keys, *iter_lookup_keys(batch)]), stable=True
            )
            unique_keys = _deduplicate_sorted(merged)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(unique_keys)),
                "hash": unique_keys,
            }
        )

    def score(block: pa.Table, entries: pa.Table) -> pa.Table:
        lookup_arrays = _to_lookup_arrays(entries.sort_by("hash"))
        return pa.Table.from_batches(_score_block(block, alphabet, lookup_arrays))

    lookup_keys = blocks.applyInArrow(collect_lookup_keys, "block bigint, hash bigint")
    entries_by_block = lookup_keys.join(
        models.entries.rows.hint("merge"), "hash"
    ).groupBy("block")
    return blocks.cogroup(entries_by_block).applyInArrow(score, output_schema)


def _score_block(
    block: pa.Table | pa.RecordBatch,
    alphabet: Alphabet,
    lookup_arrays: tuple[np.ndarray, ...],
) -> Iterator[pa.RecordBatch]:
    for batch in _decompress_block(block):
        entropies = pa.array(
            _compute_entropies(batch["text"], batch["model"], alphabet, *lookup_arrays)
        )
        yield batch.drop_columns("text").append_column("entropy", entropies)


def _pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for row_slice in slices(batch["text"], _ENCODED_SLICE_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write(batch[row_slice])
            yield pa.record_batch({"slice": [sink.getvalue().to_pybytes()]})
    release_memory()


def _decompress_block(block: pa.Table | pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for packed in block["slice"]:
        yield from pa.ipc.open_stream(packed.as_buffer(), options=options)


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _sum_partial_counts(partial_counts: DataFrame, *keys: str) -> DataFrame:
    # Counts are already combined within each task, so repartition to skip map-side aggregation.
    return partial_counts.repartition(*keys).groupBy(*keys).agg(F.sum("n").alias("n"))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for counts of 1, 2 and 3+ per model and n-gram length."""
    counts_of_counts = counts.groupBy("model", "length").agg(
        *(expr(f"count_if(n = {k}) AS n{k}") for k in range(1, 5))
    )
    terms = [
        f"{k} - {k + 1} * n1 / (n1 + 2 * n2) * n{k + 1} / n{k}" for k in range(1, 4)
    ]
    estimates = f"if(least(n1, n2, n3) > 0, array({', '.join(terms)}), NULL)"
    fallback = ", ".join(f"{discount}D" for discount in FALLBACK_DISCOUNTS)
    discounts_expr = f"if(array_min({estimates}) > 0, {estimates}, array({fallback}))"
    return counts_of_counts.selectExpr(
        "model", "length", f"{discounts_expr} AS discounts"
    )


def _interpolate_probabilities(
    counts: DataFrame, lower: DataFrame | None, length: int, alphabet: Alphabet
) -> DataFrame:
    """Compute each n-gram's probability ``p`` and its context's ``back_off`` weight.

    ``opens`` flags the first n-gram of each context.
    """
    if lower is None:
        counts = counts.withColumn("lower", lit(1 / alphabet.n_outcomes))
    else:
        counts_with_suffix = counts.withColumn(
            "suffix", col("gram") % 2 ** ((length - 1) * alphabet.bits)
        )
        lower_order_probs = lower.selectExpr("model", "gram AS suffix", "p AS lower")
        counts = join_lookup(counts_with_suffix, lower_order_probs, ["model", "suffix"])
    context_window = Window.partitionBy("model", "context")
    total = F.sum("n").over(context_window)
    # Sum integer counts rather than float discounts so the result is independent of row order.
    discount_mass = sum(
        count_if(expr("least(n, 3)") == k + 1).over(context_window)
        * col("discounts")[k]
        for k in range(3)
    )
    discounted_count = expr("n - discounts[int(least(n, 3)) - 1]")
    return counts.withColumn("context", shiftright("gram", alphabet.bits)).select(
        "model",
        "gram",
        "context",
        ((discounted_count + discount_mass * col("lower")) / total).alias("p"),
        (discount_mass / total).alias("back_off"),
        (col("gram") == F.min("gram").over(context_window)).alias("opens"),
    )


def _texts_by_model(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, list]]:
    for batch in batches:
        for model in pc.unique(batch["model"]):
            texts = batch["text"].filter(pc.equal(batch["model"], model))
            yield model, [texts[row_slice] for row_slice in slices(texts)]
    release_memory()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for model, parts in _texts_by_model(batches):
        token_arrays = [split_tokens(part, with_marks=True)[0] for part in parts]
        tokens, counts = pc.value_counts(pa.chunked_array(token_arrays)).flatten()
        model_hashes = pa.repeat(model, len(tokens))
        yield pa.record_batch({"model": model_hashes, "token": tokens, "n": counts})


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    buffered_counts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            model, partial_counts = buffered_counts.popitem()
            keys, counts = _merge_counts(partial_counts)
            model_hashes = model ^ (keys & _FOLD_BIT)
            yield pa.record_batch(
                {"model": model_hashes, "gram": keys & ~_FOLD_BIT, "n": counts}
            )

    n_unmerged = 0
    for rows in (rows for batch in batches for rows in _decompress_block(batch)):
        for model in pc.unique(rows["model"]):
            grams, _, folds = alphabet.ngrams(
                rows["text"].filter(pc.equal(rows["model"], model))
            )
            keys, counts = np.unique(grams | folds, return_counts=True)
            buffered_counts[model.as_py()].append((keys, counts))
            n_unmerged += len(keys)
        if n_unmerged >= _MAX_BUFFERED_COUNTS // 2:
            n_unmerged = 0
            for partial_counts in buffered_counts.values():
                partial_counts[:] = [_merge_counts(partial_counts)]
            if (
                sum(
                    len(partial_counts[0][0])
                    for partial_counts in buffered_counts.values()
                )
                >= _MAX_BUFFERED_COUNTS
            ):
                yield from flush()
    yield from flush()
    release_memory()


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ``(keys, counts)`` arrays, summing the counts per key."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_order = np.argsort(keys, stable=True)
    keys = keys.take(sort_order)
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys.take(group_starts), np.add.reduceat(
        counts.take(sort_order), group_starts
    )


def _to_lookup_arrays(entries: pa.Table) -> tuple[np.ndarray, ...]:
    """Convert sorted entries to hash and log arrays, with a sentinel to keep searches in bounds."""
    sentinels = {"hash": np.iinfo(np.int64).max, "log": np.float32(0)}
    return tuple(
        np.concatenate([*entries[name].chunks, [sentinel]])
        for name, sentinel in sentinels.items()
    )


def _hash_ngrams(
    grams: np.ndarray, model_hashes: np.ndarray, length: int, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each n-gram's last ``length`` symbols and of that suffix's context."""
    suffixes = grams & (2 ** (length * alphabet.bits) - 1)
    return model_hashes ^ (suffixes * 2), model_hashes ^ (
        (suffixes >> alphabet.bits) * 2 + 1
    )


def _compute_entropies(
    encoded: pa.Array,
    model: pa.Array,
    alphabet: Alphabet,
    hashes: np.ndarray,
    log_values: np.ndarray,
) -> np.ndarray:
    """Compute per-text entropy, scoring each distinct n-gram once and backing off if unseen."""

    def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Search in ascending order for CPU cache locality.
        sort_order = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[sort_order] = np.searchsorted(hashes, keys[sort_order])
        found = hashes[positions] == keys
        return found, np.where(found, log_values[positions], 0)

    grams, text_indices, model_hashes = alphabet.questions(encoded, model)
    inverse_indices, unique_indices = distinct(
        _hash_ngrams(grams, model_hashes, alphabet.order, alphabet)[0]
    )
    grams = grams[unique_indices]
    model_hashes = model_hashes[unique_indices]
    missing = np.arange(len(unique_indices))
    log_probs = np.zeros(len(unique_indices))
    for length in range(alphabet.order, 0, -1):
        ngram_keys, context_keys = _hash_ngrams(
            grams[missing], model_hashes[missing], length, alphabet
        )
        found, log_p = look_up(ngram_keys)
        log_probs[missing] += log_p
        missing = missing[~found]
        log_probs[missing] += look_up(context_keys[~found])[1]
    log_probs[missing] -= np.log(alphabet.n_outcomes)
    text_offsets = np.searchsorted(text_indices, np.arange(len(encoded) + 1))
    return -np.add.reduceat(
        log_probs.take(inverse_indices), text_offsets[:-1]
    ) / np.diff(text_offsets)
