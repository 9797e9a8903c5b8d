"""Byte-level BPE encoding and decoding, with long texts pre-tokenized in parallel.

A regex pre-tokenizes each text into pieces, and the bytes of each piece are merged by rank. Texts
longer than one chunk are first split into overlapping chunks that are pre-tokenized independently.
A chunk may start mid-piece, but the pattern has no lookbehind, so its boundaries are correct from
the first one it shares with the previous chunk. The chunks are stitched together at that boundary.
If they share none (e.g. a piece is longer than the overlap), matching resumes sequentially from the
last confirmed boundary. Token ids are therefore independent of the chunk size.

Texts that fit in a single chunk need no stitching and are encoded without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
)

from wardsight.llm.findings import expand_struct
from wardsight.llm.pair_merges import BpeMerger
from wardsight.llm.texts import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    per_text,
    unpack_binary_array,
    slice_by_slice,
    sanitize_text,
)

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and numbers added after Unicode 16. The regex module recognizes them, but
# tiktoken 0.14 treats them as unassigned when splitting, so we do the same.
_NEW_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEW_UNICODE_CHAR_CLASS = re.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _NEW_UNICODE_RANGES
)
# Scanning for one wide range is much faster, so the full class is only used to confirm a match.
_NEW_UNICODE_PATTERN = re.compile(
    f"[{_NEW_UNICODE_CHAR_CLASS[0]}-{_NEW_UNICODE_CHAR_CLASS[-1]}](?<=[{_NEW_UNICODE_CHAR_CLASS}])"
)
_NONCHARACTER = chr(0xFFFF)
# A chunk can end mid-contraction (e.g. "'r"), so its last two pieces are unreliable.
_UNSTABLE_PIECES = 2


@dataclass(frozen=True)
class ByteVocabulary:
    """Tokens ordered by rank (which is also the token id), and the pre-tokenization pattern.

    The pattern must match at every position, with no lookbehind or lookahead past the next piece.
    """

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Load a ``.tiktoken``-style file with one base64 token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        single_bytes = {token for token in tokens.values() if len(token) == 1}
        if len(single_bytes) < 256:
            raise ValueError(f"{path} lacks a token for some bytes")
        return cls(
            tuple(tokens.get(rank, b"") for rank in range(max(tokens) + 1)), pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_chars: int = 2**15,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id, token_ids`` for every row, including duplicates and rows with a null id.

    Null and empty texts produce no tokens. Special tokens are treated as ordinary text. Pairs of
    equal rank are merged leftmost first. Invalid UTF-8 is replaced as in ``make_valid_utf8``.
    Empty input returns an empty DataFrame, and other columns are ignored.
    """
    return _encode_documents(docs, vocabulary, chunk_chars, overlap, {})


def decode(token_ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode token ids to bytes, which may not be valid UTF-8 for a partial text.

    A null array decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def concatenate(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(tokens, ids)

    return arrow_udf(concatenate, "binary")(token_ids)


def round_trip(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_chars: int = 2**15,
    overlap: int = 256,
) -> DataFrame:
    """Like ``encode``, but also decode the ids into ``decoded`` in the same Python worker.

    ``ids_sha256`` is a checksum of the ids as little-endian 32-bit integers.
    """
    derived_columns = {
        "ids_sha256 string": _compute_checksums,
        "decoded binary": partial(
            _decode_token_ids, pa.array(vocabulary.tokens, pa.binary())
        ),
    }
    return _encode_documents(docs, vocabulary, chunk_chars, overlap, derived_columns)


def _decode_token_ids(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    data, offsets = unpack_binary_array(tokens.take(ids.flatten()))
    return to_binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
    )


def _compute_checksums(ids: pa.ListArray) -> pa.Array:
    packed = (row_ids.values.to_numpy().astype("<u4") for row_ids in ids)
    return pa.array(
        [hashlib.sha256(row_ids).hexdigest() for row_ids in packed], pa.string()
    )


def _encode_documents(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_chars: int,
    overlap: int,
    derived_columns: dict[str, Callable[[pa.ListArray], pa.Array]],
) -> DataFrame:
    """Return ``doc_id, token_ids`` plus ``derived_columns`` (DDL field -> function of the ids)."""
    if not 0 <= overlap <= chunk_chars or chunk_chars < 1:
        raise ValueError(
            "chunks need at least one character, and as many as their overlap"
        )
    encoder = _Encoder(vocabulary)
    fields = ["token_ids array<int>", *derived_columns]

    def build_output_columns(
        encode_fn: Callable[..., pa.ListArray], *inputs: Column | str
    ) -> Column:
        def encode_slice(*columns: pa.Array) -> pa.Array:
            ids = encode_fn(*columns)
            values = [ids, *(derive(ids) for derive in derived_columns.values())]
            return pa.StructArray.from_arrays(
                values, [field.split()[0] for field in fields]
            )

        return expand_struct(slice_by_slice(encode_slice, ", ".join(fields))(*inputs))

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    fits_in_chunk = octet_length("text") <= chunk_chars
    short_docs = texts.filter(fits_in_chunk).select(
        "doc_id", build_output_columns(encoder.encode_texts, "text")
    )

    chunk_struct = struct(
        "start",
        substring("chunk", 1, chunk_chars).alias("own"),
        per_text(encoder.piece_lengths, "array<int>")("chunk").alias("lengths"),
    )
    stitch_inputs = array_join("chunks.own", ""), "chunks.start", "chunks.lengths"
    long_docs = (
        _split_overlapping_chunks(texts.filter(~fits_in_chunk), chunk_chars, overlap)
        .withColumn("split", chunk_struct)
        .groupBy("doc_id", "digest", "copies")
        .agg(sort_array(collect_list("split")).alias("chunks"))
        .select(
            "doc_id",
            "copies",
            build_output_columns(encoder.encode_chunked, *stitch_inputs),
        )
        .withColumn("copies", explode(sequence(lit(1), "copies")))
    )
    return short_docs.unionByName(long_docs.drop("copies"))


def _split_overlapping_chunks(
    texts: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return distinct ``start, chunk`` rows shuffled across tasks, with counts in ``copies``."""
    parts = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    chunks_expr = f"""transform(parts, (part, i) -> struct(
        i * {chunk_chars} AS start,
        concat_ws('', part, left(get(parts, i + 1), {overlap})) AS chunk))"""
    return (
        texts.select("doc_id", sha2("text", 256).alias("digest"), parts.alias("parts"))
        .select("doc_id", "digest", inline(expr(chunks_expr)))
        .groupBy("doc_id", "digest", "start", "chunk")
        .agg(count("*").alias("copies"))
    )


class _Encoder:
    """Executor-side encoder. Runs BPE merges once per distinct piece in a slice of texts."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.merger = BpeMerger(vocabulary.tokens)
        self.pattern = regex.compile(vocabulary.pattern)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return self._encode(map(self._pieces, texts.to_pylist()))

    def encode_chunked(
        self, texts: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.ListArray:
        columns = (
            texts.to_pylist(),
            starts.to_pylist(),
            lengths.to_numpy(zero_copy_only=False),
        )
        return self._encode(map(self._stitch, *columns))

    def piece_lengths(self, text: str) -> list[int]:
        return list(
            map(
                len, self.pattern.findall(_NEW_UNICODE_PATTERN.sub(_NONCHARACTER, text))
            )
        )

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not _NEW_UNICODE_PATTERN.search(text):
            return self.pattern.findall(text)
        return [
            text[start:end]
            for start, end in pairwise(accumulate(self.piece_lengths(text), initial=0))
        ]

    def _stitch(
        self, text: str, starts: list[int], lengths: Iterable[np.ndarray]
    ) -> list[str]:
        """Reconstruct a text's pieces from the piece lengths of its chunks."""
        masked_text = _NEW_UNICODE_PATTERN.sub(_NONCHARACTER, text)
        stable_bounds = [
            (s + lengths_to_offsets(n)[:-_UNSTABLE_PIECES]).tolist()
            for s, n in zip(starts, lengths)
        ]
        confirmed_bounds = [0]
        for bounds in filter(None, [*stable_bounds, [len(text)]]):
            bound_set = set(bounds)
            while (
                confirmed_bounds[-1] not in bound_set
                and confirmed_bounds[-1] < bounds[-1]
            ):
                confirmed_bounds.append(
                    self.pattern.match(masked_text, confirmed_bounds[-1]).end()
                )
            confirmed_bounds += [
                bound for bound in bounds if bound > confirmed_bounds[-1]
            ]
        return [text[start:end] for start, end in pairwise(confirmed_bounds)]

    def _encode(self, split_texts: Iterable[list[str]]) -> pa.ListArray:
        piece_arrays = [pa.array(pieces, pa.string()) for pieces in split_texts]
        pieces = pa.concat_arrays(piece_arrays).cast(pa.binary()).dictionary_encode()
        ids = self.merger.merge(pieces.dictionary).take(pieces.indices)
        text_offsets = ids.offsets.to_numpy()[
            lengths_to_offsets(list(map(len, piece_arrays)))
        ]
        return to_list_array(ids.flatten(), np.diff(text_offsets))
