"""Byte pair encoding (BPE) of pre-tokenized pieces, merging the lowest-ranked pair first."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardsight.llm.texts import to_list_array, unpack_binary_array

# Pieces up to this many bytes use the vectorized merge, which is quadratic in piece length.
_SHORT_PIECE_BYTES = 32
_NO_TOKEN = np.iinfo(np.int32).max


class BpeMerger:
    """Applies BPE merges using vocabulary ranks indexed by token bytes and by token id pair."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:]) for token in tokens for i in range(1, len(token))
        )
        valid_splits = [(a, b) for a, b in splits if a in ranks and b in ranks]
        merges = [(ranks[a] << 32 | ranks[b], ranks[a + b]) for a, b in valid_splits]
        self.pairs, self.joined = np.array(
            [*sorted(merges), (2**63 - 1, _NO_TOKEN)]
        ).T.copy()
        self.byte_pairs = self._join(self.byte_ids[:, None], self.byte_ids)

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. A piece in the vocabulary maps directly to its id."""
        data, offsets = unpack_binary_array(pieces)
        # Token ids are written in order within their piece's byte range; unused slots stay -1.
        id_buffer = np.full(len(data), -1, np.int32)
        id_buffer[offsets[:-1]] = pc.index_in(pieces, self.tokens).fill_null(-1)
        needs_merge = id_buffer[offsets[:-1]] < 0
        starts = offsets[:-1][needs_merge]
        lengths = np.diff(offsets)[needs_merge]

        is_long = lengths > _SHORT_PIECE_BYTES
        for start, stop in zip(starts[is_long], (starts + lengths)[is_long]):
            ids = _merge_by_heap(data[start:stop].tobytes(), self.ranks)
            id_buffer[start : start + len(ids)] = ids

        # Batch pieces by token count. Each merge moves a piece into the next narrower batch.
        pending = None
        for width in range(lengths[~is_long].max(initial=0), 0, -1):
            batch_starts = starts[lengths == width]
            piece_bytes = data[batch_starts[:, None] + np.arange(width)]
            new_batch = (
                batch_starts,
                self.byte_ids[piece_bytes],
                self.byte_pairs[piece_bytes, np.roll(piece_bytes, -1, axis=1)],
            )
            batch_starts, ids, ranks = (
                map(np.concatenate, zip(new_batch, pending)) if pending else new_batch
            )
            ranks[:, -1] = _NO_TOKEN
            positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(ranks)), positions] == _NO_TOKEN
            id_buffer[batch_starts[done, None] + np.arange(width)] = ids[done]
            pending = batch_starts[~done], *self._merge_at(
                positions[~done], ids[~done], ranks[~done]
            )
        used_slots = np.flatnonzero(id_buffer >= 0)
        return to_list_array(
            id_buffer[used_slots], np.diff(np.searchsorted(used_slots, offsets))
        )

    def _merge_at(
        self, positions: np.ndarray, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token pair at each row's position. The last token's rank is left undefined."""
        rows = np.arange(len(ids))
        width = ids.shape[1] - 1
        ids[rows, positions] = ranks[rows, positions]
        keep_mask = np.arange(width + 1) != positions[:, None] + 1
        ids = ids[keep_mask].reshape(len(rows), width)
        ranks = ranks[keep_mask].reshape(len(rows), width)
        for left in (positions - 1, positions):
            ranks[rows, left] = self._join(
                ids[rows, left], ids[rows, (left + 1) % max(width, 1)]
            )
        return ids, ranks

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(
            self.pairs[indices] == keys, self.joined[indices], _NO_TOKEN
        ).astype(np.int32)


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one piece of any length in O(n log n). Tokens are indexed by their start offset."""
    size, get_rank = len(piece), ranks.get
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pairs = (
        (get_rank(piece[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
