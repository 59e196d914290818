"""Vectorized byte-pair encoding (BPE) merges, with a cache of frequent pieces.

A piece that is in the vocabulary maps directly to its token. Any other is split into bytes, and the
adjacent pair that forms the lowest-rank token (leftmost on ties) is merged until no merge applies.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from postlake.llm.arrays import to_list_array, lengths_to_bounds, groups
from postlake.llm.batches import text_bytes

# Maximum number of cached pieces, excluding the vocabulary.
CACHED_PIECES = 100_000
# Longer pieces are merged individually with a heap, as the matrix path is quadratic in its width.
_MATRIX_WIDTH = 48
_NO_TOKEN = np.iinfo(np.int32).max


def token_pairs(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return a (left, right, merged) row of ids for every split of a token into two tokens."""
    pairs = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    return np.array(pairs, np.int32).reshape(-1, 3)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


class PairMerger:
    """Encodes pre-tokenized pieces as token ids. Use one instance per task."""

    def __init__(self, ranks: Mapping[bytes, int], pairs: np.ndarray):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(_pair_keys(pairs[:, 0], pairs[:, 1]))
        self._merged_ids = np.append(pairs[:, 2], np.int32(_NO_TOKEN))
        self._known_pieces = pa.array(ranks, pa.large_binary())
        self._known_ids = to_list_array(
            np.fromiter(ranks.values(), np.int32), np.arange(len(ranks) + 1)
        )

    def encode(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each piece, merging each distinct uncached piece only once."""
        n_cached = len(self._known_pieces)
        encoded = pa.concat_arrays([self._known_pieces, pieces]).dictionary_encode()
        piece_indices = encoded.indices[n_cached:]
        ids = pa.concat_arrays(
            [self._known_ids, self._merge(encoded.dictionary[n_cached:])]
        )

        # Evict the least used pieces, but never the vocabulary. Being cached counts as one use.
        use_counts = np.bincount(encoded.indices.to_numpy())[len(self._ranks) :]
        most_used = (
            len(self._ranks) + np.argsort(-use_counts, kind="stable")[:CACHED_PIECES]
        )
        to_cache = np.append(np.arange(len(self._ranks)), most_used)
        self._known_pieces, self._known_ids = encoded.dictionary.take(
            to_cache
        ), ids.take(to_cache)
        return ids.take(piece_indices)

    def _merge(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        data, bounds = text_bytes(pieces)
        byte_ids = self._byte_ids[np.frombuffer(data, np.uint8)]
        indices_by_length = dict(groups(np.minimum(np.diff(bounds), _MATRIX_WIDTH + 1)))
        empty_indices = np.zeros(0, np.int64)
        results = [
            (
                [index],
                np.array([self._merge_long(data[bounds[index] : bounds[index + 1]])]),
            )
            for index in indices_by_length.get(_MATRIX_WIDTH + 1, empty_indices)
        ]

        # Batch pieces with the same number of parts into a matrix. Each iteration merges one pair
        # per row, removing a column; pieces whose byte length equals the new width are then added.
        indices = empty_indices
        parts = np.zeros((0, _MATRIX_WIDTH), np.int32)
        merged = parts[:, 1:]
        for width in range(_MATRIX_WIDTH, 0, -1):
            new_indices = indices_by_length.get(width, empty_indices)
            new_parts = byte_ids[bounds[new_indices, None] + np.arange(width)]
            indices = np.append(indices, new_indices)
            parts = np.vstack([parts, new_parts])
            merged = np.vstack(
                [merged, self._merged(new_parts[:, :-1], new_parts[:, 1:])]
            )
            can_merge = merged.min(axis=1, initial=_NO_TOKEN) < _NO_TOKEN
            results.append((indices[~can_merge], parts[~can_merge]))
            if width > 1:
                indices = indices[can_merge]
                parts, merged = self._merge_best(parts[can_merge], merged[can_merge])

        lengths = np.concatenate(
            [np.full(len(ids), ids.shape[1]) for _, ids in results]
        )
        values = np.concatenate([ids.ravel() for _, ids in results]).astype(np.int32)
        order = np.argsort(
            np.concatenate([piece_indices for piece_indices, _ in results])
        )
        return to_list_array(values, lengths_to_bounds(lengths)).take(order)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id of each pair, or ``_NO_TOKEN`` if there is none."""
        pair_indices = self._pairs.get_indexer(_pair_keys(left, right).ravel())
        return self._merged_ids[pair_indices].reshape(left.shape)

    def _merge_best(
        self, parts: np.ndarray, merged: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-rank pair in each row and recompute the adjacent merge candidates."""
        rows = np.arange(len(parts))
        best_pos = merged.argmin(axis=1)
        is_before_best = np.arange(merged.shape[1]) < best_pos[:, None]
        parts = np.where(is_before_best, parts[:, :-1], parts[:, 1:])
        parts[rows, best_pos] = merged[rows, best_pos]
        merged = np.where(is_before_best[:, :-1], merged[:, :-1], merged[:, 1:])
        for pair_pos in (best_pos - 1, best_pos):
            in_bounds = (pair_pos >= 0) & (pair_pos < merged.shape[1])
            row, column = rows[in_bounds], pair_pos[in_bounds]
            merged[row, column] = self._merged(
                parts[row, column], parts[row, column + 1]
            )
        return parts, merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece using a min-heap of pairs and a linked list of part byte offsets."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int | None, middle: int, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(
                    merge_heap, (self._ranks[piece[start:end]], start, middle, end)
                )

        for middle in range(1, len(piece)):
            push_candidate(middle - 1, middle, middle + 1)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), start, end)
                push_candidate(start, end, end_by_start.get(end))
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]
