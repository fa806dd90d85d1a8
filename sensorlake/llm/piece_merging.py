"""Apply BPE merges to adjacent symbols in priority order: highest score first, leftmost on ties."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from sensorlake.llm.arrays import RaggedArray, concat_ranges

# Length buckets for vectorised merging. Longer segments are merged one at a time using a heap.
_WIDTHS = (8, 16, 32, 64)

_NO_MERGE_RANK = np.iinfo(np.int32).max
_REMOVED = -1


class MergeTable:
    """BPE merge rules that map a pair of vocabulary pieces to the merged piece and its rank."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        pair_to_id = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: token_id
            for piece, token_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(pair_to_id), dtype=np.int64)
        self._products = np.array([*pair_to_id.values(), _REMOVED])
        self._turns = np.append(
            np.unique(-scores, return_inverse=True)[1], _NO_MERGE_RANK
        ).astype(np.int32)

    def apply(self, segments: RaggedArray) -> RaggedArray:
        """Merge the symbols of each segment until no adjacent pair can be merged."""
        symbols = segments.values.astype(np.int64)
        buckets = np.searchsorted(_WIDTHS, segments.lengths)
        for bucket, width in enumerate(_WIDTHS):
            starts = segments.starts[buckets == bucket]
            lengths = segments.lengths[buckets == bucket]
            positions = concat_ranges(starts, lengths)
            mask = np.arange(width + 1) < lengths[:, None]
            padded = np.full(mask.shape, _REMOVED)
            padded[mask] = symbols[positions]
            symbols[positions] = self._merge_side_by_side(padded)[mask]
        merged = RaggedArray(symbols, segments.offsets)
        for row in np.flatnonzero(buckets == len(_WIDTHS)):
            merged[row][:] = self._merge_with_heap(merged[row].tolist())
        return merged.where(symbols != _REMOVED)

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Merge one segment. A heap entry is stale once either of its symbols has changed."""
        symbols, heap = [*symbols, _REMOVED], []
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if (
                _REMOVED not in pair
                and (key := pair[0] * self._size + pair[1]) in self._pairs
            ):
                merged_id = self._products.item(self._pairs.get_loc(key))
                heapq.heappush(
                    heap, (self._turns.item(merged_id), left, right, pair, merged_id)
                )

        for left in range(len(symbols) - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair, merged_id = heapq.heappop(heap)
            if pair == (symbols[left], symbols[right]):
                symbols[left], symbols[right] = merged_id, _REMOVED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols[:-1]

    def _merge_side_by_side(self, padded: np.ndarray) -> np.ndarray:
        """Merge a matrix of segments, one per row, each padded with at least one `_REMOVED`.

        Each vectorised step applies the best remaining merge in every row.
        """
        symbols = padded.ravel()
        positions = np.arange(padded.size)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        merged_ids = self._products_of(symbols, symbols[next_pos])
        ranks = self._turns[merged_ids]
        rows = np.arange(len(padded))
        while len(rows):
            left = rows * padded.shape[1] + ranks.reshape(padded.shape)[rows].argmin(
                axis=1
            )
            can_merge = ranks[left] != _NO_MERGE_RANK
            rows, left = rows[can_merge], left[can_merge]
            right = next_pos[left]
            symbols[left], symbols[right], ranks[right] = (
                merged_ids[left],
                _REMOVED,
                _NO_MERGE_RANK,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])
            merged_ids[changed] = self._products_of(
                symbols[changed], symbols[next_pos[changed]]
            )
            ranks[changed] = self._turns[merged_ids[changed]]
        return padded

    def _products_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged_ids = np.full(len(left), _REMOVED)
        valid = np.flatnonzero((left | right) >= 0)
        pair_indices = self._pairs.get_indexer(left[valid] * self._size + right[valid])
        merged_ids[valid] = self._products[pair_indices]
        return merged_ids
