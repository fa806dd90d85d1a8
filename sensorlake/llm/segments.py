"""Tokenise texts by splitting at boundaries no token can cross and caching each segment's ids."""

from collections.abc import Callable

import numpy as np

from sensorlake.llm.arrays import TOKEN_ID_DTYPE, RaggedArray

# Cached segments are rehashed with every batch, so use larger batches to amortise the cost.
TOKENIZER_BATCH_BYTES = 4 << 20
REMEMBERED_BYTES = 6 << 20


class SegmentEncoder:
    """Encoder that caches the token ids of segments across batches.

    `cuttable[a, b]` is true if a text can be split between bytes a and b without changing its token
    ids. `encode_uncached` returns the token ids of segments that are not in the cache.
    """

    def __init__(
        self,
        cuttable: np.ndarray,
        encode_uncached: Callable[[RaggedArray], RaggedArray],
    ):
        self._cuttable = cuttable.ravel()
        self._encode_new = encode_uncached
        self._segments = RaggedArray.from_lengths(np.empty(0, np.uint8), [])
        self._ids = RaggedArray.from_lengths(np.empty(0, TOKEN_ID_DTYPE), [])

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as token ids."""
        segments = self._cut(texts)
        n_cached = len(self._segments)
        unique_segments, inverse = self._segments.followed_by(segments).distinct()
        uncached = unique_segments.take(np.arange(n_cached, len(unique_segments)))
        self._segments, self._ids = unique_segments, self._ids.followed_by(
            self._encode_new(uncached)
        )
        ids = self._ids.take(inverse[n_cached:])
        self._forget_latest()
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(segments.offsets, texts.offsets)]
        )

    def _cut(self, texts: RaggedArray) -> RaggedArray:
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuttable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[texts.offsets] = True
        return RaggedArray(data, np.flatnonzero(is_boundary))

    def _forget_latest(self) -> None:
        """Cap the cache size by evicting the newest segments, which are likely to be the rarest."""
        if len(self._segments.values) > REMEMBERED_BYTES:
            retained = np.flatnonzero(self._segments.offsets[1:] <= REMEMBERED_BYTES)
            self._segments, self._ids = self._segments.take(retained), self._ids.take(
                retained
            )


def build_byte_adjacency_table(tokens: list[bytes]) -> np.ndarray:
    """Build a boolean table where `[a, b]` is true if byte b directly follows byte a in any token."""
    table = np.zeros((256, 256), bool)
    for first, second in {pair for token in tokens for pair in zip(token, token[1:])}:
        table[first, second] = True
    return table
