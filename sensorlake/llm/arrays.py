"""NumPy utilities for processing Arrow batches within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

TOKEN_ID_DTYPE = np.dtype("<u4")

# Temporary arrays use tens of bytes of memory per byte of text in a batch.
BATCH_BYTES = 1 << 20

_CACHE_BLOCK_SIZE = 15_000

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        """Split values into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype | type = np.uint8) -> Self:
        """View an Arrow string or binary array as rows of `dtype`. It must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array, field: str | None = None) -> Self:
        """Convert an Arrow list array, or one field of its structs. Null lists become empty."""
        items = array.flatten() if field is None else array.flatten().field(field)
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(items.to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices, in that order."""
        return self.from_binary(
            self._as_large_binary().take(indices), self.values.dtype
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def followed_by(self, other: Self) -> Self:
        """Concatenate these rows with the rows of `other`."""
        offsets = np.concatenate([self.starts, other.offsets + len(self.values)])
        return type(self)(np.concatenate([self.values, other.values]), offsets)

    def framed(self, first: int | None = None, last: int | None = None) -> Self:
        """Prepend `first` and append `last` to each row, if given."""
        rows, shifts = self, np.arange(len(self) + 1)
        if last is not None:
            rows = type(self)(
                np.insert(rows.values, rows.offsets[1:], last), rows.offsets + shifts
            )
        if first is not None:
            rows = type(self)(
                np.insert(rows.values, rows.starts, first), rows.offsets + shifts
            )
        return rows

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the distinct rows in order of first occurrence, and each row's index into them."""
        encoded = self._as_large_binary().dictionary_encode()
        return (
            self.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row."""
        uniques, inverse = self.distinct()
        hashes = map(
            xxhash.xxh3_64_intdigest, uniques.to_binary().to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(uniques))[inverse]

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with the bytes of each row."""
        return self._as_large_binary().cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def _as_large_binary(self) -> pa.Array:
        arrays = self.offsets * self.values.itemsize, np.ascontiguousarray(self.values)
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """Return one row per slice of `values`. Slices may overlap."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(values))
    return RaggedArray.from_lengths(views.flatten().to_numpy(), ends - starts)


def find_group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_first_occurrences(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Return, for each element of `keys`, the index of its first occurrence."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return find_group_bounds(np.maximum.accumulate(codes))[codes]


def merge_overlapping(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals, returning each group's first interval index and its end."""
    order = np.argsort(starts, kind="stable")
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[order[1:]] >= max_ends[:-1]
    return order[is_boundary[:-1]], max_ends[is_boundary[1:]]


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective, pseudorandom bit mixer to unsigned 64-bit integers."""
    mixed = values * _GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SCRAMBLE
    return mixed


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, indexed by start position."""

    def hash_block(block: np.ndarray, _: int) -> np.ndarray:
        return mix64(block.astype(np.uint64) + _GOLDEN)

    return fold_windows(
        symbols, ngram_size, hash_block, lambda left, right: mix64(left) + right
    )


def fold_windows(
    values: np.ndarray,
    window_size: int,
    prepare: Callable[[np.ndarray, int], np.ndarray],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window to a 64-bit value by combining its halves, which may overlap.

    Values are processed in blocks that fit in the CPU cache. `prepare` takes a block and its start
    offset, and returns the initial value for each element.
    """
    result = np.empty(max(len(values) - window_size + 1, 0), np.uint64)
    for start in range(0, len(result), _CACHE_BLOCK_SIZE):
        block = prepare(
            values[start : start + _CACHE_BLOCK_SIZE + window_size - 1], start
        )
        width = 1
        while step := min(width, window_size - width):
            block = combine(block[:-step], block[step:])
            width = width + step
        result[start : start + _CACHE_BLOCK_SIZE] = block
    return result


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = RaggedArray.from_binary(texts).offsets
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, end)
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` in `column`, or a single row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch[column], max_bytes)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int = 8192
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input on group boundaries, to at most one group plus `max_rows` per batch."""
    pending = None
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            chunk = batch[start : start + max_rows]
            pending = chunk if pending is None else pa.concat_batches([pending, chunk])
            if last_group_start := find_group_bounds(*columns(pending, *keys))[-2]:
                yield pending[:last_group_start]
                pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. They must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
