"""Select seeds (n-gram fingerprints) by winnowing, so that identical windows share the same seed."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct

from sensorlake.llm.arrays import (
    RaggedArray,
    find_first_occurrences,
    fold_windows,
    hash_ngrams,
    slices,
    split_batches_by_bytes,
)
from sensorlake.llm.frames import (
    CheckpointFn,
    bigint_schema,
    join_texts,
    with_group_aggregates,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Seeds(NamedTuple):
    """Parallel arrays describing runs of windows that select the same seed occurrence.

    A run covers `n_windows` consecutive windows from `start` in text `row`. The selected n-gram
    begins `lead` symbols after `start`, and `seed` is its hash.
    """

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray
    seed: np.ndarray


def winnow(texts: RaggedArray, window: int, seed_length: int) -> Seeds:
    """Select the seed with the minimum hash in each sliding window, taking the leftmost on ties."""

    def pack_positions(block: np.ndarray, offset: int) -> np.ndarray:
        return (block & ~_POSITION_MASK) | np.arange(
            offset, offset + len(block), dtype=np.uint64
        )

    hashes = hash_ngrams(texts.values, seed_length)
    minima = fold_windows(hashes, window - seed_length + 1, pack_positions, np.minimum)

    ends = texts.offsets[1:] - window + 1
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1 : len(minima)] = minima[1:] != minima[:-1]
    is_boundary[texts.starts] = is_boundary[ends[ends > texts.starts]] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    within_text = bounds[:-1] < ends[rows]
    rows = rows[within_text]
    run_starts = bounds[:-1][within_text]
    n_windows = np.diff(bounds)[within_text]
    positions = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
    starts = run_starts - texts.starts[rows]
    return Seeds(
        rows,
        starts,
        n_windows,
        positions - run_starts,
        hashes[positions].view(np.int64),
    )


def find_shared_seeds(
    texts_df: DataFrame,
    to_symbols: Callable[[RaggedArray], RaggedArray],
    window: int,
    seed_length: int,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Find the `Seeds` of each `doc_id` whose windows may be duplicated, as two DataFrames.

    The second holds seeds whose windows all match those at an earlier `source_id` and
    `source_start` in the same batch. These skip the shuffle, which limits skew from frequent
    passages. The first holds the rest, with each seed's number of `occurrences` in that DataFrame.
    """

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            batch = batch.sort_by("doc_id")
            symbols = to_symbols(RaggedArray.from_binary(batch["text"]))
            seeds = winnow(symbols, window, seed_length)
            doc_ids = batch["doc_id"].to_numpy()[seeds.row]
            source_indices = _find_source_seeds(symbols, seeds, window)
            copies = np.bincount(source_indices, minlength=len(source_indices))
            source_arrays = (
                pa.array(values[source_indices], mask=copies > 0)
                for values in (doc_ids, seeds.start)
            )
            yield pa.record_batch(
                [doc_ids, *seeds[1:], copies, *source_arrays], output_cols
            )

    seed_cols = ["doc_id", *Seeds._fields[1:]]
    source_cols = ["source_id", "source_start"]
    output_cols = [*seed_cols, "copies", *source_cols]
    seeds_df = checkpoint(texts_df.mapInArrow(select_seeds, bigint_schema(output_cols)))
    aggregates = [count("*").alias("occurrences"), F.sum("copies").alias("total")]
    originals_df = seeds_df.where("copies > 0")
    shared_df = with_group_aggregates(
        originals_df, ["seed"], aggregates, ["doc_id", "start"], "total > 1"
    )
    return shared_df.select(*seed_cols, "occurrences"), seeds_df.where(
        "copies = 0"
    ).select(seed_cols + source_cols)


def with_seeds(
    texts_df: DataFrame, seeds_df: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Join each text to an array of its `seeds`, dropping texts that have none."""
    seed_list = collect_list(struct(seeds_df.drop("doc_id").columns)).alias("seeds")
    return join_texts(texts_df, checkpoint(seeds_df.groupBy("doc_id").agg(seed_list)))


def extract_seeds(batch: pa.RecordBatch) -> Seeds:
    """Extract the seeds from a batch produced by `with_seeds`."""
    fields = [
        RaggedArray.from_lists(batch["seeds"], name) for name in Seeds._fields[1:]
    ]
    return Seeds(fields[0].owners, *(field.values for field in fields))


def _find_source_seeds(texts: RaggedArray, seeds: Seeds, window: int) -> np.ndarray:
    """Return, for each seed, the index of the first seed with identical windows."""
    source_indices = find_first_occurrences(seeds.seed)
    duplicates = np.flatnonzero(np.bincount(source_indices)[source_indices] > 1)
    starts = (texts.starts[seeds.row] + seeds.start)[duplicates]
    contexts = slices(
        texts.values, starts, starts + seeds.n_windows[duplicates] + window - 1
    )
    source_indices[duplicates] = duplicates[
        find_first_occurrences(contexts.to_binary())
    ]
    return source_indices
