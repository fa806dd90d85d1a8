"""Remove all repeated byte strings of a given length using prefix doubling.

A suffix's rank at depth h identifies its first h bytes by the position of their first occurrence.
Each iteration sorts the pairs (rank at p, rank at p + h) to get the ranks at depth 2h, then drops
positions that have become unique. The positions remaining at the threshold are the repeats.

Two optimizations avoid one row per byte. First, only candidate regions ("stretches") around shared
seeds are processed, since all other suffixes are known to be unique. Second, ranks are consecutive
within a repeat, so each row encodes a run of `length` positions starting at `position` and `rank`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    sequence,
    substring,
    xxhash64,
)

from sensorlake.llm.arrays import (
    RaggedArray,
    columns,
    find_first_occurrences,
    find_group_bounds,
    merge_overlapping,
    lengths_to_offsets,
    concat_ranges,
    slices,
    split_batches_by_bytes,
    rebatch_by_group,
)
from sensorlake.llm.frames import (
    CheckpointFn,
    bigint_schema,
    checkpoint_to_storage,
    find_skewed_keys,
    explode_salts,
    salted_join,
    join_texts,
    compute_salt,
    collect_salt_bitmask,
    scratch_tables,
    get_document_texts,
    with_group_aggregates,
)
from sensorlake.llm.seeds import extract_seeds, find_shared_seeds, winnow, with_seeds
from sensorlake.llm.spans import (
    remove_ranges,
    make_span_edit_udf,
    merge_spans,
    total_span_length,
)

# Size of the global position range reserved for the bytes of each task's candidate regions.
_POSITIONS_PER_TASK = 1 << 40

# Pairs are sorted in blocks of this many first ranks, which bounds the distinct runs per block.
_BLOCK_SIZE = 256

# Two 64-bit hashes that together identify the content of a run.
_CONTENT_KEYS = ["seed", "digest"]
_RANK_COLUMNS = ["salts", "skip", "run_length", "new_rank"]


@dataclass(frozen=True)
class SuffixDedup:
    """Removes every byte covered by a substring of `min_bytes` bytes that also occurs elsewhere.

    All occurrences are removed, including the first. They may overlap within a document but never
    cross document boundaries. Texts are read as UTF-8 bytes, and null text is treated as empty. Rows
    are deduplicated by `doc_id`, rows with a null `doc_id` are dropped, and other columns are ignored.

    Initial ranks compare the first `initial_depth` bytes of each suffix, grouped by a seed from
    those bytes. If a seed has more than `crowd` distinct contexts, e.g. at the boundary of a common
    passage, its suffixes are aggregated individually instead, so no single task receives them all.
    """

    min_bytes: int = 200
    initial_depth: int = 50
    crowd: int = 4096

    def __post_init__(self):
        if not 0 < self.initial_depth <= self.min_bytes or self.crowd < 1:
            raise ValueError(
                f"{self} needs a crowd, and a depth between 1 and the threshold"
            )

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return the maximal repeated `spans` (`start`, `end` in bytes) for each `doc_id` that has any."""
        return self._repeats(get_document_texts(docs))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its original `n_bytes`, `n_removed`, `n_spans` and `kept` bytes.

        A span may start or end inside a multi-byte character, so `kept` may not be valid UTF-8.
        """
        texts = get_document_texts(docs)
        with_spans = join_texts(texts, self._repeats(texts), "left")
        return with_spans.select(
            "doc_id",
            octet_length("text").cast("bigint").alias("n_bytes"),
            total_span_length("spans").alias("n_removed"),
            coalesce(array_size("spans"), lit(0)).cast("bigint").alias("n_spans"),
            make_span_edit_udf(_remove_spans, "binary")(
                col("text"), col("spans")
            ).alias("kept"),
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        with scratch_tables(texts.sparkSession) as checkpoint:
            regions = self._stretches(texts, checkpoint)
            distinct_regions = regions.where("stretch = first")
            runs, depth = (
                self._initial_ranks(distinct_regions, checkpoint),
                self.initial_depth,
            )
            while depth < self.min_bytes and not runs.isEmpty():
                offset = min(depth, self.min_bytes - depth)
                runs, depth = (
                    checkpoint(_rerank_pairs(checkpoint(_rank_pairs(runs, offset)))),
                    depth + offset,
                )

            start = col("start") + col("position") - col("stretch")
            end = start + col("length") + self.min_bytes - 1
            run_spans = runs.join(distinct_regions, "stretch").select(
                "doc_id", start, end
            )
            duplicate_regions = regions.where("copies > 1").select(
                "doc_id", "start", "end"
            )
            return checkpoint_to_storage(
                merge_spans(duplicate_regions.union(run_spans))
            )

    def _stretches(self, texts: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
        """Return the `content` and global position (`stretch`) of each region that may contain a repeat.

        A region with multiple `copies` is repeated in full, so only the `first` needs sorting.
        """

        def extract_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            position = TaskContext.get().partitionId() * _POSITIONS_PER_TASK
            for batch in split_batches_by_bytes(batches):
                data = RaggedArray.from_binary(batch["text"])
                seeds = extract_seeds(batch)
                starts = data.starts[seeds.row] + seeds.start
                ends = starts + seeds.n_windows + self.min_bytes - 1
                first_idx, ends = merge_overlapping(starts, ends)
                contents = slices(data.values, starts[first_idx], ends)
                *positions, position = position + lengths_to_offsets(
                    contents.lengths + 1
                )
                doc_ids = batch["doc_id"].take(seeds.row[first_idx])
                values = [
                    doc_ids,
                    seeds.start[first_idx],
                    positions,
                    contents.to_binary(),
                ]
                yield pa.record_batch(values, [*bigint_columns, "content"])

        bigint_columns = ["doc_id", "start", "stretch"]
        sizes = (self.min_bytes, _get_seed_length(self.min_bytes))
        with scratch_tables(texts.sparkSession) as temp_checkpoint:
            shared_seeds, duplicates = find_shared_seeds(
                texts, lambda data: data, *sizes, temp_checkpoint
            )
            all_seeds = shared_seeds.drop("occurrences").unionByName(
                duplicates.drop("source_id", "source_start")
            )
            seeded = with_seeds(texts, all_seeds, temp_checkpoint)
            regions = seeded.mapInArrow(
                extract_regions, f"{bigint_schema(bigint_columns)}, content binary"
            )
            end = col("start") + octet_length("content")
            regions = temp_checkpoint(
                regions.withColumns({"end": end, "digest": md5("content")})
            )
            aggregates = [F.min("stretch").alias("first"), count("*").alias("copies")]
            return checkpoint(
                with_group_aggregates(regions, ["digest"], aggregates, ["stretch"])
            )

    def _initial_ranks(self, regions: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
        """Rank suffixes by their leading bytes, shuffling one `content` value per run of suffixes."""
        with scratch_tables(regions.sparkSession) as temp_checkpoint:
            runs = temp_checkpoint(self._seeded_runs(regions))
            return checkpoint(
                _with_new_ranks(
                    runs, self._ranks_by_bytes(runs, temp_checkpoint), _CONTENT_KEYS
                )
            )

    def _ranks_by_bytes(self, runs: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
        def extract_prefixes(
            batch: pa.RecordBatch, run_idx: np.ndarray, offset: np.ndarray
        ) -> pa.Array:
            contents = RaggedArray.from_binary(batch["content"])
            starts = contents.starts[run_idx] + offset
            prefixes = sliding_window_view(contents.values, self.initial_depth)[starts]
            return RaggedArray(
                prefixes.ravel(), np.arange(len(prefixes) + 1) * prefixes.shape[1]
            ).to_binary()

        with scratch_tables(runs.sparkSession) as temp_checkpoint:
            distinct_runs = temp_checkpoint(
                _deduplicate_runs(runs, *_CONTENT_KEYS, "content", "length")
            )
            seed_counts = distinct_runs.groupBy("seed").count()
            hot_seeds = temp_checkpoint(seed_counts.where(col("count") > self.crowd))
            skewed_keys = find_skewed_keys(hot_seeds, "seed", copies="count")
            regular_runs, hot_runs = (
                salted_join(
                    distinct_runs, hot_seeds, "seed", ["digest"], how, skewed_keys
                )
                for how in ("left_anti", "left_semi")
            )
            ranks = _ranks_within(
                regular_runs, ["seed"], _CONTENT_KEYS, extract_prefixes
            )
            if not hot_seeds.isEmpty():
                ranks = ranks.unionByName(
                    self._ranks_one_by_one(temp_checkpoint(hot_runs))
                )
            return checkpoint(ranks)

    def _ranks_one_by_one(self, different: DataFrame) -> DataFrame:
        """Rank like `_ranks_within`, but with one row per suffix to allow map-side aggregation."""
        offsets = explode(sequence(lit(0), col("length") - 1))
        prefix = substring("content", col("skip").cast("int") + 1, self.initial_depth)
        suffixes = different.withColumn("skip", offsets).withColumn("prefix", prefix)
        aggregates = [
            expr("min(first + skip) AS new_rank"),
            F.sum("copies").alias("total"),
        ]
        ranked = with_group_aggregates(
            suffixes, ["prefix"], aggregates, ["digest"], "total > 1"
        )
        return ranked.withColumn("run_length", lit(1)).select(
            *_CONTENT_KEYS, *_RANK_COLUMNS
        )

    def _seeded_runs(self, regions: DataFrame) -> DataFrame:
        def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "content"):
                data = RaggedArray.from_binary(batch["content"])
                seeds = winnow(
                    data, self.initial_depth, _get_seed_length(self.initial_depth)
                )
                starts = data.starts[seeds.row] + seeds.start
                ends = starts + seeds.n_windows + self.initial_depth - 1
                region_start = batch["stretch"].to_numpy()[seeds.row]
                values = [
                    region_start,
                    region_start + seeds.start,
                    seeds.n_windows,
                    seeds.seed,
                ]
                contents = slices(data.values, starts, ends).to_binary()
                yield pa.record_batch([*values, contents], [*bigint_columns, "content"])

        bigint_columns = ["stretch", "position", "length", "seed"]
        runs = regions.mapInArrow(
            extract_runs, f"{bigint_schema(bigint_columns)}, content binary"
        )
        return runs.withColumns(
            {"digest": xxhash64("content"), "salt": compute_salt("stretch")}
        )


def _get_seed_length(window: int) -> int:
    return -(-window // 4)


def _rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Return runs of rank pairs, where the rank `offset` positions ahead is `rank` plus `gap`.

    A position is dropped if either of its ranks is unique, since the pair is then unique too.
    """

    def build_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["stretch"]):
            region_start, position, length, rank = columns(batch, *column_names[:4])
            run_bounds = find_group_bounds(
                rank - position, position - lengths_to_offsets(length)[:-1]
            )
            first_idx = run_bounds[:-1]
            last_idx = run_bounds[1:] - 1
            region_start = region_start[first_idx]
            shift = (rank - position)[first_idx]
            starts = position[first_idx]
            ends = (position + length)[last_idx]

            split_points = np.unique(
                np.concatenate([starts, ends, starts - offset, ends - offset])
            )
            pair_start = split_points[:-1]
            left, right = (
                np.searchsorted(starts, [pair_start, pair_start + offset], "right") - 1
            )
            has_both_ranks = (
                (left >= 0)
                & (pair_start < ends[left])
                & (pair_start + offset < ends[right])
            )
            gap = offset + shift[right] - shift[left]
            values = [
                region_start[left],
                pair_start,
                np.diff(split_points),
                pair_start + shift[left],
                gap,
            ]
            yield pa.record_batch(
                [array[has_both_ranks] for array in values], column_names
            )

    column_names = ["stretch", "position", "length", "rank", "gap"]
    sorted_runs = runs.repartition("stretch").sortWithinPartitions("position")
    blocks = expr(
        f"explode(sequence(rank div {_BLOCK_SIZE}, (rank + length - 1) div {_BLOCK_SIZE}))"
    )
    pairs = sorted_runs.mapInArrow(build_pairs, bigint_schema(column_names)).withColumn(
        "block", blocks
    )
    start_rank = greatest("rank", col("block") * _BLOCK_SIZE)
    end_rank = least(col("rank") + col("length"), (col("block") + 1) * _BLOCK_SIZE)
    position = col("position") + start_rank - col("rank")
    clipped_columns = {
        "position": position,
        "length": end_rank - start_rank,
        "rank": start_rank,
    }
    return pairs.withColumns(clipped_columns | {"salt": compute_salt("stretch")})


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    def encode_pairs(
        batch: pa.RecordBatch, run_idx: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        block, gap, rank = columns(batch, "block", "gap", "rank")
        sizes = np.diff(find_group_bounds(block, gap))
        return (
            np.repeat(np.arange(len(sizes)), sizes) * _BLOCK_SIZE + rank % _BLOCK_SIZE
        )[run_idx] + offset

    run_keys = ["rank", "gap", "length"]
    distinct_runs = _deduplicate_runs(pairs, *run_keys, "block")
    ranks = _ranks_within(distinct_runs, ["block", "gap"], run_keys, encode_pairs)
    return _with_new_ranks(pairs, ranks, run_keys)


def _deduplicate_runs(runs: DataFrame, *identity: str) -> DataFrame:
    """Collapse identical runs into one row, so even a very common passage is sorted only once."""
    first_position = F.min("position").alias("first")
    n_copies = count("*").alias("copies")
    return runs.groupBy(*identity).agg(first_position, n_copies, collect_salt_bitmask())


def _ranks_within(
    different: DataFrame,
    family: list[str],
    identity: list[str],
    keys_of: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray | pa.Array],
) -> DataFrame:
    """Rank each position by its key's first occurrence. Equal keys must be in the same `family` group.

    Each output row assigns consecutive ranks from `new_rank` to `run_length` positions, starting
    at offset `skip` within a run. Positions with a unique key are omitted.
    """

    def assign_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, family, max_rows=2048):
            run_start, n_copies, length = columns(batch, "first", "copies", "length")
            run_idx = np.repeat(np.arange(len(batch)), length)
            offset = concat_ranges(0, length)
            position = run_start[run_idx] + offset
            first_match = find_first_occurrences(keys_of(batch, run_idx, offset))
            is_repeated = np.bincount(first_match, n_copies[run_idx])[first_match] > 1
            indices = np.arange(len(run_idx))
            bounds = find_group_bounds(
                run_idx,
                position - indices,
                position[first_match] - indices,
                is_repeated,
            )
            keep_mask = is_repeated[bounds[:-1]]
            start_idx = bounds[:-1][keep_mask]
            lengths = np.diff(bounds)[keep_mask]
            passthrough_columns = (
                batch.select([*identity, "salts"]).take(run_idx[start_idx]).columns
            )
            values = [offset[start_idx], lengths, position[first_match[start_idx]]]
            yield pa.record_batch(
                [*passthrough_columns, *values], [*identity, *_RANK_COLUMNS]
            )

    sorted_runs = different.repartition(*family).sortWithinPartitions(*family, "first")
    return sorted_runs.mapInArrow(
        assign_ranks, bigint_schema([*identity, *_RANK_COLUMNS])
    )


def _with_new_ranks(
    runs: DataFrame, ranks: DataFrame, identity: list[str]
) -> DataFrame:
    ranked = runs.join(explode_salts(ranks), [*identity, "salt"])
    position_expr = "position + skip AS position"
    return ranked.selectExpr(
        "stretch", position_expr, "run_length AS length", "new_rank AS rank"
    )


def _remove_spans(
    texts: RaggedArray, starts: RaggedArray, ends: RaggedArray
) -> pa.Array:
    text_starts = texts.starts[starts.owners]
    return remove_ranges(
        texts, text_starts + starts.values, text_starts + ends.values
    ).to_binary()
