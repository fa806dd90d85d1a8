"""Deduplicate repeated passages using seed-and-extend matching.

Documents are joined on winnowed seeds, and each occurrence carries a few words of context. All
occurrences of a seed are extended together, one word at a time in both directions, and split into
groups that still match. This costs O(n) per word for n occurrences and never enumerates pairs.
Matches that reach the length threshold are then merged into maximal repeated spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, struct, when, xxhash64

from sensorlake.functions.evaluation import evaluate_once
from sensorlake.llm.arrays import (
    RaggedArray,
    columns,
    find_first_occurrences,
    find_group_bounds,
    concat_ranges,
    slices,
    split_batches_by_bytes,
    rebatch_by_group,
)
from sensorlake.llm.frames import (
    bigint_schema,
    checkpoint_to_storage,
    join_texts,
    deduplicate_by_key,
    text_or_empty,
    scratch_tables,
    get_document_texts,
    with_group_aggregates,
)
from sensorlake.llm.seeds import Seeds, extract_seeds, find_shared_seeds, with_seeds
from sensorlake.llm.spans import (
    remove_ranges,
    make_span_edit_udf,
    merge_spans,
    total_span_length,
)
from sensorlake.llm.words import Words

_MATCH_COLUMNS = ["doc_id", "start", "end", "source_id", "source_start"]
_WINDOW_KEYS = ["seed", "window"]


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word covered by a sequence of `min_words` words that also starts earlier.

    "Earlier" means a lower `doc_id` or a lower offset in the same document, so the first occurrence
    is kept. Words are compared exactly, ignoring the whitespace between them. Null text is treated
    as empty. Rows are deduplicated by `doc_id`, and rows with a null `doc_id` are dropped.

    To limit skew, a seed's occurrences are extended in slices of about `crowd` rows. Windows with
    no match in their own slice are then compared across slices by a hash of all their words.
    """

    min_words: int = 50
    crowd: int = 2048

    def __post_init__(self):
        if min(self.min_words, self.crowd) < 1:
            raise ValueError(
                f"{self} needs at least one word, and one occurrence per slice"
            )

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return the maximal repeated `spans`, in word offsets, for each `doc_id` that has any.

        Each span has a `start` and `end`, plus a `source_id` and `source_start` that point to an
        arbitrary earlier occurrence of its first words.
        """
        return self._repeats(get_document_texts(docs))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its deduplicated `text`, original `n_words` and `n_removed`."""
        texts = get_document_texts(docs)
        with_spans = join_texts(texts, self._repeats(texts), "left")
        edited = with_spans.withColumn(
            "edited", _remove_spans(col("text"), col("spans"))
        )
        return edited.select(
            "doc_id", "edited.*", total_span_length("spans").alias("n_removed")
        )

    def remove_repeats(
        self, docs: DataFrame, length_column: str = "n_chars"
    ) -> DataFrame:
        """Remove repeated spans from `text`, preserving all input columns.

        Each span is removed with its trailing whitespace, and a row is dropped if all its words are
        removed. Texts without repeats, including nulls, are unchanged. If `length_column` exists,
        it is updated to the new character count of each edited text.
        """
        rows = deduplicate_by_key(docs).select("doc_id", struct("*").alias("row"))
        texts = rows.select(
            col("doc_id").cast("bigint"), text_or_empty("row.text").alias("text")
        )
        with_spans = join_texts(rows, self._repeats(texts), "left")
        edited = evaluate_once(_remove_spans(text_or_empty("row.text"), col("spans")))
        is_unchanged = col("spans").isNull()
        should_keep = is_unchanged | (
            total_span_length("spans") < col("edited.n_words")
        )
        updated_row = col("row").withField("text", col("edited.text"))
        if length_column in docs.columns:
            length = F.length("edited.text").cast(docs.schema[length_column].dataType)
            updated_row = updated_row.withField(length_column, length)
        filtered = with_spans.withColumn("edited", edited).where(should_keep)
        row = when(is_unchanged, col("row")).otherwise(updated_row)
        return filtered.withColumn("row", row).select("row.*")

    def _repeats(self, texts: DataFrame) -> DataFrame:
        with scratch_tables(texts.sparkSession) as checkpoint:
            sizes = self.min_words, self._seed_words
            seeds, duplicates = find_shared_seeds(
                texts, _hash_words, *sizes, checkpoint
            )
            extended = checkpoint(
                self._extended(self._contexts(with_seeds(texts, seeds, checkpoint)))
            )
            matches = [
                duplicates.withColumn(
                    "end", col("start") + col("n_windows") + self.min_words - 1
                ),
                extended.where("window IS NULL"),
                _find_matches_across_slices(extended.where("window IS NOT NULL")),
            ]
            all_matches = reduce(
                DataFrame.union, (df.select(_MATCH_COLUMNS) for df in matches)
            )
            return checkpoint_to_storage(merge_spans(all_matches))

    @property
    def _seed_words(self) -> int:
        """Seed length in words. Shorter seeds are sampled more sparsely but match by chance more often."""
        return -(-self.min_words // 3)

    def _contexts(self, seeded: DataFrame) -> DataFrame:
        """Return one row per seed occurrence, with the text of all windows that selected it."""

        def extract_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                texts = RaggedArray.from_binary(batch["text"])
                seeds = extract_seeds(batch)
                words = Words.of(texts)
                first = words.offsets[seeds.row] + seeds.start
                last = first + seeds.n_windows + self.min_words - 2
                contexts = slices(
                    texts.values, words.starts[first], words.ends[last]
                ).to_binary()
                occurrences = RaggedArray.from_lists(
                    batch["seeds"], "occurrences"
                ).values
                values = [
                    batch["doc_id"].take(seeds.row),
                    *seeds[1:],
                    occurrences,
                    contexts,
                ]
                yield pa.record_batch(values, [*bigint_columns, "context"])

        bigint_columns = ["doc_id", *Seeds._fields[1:], "occurrences"]
        return seeded.mapInArrow(
            extract_contexts, f"{bigint_schema(bigint_columns)}, context binary"
        )

    def _extended(self, contexts: DataFrame) -> DataFrame:
        """Return the matches within each slice, plus cross-slice candidates with a `window` hash."""

        def extend_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for occurrences in rebatch_by_group(batches, group_keys):
                yield from self._matches_among(occurrences)

        group_keys = ["seed", "slice"]
        n_slices = ceil(col("occurrences") / self.crowd)
        salted = contexts.withColumn(
            "slice", pmod(xxhash64("doc_id", "start"), n_slices)
        )
        partitioned = salted.repartition(*group_keys).sortWithinPartitions(
            *group_keys, "doc_id", "start"
        )
        return partitioned.mapInArrow(
            extend_seeds, bigint_schema(_MATCH_COLUMNS + _WINDOW_KEYS)
        )

    def _matches_among(self, occurrences: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_id, start, n_windows, seed_offset, seed = columns(
            occurrences, "doc_id", *Seeds._fields[1:]
        )
        words = Words.of(RaggedArray.from_binary(occurrences["context"]))
        group_bounds = find_group_bounds(*columns(occurrences, "seed", "slice"))
        first_match = self._earliest_agreeing(
            words.numbered(), seed_offset, group_bounds
        )
        row = np.repeat(np.arange(len(seed)), n_windows)
        shift = concat_ranges(0, n_windows)
        source_row = first_match[seed_offset[row] - shift, row]
        window_start = start[row] + shift
        source_start = (start + seed_offset)[source_row] - seed_offset[row] + shift

        def build_match_batch(
            idx: np.ndarray, run_length: np.ndarray | int, *hashes: np.ndarray
        ) -> pa.RecordBatch:
            end = window_start[idx] + run_length + self.min_words - 1
            match = [
                doc_id[row[idx]],
                window_start[idx],
                end,
                doc_id[source_row[idx]],
                source_start[idx],
            ]
            hashes = hashes or [pa.nulls(len(idx), pa.int64())] * len(_WINDOW_KEYS)
            return pa.record_batch([*match, *hashes], _MATCH_COLUMNS + _WINDOW_KEYS)

        run_bounds = find_group_bounds(row, source_row)
        is_matched = (row != source_row)[run_bounds[:-1]]
        yield build_match_batch(
            run_bounds[:-1][is_matched], np.diff(run_bounds)[is_matched]
        )

        is_hot_seed = occurrences["occurrences"].to_numpy() > self.crowd
        if len(unmatched := np.flatnonzero(is_hot_seed[row] & (row == source_row))):
            starts = words.offsets[row[unmatched]] + shift[unmatched]
            window_words = words.spellings.take(
                concat_ranges(starts, np.full(len(starts), self.min_words))
            )
            windows = RaggedArray(
                window_words.hashes(), np.arange(len(starts) + 1) * self.min_words
            )
            yield build_match_batch(
                unmatched, 1, seed[row[unmatched]], windows.hashes().view(np.int64)
            )

    def _earliest_agreeing(
        self, words: RaggedArray, seed_offset: np.ndarray, group_bounds: np.ndarray
    ) -> np.ndarray:
        """Return, at `[n, i]`, the first row in i's group matching its window from n words before the seed."""

        def extend_by_word(first_match: np.ndarray, offset: int) -> np.ndarray:
            in_bounds = (seed_offset + offset >= 0) & (
                seed_offset + offset < words.lengths
            )
            word_id = words.values.take(
                words.starts + seed_offset + offset, mode="clip"
            )
            return find_first_occurrences(
                first_match << 32 | np.where(in_bounds, word_id + 1, 0)
            )

        right_offsets = range(self._seed_words, self.min_words)
        seed_match = np.repeat(group_bounds[:-1], np.diff(group_bounds))
        seed_match = reduce(extend_by_word, range(self._seed_words), seed_match)
        left = accumulate(
            range(-1, -len(right_offsets) - 1, -1), extend_by_word, initial=seed_match
        )
        right = list(accumulate(right_offsets, extend_by_word, initial=seed_match))
        return np.array(
            [find_first_occurrences(a << 32 | b) for a, b in zip(left, reversed(right))]
        )


def _find_matches_across_slices(windows: DataFrame) -> DataFrame:
    position = struct("doc_id", "start")
    aggregates = [F.min(position).alias("source"), count("*").alias("slices")]
    with_source = with_group_aggregates(
        windows, _WINDOW_KEYS, aggregates, ["doc_id", "start"], "slices > 1"
    )
    duplicates = with_source.where(position != col("source"))
    return duplicates.select("doc_id", "start", "end", "source.*").toDF(*_MATCH_COLUMNS)


def _hash_words(texts: RaggedArray) -> RaggedArray:
    return Words.of(texts).hashed()


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_word_ranges(
        texts: RaggedArray, starts: RaggedArray, ends: RaggedArray
    ) -> pa.Array:
        words, rows = Words.of(texts), starts.owners
        word_starts = np.append(words.starts, len(texts.values))
        byte_starts, byte_ends = (
            word_starts[words.offsets[rows] + bound.values] for bound in (starts, ends)
        )
        edited_texts = remove_ranges(
            texts, byte_starts, np.minimum(byte_ends, texts.offsets[rows + 1])
        )
        values = [edited_texts.to_binary().view(pa.string()), np.diff(words.offsets)]
        return pa.StructArray.from_arrays(values, ["text", "n_words"])

    return make_span_edit_udf(remove_word_ranges, "text string, n_words bigint")(
        text, spans
    )
