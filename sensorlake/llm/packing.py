"""Pack tokenised documents into training sequences using minimum bin slack (MBS) bin packing.

Each document is split into full windows and at most one shorter tail. The packing plan for the
tails needs only a histogram of their lengths, so its size depends on the window and not on the
corpus. Each tail's position is then derived from its rank among tails of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from sensorlake.llm.arrays import TOKEN_ID_DTYPE
from sensorlake.llm.frames import bigint_schema, checkpoint_to_storage


class Lane(NamedTuple):
    """Placement rule for tails of one length with ranks in `[first_rank, end_rank)`.

    Positions are global token offsets across all sequences. Starting at `first_place`, tails are
    placed in contiguous groups of `abreast`, with a new group every `stride` tokens.
    """

    tail_length: int
    first_rank: int
    end_rank: int
    first_place: int
    abreast: int
    stride: int


def pack_sequences(
    tokenised_df: DataFrame, window: int = 1024, max_slack: float = 0.01
) -> DataFrame:
    """Pack the `ids` of each `doc_id` into sequences of at most `window` tokens.

    Returns one row per piece, with `doc_id`, `start` in the document, `length`, `ids`,
    `doc_tokens`, `sequence_id` and `offset` in the sequence. Sequence ids are consecutive from 0,
    and pieces are contiguous within a sequence. A tail is kept intact unless no sequence can be
    found for it with an unused fraction of at most `max_slack`; such tails are concatenated and
    split at sequence boundaries. With a `max_slack` of 1, no tail is split.

    Null or empty `ids` produce no pieces. Every row is packed, including duplicates and rows with a
    null `doc_id`. Tails of equal length are placed by `doc_id`, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a sequence must hold at least one id")
    spark = tokenised_df.sparkSession
    pieces_df = checkpoint_to_storage(_cut(tokenised_df, window))
    full_df = pieces_df.where(col("length") == window)
    tails_df = pieces_df.where(col("length").between(1, window - 1))

    partition_counts = dict(sorted(full_df.groupBy("task").count().collect()))
    *partition_offsets, n_full = accumulate(partition_counts.values(), initial=0)
    offsets_df = _create_broadcast_table(
        spark, list(zip(partition_counts, partition_offsets)), ["task", "first"]
    )
    position = (col("first") + col("number")) * window
    placed_full_df = full_df.join(offsets_df, "task").withColumn("place", position)

    length_counts = dict(tails_df.groupBy("length").count().collect())
    lanes = plan_lanes(
        length_counts, window, math.floor(max_slack * window), n_full * window
    )
    placed_tails_df = _assign_tail_positions(
        _rank_tails(tails_df, length_counts),
        _create_broadcast_table(spark, list(lanes), Lane._fields),
    )
    return _assign_sequences(placed_full_df, window).unionByName(
        _assign_sequences(placed_tails_df, window)
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `n_tokens` and `boundaries`.

    A sequence is padded to the window unless its length is a power of two. The boundaries are the
    start offsets of its pieces, used to mask attention between documents.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") > 1, window - col("n_tokens")).otherwise(0)
    padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little") * window)
    content = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    ids = concat(content, _slice_ids(padding, lit(0), pad_length)).alias("ids")
    return grouped_df.select(
        "sequence_id", ids, "n_tokens", col("pieces.offset").alias("boundaries")
    )


def plan_lanes(
    length_counts: Mapping[int, int], window: int, max_slack: int, position: int = 0
) -> Iterator[Lane]:
    """Yield the lanes for a histogram of tail lengths, starting at `position`.

    Each sequence starts with the longest remaining tail and is filled as tightly as possible with
    the others. That pattern is repeated while enough tails remain.
    """
    remaining, unpacked = Counter(length_counts), Counter()
    while remaining := +remaining:
        longest = Counter([max(remaining)])
        pattern = longest + find_best_fill(remaining - longest, window - max(remaining))
        if window - sum(pattern.elements()) > max_slack:
            unpacked.update({max(longest): remaining.pop(max(longest))})
            continue
        repeats = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        offset = 0
        for length, per_sequence in pattern.items():
            rank = length_counts[length] - remaining[length]
            yield Lane(
                length,
                rank,
                rank + repeats * per_sequence,
                position + offset,
                per_sequence,
                window,
            )
            remaining[length] -= repeats * per_sequence
            offset += length * per_sequence
        position += repeats * window
    for length, count in unpacked.items():
        yield Lane(
            length,
            length_counts[length] - count,
            length_counts[length],
            position,
            1,
            length,
        )
        position += length * count


def find_best_fill(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the count per length that maximises the sum within `capacity`, preferring long tails.

    Solves subset sum with a bitset: bit s of `reachable` is set if the lengths processed so far
    can add up to s.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in length_counts if length <= capacity), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(length_counts[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break

    selected = Counter()
    target = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> target & 1:
            selected[length] += 1
            target -= length
    return selected


def _cut(tokenised_df: DataFrame, window: int) -> DataFrame:
    """Split each document into full windows and one tail, which may be empty.

    Full windows are numbered within their partition to avoid a shuffle. Since every document has
    exactly one tail, that number is the count of preceding pieces minus preceding documents.
    """
    ids = coalesce("ids", lit(b""))
    docs_df = tokenised_df.select(
        col("doc_id").cast("bigint"),
        ids.alias("ids"),
        monotonically_increasing_id().alias("earlier_docs"),
    ).withColumn(
        "doc_tokens", (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    )
    starts = sequence(lit(0), col("doc_tokens"), lit(window))
    length = least(col("doc_tokens") - col("start"), lit(window))
    return docs_df.withColumn("start", explode(starts)).select(
        "doc_id",
        "doc_tokens",
        "start",
        length.alias("length"),
        _slice_ids(col("ids"), col("start"), col("start") + length).alias("ids"),
        spark_partition_id().alias("task"),
        (monotonically_increasing_id() - col("earlier_docs")).alias("number"),
    )


def _rank_tails(tails_df: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each tail length. Frequent lengths are salted to avoid skew."""
    spark = tails_df.sparkSession
    rows_per_bucket = sum(length_counts.values()) / (
        4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    buckets_per_length = [
        (length, math.ceil(count / rows_per_bucket))
        for length, count in length_counts.items()
    ]
    salted_df = tails_df.join(
        _create_broadcast_table(spark, buckets_per_length, ["length", "slices"]),
        "length",
    )
    salted_df = salted_df.withColumn("slice", pmod(xxhash64("doc_id"), col("slices")))

    bucket_size = col("count")
    bucket_offset = (
        F.sum(bucket_size).over(Window.partitionBy("length").orderBy("slice"))
        - bucket_size
    )
    offsets_df = (
        salted_df.groupBy("length", "slice").count().withColumn("before", bucket_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "ids")
    )
    return salted_df.join(offsets_df, ["length", "slice"]).withColumn(
        "rank", col("before") + row_number - 1
    )


def _assign_tail_positions(tails_df: DataFrame, lanes_df: DataFrame) -> DataFrame:
    join_condition = expr(
        "length = tail_length AND rank >= first_rank AND rank < end_rank"
    )
    indexed_df = tails_df.join(lanes_df, join_condition).withColumn(
        "nth", col("rank") - col("first_rank")
    )
    position = expr(
        "first_place + (nth div abreast) * stride + (nth % abreast) * length"
    )
    return indexed_df.withColumn("place", position)


def _assign_sequences(placed_df: DataFrame, window: int) -> DataFrame:
    """Map global positions to sequence ids and offsets, splitting pieces at sequence boundaries."""
    sequence_ids = expr(
        f"sequence(place div {window}, (place + length - 1) div {window})"
    )
    sequence_start = col("sequence_id") * window - col("place")
    start = greatest(sequence_start, lit(0))
    end = least(sequence_start + window, col("length"))
    return placed_df.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (col("start") + start).alias("start"),
        (end - start).alias("length"),
        _slice_ids(col("ids"), start, end).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
    )


def _slice_ids(ids: Column, start: Column, end: Column) -> Column:
    itemsize = TOKEN_ID_DTYPE.itemsize
    return substring(
        ids, (start * itemsize + 1).cast("int"), ((end - start) * itemsize).cast("int")
    )


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple], column_names: list[str]
) -> DataFrame:
    """Create a small bigint lookup table to broadcast: a few rows per length or one per partition."""
    return broadcast(
        spark.createDataFrame(
            pd.DataFrame(rows, columns=column_names), bigint_schema(column_names)
        )
    )
