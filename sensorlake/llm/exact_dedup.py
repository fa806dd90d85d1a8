"""Exact deduplication: group by a 128-bit hash, then compare bytes to rule out collisions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    md5,
    struct,
    unhex,
    when,
)

from sensorlake.llm.frames import (
    checkpoint_to_storage,
    find_skewed_keys,
    deduplicate_by_key,
    text_or_empty,
    get_document_texts,
    with_group_aggregates,
)

KeepPolicy = Literal["smallest", "largest"]

# Skew threshold: a hash with at most this many rows always goes to one task. See `find_skewed_keys`.
CROWD = 256

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 hash of the text as binary."""
    return unhex(md5(text))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return each document's `doc_id` and `text` with `keep_id`, `group_size` and `kept`.

    Documents with byte-identical texts form a duplicate group, and `keep` selects which id to retain.
    Null and empty texts form one group. Input rows are deduplicated by `doc_id`, rows with a null
    `doc_id` are dropped, and other columns are ignored.
    """
    grouped = _with_duplicate_groups(get_document_texts(docs), keep, content_hash)
    return grouped.selectExpr(
        "doc_id", "text", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Keep one row per distinct text, preserving all columns. See `mark_exact_duplicates`."""
    text_placeholder = when(isnotnull("text"), "")
    payload = struct("*").withField("text", text_placeholder).alias("rest")
    unique_docs = deduplicate_by_key(docs).select(
        "doc_id", text_or_empty("text").alias("text"), payload
    )
    deduplicated = _with_duplicate_groups(unique_docs, keep, md5_bytes).where(
        "doc_id = keep_id"
    )
    text = when(isnotnull("rest.text"), col("text"))
    return deduplicated.select(col("rest").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_duplicate_groups(
    df: DataFrame, keep: KeepPolicy, content_hash: Callable[[Column], Column]
) -> DataFrame:
    """Add `keep_id` and `group_size`, shuffling the texts once by their hash.

    Skewed hashes use map-side aggregation and a salted join instead. Both paths group by the hash
    and the full text. The skewed hashes are bounded in number and broadcast, because a shuffle join
    to separate them would send all rows of a skewed hash to one partition.
    """
    hashed = df.withColumn("hash", content_hash(col("text")))
    group_keys = ["hash", "text"]
    skewed_hashes = broadcast(
        checkpoint_to_storage(find_skewed_keys(hashed, "hash", CROWD))
    )
    regular_rows, skewed_rows = (
        hashed.join(skewed_hashes, "hash", how) for how in ("left_anti", "left_semi")
    )
    aggregates = {"keep_id": _KEEP_AGGREGATES[keep]("doc_id"), "group_size": count("*")}
    window_exprs = {
        name: agg.over(Window.partitionBy(group_keys))
        for name, agg in aggregates.items()
    }
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    regular_rows = regular_rows.repartition("hash").withColumns(window_exprs)
    return regular_rows.unionByName(
        with_group_aggregates(skewed_rows, group_keys, agg_exprs, ["doc_id"])
    )
