"""Merge spans marked for deletion and remove them from documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
)

from sensorlake.llm.arrays import RaggedArray, slice_by_bytes
from sensorlake.llm.frames import array_or_empty


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` ranges within each `doc_id`.

    Returns one row per document with a sorted `spans` array. Any extra columns become span fields,
    taking their values from the earliest range in the merged span.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_df = spans_df.withColumn("opens", col("start") > prev_max_end)
    numbered_df = numbered_df.withColumn("span", count_if("opens").over(running_window))

    extra_cols = [
        name for name in spans_df.columns if name not in ("doc_id", "start", "end")
    ]
    merged_df = numbered_df.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(min_by(name, "start").alias(name) for name in extra_cols),
    )
    sorted_spans = sort_array(collect_list(struct("start", "end", *extra_cols)))
    return merged_df.groupBy("doc_id").agg(sorted_spans.alias("spans"))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of a document's spans, or 0 if `spans` is null."""
    total = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return coalesce(total, lit(0))


def make_span_edit_udf(
    edit_fn: Callable[[RaggedArray, RaggedArray, RaggedArray], pa.Array],
    return_type: str,
) -> Callable[[Column, Column], Column]:
    """Wrap `edit_fn(text_bytes, starts, ends)` in an Arrow UDF over text and spans columns."""

    @arrow_udf(return_type)
    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in slice_by_bytes(texts):
                bounds = (
                    RaggedArray.from_lists(spans[row_slice], name)
                    for name in ("start", "end")
                )
                yield edit_fn(RaggedArray.from_binary(texts[row_slice]), *bounds)

    return lambda text, spans: edit_batches(text, array_or_empty(spans))


def remove_ranges(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Remove disjoint ranges from the texts, given as offsets into the flat `texts.values` array."""
    bounds = np.unique(np.concatenate([texts.offsets, starts, ends]))
    retained = np.flatnonzero(~np.isin(bounds[:-1], starts))
    parts = RaggedArray(texts.values, bounds).take(retained)
    return RaggedArray(
        parts.values, parts.offsets[np.searchsorted(bounds[retained], texts.offsets)]
    )
