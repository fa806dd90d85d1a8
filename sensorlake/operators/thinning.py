"""Map-side pre-aggregation that drops redundant rows before a sort, shuffle or write."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate maximum number of rows a task buffers before pre-aggregating them.
ROWS_HELD = 1 << 17


def pre_aggregate_partitions(
    df: DataFrame, combiner: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `combiner` within each partition. A final cross-partition aggregation is still needed.

    `combiner` must reduce any subset of rows to a smaller, equivalent one with the same schema.
    Its output is passed back in with later rows, unless it is too large to keep buffered.
    """
    max_rows = ROWS_HELD

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                buffer = combiner(pa.Table.from_batches(buffer)).to_batches()
                if sum(map(len, buffer)) > max_rows // 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from combiner(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(combine_batches, df.schema)
