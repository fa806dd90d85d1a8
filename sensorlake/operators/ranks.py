"""Exact order statistics per group. Unlike with `percentile`, no task holds a group's values.

Ranks are worked out on rows in which `copies` says how many equal values each stands for.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from sensorlake.operators.ordered import OrderedGroups, WindowFrame, total


def with_value_counts(values: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Add `copies`. Equal rows are merged only if there is a flood of them, to save a shuffle."""
    if groups.crowded:
        return values.groupBy(*values.columns).agg(count("*").alias("copies"))
    return values.withColumn("copies", lit(1))


def with_ranks(rows: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Add the number of values that come before each row, as `below`, and the `group_size`."""
    counted = {
        "below": total("copies"),
        "group_size": total("copies", WindowFrame.WHOLE),
    }
    return groups.with_running(rows, **counted).fillna(0, "below")


def percentile(value: str, percent: int) -> Column:
    """Aggregate on `with_ranks`: the value at that percentage of the group, rounding up."""
    rank = expr(f"(group_size * {percent:d} + 99) DIV 100")
    return F.max(when(_contains_rank(rank), col(value)))


def median_contribution(value: str) -> Column:
    """What a row of `with_ranks` adds to the median. An even count takes half of two values."""
    lower = _contains_rank(expr("(group_size + 1) DIV 2"))
    upper = _contains_rank(expr("group_size DIV 2 + 1"))
    return when(lower & upper, col(value)).when(lower | upper, col(value) / 2)


def with_median(rows: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Add the `median` of the column that the groups are ordered by."""
    [value] = groups.order
    median = total(median_contribution(value), WindowFrame.WHOLE)
    return groups.with_running(with_ranks(rows, groups), median=median)


def _contains_rank(rank: Column) -> Column:
    """Whether a row of `with_ranks` holds the group's value number `rank`, counted from 1."""
    return (col("below") < rank) & (rank <= col("below") + col("copies"))
