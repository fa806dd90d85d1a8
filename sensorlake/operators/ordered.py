"""Skew-tolerant window functions over ordered groups.

`Window.partitionBy(device)` sends a hot device's entire history to one task. `OrderedGroups` runs
the window on each slice of a skewed group (see `slicing`), then merges in a small table of partial
aggregates from the group's other slices. Other groups are not split, and rows are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from sensorlake.operators.joins import null_safe_join
from sensorlake.operators.slicing import SliceBoundaries, compute_slice_boundaries

SLICE_COLUMN = "slice"


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row.

    BEFORE excludes the current row and orders its ties arbitrarily. SO_FAR and FROM_HERE include
    the current row and all its ties.
    """

    BEFORE = auto()
    SO_FAR = auto()
    FROM_HERE = auto()
    WHOLE = auto()

    def window(self, key: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec as an expanding frame, which Spark evaluates in linear time."""
        group_window = Window.partitionBy(*key)
        if self is WindowFrame.WHOLE:
            return group_window
        ordered_window = group_window.orderBy(
            *map(desc if self is WindowFrame.FROM_HERE else asc, order)
        )
        return (
            _preceding_rows_frame(ordered_window)
            if self is WindowFrame.BEFORE
            else ordered_window
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate with mergeable partial results. Ignores nulls and is null for an empty frame."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    scope: WindowFrame

    def within(self, key: Sequence[str], order: Sequence[str]) -> Column:
        """Compute the aggregate for each row over a window partitioned by `key`."""
        return self.aggregate(self.value).over(self.scope.window(key, order))

    def across_slices(self, key: Sequence[str], partial_col: str) -> Column:
        """For each row of a per-slice table, combine the partial results of the slices in scope."""
        window = self.scope.window(key, [SLICE_COLUMN])
        slices_window = (
            window if self.scope is WindowFrame.WHOLE else _preceding_rows_frame(window)
        )
        return self.aggregate(partial_col).over(slices_window)

    def completed(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the within-slice and cross-slice results into the group-level aggregate."""
        merge = coalesce if self.scope is WindowFrame.WHOLE else self.merge
        return merge(across_slices, within_slice)


class _AdjacentRowAggregate(RunningAggregate):
    """Uses `lag` or `lead` instead of an aggregate to find the adjacent row within a slice."""

    def within(self, key: Sequence[str], order: Sequence[str]) -> Column:
        offset_fn = lag if self.scope is WindowFrame.BEFORE else lead
        return offset_fn(self.value).over(Window.partitionBy(*key).orderBy(*order))


def total(
    value: Column | str, scope: WindowFrame = WindowFrame.BEFORE
) -> RunningAggregate:
    """Return a running sum of `value`."""
    return RunningAggregate(F.sum, lambda a, b: coalesce(a + b, a, b), value, scope)


def highest(
    value: Column | str, scope: WindowFrame = WindowFrame.BEFORE
) -> RunningAggregate:
    """Return a running maximum of `value`."""
    return RunningAggregate(F.max, greatest, value, scope)


def previous(value: Column | str) -> RunningAggregate:
    """Lag `value` by one row. It must increase in sort order, e.g. a struct led by the sort key."""
    return _AdjacentRowAggregate(F.max, greatest, value, WindowFrame.BEFORE)


def lead_value(value: Column | str) -> RunningAggregate:
    """Lead `value` by one row. It must increase in sort order."""
    return _AdjacentRowAggregate(F.min, least, value, WindowFrame.FROM_HERE)


@dataclass(frozen=True)
class OrderedGroups:
    """A grouping `key`, non-null `order` columns, and the slice boundaries of skewed groups."""

    key: Sequence[str]
    order: Sequence[str]
    slicing: SliceBoundaries | None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Run a Spark job to sample `df`. The result works for any DataFrame with these columns."""
        return cls(key, order, compute_slice_boundaries(df, key, order))

    def reordered(self, df: DataFrame, order: Sequence[str]) -> Self:
        """Return the same groups with a new sort order, resampling only if a group is skewed."""
        return (
            self.of(df, self.key, order) if self.slicing else replace(self, order=order)
        )

    @property
    def crowded(self) -> bool:
        """Whether so many rows tie on the sort key that they need aggregating before a window."""
        return bool(self.slicing and self.slicing.crowded)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `slice`, which is non-decreasing in a group's order and null for unsplit groups."""
        if SLICE_COLUMN in df.columns:
            return df
        if self.slicing:
            return self.slicing.numbered(df, SLICE_COLUMN)
        return df.withColumn(SLICE_COLUMN, lit(None).cast("int"))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add `slice` and repartition, so that all subsequent windows share a single shuffle."""
        return self.sliced(df).repartition(
            *self.key, *([SLICE_COLUMN] if self.slicing else [])
        )

    def in_slice(self, *tie_breakers: Column | str) -> WindowSpec:
        """Return an ordered window partitioned by key and slice, for use on `sliced` output."""
        return Window.partitionBy(*self.key, SLICE_COLUMN).orderBy(
            *self.order, *tie_breakers
        )

    def first_of_ties(self, df: DataFrame, *tie_breakers: Column | str) -> DataFrame:
        """Add `slice` and deduplicate on key and order columns. Later windows reuse the shuffle."""
        is_new = lit(False)
        for name in self.order:
            is_new |= (
                ~lag(name).over(self.in_slice(*tie_breakers)).eqNullSafe(col(name))
            )
        return (
            self.sliced(df).withColumn("is_new", is_new).where("is_new").drop("is_new")
        )

    def with_running(
        self,
        df: DataFrame,
        source: DataFrame | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add `slice` and one column per aggregate.

        Slices of skewed groups are aggregated in a second pass, which needs no shuffle of its own.
        That pass reads `source` if given: a cheaper DataFrame that yields the same aggregates.
        """
        windowed_df = self.sliced(df).withColumns(
            {
                name: agg.within([*self.key, SLICE_COLUMN], self.order)
                for name, agg in aggregates.items()
            }
        )
        if not self.slicing:
            return windowed_df

        cross_slice_aggs = {f"{name}_outside": agg for name, agg in aggregates.items()}
        cross_slice_cols = {
            name: agg.across_slices(self.key, name)
            for name, agg in cross_slice_aggs.items()
        }
        slice_summaries = (
            self.sliced((df if source is None else source).where(self.slicing.is_cut))
            .groupBy(*self.key, SLICE_COLUMN)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in cross_slice_aggs.items()
                )
            )
            .withColumns(cross_slice_cols)
        )
        merged_cols = {
            name: agg.completed(col(name), col(cross_slice_name))
            for name, (cross_slice_name, agg) in zip(
                aggregates, cross_slice_aggs.items()
            )
        }
        return (
            self.with_slice_facts(windowed_df, slice_summaries)
            .withColumns(merged_cols)
            .drop(*cross_slice_aggs)
        )

    def with_slice_facts(self, df: DataFrame, slice_summaries: DataFrame) -> DataFrame:
        """Broadcast join one row per slice of the skewed groups (under 2 * `MAX_SLICES` rows)."""
        return null_safe_join(
            df, broadcast(slice_summaries), [*self.key, SLICE_COLUMN], "left"
        )


def assign_run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Number the runs in a window. A new run starts wherever `continues_run` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(when(continues_run, 0).otherwise(1)).over(cumulative_window)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
