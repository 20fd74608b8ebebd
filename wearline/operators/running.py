"""Running aggregates from the start (or the end) of each series, for series of any length.

A window function computes the aggregate within each segment. That result is then combined with the totals of the
preceding segments, which take one row per segment.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    last,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from wearline.functions import moments, named
from wearline.operators.frames import create_small_dataframe
from wearline.operators.segments import Segments
from wearline.storage import materialize


class RunningAggregate(Protocol):
    """An aggregate that can be computed per segment and then merged."""

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate over a window of rows."""

    def total(self, order: Column, descending: bool) -> Column:
        """Return the grouped aggregate for a whole segment."""

    def carry(self, totals: Column, window: WindowSpec) -> Column:
        """Merge per-segment totals over a window of segments."""

    def combine(self, carry_in: Column, local: Column) -> Column:
        """Merge the aggregate of the preceding segments with the segment-local one. Either can be null."""


@dataclass(frozen=True, eq=False)
class RunningSum:
    """Cumulative sum, starting at 0."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return coalesce(F.sum(self.value).over(window), lit(0))

    def total(self, order: Column, descending: bool) -> Column:
        return F.sum(self.value)

    def carry(self, totals: Column, window: WindowSpec) -> Column:
        return F.sum(totals).over(window)

    def combine(self, carry_in: Column, local: Column) -> Column:
        return coalesce(carry_in, lit(0)) + local


@dataclass(frozen=True, eq=False)
class LastNonNull:
    """Last non-null value in sort order. Rows with a non-null value must not tie on the order column."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(window)

    def total(self, order: Column, descending: bool) -> Column:
        return (min_by if descending else max_by)(
            self.value, when(self.value.isNotNull(), order)
        )

    def carry(self, totals: Column, window: WindowSpec) -> Column:
        return last(totals, ignorenulls=True).over(window)

    def combine(self, carry_in: Column, local: Column) -> Column:
        return coalesce(local, carry_in)


@dataclass(frozen=True, eq=False)
class FillValue(LastNonNull):
    """`LastNonNull` for rows whose value is null. Undefined for other rows, to avoid storing their value twice."""

    def over(self, window: WindowSpec) -> Column:
        return when(self.value.isNull(), super().over(window))


@dataclass(frozen=True, eq=False)
class RunningMoments:
    """Running count, mean and sum of squared deviations of non-null values; see `wearline.functions.moments`."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return moments.over(self.value, window)

    def total(self, order: Column, descending: bool) -> Column:
        return moments.of(self.value)

    def carry(self, totals: Column, window: WindowSpec) -> Column:
        # Centre on the first segment's mean, which is within the range of the data and so keeps the sums small.
        base_mean = first(totals.mean, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        delta = totals.mean - base_mean
        n = F.sum(totals.n).over(window)
        mean_delta = try_divide(F.sum(totals.n * delta).over(window), n)
        sum_squares = (
            F.sum(totals.squares + totals.n * delta * delta).over(window)
            - n * mean_delta * mean_delta
        )
        return moments.make_moments(n, base_mean + mean_delta, F.abs(sum_squares))

    def combine(self, carry_in: Column, local: Column) -> Column:
        return moments.merge(carry_in, local)


def with_running_aggregates(
    df: DataFrame,
    segments: Segments,
    aggregates: Mapping[str, RunningAggregate],
    *,
    descending: bool = False,
    inclusive: bool = True,
    ties: Sequence[str] = (),
    contributors: DataFrame | None = None,
    store: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed over the series up to the current row (from it on if `descending`).

    `inclusive` controls whether the current row is included, and `ties` lists tie-breakers for the order column.
    Long series are scanned a second time to compute segment totals. Pass `contributors` to scan a cheaper DataFrame
    instead; it must contain every row that contributes to the aggregates. With `store`, the segment-local results
    are materialized first, so that neither the totals nor downstream consumers recompute `df`.
    """
    window = segments.window(descending, ties).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    segmented_df = segments.assign(df)
    result_df = segmented_df.withColumns(
        {f"_local_{name}": agg.over(window) for name, agg in aggregates.items()}
    )
    if store:
        result_df = contributors = materialize(result_df)
    values = {name: col(f"_local_{name}") for name in aggregates}
    if segments.is_cut:
        carry_in_df = _carried(
            df if contributors is None else contributors,
            segments,
            aggregates,
            descending,
        )
        values = {
            name: agg.combine(col("_carried")[name], values[name])
            for name, agg in aggregates.items()
        }
        result_df = result_df.join(broadcast(carry_in_df), segments.partition, "left")
    return segments.tidy(
        result_df.withColumns(values).select(
            *dict.fromkeys([*segmented_df.columns, *aggregates])
        ),
        df,
    )


def _carried(
    df: DataFrame,
    segments: Segments,
    aggregates: Mapping[str, RunningAggregate],
    descending: bool,
) -> DataFrame:
    """Aggregate the segments preceding each segment. Returns one row per segment, bounded by `MAX_BOUNDARIES`."""
    totals_df = (
        segments.long_rows(df)
        .groupBy(*segments.partition)
        .agg(
            *named(
                {
                    name: agg.total(col(segments.order), descending)
                    for name, agg in aggregates.items()
                }
            )
        )
    )
    preceding_window = (
        Window.partitionBy(*segments.keys)
        .orderBy(desc(segments.column) if descending else asc(segments.column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = struct(
        *named(
            {
                name: agg.carry(col(name), preceding_window)
                for name, agg in aggregates.items()
            }
        )
    )
    carry_in_df = (
        segments.listing()
        .join(totals_df, segments.partition, "left")
        .select(*segments.partition, carry_in.alias("_carried"))
    )
    # Evaluate eagerly so `df` does not appear twice in the query plan, which would double with every chained operator.
    return df.sparkSession.createDataFrame(carry_in_df.toArrow(), carry_in_df.schema)


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    *,
    start: int = 1,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers to a materialized DataFrame, per `keys` or globally. `order` must be unique.

    Without keys, the result is also sorted in that order across partitions.
    """
    keyed_df = df.withColumn("_position", struct(*order))
    segments = Segments.plan(keyed_df, keys=keys, order="_position")
    numbered_df = with_running_aggregates(
        segments.spread(keyed_df),
        segments,
        {output_col: RunningSum(lit(1))},
        inclusive=False,
        contributors=keyed_df,
    )
    return numbered_df.select(*df.columns, (col(output_col) + start).alias(output_col))


def select_by_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    row_numbers: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Select a few rows of a materialized DataFrame by zero-based row number. `order` must be unique.

    Out-of-range numbers are ignored. All segments are counted, but only those that contain a requested row are
    shuffled and sorted.
    """
    keyed_df = df.withColumn("_position", struct(*order))
    segments = Segments.plan(keyed_df, keys=(), order="_position")
    keyed_df = (
        segments.assign(keyed_df)
        if segments.is_cut
        else keyed_df.withColumn(segments.column, lit(0))
    )
    segment_sizes = sorted(keyed_df.groupBy(segments.column).count().collect())
    segment_offsets = [
        (segment, offset)
        for (segment, size), offset in zip(
            segment_sizes, accumulate((size for _, size in segment_sizes), initial=0)
        )
        if any(offset <= row_number < offset + size for row_number in row_numbers)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, segment_offsets, f"{segments.column} int, _first bigint"
    )
    row_number = (
        col("_first")
        + F.row_number().over(Window.partitionBy(segments.column).orderBy("_position"))
        - 1
    )
    numbered_df = keyed_df.join(broadcast(offsets_df), segments.column).select(
        *df.columns, row_number.alias(output_col)
    )
    return numbered_df.where(col(output_col).isin(list(row_numbers)))
