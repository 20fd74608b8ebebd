"""Time-based and row-based rolling statistics, and backfilling of nulls."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, explode, lit, pmod, sequence, when

from wearline.functions import moments, times
from wearline.operators.running import (
    RunningMoments,
    LastNonNull,
    with_running_aggregates,
)
from wearline.operators.segments import IS_OVERLAP, Segments
from wearline.schema import MACHINE, TIME


def backfill(df: DataFrame, segments: Segments, columns: Sequence[str]) -> DataFrame:
    """Fill each null with the column's next non-null value in the series, with no limit on the distance."""
    return with_running_aggregates(
        df,
        segments,
        {name: LastNonNull(col(name)) for name in columns},
        descending=True,
    )


def rolling_row_means(
    df: DataFrame,
    segments: Segments,
    mean_specs: Mapping[str, tuple[str, int]],
    *,
    full_only: bool = False,
) -> DataFrame:
    """Add a rolling mean column `name` for each `name: (column, window_size)` in `mean_specs`.

    The mean covers the non-null values in the last `window_size` rows, including the current row. With `full_only`,
    it is null unless the window contains `window_size` non-null values.
    """
    mean_columns = {}
    for name, (column, window_size) in mean_specs.items():
        window = segments.window().rowsBetween(1 - window_size, 0)
        mean = avg(column).over(window)
        mean_columns[name] = (
            when(count(column).over(window) == window_size, mean) if full_only else mean
        )
    with_overlap_df = segments.with_history(
        df, max(window_size for _, window_size in mean_specs.values()) - 1
    )
    return segments.tidy(
        with_overlap_df.withColumns(mean_columns)
        .where(~col(IS_OVERLAP))
        .drop(IS_OVERLAP),
        df,
    )


def mean_and_stddev(name: str) -> list[Column]:
    """Return `<name>_mean` and `<name>_std` from a moments column.

    Uses the sample standard deviation, or 0 if there are fewer than two values.
    """
    return [
        col(name).mean.alias(f"{name}_mean"),
        moments.sample_stddev(col(name)).alias(f"{name}_std"),
    ]


def rolling_time_moments(
    df: DataFrame,
    columns: Sequence[str],
    width: timedelta,
    *,
    key: str = MACHINE,
    time: str = TIME,
) -> DataFrame:
    """Compute `<column>_mean` and `<column>_std` over (time - width, time] for each distinct key and time.

    A sliding range frame rescans the window for every row, which is quadratic for a machine that reports many times
    a second. Instead, time is bucketed into blocks of size `width`. Each window is then a suffix of the previous block
    plus a prefix of the current one. Both are running aggregates, so this takes two passes regardless of density.
    """
    width_micros = width // times.MICROSECOND
    block = col("_block")
    offset = col("_offset")
    bucketed_df = (
        df.select(key, time, *columns, times.epoch_micros(time).alias("_block"))
        .withColumn("_offset", pmod(block, lit(width_micros)))
        .withColumn("_block", block - offset)
    )
    segments = Segments.plan(
        bucketed_df,
        bucketed_df.withColumn("_block", block + width_micros),
        keys=[key, "_block"],
        order="_offset",
    )
    # Replicate each row into the next block at the same offset, if a window in that block can include it.
    replicated_df = bucketed_df.withColumn(
        "_shift", explode(sequence(lit(0), (offset > 0).cast("int")))
    )
    replicated_df = replicated_df.withColumn(
        "_block", block + col("_shift") * width_micros
    )
    is_shifted = col("_shift") == 1
    ties = ["_shift"]

    # At equal offsets the unshifted row sorts first, which excludes the value that is exactly `width` old.
    suffix_aggs = {
        f"_end_{name}": RunningMoments(when(is_shifted, col(name))) for name in columns
    }
    result_df = with_running_aggregates(
        segments.distinct(replicated_df, ties),
        segments,
        suffix_aggs,
        descending=True,
        ties=ties,
    )
    result_df = with_running_aggregates(
        result_df.where(~is_shifted),
        segments,
        {name: RunningMoments(col(name)) for name in columns},
    )
    result_df = result_df.withColumns(
        {name: moments.merge(col(f"_end_{name}"), col(name)) for name in columns}
    )
    return result_df.select(
        key, time, *(stat for name in columns for stat in mean_and_stddev(name))
    )
