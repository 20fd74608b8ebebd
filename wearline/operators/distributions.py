"""Exact quantiles, box plot statistics, histograms and density curves of a `value` column.

Spark's built-in `percentile` collects a group's values in one task. This module computes value counts first and ranks
them per segment, so a single group can be as large as the table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wearline.functions import named
from wearline.operators.frames import COPIES, deduplicate_with_counts
from wearline.operators.running import RunningSum, with_running_aggregates
from wearline.operators.segments import Segments
from wearline.storage import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_BOX_PLOT_STATS = ("n", "mean", *QUARTILES)
# A value within this tolerance of an outlier fence or bin edge is treated as equal to it.
_EDGE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-12
# Beyond this many bandwidths a Gaussian kernel is below 1e-36, far below the precision of the minimum density.
_KERNEL_CUTOFF = 13
_SKETCH_ACCURACY = 2_000


@dataclass(frozen=True, eq=False)
class Distribution:
    """Value counts per group, materialized once for reuse across ranking passes."""

    counts: DataFrame
    segments: Segments

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str] = ()
    ) -> "Distribution":
        """Count the occurrences of each non-null `value` per group. Requires at least one key.

        If the input is partitioned by the `spread_by` columns, values are counted per partition without a shuffle.
        """
        values_df = df.select(*dict.fromkeys([*keys, *spread_by]), "value").dropna(
            subset="value"
        )
        counts_df = materialize(
            deduplicate_with_counts(values_df).select(*keys, "value", COPIES)
        )
        return cls(counts_df, Segments.plan(counts_df, keys=keys, order="value"))

    def summary(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return per-group `n`, `mean`, sample `std`, `minimum`, linearly interpolated `quantiles` and `maximum`."""
        keys = self.segments.keys
        value = col("value")
        frequency = col(COPIES)
        n = col("n")
        stats_df = self.counts.groupBy(*keys).agg(*named(_count_and_mean()))
        ranked_df = with_running_aggregates(
            self.segments.assign(self.counts),
            self.segments,
            {"below": RunningSum(frequency)},
            inclusive=False,
        )
        sum_squares = F.sum(frequency * F.pow(value - col("mean"), 2))
        return (
            self.segments.attach(ranked_df, stats_df)
            .groupBy(*keys, "n", "mean")
            .agg(
                sqrt(try_divide(sum_squares, n - 1)).alias("std"),
                F.min(value).alias("minimum"),
                *named(
                    {
                        name: _quantile(probability)
                        for name, probability in quantiles.items()
                    }
                ),
                F.max(value).alias("maximum"),
            )
        )

    def box_plot(self) -> DataFrame:
        """Return per-group `n`, `mean`, quartiles, whiskers (furthest values within 1.5 IQR) and outlier count."""
        value = col("value")
        margin = 1.5 * (col("q3") - col("q1"))
        is_inlier = value.between(
            col("q1") - margin - _EDGE_TOLERANCE, col("q3") + margin + _EDGE_TOLERANCE
        )
        return (
            self._with_box_figures()
            .groupBy(*self.segments.keys, *_BOX_PLOT_STATS)
            .agg(
                F.min(when(is_inlier, value)).alias("whisker_low"),
                F.max(when(is_inlier, value)).alias("whisker_high"),
                F.sum(when(is_inlier, 0).otherwise(col(COPIES))).alias("outliers"),
            )
        )

    def _with_box_figures(self) -> DataFrame:
        """Add each group's `n`, `mean` and quartiles to the value counts, which are shuffled once.

        Single-segment groups use window functions. The few groups that span multiple segments are pre-aggregated.
        """
        segments, keys = self.segments, self.segments.keys
        window = Window.partitionBy(*segments.partition)
        count_below = RunningSum(col(COPIES)).over(
            segments.window().rowsBetween(Window.unboundedPreceding, -1)
        )
        df = (
            segments.spread(self.counts)
            .withColumn("below", count_below)
            .withColumns(_count_and_mean(window))
        )
        df = df.withColumns(
            {
                name: _quantile(probability, window)
                for name, probability in QUARTILES.items()
            }
        )
        if not segments.is_cut:
            return df
        split_groups = replace(
            self,
            counts=segments.long_rows(self.counts).join(
                broadcast(segments.cuts), keys, "left_semi"
            ),
        )
        group_stats_df = materialize(
            split_groups.summary().select(
                *keys, struct(*_BOX_PLOT_STATS).alias("_whole")
            )
        )
        stats = {name: coalesce(f"_whole.{name}", name) for name in _BOX_PLOT_STATS}
        return df.join(broadcast(group_stats_df), keys, "left").withColumns(stats)


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def _count_and_mean(window: WindowSpec | None = None) -> dict[str, Column]:
    """Build `n` and `mean` from value counts, as aggregate or window expressions."""
    value, frequency = col("value"), col(COPIES)
    aggregates = (
        F.sum(frequency),
        F.sum(value * frequency),
        F.min(value),
        F.max(value),
    )
    n, total, min_value, max_value = (
        _apply_window(aggregate, window) for aggregate in aggregates
    )
    return {
        "n": n,
        "mean": when(min_value == max_value, min_value).otherwise(total / n),
    }


def _quantile(probability: float, window: WindowSpec | None = None) -> Column:
    """Interpolate a quantile from `n` and the exclusive running count `below`, as an aggregate or window expression."""

    def value_at_rank(rank: Column) -> Column:
        return _apply_window(F.max(when(col("below") <= rank, col("value"))), window)

    position = (col("n") - 1) * probability
    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    return lower + (upper - lower) * (position - floor(position))


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return an interpolated quantile of a column in a materialized DataFrame, or None if it has no values.

    An approximate sketch bounds the quantile first. Clamping values to those bounds preserves the ranks between them
    and leaves very few distinct values to shuffle.
    """
    df = df.dropna(subset=column)
    n = df.count()
    if not n:
        return None
    margin = 3 / _SKETCH_ACCURACY + 3 / n
    probability_bounds = [
        max(probability - margin, 0.0),
        min(probability + margin, 1.0),
    ]
    ((low, high),) = df.agg(
        percentile_approx(column, probability_bounds, _SKETCH_ACCURACY)
    ).first()
    clamped = least(greatest(column, lit(low)), lit(high))
    values_df = df.select(lit(column).alias("column"), clamped.alias("value"))
    return (
        Distribution.of(values_df, ["column"])
        .summary({"quantile": probability})
        .first()
        .quantile
    )


def histogram_range(column: str) -> Column:
    """Aggregate a column into a struct of `low` and `high` histogram bounds. A constant column gets a width of 1."""
    margin = when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    return struct(
        (F.min(column) - margin).alias("low"), (F.max(column) + margin).alias("high")
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    bins: int,
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count each group's `value`s in equal-width bins between its `low` and `high` columns, including empty bins.

    A value on an edge goes to the upper bin, and the last bin is closed. `extra_counts` maps additional output columns
    to the conditions they count.
    """
    low, high = col("low"), col("high")
    counts = {
        "n": count("*"),
        **{
            name: count_if(condition)
            for name, condition in (extra_counts or {}).items()
        },
    }
    assigned_bin = least(
        floor(bins * (col("value") - low) / (high - low) + _EDGE_TOLERANCE),
        lit(bins - 1),
    )
    bin_counts_df = (
        df.groupBy(*keys, low, high, assigned_bin.cast("int").alias("bin"))
        .agg(struct(*named(counts)).alias("counts"))
        .groupBy(*keys, low, high)
        .agg(map_from_entries(collect_list(struct("bin", "counts"))).alias("filled"))
    )
    bin_index = col("bin")
    return bin_counts_df.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        *keys,
        bin_index,
        (low + bin_index * (high - low) / bins).alias("bin_start"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_end"),
        *(
            coalesce(try_element_at("filled", bin_index)[name], lit(0)).alias(name)
            for name in counts
        ),
    )


def density_curve(counts_df: DataFrame, num_points: int) -> DataFrame:
    """Evaluate a Gaussian KDE of `value`, weighted by `copies`, on a uniform grid: `point`, `x` and `density`.

    The bandwidth follows Scott's rule. The result is empty if there are fewer than two distinct values.
    `counts_df` is scanned three times.
    """
    value = col("value")
    weight = col(COPIES)
    point = col("point")
    n, total, low, high = counts_df.agg(
        F.sum(weight), F.sum(value * weight), F.min(value), F.max(value)
    ).first()
    grid_df = counts_df.sparkSession.range(num_points, numPartitions=1).select(
        col("id").cast("int").alias("point")
    )
    if low == high:
        return grid_df.limit(0).withColumns({"x": lit(0.0), "density": lit(0.0)})

    (sum_squares,) = counts_df.agg(F.sum(weight * F.pow(value - total / n, 2))).first()
    bandwidth = math.sqrt(sum_squares / (n - 1)) * n**-0.2
    spacing = (high - low) / (num_points - 1)
    center = F.round((value - low) / spacing).cast("int")
    radius = min(math.ceil(_KERNEL_CUTOFF * bandwidth / spacing) + 1, num_points)
    support = sequence(
        greatest(center - radius, lit(0)), least(center + radius, lit(num_points - 1))
    )
    x = low + point * (high - low) / (num_points - 1)
    kernels_df = counts_df.withColumn("point", explode(support)).select(
        point, (weight * exp(-F.pow((x - value) / bandwidth, 2) / 2)).alias("mass")
    )
    density = F.sum("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        kernels_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(point)
        .agg(
            x.alias("x"),
            when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )
