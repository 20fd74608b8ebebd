"""Mergeable moments: a struct holding the count, mean and sum of squared deviations of a set of values.

Merging follows Chan, Golub and LeVeque (1983). It never subtracts from a large running total, so a spike elsewhere
cannot cause catastrophic cancellation in a small deviation, and a stuck sensor has a deviation of exactly 0.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    count,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wearline.functions import ColumnOrName

MOMENTS_TYPE = "struct<n: bigint, mean: double, squares: double>"


def make_moments(n: Column, mean: Column, sum_squared_deviations: Column) -> Column:
    """Build the moments struct for `n` values. The `mean` and `squares` fields are null for an empty set."""
    return struct(
        n.alias("n"), mean.alias("mean"), sum_squared_deviations.alias("squares")
    )


def of(value: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into a moments struct."""
    # Spark's partial aggregates of a constant can differ by rounding error, so check for constant groups explicitly.
    is_constant = F.min(value) == F.max(value)
    mean = when(is_constant, F.max(value)).otherwise(avg(value))
    return make_moments(
        count(value),
        mean,
        when(is_constant, 0.0).otherwise(var_pop(value) * count(value)),
    )


def over(value: ColumnOrName, window: WindowSpec) -> Column:
    """Compute the moments of the non-null values in a window frame."""
    n, mean, variance, max_value = (
        agg_fn(value).over(window) for agg_fn in (count, avg, var_pop, F.max)
    )
    return make_moments(n, when(variance == 0, max_value).otherwise(mean), variance * n)


def merge(a: Column, b: Column) -> Column:
    """Merge the moments of two disjoint sets. Either may be empty or null."""
    # A few inlined merges make Spark's generated method too large for the JVM to compile. A lambda prevents inlining.
    return aggregate(array(b), a, _merge_moments)


def _merge_moments(a: Column, b: Column) -> Column:
    n, delta = a.n + b.n, b.mean - a.mean
    weighted_delta = delta * b.n / n
    merged = make_moments(
        n, a.mean + weighted_delta, a.squares + b.squares + a.n * delta * weighted_delta
    )
    return when(a.mean.isNull(), b).when(b.mean.isNull(), a).otherwise(merged)


def sample_stddev(moments: Column) -> Column:
    """Return the sample standard deviation, or 0 for fewer than two values."""
    return when(moments.n > 1, sqrt(moments.squares / (moments.n - 1))).otherwise(0.0)


def population_stddev(moments: Column) -> Column:
    """Return the population standard deviation, or null for an empty set."""
    return sqrt(try_divide(moments.squares, moments.n))
