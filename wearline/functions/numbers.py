"""Numeric expressions: missing values, indicators, interaction terms, losses and deterministic random numbers."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    isnan,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from wearline.functions import ColumnOrName, as_column

SEED = 42
_UNIFORM_RESOLUTION = 2**53


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return when(~isnan(value), as_column(value))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def all_not_null(column_names: Sequence[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    condition = lit(True)
    for name in column_names:
        condition &= col(name).isNotNull()
    return condition


def one_hot(
    value: ColumnOrName, categories: Sequence[str], prefix: str = ""
) -> dict[str, Column]:
    """Build one 0/1 indicator column per category, using exact string matching."""
    return {
        prefix + category: flag(as_column(value) == category) for category in categories
    }


def pairwise_interactions(column_names: Sequence[str]) -> dict[str, Column]:
    """Return the product of each pair of columns, named `a_b_interaction`."""
    return {
        f"{a}_{b}_interaction": col(a) * col(b)
        for a, b in combinations(column_names, 2)
    }


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def huber(error: Column) -> Column:
    """Compute the Huber loss with delta 1: quadratic for small errors, linear for large ones."""
    return when(F.abs(error) <= 1, error * error / 2).otherwise(F.abs(error) - 0.5)


def cross_entropy_with_logits(logit: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute binary cross-entropy from a logit and a 0/1 label, without overflow for confident predictions."""
    negative_margin = as_column(logit) * (1 - 2 * as_column(label))
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))


def cross_entropy(
    probability: ColumnOrName, label: ColumnOrName, epsilon: float = 1e-7
) -> Column:
    """Compute binary cross-entropy, clipping the 0/1 label's probability at `epsilon` to keep the loss finite."""
    label_probability = when(as_column(label) == 1, as_column(probability)).otherwise(
        1 - as_column(probability)
    )
    return -log(greatest(label_probability, lit(epsilon)))


def deterministic_uniform(
    key_columns: Sequence[ColumnOrName], seed: int = SEED
) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1).

    Unlike `rand`, the result is stable across task retries and repartitioning.
    """
    return (
        pmod(xxhash64(lit(seed), *key_columns), lit(_UNIFORM_RESOLUTION))
        / _UNIFORM_RESOLUTION
    )
