"""Strategies for splitting readings into train, validation and test sets. Each adds a `split` column."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_ym_interval, when

from wearline.functions import times
from wearline.functions.numbers import SEED, deterministic_uniform
from wearline.operators.running import with_row_numbers, select_by_row_number
from wearline.schema import KEY, MACHINE, TIME
from wearline.storage import materialize

SPLIT = "split"
SPLITS = TRAIN, VALIDATION, TEST = ("train", "validation", "test")

# Row fractions at which train, validation and test end: hours 5,826, 7,290 and 8,754 of a year's 8,761 readings.
CUMULATIVE_SPLIT_FRACTIONS = (
    Fraction(5826, 8761),
    Fraction(7290, 8761),
    Fraction(8754, 8761),
)


def in_split(*names: str) -> Column:
    """Return a predicate that matches rows in any of the named splits."""
    return col(SPLIT).isin(*names)


def _first_matching_split(conditions: Sequence[Column]) -> Column:
    return coalesce(
        *(
            when(condition, name)
            for name, condition in zip(SPLITS, conditions, strict=True)
        )
    )


@dataclass(frozen=True)
class Periods:
    """The start dates of the train, validation and test periods, and the exclusive end date of the test period."""

    train: str
    validation: str
    test: str
    end: str

    def cover(self) -> Column:
        """Return a predicate that matches rows whose timestamp falls in any of the periods."""
        return (col(TIME) >= times.timestamp_literal(self.train)) & (
            col(TIME) < times.timestamp_literal(self.end)
        )


def split_by_dates(df: DataFrame, periods: Periods) -> DataFrame:
    """Split at fixed dates. Rows outside the three periods are dropped."""
    end_dates = (periods.validation, periods.test, periods.end)
    split = _first_matching_split(
        [col(TIME) < times.timestamp_literal(end_date) for end_date in end_dates]
    )
    return df.where(periods.cover()).withColumn(SPLIT, split)


def split_by_trailing_months(
    df: DataFrame, validation_months: int = 6, test_months: int = 2
) -> DataFrame:
    """Split at whole calendar months before the latest timestamp. Rows on a boundary go to the earlier split."""
    (max_time,) = df.agg(F.max(TIME).cast("string")).first()
    end = lit(max_time).cast("timestamp_ntz")
    conditions = [
        col(TIME) <= end - make_ym_interval(months=lit(n))
        for n in (validation_months, test_months, 0)
    ]
    return df.withColumn(SPLIT, _first_matching_split(conditions))


def split_by_row_number(
    df: DataFrame, cumulative_fractions: Sequence[Fraction] = CUMULATIVE_SPLIT_FRACTIONS
) -> DataFrame:
    """Number the distinct (machine, time) keys and split them at exact cumulative fractions.

    `row_no` is zero-based and ordered by time and machine. Keys beyond the last fraction are dropped.
    """
    keys_df = materialize(df.select(*KEY).distinct())
    num_keys = keys_df.count()
    split = _first_matching_split(
        [col("row_no") < int(num_keys * fraction) for fraction in cumulative_fractions]
    )
    return (
        with_row_numbers(keys_df, [TIME, MACHINE], "row_no", start=0)
        .withColumn(SPLIT, split)
        .dropna(subset=SPLIT)
    )


def split_by_fractions(
    df: DataFrame,
    readings_df: DataFrame,
    cumulative_fractions: Sequence[Fraction] = CUMULATIVE_SPLIT_FRACTIONS,
) -> DataFrame:
    """Split `df` where `split_by_row_number` splits `readings_df`, without numbering all readings or shuffling `df`."""
    keys_df = materialize(readings_df.select(*KEY).distinct())
    num_keys = keys_df.count()
    last_row_numbers = [
        int(num_keys * fraction) - 1 for fraction in cumulative_fractions
    ]
    boundaries_df = select_by_row_number(
        keys_df, [TIME, MACHINE], last_row_numbers, "row_no"
    ).select("row_no", col(TIME).cast("string"), MACHINE)
    conditions = {
        row_number: (col(TIME) < times.timestamp_literal(time))
        | ((col(TIME) == times.timestamp_literal(time)) & (col(MACHINE) <= machine))
        for row_number, time, machine in boundaries_df.collect()
    }
    split = _first_matching_split(
        [conditions.get(row_number, lit(False)) for row_number in last_row_numbers]
    )
    return df.withColumn(SPLIT, split).dropna(subset=SPLIT)


def split_by_hash(
    df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign each reading to train or test by hashing its machine and time, so the split is reproducible."""
    return df.withColumn(
        SPLIT,
        when(deterministic_uniform(KEY, seed) < test_fraction, TEST).otherwise(TRAIN),
    )
