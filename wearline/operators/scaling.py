"""Feature scaling that is fitted on one DataFrame and applied to others.

MLlib's scalers require vectors without nulls, map a constant column to 0.5 and use the sample standard deviation.
These scalers ignore nulls per column, divide a constant column by 1 and use the population standard deviation.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wearline.functions import moments
from wearline.storage import read_json, write_json


@dataclass(frozen=True)
class Scaler:
    """Scales each fitted column as (x - offset) / divisor. A column that had no values at fit time becomes null.

    `statistics` holds, per column, either its `minimum` and `maximum` or its `mean` and `deviation`.
    """

    statistics: dict[str, dict[str, float | None]]

    @classmethod
    def min_max(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a min-max scaler that maps each column's range in `df` to [0, 1]. Values outside it are not clipped."""
        return cls._fit(
            df,
            columns,
            lambda name: [F.min(name).alias("minimum"), F.max(name).alias("maximum")],
        )

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a standard scaler that gives each column of `df` zero mean and unit variance."""

        def build_stats(name: str) -> list[Column]:
            column_moments = moments.of(name)
            return [
                column_moments.mean.alias("mean"),
                moments.population_stddev(column_moments).alias("deviation"),
            ]

        return cls._fit(df, columns, build_stats)

    @classmethod
    def _fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        build_stats: Callable[[str], list[Column]],
    ) -> "Scaler":
        if not columns:
            return cls({})
        stats_row = df.agg(
            *(struct(*build_stats(name)).alias(name) for name in columns)
        ).first()
        return cls(stats_row.asDict(recursive=True))

    def scaled(self, name: str) -> Column:
        """Return the scaling expression for one fitted column."""
        match self.statistics[name]:
            case {"mean": float(mean), "deviation": stddev}:
                return (col(name) - mean) / (stddev or 1.0)
            case {"minimum": float(minimum) | int(minimum), "maximum": maximum}:
                return (col(name) - minimum) / (maximum - minimum or 1.0)
        return lit(None).cast("double")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns({name: self.scaled(name) for name in self.statistics})

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(**read_json(spark, path))
