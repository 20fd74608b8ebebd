"""Sensor and event correlations, and feature multicollinearity."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
    struct,
    when,
)

from wearline.functions.numbers import pairwise_interactions
from wearline.operators.correlation import (
    pairwise_correlations,
    variance_inflation_factors,
)
from wearline.operators.events import attach_flags
from wearline.schema import FAILURES, LOGS, MACHINE, SENSORS
from wearline.sources.fleet import Fleet


def with_interaction_features(readings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add pairwise sensor products and return the DataFrame with the sensor and interaction column names."""
    interactions = pairwise_interactions(SENSORS)
    return readings.withColumns(interactions), [*SENSORS, *interactions]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the sensors, machine age and event flags in long format (64 rows).

    Each pair uses the readings where both values are non-null.
    """
    fleet = Fleet.open(spark, data_dir)
    segments = fleet.segments(*LOGS)
    df = segments.attach(
        attach_flags(fleet.series(segments), fleet.logs(*LOGS), segments),
        fleet.machines,
    )
    variables = [*SENSORS, "age", *(log.flag for log in LOGS)]
    upper_triangle_df = pairwise_correlations(
        df, list(combinations_with_replacement(variables, 2))
    )
    symmetric_pairs = array_distinct(array(array("a", "b"), array("b", "a")))
    correlation = col("correlation")
    return upper_triangle_df.withColumn("pair", explode(symmetric_pairs)).select(
        col("pair")[0].alias("variable_a"),
        col("pair")[1].alias("variable_b"),
        "n",
        when(col("a") == col("b"), F.round(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def machine_sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair per machine."""
    fleet = Fleet.open(spark, data_dir)
    # Co-locating each machine's readings lets its sums be fully aggregated before the shuffle.
    correlations = pairwise_correlations(
        fleet.series(fleet.segments()), list(combinations(SENSORS, 2)), [MACHINE]
    )
    return correlations.withColumnsRenamed({"a": "sensor_a", "b": "sensor_b"})


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors and their interactions by signed correlation with failures that have a non-null component."""
    fleet = Fleet.open(spark, data_dir)
    flagged_df = attach_flags(
        fleet.readings, {FAILURES: fleet.log(FAILURES).dropna(subset=FAILURES.category)}
    )
    df, feature_cols = with_interaction_features(flagged_df)
    correlation = col("correlation")
    entry = struct(
        correlation.isNull(),
        -correlation,
        col("a").alias("feature"),
        "n",
        "correlation",
    )
    return (
        pairwise_correlations(
            df, [(feature, FAILURES.flag) for feature in feature_cols]
        )
        .select(posexplode(sort_array(collect_list(entry))).alias("position", "entry"))
        .select(
            "entry.feature",
            "entry.n",
            "entry.correlation",
            (col("position") + 1).alias("place"),
        )
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor of each sensor and interaction; high values indicate redundancy."""
    return variance_inflation_factors(
        *with_interaction_features(Fleet.open(spark, data_dir).readings)
    )
