"""Anomaly detection using per-machine z-scores and fleet-wide isolation forests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, stack, when

from wearline.functions import moments, named, times
from wearline.functions.numbers import flag
from wearline.models.isolation import IsolationForest
from wearline.operators.asof import Lookup, asof_join
from wearline.operators.distributions import exact_quantile
from wearline.operators.events import attach_flags
from wearline.operators.running import with_row_numbers
from wearline.plans.features import ROLLING_MEANS, asof_features
from wearline.schema import FAILURES, KEY, LOGS, MACHINE, MAINTENANCE, SENSORS, TIME
from wearline.sources.fleet import Fleet
from wearline.storage import materialize, resolve_output_folder, report

ANOMALY_FLAG = "anomaly_flag"
Z_COLUMNS = [f"{sensor}_z" for sensor in SENSORS]
ISOLATION_FEATURES = (
    *(MACHINE, *SENSORS, *(log.flag for log in LOGS)),
    *("age", "hours_since_maint", "hours_to_next_error", *ROLLING_MEANS),
)
# A single outlier among ten values has a z-score of exactly 3; rounding error must not push it over the limit.
_ROUNDING_TOLERANCE = 1e-12


def exceeds_zscore_limit(limit: float) -> Column:
    """Return true where any of the `Z_COLUMNS` exceeds `limit` in absolute value."""
    return greatest(*map(F.abs, Z_COLUMNS)) > limit + _ROUNDING_TOLERANCE


def _detect_zscore_anomalies(fleet: Fleet, limit: float) -> DataFrame:
    """Compute per-machine sensor z-scores and keep readings where any exceeds `limit` in absolute value."""
    segments = fleet.segments()
    readings = fleet.series(segments)
    stats_df = readings.groupBy(MACHINE).agg(
        *named({f"{sensor}_history": moments.of(sensor) for sensor in SENSORS})
    )
    zscores = {}
    for sensor, name in zip(SENSORS, Z_COLUMNS, strict=True):
        stats = col(f"{sensor}_history")
        stddev = moments.population_stddev(stats)
        zscores[name] = (col(sensor) - stats.mean) / when(stddev > 0, stddev).otherwise(
            1.0
        )
    return (
        segments.attach(readings, stats_df)
        .select(*KEY, *SENSORS, *named(zscores))
        .where(exceeds_zscore_limit(limit))
    )


def _count_by_grain(anomalies: DataFrame) -> DataFrame:
    labels = {
        "total": lit("all"),
        "machine": col(MACHINE).cast("string"),
        "day": times.format_date(TIME),
        "month": times.month_label(TIME),
    }
    stack_args = [arg for grain, label in labels.items() for arg in (lit(grain), label)]
    zero_total_df = anomalies.sparkSession.sql(
        "SELECT 'total' AS grain, 'all' AS label, 0 AS n"
    )
    return (
        anomalies.select(
            stack(lit(len(labels)), *stack_args).alias("grain", "label"),
            lit(1).alias("n"),
        )
        .unionByName(zero_total_df)
        .groupBy("grain", "label")
        .agg(F.sum("n").alias("anomalies"))
    )


def _count_at_events(flagged_anomalies: DataFrame) -> DataFrame:
    failed = col(FAILURES.flag) == 1
    serviced = col(MAINTENANCE.flag) == 1
    conditions = {
        "anomalies": lit(True),
        "at_failure": failed,
        "at_maintenance": serviced,
        "at_both": failed & serviced,
    }
    return flagged_anomalies.agg(
        *named({name: count_if(condition) for name, condition in conditions.items()})
    )


def with_feature_anomalies(features: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add `score` and `anomaly_flag` to an as-of feature table; see `isolation_feature_anomalies`."""
    return forest.transform(features).withColumn(ANOMALY_FLAG, flag(col("score") > 0.5))


def _is_in_top_fraction(scored_df: DataFrame, fraction: float) -> Column:
    """Return a predicate selecting the highest-scoring `fraction` of a materialized DataFrame.

    Ties at the cutoff are broken by machine and timestamp.
    """
    score = col("score")
    cutoff = exact_quantile(scored_df, "score", 1 - fraction)
    total, above, tied = scored_df.agg(
        count("*"), count_if(score > cutoff), count_if(score == cutoff)
    ).first()
    ties_to_include = min(round(fraction * total) - above, tied)
    if ties_to_include <= 0:
        return score > cutoff
    ranked_ties_df = with_row_numbers(scored_df.where(score == cutoff), KEY, "place")
    machine, time = (
        ranked_ties_df.where(col("place") == ties_to_include).select(*KEY).first()
    )
    include_tie = (col(MACHINE) < machine) | (
        (col(MACHINE) == machine) & (col(TIME) <= times.timestamp_literal(time))
    )
    return (score > cutoff) | ((score == cutoff) & include_tie)


def zscore_anomalies(spark: SparkSession, data_dir: str, limit: float = 3) -> DataFrame:
    """Find readings where a sensor is more than `limit` population standard deviations from its per-machine mean."""
    return _detect_zscore_anomalies(Fleet.open(spark, data_dir), limit).drop(*SENSORS)


def anomaly_counts(spark: SparkSession, data_dir: str, limit: float = 3) -> DataFrame:
    """Count z-score anomalies overall and by machine, day and month to identify problem machines and periods."""
    return _count_by_grain(_detect_zscore_anomalies(Fleet.open(spark, data_dir), limit))


def anomaly_cooccurrence(
    spark: SparkSession, data_dir: str, limit: float = 3
) -> DataFrame:
    """Count z-score anomalies that coincide with a failure, maintenance, or both."""
    fleet = Fleet.open(spark, data_dir)
    return _count_at_events(
        attach_flags(
            _detect_zscore_anomalies(fleet, limit), fleet.logs(FAILURES, MAINTENANCE)
        )
    )


def anomalies_before_failure(
    spark: SparkSession, data_dir: str, limit: float = 3, horizon_hours: float = 24
) -> DataFrame:
    """Return z-score anomalies that occur at most `horizon_hours` before a failure of the same machine."""
    fleet = Fleet.open(spark, data_dir)
    lookups = {
        "failure_time": Lookup(fleet.log(FAILURES), within=horizon_hours * times.HOUR)
    }
    segments = fleet.segments(FAILURES)
    df = asof_join(
        _detect_zscore_anomalies(fleet, limit).drop(*Z_COLUMNS),
        segments,
        lookups,
        forward=True,
    )
    return df.dropna(subset="failure_time").withColumn(
        "hours_to_failure", times.hours_between(TIME, "failure_time")
    )


def isolation_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.05
) -> DataFrame:
    """Score complete readings with an isolation forest on the sensors and flag the top `share` (5% by default).

    Ties at the cutoff, such as those caused by stuck sensors, are broken by machine and timestamp.
    Writes anomaly counts by machine, day and month to `counts`, and reports how many anomalies coincide with
    failures and maintenance.
    """
    output = resolve_output_folder(spark, output)
    fleet = Fleet.open(spark, data_dir)
    df = materialize(
        attach_flags(fleet.readings.dropna(), fleet.logs(FAILURES, MAINTENANCE))
    )
    scored_df = materialize(
        IsolationForest.fit(df, SENSORS).transform(df).drop(*SENSORS)
    )
    is_anomaly = _is_in_top_fraction(scored_df, share)
    _count_by_grain(scored_df.where(is_anomaly)).write.parquet(f"{output}/counts")
    report(
        spark, output, **_count_at_events(scored_df.where(is_anomaly)).first().asDict()
    )
    return scored_df.select(
        *KEY,
        "score",
        flag(is_anomaly).alias(ANOMALY_FLAG),
        FAILURES.flag,
        MAINTENANCE.flag,
    )


def isolation_feature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with an isolation forest score above 0.5, for use as a model feature.

    The forest uses the as-of features, excluding RUL. Rows with a null feature have `scored` set to 0.
    """
    features = materialize(
        asof_features(Fleet.open(spark, data_dir)).select(TIME, *ISOLATION_FEATURES)
    )
    scored_flag = flag(col("score").isNotNull()).alias("scored")
    forest = IsolationForest.fit(features, ISOLATION_FEATURES)
    return with_feature_anomalies(features, forest).select(
        *KEY, scored_flag, "score", ANOMALY_FLAG
    )
