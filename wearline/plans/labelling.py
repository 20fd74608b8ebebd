"""Remaining useful life (RUL) labelling jobs, and data quality checks to run on the labels before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    struct,
)

from wearline.functions import named, times
from wearline.operators.distributions import density_curve, histogram, histogram_range
from wearline.operators.events import attach_flags
from wearline.operators.frames import COPIES, deduplicate_with_counts, union_all
from wearline.operators.labels import RUL, label, look_ahead
from wearline.operators.running import LastNonNull, with_running_aggregates
from wearline.operators.segments import Segments
from wearline.plans.alignment import NO_EVENT_HOURS
from wearline.plans.features import asof_features
from wearline.schema import FAILURES, KEY, MACHINE, MAINTENANCE, SENSORS, TIME
from wearline.sources.fleet import Fleet
from wearline.storage import materialize

_AUDITED_COLUMNS = (
    *KEY,
    RUL.hours,
    RUL.imputed,
    FAILURES.flag,
    MAINTENANCE.flag,
    "hours_since_maint",
)
# Labels are reported in both units. Models are trained on the log scale.
_UNITS = {"hours": col, "log": log1p}


def get_failure_flagged_readings(fleet: Fleet) -> DataFrame:
    """Return the readings with `failure_flag`, partitioned by the fleet's segments."""
    segments = fleet.segments(FAILURES)
    return attach_flags(fleet.series(segments), fleet.logs(FAILURES), segments)


def build_rul_labels(fleet: Fleet, *sensors: str) -> DataFrame:
    """Return each reading's machine, timestamp and requested sensors, with `rul` and `rul_imputed`."""
    readings_df = get_failure_flagged_readings(fleet).drop(*set(SENSORS) - set(sensors))
    labelled_df = label(
        readings_df, fleet.segments(FAILURES), [RUL], fleet.machines, fleet.cohort_rules
    )
    return labelled_df.select(*KEY, *sensors, RUL.hours, RUL.imputed)


def with_actual_rul(fleet: Fleet) -> DataFrame:
    """Return the readings, partitioned by segment, with the observed RUL as `actual_rul` (null if no failure follows)."""
    next_failure_df = look_ahead(
        get_failure_flagged_readings(fleet), fleet.segments(FAILURES), [RUL]
    )
    return next_failure_df.withColumn(
        "actual_rul", times.hours_between(TIME, RUL.next_time)
    )


def count_label_violations(labels_df: DataFrame) -> DataFrame:
    """Count the violations of each label validation rule per machine in a materialized as-of feature table."""
    rul, previous = col(RUL.hours), col("before")
    lag_aggs = {"before": LastNonNull(struct(RUL.hours, FAILURES.flag))}
    df = with_running_aggregates(
        labels_df.select(*_AUDITED_COLUMNS),
        Segments.plan(labels_df),
        lag_aggs,
        inclusive=False,
    )
    # RUL resets after a failure and repeats where it is imputed; everywhere else it must strictly decrease.
    must_decrease = (
        rul.isNotNull() & (col(RUL.imputed) == 0) & (previous[FAILURES.flag] == 0)
    )
    has_decreased = coalesce(rul < previous[RUL.hours], lit(False))
    rules = {
        "missing": rul.isNull(),
        "imputed": col(RUL.imputed) == 1,
        "negative": rul < 0,
        "nonzero_at_failure": (col(FAILURES.flag) == 1) & (rul > 0),
        "no_maint_history": (col(MAINTENANCE.flag) == 0)
        & (col("hours_since_maint") == NO_EVENT_HOURS),
        "falling": must_decrease & has_decreased,
        "not_falling": must_decrease & ~has_decreased,
    }
    counts = {name: count_if(rule) for name, rule in rules.items()}
    return df.groupBy(MACHINE).agg(
        count("*").alias("readings"), *named(counts), avg(rul).alias("mean_rul")
    )


def rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with the hours until its machine's next failure, imputed where none is known.

    Failures without a matching reading are ignored. See `wearline.operators.labels` for the imputation.
    """
    return build_rul_labels(Fleet.open(spark, data_dir))


def label_audit(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Count each machine's labels that are missing, imputed, negative, nonzero at a failure, or not decreasing.

    `features` is the path to an as-of feature table. If omitted, the table is built and materialized first.
    """
    if features:
        return count_label_violations(spark.read.parquet(features))
    return count_label_violations(
        materialize(
            asof_features(Fleet.open(spark, data_dir)).select(*_AUDITED_COLUMNS)
        )
    )


def rul_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of the RUL label in hours and on the log scale, with the imputed count for each bin."""
    labels_df = materialize(
        rul_labels(spark, data_dir).select(RUL.hours, RUL.imputed).dropna()
    )
    values_df = labels_df.select(
        RUL.imputed,
        *named({unit: convert(RUL.hours) for unit, convert in _UNITS.items()})
    ).unpivot(RUL.imputed, list(_UNITS), "unit", "value")
    # Small enough to broadcast: one row per unit.
    ranges_df = broadcast(
        values_df.groupBy("unit")
        .agg(histogram_range("value").alias("range"))
        .select("unit", "range.*")
    )
    return histogram(
        values_df.join(ranges_df, "unit"),
        ["unit"],
        bins,
        {"n_imputed": col(RUL.imputed) == 1},
    )


def rul_density_curve(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute kernel density estimates of the RUL label in hours and on the log scale, without sampling."""
    counts_df = materialize(
        deduplicate_with_counts(rul_labels(spark, data_dir).select(RUL.hours).dropna())
    )
    curves = {
        unit: density_curve(
            counts_df.select(convert(RUL.hours).alias("value"), COPIES), points
        )
        for unit, convert in _UNITS.items()
    }
    return union_all(
        curve_df.select(lit(unit).alias("unit"), "*")
        for unit, curve_df in curves.items()
    )
