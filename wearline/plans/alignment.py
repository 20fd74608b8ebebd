"""Jobs that join readings with the event logs and the machines table."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wearline.functions import text, times
from wearline.functions.numbers import flag
from wearline.operators.asof import Lookup, asof_join
from wearline.operators.events import attach_flags, aggregate_events, union_logs
from wearline.operators.frames import COPIES, deduplicate_with_counts, expand_duplicates
from wearline.operators.segments import Segments
from wearline.schema import (
    ERRORS,
    FAILURES,
    KEY,
    LOGS,
    MACHINE,
    MAINTENANCE,
    SENSORS,
    TIME,
    EventLog,
)
from wearline.sources.fleet import Fleet, normalize_telemetry
from wearline.storage import materialize

FAULT_LOGS = (FAILURES, ERRORS)
BASELINE_LABEL = "No Failures or Errors"
# Sentinel for hours since an event when there is no prior event, so that models see a large number rather than a null.
NO_EVENT_HOURS = 99_999.0
# Each cohort is (model, minimum age, maximum age).
DEFAULT_COHORTS = (("model4", 10, 15), ("model3", 7, 7))


def join_events_to_readings(
    fleet: Fleet, logs: Sequence[EventLog] = FAULT_LOGS
) -> DataFrame:
    """Inner-join each event to the reading with the same machine and time."""
    events_df = deduplicate_with_counts(union_logs(fleet.logs(*logs)))
    # Few readings match, so deduplicate after the join instead of deduplicating all telemetry before it.
    matched_df = events_df.join(
        normalize_telemetry(fleet.telemetry), KEY
    ).dropDuplicates(events_df.columns)
    return expand_duplicates(matched_df).select("log_name", "category", *KEY, *SENSORS)


def get_baseline_readings(fleet: Fleet) -> DataFrame:
    """Return the readings with no failure or error for the same machine and time."""
    return fleet.readings.join(
        union_logs(fleet.logs(*FAULT_LOGS)).select(*KEY).distinct(), KEY, "left_anti"
    )


def hours_since(event_time_col: str) -> Column:
    """Return the hours from a prior event to the reading, or `NO_EVENT_HOURS` if there is none."""
    return coalesce(times.hours_between(event_time_col, TIME), lit(NO_EVENT_HOURS))


def collapse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three logs into one row per machine and time, with a count per category and a flag per log.

    Unlike the feature table, this keeps events that have no matching reading.
    """
    return aggregate_events(Fleet.open(spark, data_dir).logs(*LOGS))


def attach_events_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join every telemetry row to its machine and to each failure, error and replacement at the same time.

    Intended for exploration. Nothing is aggregated, so two failures and three replacements at one time give six rows.
    """
    fleet = Fleet.open(spark, data_dir)
    count_dfs = [
        deduplicate_with_counts(fleet.log(log).dropna(subset=TIME)).withColumnRenamed(
            COPIES, log.flag
        )
        for log in LOGS
    ]
    flag_cols = [log.flag for log in LOGS]
    # Join the logs to each other first, so the readings need only one join on time, which Spark can split if skewed.
    combinations_df = (
        reduce(lambda left, right: left.join(right, KEY, "full"), count_dfs)
        .withColumn(COPIES, math.prod(coalesce(name, lit(1)) for name in flag_cols))
        .withColumns({name: flag(col(name).isNotNull()) for name in flag_cols})
    )
    return (
        fleet.segments()
        .attach(normalize_telemetry(fleet.telemetry), fleet.machines)
        .join(materialize(expand_duplicates(combinations_df)), KEY, "left")
        .select(
            *KEY, *SENSORS, "model", "age", *(log.category for log in LOGS), *flag_cols
        )
        .fillna(0, flag_cols)
    )


def readings_at_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor values at the time of each failure and each error."""
    return join_events_to_readings(Fleet.open(spark, data_dir))


def quiet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with no failure or error, as a baseline of normal behaviour.

    `fleet_quiet` is 1 if no other machine logged a failure or error at that time either.
    """
    fleet = Fleet.open(spark, data_dir)
    # Materialize this side of the join so that Spark knows its size and can broadcast it if it is small.
    fault_times_df = materialize(
        union_logs(fleet.logs(*FAULT_LOGS))
        .select(TIME, lit(True).alias("eventful"))
        .distinct()
    )
    baseline_df = Segments.plan(fleet.telemetry, keys=[TIME], order=MACHINE).attach(
        get_baseline_readings(fleet), fault_times_df
    )
    return baseline_df.select(
        *KEY, *SENSORS, flag(col("eventful").isNull()).alias("fleet_quiet")
    )


def labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings at failures, labelled by component, with the baseline readings for comparison."""
    fleet = Fleet.open(spark, data_dir)
    failures_df = join_events_to_readings(fleet, [FAILURES]).select(
        col("category").alias("label"), *KEY, *SENSORS
    )
    return failures_df.unionByName(
        get_baseline_readings(fleet).withColumn("label", lit(BASELINE_LABEL))
    )


def asof_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to its machine's latest failure, error and replacement.

    The tolerance is 12 hours for failures and errors, and 14 days for replacements.
    """
    fleet = Fleet.open(spark, data_dir)
    lookups = {
        f"{log.name}_time": Lookup(
            fleet.log(log), within=log.recent, value=log.category
        )
        for log in LOGS
    }
    segments = fleet.segments(*LOGS)
    joined_df = asof_join(fleet.series(segments), segments, lookups)
    return joined_df.select(
        *KEY,
        *(
            column
            for name, lookup in lookups.items()
            for column in (name, lookup.value)
        ),
    )


def hours_since_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's hours since the machine's last maintenance and last error, or 99999 if there is none.

    Events before the first reading are included; an event at the same time as the reading is excluded.
    """
    fleet = Fleet.open(spark, data_dir)
    logs = (MAINTENANCE, ERRORS)
    lookups = {f"last_{log.name}": Lookup(fleet.log(log), strict=True) for log in logs}
    segments = fleet.segments(*logs)
    return asof_join(fleet.series(segments), segments, lookups).select(
        *KEY,
        "last_maint",
        hours_since("last_maint").alias("hours_since_maint"),
        "last_error",
        hours_since("last_error").alias("hours_since_error"),
    )


def cohort_rows(
    spark: SparkSession,
    data_dir: str,
    cohorts: Sequence[tuple[str, int, int]] = DEFAULT_COHORTS,
) -> DataFrame:
    """Return the readings of machines in any of the cohorts, each given as (model, minimum age, maximum age)."""
    fleet = Fleet.open(spark, data_dir)
    conditions = [
        (col("model") == model) & col("age").between(min_age, max_age)
        for model, min_age, max_age in cohorts
    ]
    machines_df = fleet.machines.where(
        reduce(lambda a, b: a | b, conditions, lit(False))
    )
    cohort_df = (
        fleet.segments()
        .attach(normalize_telemetry(fleet.telemetry), machines_df)
        .where(col("model").isNotNull())
    )
    return cohort_df.select(*KEY, *SENSORS).dropDuplicates(KEY)


def forecast_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with machine age, model number, and failure and replacement flags for known components."""
    fleet = Fleet.open(spark, data_dir)
    logs = fleet.logs(FAILURES, MAINTENANCE)
    known_events = {
        log: df.where(col(log.category).isin(*log.known_categories))
        for log, df in logs.items()
    }
    machines_df = fleet.machines.withColumn(
        "model", text.number_after("model", col("model"))
    )
    segments = fleet.segments(*logs)
    enriched_df = segments.attach(
        attach_flags(fleet.series(segments), known_events, segments), machines_df
    )
    return enriched_df.select(
        *KEY,
        *SENSORS,
        "model",
        "age",
        MAINTENANCE.flag,
        col(FAILURES.flag).alias("fail_flag"),
    )
