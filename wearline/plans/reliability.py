"""Reliability analytics on the event logs: recurrence, service intervals, component life and failure precursors."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wearline.functions import moments, named, times
from wearline.operators.asof import Lookup, asof_join
from wearline.operators.events import (
    aggregate_events,
    number_occurrences,
    union_logs,
    tiled_join,
)
from wearline.operators.frames import deduplicate_with_counts, expand_duplicates
from wearline.operators.rolling import rolling_row_means
from wearline.operators.running import LastNonNull, with_running_aggregates
from wearline.operators.segments import Segments
from wearline.schema import (
    COMPONENTS,
    ERRORS,
    FAILURES,
    KEY,
    LOGS,
    MACHINE,
    MAINTENANCE,
    TIME,
    EventLog,
)
from wearline.sources.fleet import Fleet
from wearline.storage import materialize

# Z-score for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def _get_event_occurrences(fleet: Fleet, logs: Sequence[EventLog]) -> DataFrame:
    return number_occurrences(
        union_logs(fleet.logs(*logs)), ["log_name", MACHINE, "category"]
    )


def _whole_days_since_previous() -> Column:
    return zeroifnull(
        times.whole_units_between("previous", TIME, timedelta(days=1))
    ).cast("int")


def _compute_component_ages(fleet: Fleet) -> DataFrame:
    """Return each replacement with the whole `days` since the component was last replaced (0 for the first)."""
    return _get_event_occurrences(fleet, [MAINTENANCE]).select(
        MACHINE,
        col("category").alias("comp"),
        "occurrence",
        TIME,
        _whole_days_since_previous().alias("days"),
    )


def running_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of errors, failures and replacements per machine and category."""
    return _get_event_occurrences(Fleet.open(spark, data_dir), LOGS).drop("previous")


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive failures, and between consecutive replacements, per machine and component.

    For example, 06:00 to 03:00 the next day is 21 hours, 1 calendar day and 0 whole days.
    """
    gap_columns = {
        "gap_hours": times.hours_between("previous", TIME),
        "gap_calendar_days": datediff(
            times.truncate_to_day(TIME), times.truncate_to_day("previous")
        ),
        "gap_whole_days": _whole_days_since_previous(),
    }
    return (
        _get_event_occurrences(Fleet.open(spark, data_dir), [FAILURES, MAINTENANCE])
        .withColumns(gap_columns)
        .drop("previous")
    )


def service_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours between consecutive maintenance records per machine, regardless of component."""
    return number_occurrences(
        Fleet.open(spark, data_dir).log(MAINTENANCE), [MACHINE]
    ).select(
        MACHINE,
        col("occurrence").alias("service_no"),
        TIME,
        times.hours_between("previous", TIME).alias("interval_hours"),
    )


def component_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each component's mean age at replacement, in days, per machine model and fleet-wide.

    A component's first replacement on a machine is included with age 0.
    """
    fleet = Fleet.open(spark, data_dir)
    model_totals = materialize(
        _compute_component_ages(fleet)
        .groupBy(MACHINE, "comp")
        .agg(count("*").alias("replacements"), F.sum("days").alias("days"))
        .join(fleet.machines, MACHINE, "left")
        .groupBy("model", "comp")
        .agg(F.sum("replacements").alias("replacements"), F.sum("days").alias("days"))
    )
    fleet_stats = model_totals.groupBy("comp").agg(
        F.sum("replacements").alias("fleet_replacements"),
        (F.sum("days") / F.sum("replacements")).alias("fleet_mean_days"),
    )
    return (
        model_totals.where(col("model").isNotNull())
        .withColumn("mean_days", col("days") / col("replacements"))
        .join(fleet_stats, "comp")
        .select(
            "model",
            "comp",
            "replacements",
            "mean_days",
            "fleet_replacements",
            "fleet_mean_days",
        )
    )


def component_age_trend(
    spark: SparkSession, data_dir: str, smoothing: int = 30
) -> DataFrame:
    """Compute each component's fleet-wide mean age at replacement over time, with a 95% margin of error.

    Ages are first smoothed with a rolling mean over the machine's last `smoothing` replacements of that component.
    """
    ages = materialize(_compute_component_ages(Fleet.open(spark, data_dir)))
    segments = Segments.plan(ages, keys=[MACHINE, "comp"], order="occurrence")
    smoothed = rolling_row_means(ages, segments, {"smoothed": ("days", smoothing)})
    summary = col("summary")
    margin = when(
        summary.n > 1, _Z_SCORE_95 * moments.sample_stddev(summary) / sqrt(summary.n)
    )
    return (
        smoothed.groupBy("comp", TIME)
        .agg(moments.of("smoothed").alias("summary"))
        .select(
            "comp",
            TIME,
            *named({"n": summary.n, "mean_days": summary.mean, "margin_days": margin}),
        )
    )


def maintenance_failure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each replacement to every later failure on the same machine and compute the hours between them.

    The output grows quadratically with a machine's history. If only the nearest pair is needed, use
    `last_maintenance_before_failure`.
    """
    fleet = Fleet.open(spark, data_dir)
    maintenance = (
        fleet.log(MAINTENANCE).dropna(subset=TIME).withColumnRenamed(TIME, "maint_time")
    )
    failures = (
        fleet.log(FAILURES).dropna(subset=TIME).withColumnRenamed(TIME, "failure_time")
    )
    pairs = tiled_join(maintenance, failures, MACHINE, "maint_time", "failure_time")
    gap_hours = times.hours_between("maint_time", "failure_time")
    return pairs.select(
        MACHINE,
        "maint_time",
        "comp",
        "failure_time",
        "failure",
        gap_hours.alias("gap_hours"),
    )


def last_maintenance_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failure, compute the hours since the machine's last maintenance and the component's last replacement.

    The repair of the failure itself, logged at the same timestamp, is excluded.
    """
    fleet = Fleet.open(spark, data_dir)
    failures = fleet.log(FAILURES).dropna(subset=TIME)
    maintenance = fleet.log(MAINTENANCE).withColumnRenamed("comp", "failure")
    lookup = Lookup(maintenance, strict=True)
    df = asof_join(
        deduplicate_with_counts(failures),
        Segments.plan(failures, maintenance),
        {"last_maint": lookup},
    )

    # Null-safe join key: failures with a null component get their own key, which matches no replacement.
    comp_key = {
        "named": col("failure").isNotNull(),
        "part": coalesce("failure", lit("")),
    }
    replacements = maintenance.dropna().withColumns(comp_key)
    comp_segments = Segments.plan(
        failures.withColumns(comp_key), replacements, keys=[MACHINE, *comp_key]
    )
    df = asof_join(
        df.withColumns(comp_key),
        comp_segments,
        {"last_replacement": Lookup(replacements, strict=True)},
    )
    return expand_duplicates(df.drop(*comp_key)).select(
        *KEY,
        "failure",
        "last_maint",
        times.hours_between("last_maint", TIME).alias("hours_since_maint"),
        "last_replacement",
        times.hours_between("last_replacement", TIME).alias("hours_since_replacement"),
    )


def machines_without_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines that have telemetry but no rows in the failure log."""
    fleet = Fleet.open(spark, data_dir)
    failed_machines = fleet.log(FAILURES).select(MACHINE).distinct()
    return (
        fleet.telemetry.select(MACHINE)
        .distinct()
        .join(failed_machines, MACHINE, "left_anti")
    )


def failures_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate failures by machine model and component, counting unknown components as `other_comp`."""
    fleet = Fleet.open(spark, data_dir)
    failure = col("failure")
    conditions = {
        **{comp: failure == comp for comp in COMPONENTS},
        "other_comp": ~failure.isin(*COMPONENTS),
    }
    return (
        fleet.log(FAILURES)
        .where(failure.isNotNull())
        .groupBy(MACHINE)
        .agg(
            *named(
                {name: count_if(condition) for name, condition in conditions.items()}
            )
        )
        .join(fleet.machines.where(col("model").isNotNull()), MACHINE)
        .groupBy("model")
        .agg(*named({name: F.sum(name) for name in conditions}))
    )


def errors_before_failure(
    spark: SparkSession, data_dir: str, horizon_hours: float = 24
) -> DataFrame:
    """Measure how often each error code precedes each component failure.

    For each code and component, count the failures preceded by that error and the errors followed by that failure
    within the horizon. Only the nearest event of each type matters, so no pairwise join is needed.
    """
    fleet = Fleet.open(spark, data_dir)
    logs = fleet.logs(ERRORS, FAILURES)
    segments = Segments.plan(*logs.values())
    timeline = segments.assign(aggregate_events(logs))
    for log in logs:
        nearest = {
            f"nearest_{name}": LastNonNull(when(col(name) > 0, col(TIME)))
            for name in log.count_columns
        }
        timeline = with_running_aggregates(
            timeline, segments, nearest, descending=log is FAILURES
        )

    def count_events(count_col: str, near: str | None = None) -> Column:
        if near is None:
            return zeroifnull(F.sum(count_col))
        in_horizon = F.abs(
            col(TIME) - col(f"nearest_{near}")
        ) <= times.interval_literal(horizon_hours * times.HOUR)
        return zeroifnull(F.sum(when(in_horizon, col(count_col))))

    pair_stats = [
        {
            "errorid": lit(code),
            "failure": lit(component),
            "failure_count": count_events(failure_col),
            "failures_preceded": count_events(failure_col, near=error_col),
            "error_count": count_events(error_col),
            "errors_followed": count_events(error_col, near=failure_col),
        }
        for error_col, code in ERRORS.count_columns.items()
        for failure_col, component in FAILURES.count_columns.items()
    ]
    shares = {
        "preceded_share": try_divide("failures_preceded", "failure_count"),
        "followed_share": try_divide("errors_followed", "error_count"),
    }
    aggregated = timeline.agg(
        array(*(struct(*named(stats)) for stats in pair_stats)).alias("cells")
    )
    return aggregated.select(inline("cells")).withColumns(shares)


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings, errors, failures, replacements and mean time between failures per registered machine.

    A replacement is reactive if the component failed at the same timestamp, and planned otherwise. Duplicate rows are
    counted once.
    """
    fleet = Fleet.open(spark, data_dir)
    errors, failures, maintenance = (
        fleet.log(log).dropna(subset=TIME).distinct()
        for log in (ERRORS, FAILURES, MAINTENANCE)
    )
    reactive_flags = failures.select(
        *KEY, col("failure").alias("comp"), lit(True).alias("reactive")
    )
    failure_time_aggs = {
        "last_failure": F.max(TIME),
        "mean_hours_between_failures": try_divide(
            times.hours_between(F.min(TIME), F.max(TIME)), count_distinct(TIME) - 1
        ),
    }
    reactive_count = count("reactive")
    replacement_aggs = {
        "reactive_replacements": reactive_count,
        "planned_replacements": count("*") - reactive_count,
    }
    aggregations = [
        (fleet.readings, {"readings": count("*")}),
        (errors, {"error_count": count("*")}),
        (failures, {"failure_count": count("*"), **failure_time_aggs}),
        (maintenance.join(reactive_flags, [*KEY, "comp"], "left"), replacement_aggs),
    ]
    summary = fleet.machines
    for df, aggs in aggregations:
        summary = summary.join(df.groupBy(MACHINE).agg(*named(aggs)), MACHINE, "left")
    count_columns = ["readings", "error_count", "failure_count", *replacement_aggs]
    return summary.fillna(0, count_columns).select(
        MACHINE, "model", "age", *count_columns, *failure_time_aggs
    )
