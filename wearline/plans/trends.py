"""Fleet-wide daily and monthly event counts, zero-filled for periods with no events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    stack,
    transform,
)

from wearline.functions import named, times
from wearline.operators.events import category_counts, union_logs
from wearline.operators.frames import union_all
from wearline.schema import ERRORS, FAILURES, LOGS, MACHINE, MAINTENANCE, TIME
from wearline.sources.fleet import Fleet
from wearline.storage import materialize

_EVENT_TYPE_KEYS = ["log_name", "category"]


def _explode_date_range(start: Column, end: Column) -> Column:
    return explode(
        transform(sequence(lit(0), datediff(end, start)), lambda n: date_add(start, n))
    )


def _sum_by_day_and_month(daily: DataFrame, measure: str) -> DataFrame:
    """Sum a daily measure per log and category at day and month grain, zero-filling each log's date range."""
    daily = materialize(daily)
    # Small enough to broadcast: one row per log.
    date_ranges = broadcast(
        daily.groupBy("log_name").agg(
            F.min("day").alias("first"), F.max("day").alias("last")
        )
    )
    date_spine = (
        daily.select(*_EVENT_TYPE_KEYS)
        .distinct()
        .join(date_ranges, "log_name")
        .select(
            *_EVENT_TYPE_KEYS,
            _explode_date_range(col("first"), col("last")).alias("day"),
            lit(0).alias(measure)
        )
    )
    periods = stack(
        lit(2),
        lit("day"),
        times.format_date("day"),
        lit("month"),
        times.month_label("day"),
    )
    return (
        daily.unionByName(date_spine)
        .select(*_EVENT_TYPE_KEYS, periods.alias("grain", "period"), measure)
        .groupBy(*_EVENT_TYPE_KEYS, "grain", "period")
        .agg(F.sum(measure).alias(measure))
    )


def resample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors, failures and replacements per category, by day and by month."""
    events = union_logs(Fleet.open(spark, data_dir).logs(*LOGS)).dropna()
    daily = events.groupBy(
        *_EVENT_TYPE_KEYS, times.truncate_to_day(TIME).alias("day")
    ).agg(F.count("*").alias("events"))
    return _sum_by_day_and_month(daily, "events")


def resample_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum occurrence numbers per category, by day and by month.

    A machine's n-th error or failure in a category contributes n to the sum.
    """
    events = union_logs(Fleet.open(spark, data_dir).logs(ERRORS, FAILURES)).dropna()
    # Pre-aggregate so that each window partition has at most one row per day, regardless of event volume.
    per_machine = events.groupBy(
        *_EVENT_TYPE_KEYS, MACHINE, times.truncate_to_day(TIME).alias("day")
    ).agg(F.count("*").alias("n"))
    cumulative_window = Window.partitionBy(*_EVENT_TYPE_KEYS, MACHINE).orderBy("day")
    daily = (
        per_machine.withColumn("reached", F.sum("n").over(cumulative_window))
        .groupBy(*_EVENT_TYPE_KEYS, "day")
        .agg(expr("sum(n * reached - n * (n - 1) div 2)").alias("occurrence_sum"))
    )
    return _sum_by_day_and_month(daily, "occurrence_sum")


def align_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly counts into one column per known replacement, error and failure type, for comparing trends."""
    logs = Fleet.open(spark, data_dir).logs(MAINTENANCE, ERRORS, FAILURES)
    events = (
        union_logs(logs)
        .dropna(subset=TIME)
        .withColumn("day", times.truncate_to_day(TIME))
    )
    date_range = events.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    date_spine = date_range.select(
        _explode_date_range(col("first"), col("last")).alias("day")
    )
    return (
        union_all([events, date_spine])
        .groupBy(times.truncate_to_month("day").alias("period"))
        .agg(*(count for log in logs for count in named(category_counts(log))))
        .withColumn("period", times.month_label("period"))
    )
