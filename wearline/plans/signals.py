"""Sensor time-series jobs: gap detection, backfilling, rolling statistics and fleet-wide averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wearline.functions import named, times
from wearline.functions.numbers import flag, pairwise_interactions
from wearline.operators.rolling import backfill, rolling_row_means, rolling_time_moments
from wearline.operators.running import LastNonNull, with_running_aggregates
from wearline.operators.segments import Segments
from wearline.schema import KEY, MACHINE, SENSORS, TIME
from wearline.sources.fleet import Fleet, normalize_telemetry
from wearline.sources.scores import Selection
from wearline.storage import materialize, resolve_output_folder, materialize_parquet

TREND_SENSORS = ("pressure", "vibration")
_HOURS_PER_ARRAY = 1_000


def hourly_telemetry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resample readings to hourly means, with one row per machine and clock hour from its first reading to its last.

    Hours with no data have `readings` 0 and null sensor values; nothing is imputed. Writes `telemetry.parquet`, so the
    `output` folder can be used as input to other jobs if it also contains the event logs and the machines table.
    """
    fleet = Fleet.open(spark, data_dir)
    segments = fleet.segments()
    # Pre-aggregate each segment before shuffling by machine, so the row count is bounded by the time span regardless
    # of the sampling rate.
    partial_aggs = {
        name: struct(F.sum(name).alias("total"), count(name).alias("n"))
        for name in SENSORS
    }
    means = {
        name: try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.n")) for name in SENSORS
    }
    hourly = (
        fleet.series(segments)
        .groupBy(*segments.partition, times.hour_floor(TIME).alias(TIME))
        .agg(*named(partial_aggs), count("*").alias("readings"))
        .repartition(segments.tasks, MACHINE)
        .groupBy(*KEY)
        .agg(*named(means), F.sum("readings").alias("readings"))
    )
    next_time = lead(TIME).over(Window.partitionBy(MACHINE).orderBy(TIME))
    gap_hours = col("silent_hours")
    chunk_start = col("first")
    hour_offset = col("later")
    resampled = (
        hourly.withColumn(
            "silent_hours",
            zeroifnull(times.whole_units_between(TIME, next_time, times.HOUR) - 1),
        )
        .withColumn(
            "first", explode(sequence(lit(0), gap_hours, lit(_HOURS_PER_ARRAY)))
        )
        .withColumn(
            "later",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _HOURS_PER_ARRAY - 1, gap_hours)
                )
            ),
        )
        .select(
            MACHINE,
            (col(TIME) + hour_offset * times.interval_literal(times.HOUR)).alias(TIME),
            *named({name: when(hour_offset == 0, col(name)) for name in SENSORS}),
            when(hour_offset == 0, col("readings")).otherwise(0).alias("readings"),
        )
    )
    return materialize_parquet(
        resampled, f"{resolve_output_folder(spark, output)}/telemetry.parquet"
    )


def gap_to_next_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's timestamp minus the machine's next one, in hours (-1 in an hourly series with no gaps)."""
    fleet = Fleet.open(spark, data_dir)
    segments = fleet.segments()
    lead_aggs = {"next_time": LastNonNull(col(TIME))}
    df = with_running_aggregates(
        fleet.series(segments), segments, lead_aggs, descending=True, inclusive=False
    )
    return df.select(
        *KEY, "next_time", times.hours_between("next_time", TIME).alias("gap_hours")
    )


def backfill_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null sensor values with the machine's next non-null value; `filled` counts the values filled per row."""
    fleet = Fleet.open(spark, data_dir)
    null_count = sum(flag(col(sensor).isNull()) for sensor in SENSORS)
    segments = fleet.segments()
    backfilled = backfill(
        fleet.series(segments).withColumn("missing_before", null_count),
        segments,
        SENSORS,
    )
    return backfilled.select(
        *KEY, *SENSORS, (col("missing_before") - null_count).alias("filled")
    )


def sensor_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction features for each reading: the six pairwise products of its sensor values."""
    return Fleet.open(spark, data_dir).readings.select(
        *KEY, *named(pairwise_interactions(SENSORS))
    )


def rolling_time_stats(
    spark: SparkSession, data_dir: str, hours: float = 2
) -> DataFrame:
    """Compute each sensor's rolling mean and sample standard deviation per machine over the trailing `hours`.

    The window ends at each reading and excludes its lower bound.
    """
    return rolling_time_moments(
        normalize_telemetry(Fleet.open(spark, data_dir).telemetry),
        SENSORS,
        hours * times.HOUR,
    )


def fleet_average(spark: SparkSession, data_dir: str, hours: float = 2) -> DataFrame:
    """Average the output of `rolling_time_stats` across the machines reporting at each timestamp."""
    rolling_stats = rolling_time_stats(spark, data_dir, hours)
    averages = {name: avg(name) for name in rolling_stats.columns if name not in KEY}
    return rolling_stats.groupBy(TIME).agg(
        count("*").alias("machine_count"), *named(averages)
    )


def fleet_rolling_mean(
    spark: SparkSession, data_dir: str, points: int = 72, machines: Sequence[int] = ()
) -> DataFrame:
    """Compute hourly fleet means of pressure and vibration, with a rolling mean to show long-term trends.

    Machines are weighted equally within each hour, regardless of sampling rate. The rolling mean covers the last
    `points` hourly values and requires a full window. `machines` restricts the input to the given machine IDs.
    """
    means = named({sensor: avg(sensor) for sensor in TREND_SENSORS})
    hourly = materialize(
        Fleet.open(spark, data_dir)
        .readings.where(Selection(machines).of_machines())
        .groupBy(times.hour_floor(TIME).alias("hour_start"), MACHINE)
        .agg(*means)
        .groupBy("hour_start")
        .agg(*means)
    )
    rolling_specs = {f"{sensor}_smooth": (sensor, points) for sensor in TREND_SENSORS}
    return rolling_row_means(
        hourly,
        Segments.plan(hourly, keys=[], order="hour_start"),
        rolling_specs,
        full_only=True,
    )
