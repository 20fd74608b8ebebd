"""Data profiling jobs for the input tables: row counts, missing values, category counts and sensor distributions."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from wearline.functions import named, times
from wearline.functions.numbers import nan_to_null
from wearline.operators.distributions import (
    QUARTILES,
    Distribution,
    histogram,
    histogram_range,
)
from wearline.operators.frames import (
    COPIES,
    deduplicate_with_counts,
    unpivot_non_null,
    union_all,
)
from wearline.operators.running import with_row_numbers
from wearline.plans.alignment import (
    BASELINE_LABEL,
    join_events_to_readings,
    get_baseline_readings,
)
from wearline.schema import KEY, LOGS, MACHINE, SENSORS, TABLES, TIME
from wearline.sources.fleet import Fleet, normalize_telemetry
from wearline.storage import (
    materialize,
    resolve_output_folder,
    report,
    materialize_parquet,
)

PROFILED_TABLES = ("telemetry", *(log.table for log in LOGS), "machines")

# A rank error of 1 in 5,000 for quantiles, and a standard error of 0.8% for distinct counts.
_QUANTILE_ACCURACY = 5_000
_SKETCH_BITS = 14


def table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, duplicate count, machine count and time range of each input table."""
    fleet = Fleet.open(spark, data_dir)

    def compute_coverage(table_name: str) -> DataFrame:
        df = (
            normalize_telemetry(fleet.telemetry)
            if table_name == "telemetry"
            else fleet.table(table_name)
        )
        time = col(TIME) if TIME in df.columns else lit(None).cast("timestamp_ntz")
        machine_stats_df = (
            deduplicate_with_counts(df)
            .groupBy(MACHINE)
            .agg(
                *named(
                    {
                        "n": F.sum(COPIES),
                        "extra": F.sum(col(COPIES) - 1),
                        "a": F.min(time),
                        "b": F.max(time),
                    }
                )
            )
        )
        return machine_stats_df.agg(
            lit(table_name).alias("table_name"),
            zeroifnull(F.sum("n")).alias("row_count"),
            zeroifnull(F.sum("extra")).alias("repeated_rows"),
            F.count("*").alias("machine_count"),
            F.min("a").alias("first_time"),
            F.max("b").alias("last_time"),
        )

    return union_all(map(compute_coverage, PROFILED_TABLES))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values (null or NaN) in every column of the input tables."""
    fleet = Fleet.open(spark, data_dir)

    def count_nulls(name: str) -> DataFrame:
        schema = TABLES[name]
        counts = {
            column: count_if(
                (nan_to_null(column) if dtype == "double" else col(column)).isNull()
            )
            for column, dtype in schema.items()
        }
        totals_df = fleet.table(name).agg(
            lit(name).alias("table_name"), F.count("*").alias("n"), *named(counts)
        )
        return totals_df.unpivot(
            ["table_name", "n"], list(schema), "column_name", "null_count"
        )

    # Round half up using integer arithmetic, since in floating point 1.005% falls just below the midpoint.
    basis_points = F.expr("(20000 * null_count + n) div nullif(2 * n, 0)")
    return (
        union_all(map(count_nulls, PROFILED_TABLES))
        .withColumn("null_percent", basis_points / 100)
        .drop("n")
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw error code, component and model values by frequency to reveal imbalance and misspellings."""
    fleet = Fleet.open(spark, data_dir)
    category_cols = {**{log.table: log.category for log in LOGS}, "machines": "model"}
    categories_df = union_all(
        fleet.table(name).select(
            lit(name).alias("table_name"), col(column).alias("category")
        )
        for name, column in category_cols.items()
    )
    counts_df = materialize(
        deduplicate_with_counts(categories_df.dropna()).withColumnRenamed(COPIES, "n")
    )
    ranked_df = with_row_numbers(
        counts_df, [-col("n"), "category"], "place", keys=["table_name"]
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def describe_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's fleet-wide count, mean, sample standard deviation, min, max and exact quartiles."""
    values_df = unpivot_non_null(Fleet.open(spark, data_dir).readings, [], SENSORS)
    sensors_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(SENSORS))).alias("sensor")
    )
    return sensors_df.join(
        Distribution.of(values_df, ["sensor"]).summary(), "sensor", "left"
    ).fillna(0, ["n"])


def sensor_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram per machine and sensor, with bins spanning that machine's min and max."""
    fleet = Fleet.open(spark, data_dir)
    segments = fleet.segments()
    range_aggs = {f"{sensor}_range": histogram_range(sensor) for sensor in SENSORS}
    ranges_df = (
        normalize_telemetry(fleet.telemetry).groupBy(MACHINE).agg(*named(range_aggs))
    )
    stack_args = [
        expr
        for sensor in SENSORS
        for expr in (lit(sensor), col(sensor), col(f"{sensor}_range"))
    ]
    values_df = (
        segments.attach(fleet.series(segments), ranges_df)
        .select(
            MACHINE,
            stack(lit(len(SENSORS)), *stack_args).alias("sensor", "value", "range"),
        )
        .where(col("value").isNotNull())
        .select(MACHINE, "sensor", "value", "range.*")
    )
    return histogram(values_df, [MACHINE, "sensor"], bins)


def sensor_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per machine and sensor: mean, exact quartiles, whiskers and outlier count."""
    fleet = Fleet.open(spark, data_dir)
    segments = fleet.segments()
    values_df = unpivot_non_null(fleet.series(segments), segments.partition, SENSORS)
    return Distribution.of(
        values_df, [MACHINE, "sensor"], spread_by=segments.partition
    ).box_plot()


def event_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's box plot statistics for every failure and error category, and for the baseline readings."""
    fleet = Fleet.open(spark, data_dir)
    keys = ["log_name", "category"]
    events_df = join_events_to_readings(fleet).where(col("category").isNotNull())
    baseline_df = get_baseline_readings(fleet).withColumns(
        {"log_name": lit("quiet"), "category": lit(BASELINE_LABEL)}
    )
    return Distribution.of(
        unpivot_non_null(events_df.unionByName(baseline_df), keys, SENSORS),
        [*keys, "sensor"],
    ).box_plot()


def sensor_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's monthly quartiles with mergeable sketches, in one scan and without shuffling the readings.

    Duplicates are included. `n`, min and max are exact; a quartile's rank error is at most 0.1% of `n`.
    """
    telemetry_df = normalize_telemetry(Fleet.open(spark, data_dir).telemetry)

    def build_stats(sensor: str) -> Column:
        percentiles = percentile_approx(
            sensor, list(QUARTILES.values()), _QUANTILE_ACCURACY
        )
        quartiles = {name: percentiles[i] for i, name in enumerate(QUARTILES)}
        return struct(
            *named(
                {
                    "n": F.count(sensor),
                    "minimum": F.min(sensor),
                    **quartiles,
                    "maximum": F.max(sensor),
                }
            )
        )

    monthly_df = telemetry_df.groupBy(times.truncate_to_month(TIME).alias("month")).agg(
        *named({s: build_stats(s) for s in SENSORS})
    )
    return (
        unpivot_non_null(monthly_df, ["month"], SENSORS)
        .select(times.month_label("month").alias("period"), "sensor", "value.*")
        .where(col("n") > 0)
    )


def reporting_machines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count telemetry rows and estimate distinct machines per day, per month and overall, to monitor coverage cheaply.

    The readings are scanned once into daily HyperLogLog sketches, which are merged for the coarser grains.
    """
    daily_df = materialize(
        Fleet.open(spark, data_dir)
        .telemetry.groupBy(times.truncate_to_day(TIME).alias("day"))
        .agg(
            F.count("*").alias("n"),
            hll_sketch_agg(MACHINE, _SKETCH_BITS).alias("sketch"),
        )
    )
    aggs = named(
        {
            "row_count": zeroifnull(F.sum("n")),
            "machine_count": hll_sketch_estimate(hll_union_agg("sketch")),
        }
    )
    periods = {"day": times.format_date("day"), "month": times.month_label("day")}
    rollups = [
        daily_df.groupBy(lit(grain).alias("grain"), periods[grain].alias("period")).agg(
            *aggs
        )
        for grain in periods
    ]
    return union_all(
        [
            *rollups,
            daily_df.agg(
                lit("total").alias("grain"), lit("all").alias("period"), *aggs
            ),
        ]
    )


def slice_rows(
    spark: SparkSession, data_dir: str, ends: int = 3, start: int = 100, stop: int = 150
) -> DataFrame:
    """Preview the readings in time and machine order: the first and last `ends` rows, and rows `start` to `stop` - 1.

    Only the keys are shuffled, to count the readings per timestamp. The counts identify the few timestamps whose full
    rows need to be read.
    """
    telemetry_df = normalize_telemetry(Fleet.open(spark, data_dir).telemetry)
    row_no = col("row_no")
    time_counts_df = materialize(
        telemetry_df.select(*KEY).distinct().groupBy(TIME).count()
    )

    def take_ordered(n: int, ascending: bool) -> DataFrame:
        time_counts = (
            time_counts_df.orderBy(TIME, ascending=ascending).limit(n).collect()
        )
        offsets = accumulate((count for _, count in time_counts), initial=0)
        timestamps = [
            times.timestamp_literal(time)
            for (time, _), offset in zip(time_counts, offsets)
            if offset < n
        ]
        readings_df = telemetry_df.where(col(TIME).isin(timestamps)).dropDuplicates(KEY)
        top_n_df = readings_df.orderBy(TIME, MACHINE, ascending=ascending).limit(n)
        sorted_readings = sort_array(
            collect_list(struct(TIME, MACHINE, *SENSORS)), asc=ascending
        )
        return top_n_df.select(
            posexplode(sorted_readings).alias("row_no", "reading")
        ).select("row_no", "reading.*")

    slice_labels = array(
        when(row_no < ends, "head"), when(row_no.between(start, stop - 1), "range")
    )
    head_and_range_df = take_ordered(max(ends, stop), True).withColumn(
        "piece", explode(array_compact(slice_labels))
    )
    total_rows = time_counts_df.agg(F.sum("count")).scalar()
    tail_df = take_ordered(ends, False).withColumns(
        {"piece": lit("tail"), "row_no": total_rows - 1 - row_no}
    )
    return head_and_range_df.unionByName(tail_df).select(
        "piece", "row_no", *KEY, *SENSORS
    )


def sort_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the readings, keeping their occurrence counts, and number them from 1 in machine and time order.

    Writes `readings`, whose files follow that order, and reports the number of duplicates removed.
    """
    output = resolve_output_folder(spark, output)
    deduped_df = materialize(
        deduplicate_with_counts(
            normalize_telemetry(Fleet.open(spark, data_dir).telemetry)
        )
    )
    sorted_df = materialize_parquet(
        with_row_numbers(deduped_df, KEY, "row_no").select(
            "row_no", *deduped_df.columns
        ),
        f"{output}/readings",
    )
    n_readings, n_duplicates = sorted_df.agg(
        F.count("*"), zeroifnull(F.sum(col(COPIES) - 1))
    ).first()
    report(spark, output, readings=n_readings, repeated_rows_removed=n_duplicates)
    return sorted_df
