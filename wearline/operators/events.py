"""Event log operators: aggregate events, join them to readings, number occurrences and join two logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wearline.functions import named
from wearline.functions.numbers import flag
from wearline.operators.frames import (
    COPIES,
    deduplicate_with_counts,
    expand_duplicates,
    union_all,
)
from wearline.operators.running import LastNonNull, RunningSum, with_running_aggregates
from wearline.operators.segments import Segments
from wearline.schema import KEY, MACHINE, TIME, EventLog
from wearline.session import shuffle_partitions
from wearline.storage import materialize

_TILE_ROWS = 1_000


def union_logs(logs: Mapping[EventLog, DataFrame]) -> DataFrame:
    """Union batch or streaming logs into a common schema: `log_name`, `machineid`, `category` and `datetime`."""
    return union_all(
        events_df.select(
            lit(log.name).alias("log_name"),
            MACHINE,
            col(log.category).alias("category"),
            TIME,
        )
        for log, events_df in logs.items()
    )


def is_from_log(log: EventLog) -> Column:
    """Return a predicate matching the unioned rows that came from `log`."""
    return col("log_name") == log.name


def category_counts(log: EventLog) -> dict[str, Column]:
    """Build aggregates over unioned logs that count each known category of `log`."""
    return {
        name: count_if(is_from_log(log) & (col("category") == category))
        for name, category in log.count_columns.items()
    }


def aggregate_events(logs: Mapping[EventLog, DataFrame]) -> DataFrame:
    """Aggregate events by machine and timestamp into a count per known category and a 0/1 flag per log.

    Counts include duplicate rows. Any row sets its log's flag, regardless of category.
    """
    aggregates = {}
    for log in logs:
        aggregates.update(
            category_counts(log), **{log.flag: F.max(flag(is_from_log(log)))}
        )
    return (
        union_logs(logs)
        .where(col(TIME).isNotNull())
        .groupBy(*KEY)
        .agg(*named(aggregates))
    )


def attach_events(
    readings_df: DataFrame,
    logs: Mapping[EventLog, DataFrame],
    segments: Segments | None = None,
) -> DataFrame:
    """Add the `aggregate_events` columns to deduplicated readings, defaulting to 0. Preserves the row count.

    If the readings are already partitioned by segment, pass their `segments` to avoid reshuffling them.
    """
    return _attach_event_columns(readings_df, aggregate_events(logs), segments)


def attach_flags(
    readings_df: DataFrame,
    logs: Mapping[EventLog, DataFrame],
    segments: Segments | None = None,
) -> DataFrame:
    """Like `attach_events`, but add only each log's 0/1 flag."""
    return _attach_event_columns(
        readings_df,
        aggregate_events(logs).select(*KEY, *(log.flag for log in logs)),
        segments,
    )


def _attach_event_columns(
    readings_df: DataFrame, events_df: DataFrame, segments: Segments | None
) -> DataFrame:
    event_cols = [name for name in events_df.columns if name not in KEY]
    if segments is None:
        return readings_df.join(events_df, KEY, "left").fillna(0, event_cols)
    # A join would also shuffle the readings by time. Instead, sort each event just before its reading and use lag.
    timeline_df = segments.spread(
        readings_df, events_df.select(*KEY, struct(TIME, *event_cols).alias("_event"))
    )
    is_reading = col("_event").isNull()
    event = col("_before")
    enriched_df = (
        timeline_df.withColumn(
            "_before", lag("_event").over(segments.window(ties=[is_reading]))
        )
        .where(is_reading)
        .withColumn("_before", when(event[TIME] == col(TIME), event))
        .selectExpr(
            "*", *(f"coalesce(_before.{name}, 0) AS {name}" for name in event_cols)
        )
    )
    return segments.tidy(enriched_df.drop("_event", "_before"), readings_df)


def number_occurrences(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each series' events in time order from 1 (`occurrence`) and add the prior event's time (`previous`).

    Returns these two columns with the keys and timestamp. Events with equal timestamps get consecutive numbers, and
    events with a null key or timestamp are dropped.
    """
    events_df = events_df.select(*keys, TIME).dropna()
    aggregates = {
        "_earlier": RunningSum(col(COPIES)),
        "previous": LastNonNull(col(TIME)),
    }
    counts_df = with_running_aggregates(
        deduplicate_with_counts(events_df),
        Segments.plan(events_df, keys=keys),
        aggregates,
        inclusive=False,
    )
    return expand_duplicates(counts_df).select(
        *keys,
        (col("_earlier") + col("copy_no") + 1).alias("occurrence"),
        TIME,
        when(col("copy_no") == 0, col("previous"))
        .otherwise(col(TIME))
        .alias("previous"),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Inner join on `key`, keeping pairs where `left_time_col` is strictly before `right_time_col`.

    Skewed keys are split by time into buckets of about `tile_rows` rows. Each left bucket is joined to the same and all
    later right buckets, one tile per bucket pair, so a key's parallelism scales with its output size.
    """

    def with_sort_key(df: DataFrame, time_col: str) -> DataFrame:
        # Hashing in the copy number gives each row its own sort key, so tied timestamps can be split across buckets.
        sort_key = struct(
            col(time_col).alias("time"), xxhash64(*df.columns, "copy_no").alias("card")
        )
        return materialize(
            expand_duplicates(deduplicate_with_counts(df)).select(
                *df.columns, sort_key.alias("_place")
            )
        )

    sides = with_sort_key(left, left_time_col), with_sort_key(right, right_time_col)
    buckets = Segments.plan(*sides, keys=[key], order="_place", segment_rows=tile_rows)
    join_keys = [key]
    if buckets.is_cut:
        join_keys, bucket = [key, "_left_band", "_right_band"], col(buckets.column)
        max_bucket_df = broadcast(
            buckets.listing().groupBy(key).agg(F.max(bucket).alias("_last"))
        )
        right_buckets = explode(sequence(bucket, zeroifnull("_last")))
        left_buckets = explode(sequence(lit(0), bucket))
        sides = (
            buckets.assign(sides[0])
            .join(max_bucket_df, key, "left")
            .withColumns({"_left_band": bucket, "_right_band": right_buckets}),
            buckets.assign(sides[1]).withColumns(
                {"_left_band": left_buckets, "_right_band": bucket}
            ),
        )
    left_tiled_df, right_tiled_df = (
        df.repartition(shuffle_partitions(df.sparkSession), *join_keys) for df in sides
    )
    joined_df = left_tiled_df.join(right_tiled_df, join_keys).where(
        col(left_time_col) < col(right_time_col)
    )
    return joined_df.select(*dict.fromkeys([*left.columns, *right.columns]))
