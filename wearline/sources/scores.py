"""Prediction tables that support partition pruning by machine and time range."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wearline.functions import times
from wearline.operators.segments import Segments
from wearline.schema import KEY, MACHINE, TIME
from wearline.storage import read_json, write_json

_LAYOUT_FILE = "_layout.json"
_PARTITION_COLUMNS = ("month", "bucket")
_TASKS_PER_BUCKET = 4


@dataclass(frozen=True)
class Selection:
    """A filter on `machines` (all if empty) and on time, from `start` (inclusive) to `end` (exclusive)."""

    machines: Sequence[int] = ()
    start: str | None = None
    end: str | None = None

    def of_machines(self) -> Column:
        """Return a predicate on machine only, keeping the full history that window calculations need."""
        return col(MACHINE).isin(list(self.machines)) if self.machines else lit(True)

    def cover(self) -> Column:
        """Return a predicate on both machine and time range."""
        predicate = self.of_machines()
        if self.start:
            predicate &= col(TIME) >= times.timestamp_literal(self.start)
        if self.end:
            predicate &= col(TIME) < times.timestamp_literal(self.end)
        return predicate


def _compute_bucket_id(machine_id: Column, layout: dict) -> Column:
    machine_id = machine_id.cast("bigint")
    if "tasks" not in layout:
        return pmod(xxhash64(machine_id), lit(layout["buckets"]))
    first_segment_key = [machine_id, lit(0)] if layout["cut"] else [machine_id]
    return (
        pmod(F.hash(*first_segment_key), lit(layout["tasks"])) % layout["buckets"]
    ).cast("bigint")


def write_scores(df: DataFrame, path: str, partitioning: Segments | int) -> DataFrame:
    """Write scores partitioned by month and machine hash bucket, and read them back.

    If `df` is already partitioned by segment, pass its `Segments` as `partitioning` to avoid a shuffle: each task's
    machines share a bucket, so it writes about one file per month. Otherwise pass the number of tasks, and the rows
    are rebalanced on the partition columns.
    """
    is_segmented = isinstance(partitioning, Segments)
    layout = (
        {"tasks": partitioning.tasks, "cut": partitioning.is_cut}
        if is_segmented
        else {}
    )
    layout["buckets"] = max(
        (partitioning.tasks if is_segmented else partitioning) // _TASKS_PER_BUCKET, 2
    )
    output_df = df.withColumns(
        {
            "month": times.truncate_to_month(TIME),
            "bucket": _compute_bucket_id(col(MACHINE), layout),
        }
    )
    if not is_segmented:
        output_df = output_df.hint("rebalance", *_PARTITION_COLUMNS)
    output_df.sortWithinPartitions(*_PARTITION_COLUMNS, *KEY).write.partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(path, compression="zstd")
    write_json(
        df.sparkSession,
        f"{path}/{_LAYOUT_FILE}",
        {**layout, "schema": output_df.schema.jsonValue()},
    )
    return read_scores(df.sparkSession, path)


def read_scores(
    spark: SparkSession, path: str, score_filter: Selection = Selection()
) -> DataFrame:
    """Read the rows of a scoring job's output that match `score_filter`, pruning partitions that cannot match."""
    layout = read_json(spark, f"{path}/{_LAYOUT_FILE}")
    df = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(path)
    if score_filter.machines:
        buckets = [
            _compute_bucket_id(lit(machine_id), layout)
            for machine_id in score_filter.machines
        ]
        df = df.where(col("bucket").isin(buckets))
    if score_filter.start:
        df = df.where(
            col("month")
            >= times.truncate_to_month(times.timestamp_literal(score_filter.start))
        )
    if score_filter.end:
        inclusive_end = times.timestamp_literal(
            score_filter.end
        ) - times.interval_literal(times.MICROSECOND)
        df = df.where(col("month") <= times.truncate_to_month(inclusive_end))
    return df.where(score_filter.cover()).drop(*_PARTITION_COLUMNS)
