"""Range partitioning of long series into segments, so that ordered operations on a skewed key run in parallel.

`Window.partitionBy("machineid")` sends all of a machine's rows to one task, which fails when a test rig holds a third
of the table. Here, any series larger than the target task size is split at sampled quantiles of its order column, and
windows are partitioned by series and segment. Boundaries are based on row counts rather than fixed time intervals, so
dense bursts are split too.

Sampling only affects how work is partitioned. Operators propagate state across segment boundaries
(`with_running_aggregates`, `Segments.with_history`), so their results are exact for any choice of boundaries.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    get,
    lag,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wearline.functions.numbers import SEED
from wearline.operators.frames import broadcast_if_small, union_all
from wearline.schema import MACHINE, TIME
from wearline.session import shuffle_partitions
from wearline.storage import materialize

SEGMENT_ROWS_SETTING = "spark.wearline.segmentRows"
TASK_ROWS_SETTING = "spark.wearline.taskRows"
IS_OVERLAP = "_borrowed"

# Approximate limit on the number of boundaries, regardless of data size. It bounds everything that this module and the
# `running` module collect or broadcast, and limits the sample to about MAX_BOUNDARIES * _SAMPLES_PER_SEGMENT values.
MAX_BOUNDARIES = 2**18
_SAMPLES_PER_SEGMENT = 32
_SEGMENTS_PER_TASK = 4
_MIN_SEGMENT_ROWS = 2_500
# A task buffers its rows once per sort chained on the shuffle. This many rows fit in a few hundred MB without spilling.
_MAX_TASK_ROWS = 500_000
_BOUNDARIES = "_cuts"


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the limit on average rows per task, which applies regardless of the shuffle partition count."""
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or _MAX_TASK_ROWS)


def _get_max_tasks(spark: SparkSession, total_rows: int) -> int:
    return max(
        shuffle_partitions(spark), math.ceil(total_rows / get_max_task_rows(spark))
    )


def _get_rows_per_segment(
    spark: SparkSession, total_rows: int, target_rows: int | None
) -> int:
    default_rows = math.ceil(
        total_rows / (_get_max_tasks(spark, total_rows) * _SEGMENTS_PER_TASK)
    )
    target_rows = int(
        spark.conf.get(SEGMENT_ROWS_SETTING, None)
        or target_rows
        or max(default_rows, _MIN_SEGMENT_ROWS)
    )
    return max(target_rows, math.ceil(total_rows / MAX_BOUNDARIES), 1)


@dataclass(frozen=True, eq=False)
class Segments:
    """The segment boundaries of each long series. A series is the rows with equal, non-null `keys`, sorted by `order`.

    Operators add the segment column when they need it and drop it afterwards, unless their input already had it.
    To chain any number of operators on a single shuffle, start with `spread` or `distinct`.
    """

    keys: list[str]
    order: str
    tasks: int
    cuts: DataFrame | None = None
    most_cuts: int = 0
    long_keys: dict[str, list] = field(default_factory=dict)
    # Whether some key and order value is heavily duplicated, causing skew that no boundary can split.
    crowded: bool = False
    total: int = 0
    column: str = field(default_factory=lambda: f"_segment_{uuid.uuid4().hex[:8]}")

    @classmethod
    def plan(
        cls,
        *dfs: DataFrame,
        keys: Sequence[str] = (MACHINE,),
        order: str = TIME,
        segment_rows: int | None = None,
    ) -> "Segments":
        """Compute segment boundaries from a row count and a sample of the key and order columns.

        Pass materialized tables where possible, as they are scanned twice. The boundaries can be reused for any rows
        derived from them. Set `segment_rows` for operations with superlinear cost; by default a segment is a fraction
        of one task's rows.
        """
        keys = list(keys)
        sort_keys_df = union_all(df.select(*keys, order) for df in dfs)
        spark = sort_keys_df.sparkSession
        total_rows = sort_keys_df.count()
        segment_rows = _get_rows_per_segment(spark, total_rows, segment_rows)
        task_rows = min(
            min(segment_rows, _MIN_SEGMENT_ROWS) * _SEGMENTS_PER_TASK,
            get_max_task_rows(spark),
        )
        num_tasks = max(
            min(math.ceil(total_rows / task_rows), _get_max_tasks(spark, total_rows)), 1
        )
        if num_tasks == 1:
            return cls(keys, order, num_tasks, total=total_rows)

        stride = min(_SAMPLES_PER_SEGMENT, segment_rows)
        quantiles = F.filter("sample", lambda _, i: (i > 0) & (i % stride == 0))
        long_series_df = (
            sort_keys_df.sample(stride / segment_rows, SEED)
            .dropna()
            .groupBy(*keys)
            .agg(sort_array(collect_list(order)).alias("sample"))
            .where(size("sample") > stride * (_SEGMENTS_PER_TASK if keys else 1))
            .select(
                *keys,
                array_distinct(quantiles).alias(_BOUNDARIES),
                size(quantiles).alias("wanted"),
            )
        )
        boundary_table = long_series_df.toArrow()
        if not boundary_table.num_rows:
            return cls(keys, order, num_tasks, total=total_rows)
        boundary_counts = [
            len(boundaries) for boundaries in boundary_table[_BOUNDARIES]
        ]
        return cls(
            keys,
            order,
            num_tasks,
            cuts=spark.createDataFrame(boundary_table, long_series_df.schema).drop(
                "wanted"
            ),
            most_cuts=max(boundary_counts),
            long_keys={key: boundary_table[key].unique().to_pylist() for key in keys},
            crowded=boundary_counts != boundary_table["wanted"].to_pylist(),
            total=total_rows,
        )

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify a segment."""
        return [*self.keys, self.column] if self.is_cut else self.keys

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the segment column: the number of the series' boundaries at or before the row, found by binary search."""
        if not self.is_cut or self.column in df.columns:
            return df
        if self.keys:
            segmented_df = df.join(broadcast(self.cuts), self.keys, "left")
            boundaries = _BOUNDARIES
        else:
            segmented_df, boundaries = df, self.cuts.scalar()
        segment_id = lit(0)
        for power in reversed(range(self.most_cuts.bit_length())):
            is_at_or_after = get(boundaries, segment_id + (2**power - 1)) <= col(
                self.order
            )
            segmented_df = segmented_df.withColumn(
                self.column, segment_id + when(is_at_or_after, 2**power).otherwise(0)
            )
            segment_id = col(self.column)
        # Optimizer rules that trace a join key to its source would inline every step into the next, doubling the
        # expression each time. The generator (`explode`) acts as an optimization barrier.
        return segmented_df.select(
            *df.columns, explode(array(segment_id)).alias(self.column)
        )

    def spread(self, *dfs: DataFrame) -> DataFrame:
        """Union the DataFrames, repartitioned by segment. Spark skips the shuffle for any already partitioned this way.

        Without keys, the whole table is one series and its segments map to partitions in order.
        """
        if not self.keys:
            union_df = union_all(map(self.assign, dfs))
            return (
                union_df.repartitionById(self.most_cuts + 1, self.column)
                if self.is_cut
                else union_df
            )
        return union_all(
            self.assign(df).repartition(self.tasks, *self.partition) for df in dfs
        )

    def distinct(self, df: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
        """Repartition by segment and deduplicate on the keys, the order column and `ties`.

        Deduplication reuses the sort that ordered operations need anyway. A separate shuffle with map-side
        aggregation is used only if the sample showed heavy duplication.
        """
        if self.crowded:
            return self.spread(df.dropDuplicates([*self.keys, self.order, *ties]))
        sort_key = struct(self.order, *ties) if ties else col(self.order)
        is_duplicate = lag(sort_key).over(self.window(ties=ties)).eqNullSafe(sort_key)
        return (
            self.spread(df)
            .withColumn("_repeated", is_duplicate)
            .where("NOT _repeated")
            .drop("_repeated")
        )

    def tidy(self, result_df: DataFrame, input_df: DataFrame) -> DataFrame:
        """Drop the segment column from an operator's result unless its input had one."""
        return (
            result_df.drop(self.column)
            if self.is_cut and self.column not in input_df.columns
            else result_df
        )

    def window(
        self,
        descending: bool = False,
        ties: Sequence[Column | str] = (),
        within: Sequence[str] = (),
    ) -> WindowSpec:
        """Return an ordered window spec partitioned by segment and, optionally, by the `within` columns.

        The `within` columns come first in the sort, so a write partitioned by them does not need another sort.
        """
        order = desc(self.order) if descending else self.order
        return Window.partitionBy(*within, *self.partition).orderBy(order, *ties)

    def long_rows(self, df: DataFrame) -> DataFrame:
        """Filter to a superset of the segmented series' rows, using predicates that Spark pushes down to the scan."""
        for key, values in self.long_keys.items():
            df = df.where(col(key).isin(values))
        return self.assign(df)

    def listing(self) -> DataFrame:
        """Return one row per segment of each segmented series."""
        return self.cuts.select(
            *self.keys, explode(sequence(lit(0), size(_BOUNDARIES))).alias(self.column)
        )

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, *, stored: bool = False
    ) -> DataFrame:
        """Left-join a lookup table with one or a few rows per series, salting the join key of long series by segment.

        Set `stored` for a narrow, materialized table. It is then counted first and broadcast if small enough, which
        avoids shuffling `df`.
        """
        if self.is_cut:
            lookup_df = lookup_df.join(
                broadcast(self.listing()), self.keys, "left"
            ).fillna(0, [self.column])
        # If the data fits in a single task, the count costs more than the shuffle it would avoid.
        if stored and self.total > get_max_task_rows(df.sparkSession):
            lookup_df = broadcast_if_small(lookup_df)
        return self.tidy(self.assign(df).join(lookup_df, self.partition, "left"), df)

    def with_history(self, df: DataFrame, lookback: int) -> DataFrame:
        """Repartition by segment and copy the preceding `lookback` rows into each segment, flagged as `IS_OVERLAP`.

        A window frame that looks back at most `lookback` rows then covers the same rows as in the whole series.
        """
        base_df = df.withColumn(IS_OVERLAP, lit(False))
        if not self.is_cut or lookback == 0:
            return self.spread(base_df)
        tails_df = (
            self.long_rows(df)
            .withColumn("_from_end", row_number().over(self.window(descending=True)))
            .where(col("_from_end") <= lookback)
            .drop("_from_end")
        )
        # Segments can be shorter than the lookback, so a row may need to be copied into several later segments.
        following_window = (
            Window.partitionBy(*self.keys).orderBy(self.order).rowsBetween(1, lookback)
        )
        overlap_df = (
            tails_df.withColumn(
                "_borrowers", collect_set(self.column).over(following_window)
            )
            .withColumn(
                self.column, explode(array_except("_borrowers", array(self.column)))
            )
            .drop("_borrowers")
        )
        return self.spread(
            base_df, materialize(overlap_df).withColumn(IS_OVERLAP, lit(True))
        )
