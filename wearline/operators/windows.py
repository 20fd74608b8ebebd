"""Sliding windows for model input: for each reading, the immediately preceding readings, oldest first.

A reading has a window if its series has at least `steps` earlier rows and none of the last `steps` has a null in the
selected columns or fails the `usable` condition. The window excludes the reading itself. `within` lists extra partition
columns that windows must not cross, such as the split; each value must cover one contiguous range of the series.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    max_by,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from wearline.functions.numbers import all_not_null
from wearline.operators.segments import IS_OVERLAP, Segments

FEATURES = "features"

# Takes an array of shape (windows, steps, columns) and returns one numeric row per window.
WindowFunction = Callable[[np.ndarray], np.ndarray]
# A function that transforms one task's record batches, paired with its output schema.
BatchStep = tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str]

# Small enough for a function's intermediate arrays to stay in the CPU cache.
_WINDOWS_PER_CALL = 1_024


def sliding_windows(
    rows: DataFrame,
    segments: Segments,
    columns: Sequence[str],
    steps: int,
    *,
    within: Sequence[str] = (),
    usable: Column | None = None,
) -> DataFrame:
    """Keep the rows that have a window and add it as `features`, an array of time steps.

    Windows are built after the last shuffle, so the data grows by a factor of `steps` only in the consuming stage.
    """
    step_values = when(
        _is_valid_window_row(columns, usable),
        array(*(col(name).cast("double") for name in columns)),
    )
    features = collect_list("_step").over(
        segments.window(within=within).rowsBetween(-steps, -1)
    )
    windows_df = (
        segments.with_history(rows, steps)
        .withColumn("_step", step_values)
        .withColumn(FEATURES, features)
    )
    return windows_df.where(~col(IS_OVERLAP) & (size(FEATURES) == steps)).select(
        *rows.columns, FEATURES
    )


def latest_windows(
    rows: DataFrame, segments: Segments, columns: Sequence[str], steps: int
) -> DataFrame:
    """Return the keys, order column and `features` of the latest row that has a window in each series.

    Row numbers identify the last such row in each segment, and only that row's window is built.
    """
    segment_window = segments.window()
    row_number = col("_place")
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    last_null_row = zeroifnull(
        F.max(when(~all_not_null(columns), row_number)).over(preceding_window)
    )
    features = collect_list(
        array(*(col(name).cast("double") for name in columns))
    ).over(preceding_window)
    windows_df = (
        segments.with_history(segments.assign(rows), steps)
        .withColumn("_place", F.row_number().over(segment_window))
        .withColumn(
            "_last",
            when(~col(IS_OVERLAP) & (row_number - last_null_row > steps), row_number),
        )
        .withColumn(
            "_last", F.max("_last").over(Window.partitionBy(*segments.partition))
        )
        .where(row_number.between(col("_last") - steps, col("_last")))
        .withColumn(FEATURES, features)
        .where(row_number == col("_last"))
    )
    latest_aggs = [
        F.max(segments.order).alias(segments.order),
        max_by(FEATURES, segments.order).alias(FEATURES),
    ]
    return (
        windows_df.groupBy(*segments.partition)
        .agg(*latest_aggs)
        .groupBy(*segments.keys)
        .agg(*latest_aggs)
    )


def map_windows(
    rows: DataFrame,
    segments: Segments,
    columns: Sequence[str],
    steps: int,
    function: WindowFunction,
    outputs: Sequence[str],
    *,
    keep: Sequence[str],
    within: Sequence[str] = (),
    usable: Column | None = None,
    then: BatchStep | None = None,
) -> DataFrame:
    """Apply a NumPy function to each window, returning the `keep` and `outputs` columns for rows that have one.

    Each task streams its sorted rows through Python once and builds the windows there, batch by batch. Windows are
    never materialized in Spark, and memory use does not grow with series length. The optional `then` step processes
    the results in the same task, which avoids a round trip between Python and Spark.
    """
    partition_cols = [*segments.partition, *within]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_buffer = []
        for batch in batches:
            batch = pa.concat_batches([*lookback_buffer, batch])
            lookback_buffer = [batch.slice(max(batch.num_rows - steps, 0))]
            end_indices = _find_window_ends(batch, partition_cols, steps)
            if end_indices.size:
                values = arrays_to_matrix(batch["_values"], len(columns))
                windows = sliding_window_view(values, steps, axis=0).transpose(0, 2, 1)
                results = _apply_in_chunks(function, windows, end_indices - steps)
                yield _append_result_columns(
                    batch.select(list(keep)).take(end_indices), results, outputs
                )

    required_cols = dict.fromkeys([*partition_cols, segments.order, *columns, *keep])
    projected_df = segments.assign(rows).select(
        *required_cols, _is_valid_window_row(columns, usable).alias("_fit")
    )
    sorted_df = segments.with_history(projected_df, steps).sortWithinPartitions(
        *segments.partition, segments.order
    )
    input_df = sorted_df.select(
        *dict.fromkeys([*partition_cols, *keep]),
        "_fit",
        IS_OVERLAP,
        to_double_array(columns).alias("_values"),
    )
    postprocess, schema = then or (iter, _result_schema(input_df, keep, outputs))
    return input_df.mapInArrow(
        lambda batches: postprocess(process_batches(batches)), schema
    )


def map_stored_windows(
    windows_df: DataFrame,
    function: WindowFunction,
    outputs: Sequence[str],
    *,
    keep: Sequence[str],
) -> DataFrame:
    """Like `map_windows`, for rows whose `features` column already holds windows of the same shape."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = _apply_in_chunks(
                function, batch_to_windows(batch), np.arange(len(batch))
            )
            yield _append_result_columns(batch.select(list(keep)), results, outputs)

    return windows_df.select(*dict.fromkeys([*keep, FEATURES])).mapInArrow(
        process_batches, _result_schema(windows_df, keep, outputs)
    )


def columns_to_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Stack numeric columns into a float64 matrix, with NaN for null."""
    return np.stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns],
        axis=1,
        dtype=np.float64,
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Pack numeric columns into an array of doubles, which Spark sends to Python far faster than separate columns."""
    return array(*(col(name).cast("double") for name in columns)).cast("array<double>")


def arrays_to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert arrays built by `to_double_array` to a matrix with one row per array and NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def batch_to_windows(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch's `features` column to an array of shape (windows, steps, columns)."""
    steps = batch[FEATURES].flatten()
    return (
        steps.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), len(steps) // len(batch), -1)
    )


def _is_valid_window_row(columns: Sequence[str], usable: Column | None) -> Column:
    return (
        all_not_null(columns)
        if usable is None
        else all_not_null(columns) & usable.eqNullSafe(True)
    )


def _find_window_ends(
    batch: pa.RecordBatch, partition_cols: Sequence[str], steps: int
) -> np.ndarray:
    ends = np.arange(steps, batch.num_rows)
    invalid_cumsum = np.concatenate(
        [[0], np.cumsum(~batch["_fit"].to_numpy(zero_copy_only=False))]
    )
    is_valid = (invalid_cumsum[ends] == invalid_cumsum[ends - steps]) & ~batch[
        IS_OVERLAP
    ].to_numpy(zero_copy_only=False)[ends]
    for name in partition_cols:
        codes = batch[name].dictionary_encode("encode").indices.to_numpy()
        is_valid &= codes[ends] == codes[ends - steps]
    return ends[is_valid]


def _apply_in_chunks(
    function: WindowFunction, windows: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    chunks = np.split(
        indices, range(_WINDOWS_PER_CALL, len(indices), _WINDOWS_PER_CALL)
    )
    return np.concatenate([function(windows[chunk]) for chunk in chunks])


def _append_result_columns(
    batch: pa.RecordBatch, results: np.ndarray, outputs: Sequence[str]
) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *map(pa.array, results.T)], [*batch.schema.names, *outputs]
    )


def _result_schema(
    rows: DataFrame, keep: Sequence[str], outputs: Sequence[str]
) -> StructType:
    return StructType(
        [rows.schema[name] for name in keep]
        + [StructField(name, DoubleType()) for name in outputs]
    )
