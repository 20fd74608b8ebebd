"""Distributed summation of per-partition arrays, such as gradients and cross products."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

_CHUNK_LENGTH = 4_096


def sum_over_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply `func` to each partition's batches and sum the resulting equal-length vectors. `df` must not be empty.

    Executors sum the vectors in chunks, so the driver collects only one vector regardless of the partition count.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.asarray(func(batches), np.float64)
        if vector.ndim:
            chunks = np.split(vector, range(_CHUNK_LENGTH, len(vector), _CHUNK_LENGTH))
            yield pa.record_batch({"piece": range(len(chunks)), "values": chunks})

    totals_df = (
        df.mapInArrow(compute_chunks, "piece bigint, values array<double>")
        .groupBy("piece")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"))
    )
    return (
        totals_df.toArrow()
        .sort_by("piece")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply `func` to each Arrow batch and sum the resulting vectors."""
    return sum_over_partitions(df, lambda batches: sum(map(func, batches)))
