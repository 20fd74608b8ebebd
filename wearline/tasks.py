"""Helpers for Python tasks on executors: iterating over partition rows and accessing shared storage."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_INPUT_BATCH_ROWS = 512
_OUTPUT_BATCH_BYTES = 8 << 20
_BYTES_PER_VALUE = 64


def map_partition_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply `transform` to each partition as an iterator of dicts, and return the tuples it yields as a DataFrame."""
    row_type = to_arrow_type(DataType.fromDDL(output_schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _INPUT_BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _INPUT_BATCH_ROWS)
        )
        buffer, estimated_bytes = [], 0
        for output_row in transform(
            row for chunk in chunks for row in chunk.to_pylist()
        ):
            buffer.append(tuple(output_row))
            estimated_bytes += sum(
                _BYTES_PER_VALUE + (len(value) if isinstance(value, str | bytes) else 0)
                for value in output_row
            )
            if estimated_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, estimated_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(transform_batches, output_schema)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system (local, HDFS, S3, GCS or Azure) and the path within it."""
    if not re.match(r"\w+:/", path):
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
