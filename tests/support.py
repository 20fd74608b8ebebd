"""Test helpers for writing small fleet datasets, querying them with DuckDB and comparing results."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wearline.operators.segments import SEGMENT_ROWS_SETTING
from wearline.schema import TABLES

# Split every series longer than 12 rows into 3-row segments, so that most windows cross several segment boundaries.
TINY_SEGMENTS_CONF = {SEGMENT_ROWS_SETTING: 3, "spark.sql.shuffle.partitions": 3}
START_TIME = datetime(2015, 1, 1)
_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of 2015."""
    return START_TIME + timedelta(hours=hours)


def reading(machine_id: int, hour: float, *sensors: float | None) -> tuple:
    """Build a telemetry row. Omitted sensors default to the last value provided, or to 1 if there is none."""
    values = [*sensors, *[sensors[-1] if sensors else 1.0] * (4 - len(sensors))]
    return (at_hour(hour), machine_id, *values)


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file. Values must follow the fleet table's column order."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_fleet(folder: Path, **tables: Sequence[tuple] | None) -> str:
    """Write a fleet dataset and return its path. Omitted tables are written empty; tables set to None are skipped."""
    for table_name in TABLES:
        rows = tables.get(table_name, [])
        if rows is not None:
            write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("machineid", "datetime")
) -> list:
    """Collect one column of a small DataFrame, ordered by machine and time by default."""
    return [row[column] for row in df.orderBy(*order_by).collect()]


@contextmanager
def run_ahead[Case, Result](
    work: Callable[[Case], Result], cases: Iterable[Case]
) -> Iterator[Callable[[Case], Result]]:
    """Run `work` on each case in a thread pool, and yield a function that waits for a result or raises its error.

    Spark query planning dominates runtime on small tables, so running a few jobs concurrently saves most of the time.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {case: pool.submit(work, case) for case in cases}
        yield lambda case: (
            work(case) if futures[case].cancel() else futures[case].result()
        )
        pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalise_type(dtype) for dtype in actual.schema.types] == [
        _normalise_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for column in actual.column_names:
        _assert_same_values(
            column, actual[column].combine_chunks(), expected[column].combine_chunks()
        )


def _normalise_type(dtype: pa.DataType) -> str:
    return (
        f"list of {_normalise_type(dtype.value_type)}"
        if pa.types.is_nested(dtype)
        else str(dtype).removeprefix("large_")
    )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    exact_keys = {
        field.name: table[field.name]
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    }
    rounded_keys = {
        field.name: pc.round(table[field.name], 6)
        for field in scalar_fields
        if pa.types.is_floating(field.type)
    }
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(column, "ascending") for column in sort_keys.column_names]
        )
    )


def _assert_same_values(column: str, actual: pa.Array, expected: pa.Array) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {column}"
    )
    if pa.types.is_nested(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), f"lengths of {column}"
        )
        _assert_same_values(column, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), 1e-9, 1e-10, False, column
        )
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), column)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
