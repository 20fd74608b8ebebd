"""Shared storage utilities for job outputs, small JSON documents and intermediate tables.

Paths are resolved with the Hadoop FileSystem API, so any storage Spark can write to is supported. Outputs are never
overwritten.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wearline.session import is_single_process

logger = logging.getLogger(__name__)

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves to the same location on executors."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a path that must not exist yet."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def report(spark: SparkSession, folder: str, **metrics: Any) -> None:
    """Log a job's summary metrics and write them to `report.json` in its output folder."""
    logger.info("Report of %s: %s", folder, metrics)
    write_json(spark, f"{folder}/report.json", metrics)


def generate_timestamped_name(prefix: str) -> str:
    """Return `prefix` followed by the current UTC timestamp, for naming per-run outputs."""
    return f"{prefix}_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wearline-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Where a job keeps what it produces: the folder given, else a new one under `spark.checkpoint.dir` that stays."""
    if not output:
        output = f"{_get_checkpoint_folder(spark)}/{generate_timestamped_name('wearline-output')}_{uuid.uuid4().hex[:8]}"
        logger.info("Writing to %s", output)
    return output


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application or the `scratch_scope` ends."""
    folder = f"{_get_checkpoint_folder(spark)}/wearline-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


def materialize_parquet(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back with `reader`, by default the DataFrame's own session."""
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame in a scratch folder so it can be reused without recomputation.

    Unlike a cache, the written table survives executor loss, supports column pruning on each read, and has size
    statistics that Spark uses to decide whether to broadcast it.
    """
    return materialize_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", reader
    )
