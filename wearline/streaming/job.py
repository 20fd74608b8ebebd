"""Base class for streaming jobs, providing checkpointing, exactly-once micro-batches and a result table.

Readings can arrive weeks late and be redelivered at any time, so a watermark would drop rows, and a state store without
one would grow unbounded. Jobs keep state in their own tables instead: a batch reads only the month partitions or
machine buckets it affects, from the latest snapshot and the few versions committed since.

Batch n reads the table state before version n and writes version n, so replays are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.sources.versioned import VersionedTable
from wearline.storage import exists, materialize, read_json, scratch_scope, write_json

BUCKETS_CONFIG_KEY = "spark.wearline.stream.buckets"
COMPACT_EVERY_CONFIG_KEY = "spark.wearline.stream.compactEvery"
_BUCKETS = _COMPACT_EVERY = 16


class StreamJob[Source](ABC):
    """A streaming job that stores its checkpoint and tables in `folder`. A new instance on that folder resumes it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def prepare(self, source: Source) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Update the job's tables from one materialized micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result table."""

    def start(self, source: Source, **trigger: object) -> StreamingQuery:
        """Start the query with a trigger such as `processingTime="1 minute"`. By default, batches run back to back."""
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: Source) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(source, availableNow=True).awaitTermination()
        return self.result()

    def compact(self, version: int | None = None) -> None:
        """Compact each table into a snapshot. Runs automatically every `spark.wearline.stream.compactEvery` batches."""
        for table in self._tables:
            table.compact(version)

    def _table(
        self,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        **options: object,
    ) -> VersionedTable:
        self._tables.append(
            VersionedTable(
                self.spark, f"{self.folder}/{name}", columns, keys, **options
            )
        )
        return self._tables[-1]

    def _bucketed(
        self, name: str, columns: Mapping[str, str], keys: Sequence[str], upserts: bool
    ) -> VersionedTable:
        """Register a table hash-bucketed by its first key. The bucket count is fixed when the job is first created."""
        layout_path = f"{self.folder}/layout.json"
        if not exists(self.spark, layout_path):
            write_json(
                self.spark,
                layout_path,
                {
                    "buckets": int(
                        self.spark.conf.get(BUCKETS_CONFIG_KEY, None) or _BUCKETS
                    )
                },
            )
        return self._table(
            name,
            columns,
            keys,
            time=None,
            upserts=upserts,
            **read_json(self.spark, layout_path),
        )

    def _on_batch(self, batch_df: DataFrame, version: int) -> None:
        # Materialize the batch in the job's own session so it is computed once and adaptive query execution applies.
        with scratch_scope(self.spark):
            self.apply(materialize(batch_df, self.spark), version)
        if (version + 1) % int(
            self.spark.conf.get(COMPACT_EVERY_CONFIG_KEY, None) or _COMPACT_EVERY
        ) == 0:
            self.compact(version)
