"""Incremental ingestion of telemetry files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wearline.schema import READING_COLUMNS
from wearline.sources.delimited import QUARANTINE, is_csv_of, parse_delimited_files
from wearline.sources.fleet import UNLIMITED_FILE_AGE_OPTIONS
from wearline.sources.inbox import describe_files, list_files
from wearline.storage import materialize
from wearline.streaming.job import StreamJob

_FILE_KEYWORDS = ["telemetry"]
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class FileIngest(StreamJob[str]):
    """Ingest telemetry files from an input folder exactly once per file name, across runs and restarts.

    Only the first non-empty file with a given name is ingested and recorded in the `ledger` table. Later files with
    that name are ignored, even if their content differs. Lines are parsed and cast as in `csv_scan`, and rejected lines
    are written to the `quarantine` table. Spark does not trigger a batch for hidden files (stored names starting with
    `_` or `.`), so they are picked up with the next batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        file_name_schema = {"file_name": "string"}
        ledger_schema = {
            **file_name_schema,
            "file_id": "bigint",
            "arrived_at": "timestamp_ntz",
        }
        ledger_schema |= {"size_bytes": "bigint", "path": "string"}
        self.ledger = self._bucketed(
            "ledger", ledger_schema, ["file_name"], upserts=False
        )
        quarantine_schema = {**file_name_schema, "reason": "string", "line": "string"}
        self.quarantine = self._table(
            "quarantine", quarantine_schema, ["file_name"], time=None
        )
        self.readings = self._table("readings", file_name_schema | READING_COLUMNS, [])
        self._inbox: str | None = None

    def prepare(self, source: str) -> DataFrame:
        self._inbox = source
        reader = self.spark.readStream.options(
            pathGlobFilter="*.csv", **UNLIMITED_FILE_AGE_OPTIONS
        )
        files_df = reader.load(source, "binaryFile", _BINARY_FILE_SCHEMA)
        return describe_files(
            files_df.withColumnsRenamed(
                {"modificationTime": "modified", "length": "size_bytes"}
            )
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        hidden_files_df = list_files(self.spark, self._inbox).where(
            col("path").rlike(r"/[_.][^/]*\z")
        )
        candidates_df = batch_df.unionByName(hidden_files_df).where(
            is_csv_of(_FILE_KEYWORDS) & (col("size_bytes") > 0)
        )
        new_files_df = (
            candidates_df.groupBy("file_name")
            .agg(
                F.min(struct("arrived_at", "file_id", "path", "size_bytes")).alias(
                    "first"
                )
            )
            .join(
                self.ledger.read(before=version, near=candidates_df),
                "file_name",
                "left_anti",
            )
        )
        accepted_df = self.ledger.commit(
            new_files_df.select("file_name", "first.*"), version
        )
        lines_df = materialize(parse_delimited_files(accepted_df, _FILE_KEYWORDS))
        is_rejected = col("destination") == QUARANTINE
        self.quarantine.commit(lines_df.where(is_rejected), version)
        self.readings.commit(lines_df.where(~is_rejected), version)

    def result(self) -> DataFrame:
        return self.readings.read()
