"""The tables that describe a fleet."""

from collections.abc import Callable, Mapping
from functools import cache, cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, regexp_extract

from wearline.functions.numbers import nan_to_null
from wearline.operators.frames import create_small_dataframe
from wearline.operators.segments import Segments, get_max_task_rows
from wearline.schema import (
    FILE_KEYWORD_TO_TABLE,
    KEY,
    SENSORS,
    TABLES,
    TIME,
    EventLog,
    to_ddl,
)
from wearline.storage import exists, materialize

EXPORT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_FILE_KEYWORDS = {"cohort_rules": "cohort_rules", **FILE_KEYWORD_TO_TABLE}
# By default, streams skip files over a week older than the newest, and moved or restored files keep their old mtime.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


class MissingTableError(LookupError):
    """Raised when a required table is missing from the fleet."""


def normalize_telemetry(telemetry_df: DataFrame) -> DataFrame:
    """Select the machine, time and sensor columns, replacing NaN with null."""
    return telemetry_df.select(
        *KEY, *(nan_to_null(sensor).alias(sensor) for sensor in SENSORS)
    )


def _read_export(
    spark: SparkSession, table: str, folder: str, line_breaks: bool
) -> DataFrame | None:
    """Read and materialize a table's CSV exports, or return None if there are none.

    A file or folder matches if its name contains the table's keyword and no higher-priority keyword.
    """
    *priority_keywords, keyword = list(_EXPORT_FILE_KEYWORDS)[
        : list(_EXPORT_FILE_KEYWORDS.values()).index(table) + 1
    ]
    pattern = (
        f"{folder}/*{''.join(f'[{letter}{letter.upper()}]' for letter in keyword)}*.csv"
    )
    file_name = lower(
        regexp_extract("_metadata.file_path", r"([^/]*\.csv)(/[^/]*)?\z", 1)
    )
    is_table_file = (
        ~file_name.rlike("|".join(priority_keywords))
        if priority_keywords
        else lit(True)
    )
    try:
        if spark.read.load(pattern, "binaryFile").where(is_table_file).isEmpty():
            return None
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise

    columns = TABLES[table]
    # The CSV reader accepts one spelling of NaN, while a cast accepts all. Only string columns can contain line breaks.
    double_cols = [name for name, dtype in columns.items() if dtype == "double"]
    reader = spark.read.schema(
        to_ddl(columns | dict.fromkeys(double_cols, "string"))
    ).options(**EXPORT_CSV_OPTIONS)
    multiline = line_breaks and "string" in columns.values()
    df = reader.csv(
        pattern, enforceSchema=False, mode="FAILFAST", multiLine=multiline
    ).where(is_table_file)
    return materialize(
        df.withColumns({name: col(name).cast("double") for name in double_cols})
    )


class Fleet:
    """The tables in `wearline.schema.TABLES`, each loaded lazily on first use."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self._find = cache(load_table)
        self._plans: dict[frozenset[EventLog], Segments] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Fleet":
        """Open a fleet whose tables are stored under `folder` as `<table>.parquet` files or folders."""

        def load_table(name: str) -> DataFrame | None:
            path = f"{folder}/{name}.parquet"
            return (
                spark.read.schema(to_ddl(TABLES[name])).parquet(path)
                if exists(spark, path)
                else None
            )

        return cls(spark, load_table)

    @classmethod
    def stream(cls, spark: SparkSession, folder: str) -> "Fleet":
        """Create a fleet that streams files from the `<table>.parquet` folders, regardless of file age."""

        def load_table(name: str) -> DataFrame:
            reader = spark.readStream.schema(to_ddl(TABLES[name])).options(
                **UNLIMITED_FILE_AGE_OPTIONS
            )
            return reader.parquet(f"{folder}/{name}.parquet")

        return cls(spark, load_table)

    @classmethod
    def from_exports(
        cls, spark: SparkSession, folder: str, line_breaks: bool = False
    ) -> "Fleet":
        """Create a fleet from well-formed CSV exports, matched by a `FILE_KEYWORD_TO_TABLE` keyword or `cohort_rules`.

        Headers must match the declared schemas, and a malformed line fails the job; use `wearline.sources.loading` for
        files that may be malformed. Each table is parsed only once. Files are split across tasks unless `line_breaks`
        allows multiline quoted fields.
        """

        def load_table(name: str) -> DataFrame | None:
            return (
                _read_export(spark, name, folder, line_breaks)
                if name in _EXPORT_FILE_KEYWORDS.values()
                else None
            )

        return cls(spark, load_table)

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> "Fleet":
        """Create a fleet from a mapping of table names to DataFrames."""
        return cls(spark, tables.get)

    def where(self, condition: Column) -> "Fleet":
        """Return a fleet whose readings and events are filtered by a condition on machine and time."""

        def load_table(name: str) -> DataFrame | None:
            df = self._find(name)
            return (
                df.where(condition) if df is not None and TIME in TABLES[name] else df
            )

        return Fleet(self.spark, load_table)

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def table(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingTableError(f"The input has no table named {name}")
        return self._find(name)

    def log(self, log: EventLog) -> DataFrame:
        return self.table(log.table)

    def logs(self, *logs: EventLog) -> dict[EventLog, DataFrame]:
        return {log: self.log(log) for log in logs}

    @property
    def telemetry(self) -> DataFrame:
        """Raw readings, including duplicates and NaN values."""
        return self.table("telemetry")

    @property
    def machines(self) -> DataFrame:
        return self.table("machines")

    @property
    def cohort_rules(self) -> DataFrame:
        """Rules defining each machine's cohort of similar machines. Empty if this optional table is missing."""
        if self.has("cohort_rules"):
            return self.table("cohort_rules")
        return create_small_dataframe(self.spark, [], to_ddl(TABLES["cohort_rules"]))

    @cached_property
    def readings(self) -> DataFrame:
        """Readings deduplicated by machine and time, with NaN as null. Rows sharing a key are assumed to be resends."""
        return self.drop_copies(normalize_telemetry(self.telemetry))

    def drop_copies(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Deduplicate rows derived from the telemetry by machine, time and `extra_keys`.

        Map-side aggregation holds a whole file split in memory, which is only worthwhile for heavily duplicated keys.
        """
        if self.telemetry.count() > get_max_task_rows(self.spark):
            segments = Segments.plan(self.telemetry)
            if not segments.crowded:
                df = df.repartition(segments.tasks, *KEY)
        return df.dropDuplicates([*KEY, *extra_keys])

    def series(self, segments: Segments) -> DataFrame:
        """Return deduplicated readings, partitioned by segment for ordered processing, using a single shuffle."""
        return segments.distinct(normalize_telemetry(self.telemetry))

    def segments(self, *logs: EventLog) -> Segments:
        """Plan segments for ordered processing of the readings and `logs`, reusing a cached plan that covers them."""
        for covered_logs, plan in self._plans.items():
            if covered_logs >= set(logs):
                return plan
        return self._plans.setdefault(
            frozenset(logs), Segments.plan(self.telemetry, *map(self.log, logs))
        )
