"""Read and write relational database tables in parallel over JDBC."""

import logging
import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from wearline.session import is_single_process
from wearline.storage import create_scratch_folder

logger = logging.getLogger(__name__)

URL_SETTING = "spark.wearline.database.url"
CONNECTIONS_SETTING = "spark.wearline.database.connections"
_DEFAULT_CONNECTIONS = 8
_CREDENTIAL_ENV_VARS = {
    "user": "WEARLINE_DATABASE_USER",
    "password": "WEARLINE_DATABASE_PASSWORD",
}
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]{0,62}")
_MAX_WRITE_ATTEMPTS = 3
_JDBC_BATCH_SIZE = 10_000
_DERBY_BULK_LOAD = {
    "derby.storage.pageSize": "32768",
    "derby.storage.logBufferSize": "1048576",
}


class Database:
    """A JDBC database client that never logs or displays its URL or credentials.

    `max_connections` limits the number of concurrent tasks. Extra `options`, such as `user` and `password`, are passed
    to Spark's JDBC source. For integrated security, omit the credentials and enable it in the URL.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        max_connections: int = _DEFAULT_CONNECTIONS,
        **options: str,
    ):
        self._spark = spark
        self._connections = max_connections
        self._options = {"url": url, **options}

    @classmethod
    def of(cls, spark: SparkSession) -> "Database":
        """Create a client for `spark.wearline.database.url`, using credentials from environment variables.

        If the URL is unset, a local session gets a new embedded Derby database visible only to its own process.
        `spark.wearline.database.connections` sets the maximum number of concurrent connections.
        """
        max_connections = int(
            spark.conf.get(CONNECTIONS_SETTING, None) or _DEFAULT_CONNECTIONS
        )
        url = spark.conf.get(URL_SETTING, None)
        if url:
            credentials = {
                option: os.environ[name]
                for option, name in _CREDENTIAL_ENV_VARS.items()
                if name in os.environ
            }
            return cls(spark, url, max_connections, **credentials)
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach"
            )
        folder = urlparse(create_scratch_folder(spark)).path
        for name, value in {
            "derby.stream.error.file": f"{folder}/derby.log",
            **_DERBY_BULK_LOAD,
        }.items():
            spark._jvm.System.getProperties().putIfAbsent(name, value)
        return cls(spark, f"jdbc:derby:{folder}/database;create=true", max_connections)

    def write(
        self,
        df: DataFrame,
        table: str,
        *,
        overwrite: bool = False,
        column_types: Mapping[str, str] | None = None,
    ) -> int:
        """Create, overwrite or append to the table and return the number of rows written.

        Each row is written exactly once, even if tasks are retried: appends go to a staging table, are validated by
        row count, and are then inserted in one statement. `df` is evaluated more than once, so materialize it first.
        """
        expected_count = df.count()
        if not self.exists(table) or overwrite:
            self._create(df, table, expected_count, column_types, overwrite)
        else:
            staging_table = f"staging_{uuid.uuid4().hex}"
            self._create(
                df, staging_table, expected_count, column_types, overwrite=False
            )
            columns = ", ".join(map(self._dialect().quoteIdentifier, df.columns))
            try:
                self._execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        logger.info("Wrote %d rows to the database table %s", expected_count, table)
        return expected_count

    def read(self, table: str, partition_col: str) -> DataFrame:
        """Read the whole table in parallel, range-partitioned on a numeric or date column."""
        column = self._dialect().quoteIdentifier(partition_col)
        bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {_validate_table_name(table)}"
        min_value, max_value = self._reader(query=bounds_query).load().first()
        reader = self._reader(dbtable=table)
        if min_value is not None:
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=str(min_value),
                upperBound=str(max_value),
            )
        return reader.load()

    def exists(self, table: str) -> bool:
        """Return whether the table exists. Raise `ValueError` if the name is not a plain identifier."""
        with self._connection(_validate_table_name(table)) as (connection, options):
            return self._jdbc_package().JdbcUtils.tableExists(connection, options)

    def _create(
        self,
        df: DataFrame,
        table: str,
        expected_count: int,
        column_types: Mapping[str, str] | None,
        overwrite: bool,
    ) -> None:
        writer = df.coalesce(self._connections).write.format("jdbc")
        writer = writer.options(
            **self._options, dbtable=table, batchsize=_JDBC_BATCH_SIZE
        )
        if column_types:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(map(" ".join, column_types.items()))
            )
        # Tasks commit independently, so a task lost just after its commit is retried and writes duplicate rows.
        for attempt in range(_MAX_WRITE_ATTEMPTS):
            writer.mode("overwrite" if overwrite or attempt else "errorifexists").save()
            if self._count(table) == expected_count:
                return
            logger.warning(
                "A retried task repeated rows in %s; writing the table again", table
            )
        raise RuntimeError(
            f"The database table {table} did not receive exactly {expected_count} rows"
        )

    def _count(self, table: str) -> int:
        return (
            self._reader(query=f"SELECT COUNT(*) AS n FROM {table}").load().first()[0]
        )

    def _reader(self, **source_options: str) -> DataFrameReader:
        read_options = {
            "numPartitions": self._connections,
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": True,
        }
        return self._spark.read.format("jdbc").options(
            **read_options, **self._options, **source_options
        )

    def _execute(self, sql: str) -> None:
        with self._connection() as (connection, _), closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    @contextmanager
    def _connection(self, table: str = "unused") -> Iterator[tuple]:
        """Open a connection with Spark's JDBC connection factory and yield it with its options."""
        scala_options = self._spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": table}
        )
        options = self._jdbc_package().JdbcOptionsInWrite(scala_options)
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection, options

    def _dialect(self):
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _jdbc_package(self):
        return self._spark._jvm.org.apache.spark.sql.execution.datasources.jdbc


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"Not a valid table name: {table!r}")
    return table
