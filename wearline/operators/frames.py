"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.functions import times
from wearline.schema import MACHINE, TIME
from wearline.session import shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.wearline.broadcastRows"
# With a few numeric columns, this many rows use about 100 MB of executor memory.
_MAX_BROADCAST_ROWS = 1_000_000
COPIES = "copies"
_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, that is read without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame unless its row count exceeds `spark.wearline.broadcastRows`.

    Spark considers only this side's size, not how many readings a shuffle join would move. `df` must be cheap to count.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, None) or _MAX_BROADCAST_ROWS
    )
    return broadcast(df) if df.count() <= max_rows else df


def unpivot_non_null(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    name_col: str = "sensor",
) -> DataFrame:
    """Unpivot `value_cols` into `name_col` and `value` columns, dropping null values."""
    # Unlike `unpivot`, a generator preserves the partitioning known to the planner.
    entries = array(
        *(
            struct(lit(column).alias(name_col), col(column).alias("value"))
            for column in value_cols
        )
    )
    return df.select(*id_cols, inline(entries)).where(col("value").isNotNull())


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their counts in `copies`. Duplicates are combined map-side, before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Reverse `deduplicate_with_counts`, numbering each row's copies from 0 in `copy_no`.

    Heavily duplicated rows are split into chunks and repartitioned, so no single task generates all the copies.
    """
    last_copy = col(COPIES) - 1
    chunk_start = col("_first_copy")
    chunks_df = df.withColumn(
        "_first_copy", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_CHUNK)))
    )
    # Chunks are tiny until exploded, so without an explicit count Spark would coalesce them into one partition.
    return (
        chunks_df.repartition(shuffle_partitions(df.sparkSession), *chunks_df.columns)
        .withColumn(
            "copy_no",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _COPIES_PER_CHUNK - 1, last_copy)
                )
            ),
        )
        .drop(COPIES, "_first_copy")
    )


def filter_by_machines(
    df: DataFrame, machines_df: DataFrame, counts_df: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Filter to the given machines with a semi-join, salting the machines with the most rows to mitigate skew.

    `counts_df` holds each machine's `readings` count and only affects partitioning. With N shuffle partitions, the top
    N machines are salted, so no other machine exceeds 1/N of the rows. Set `stored` if `machines_df` is materialized:
    it is then counted and, if small enough, broadcast to avoid shuffling `df`.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    hot_keys = counts_df.orderBy(desc("readings")).select(MACHINE).take(num_partitions)
    num_salts = when(
        col(MACHINE).isin([machine for (machine,) in hot_keys]), num_partitions
    ).otherwise(1)
    keys_df = machines_df.select(
        MACHINE, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    if stored:
        keys_df = broadcast_if_small(keys_df)
    salted_df = df.withColumn("_salt", pmod(F.hash(TIME), num_salts))
    return salted_df.join(keys_df, [MACHINE, "_salt"], "left_semi").select(*df.columns)


def with_date_and_time(df: DataFrame) -> DataFrame:
    """Add `date` and `time` (HH:mm) columns, matching how the database tables store timestamps."""
    return df.withColumns(
        {"date": times.truncate_to_day(TIME), "time": times.clock_label(TIME)}
    )
