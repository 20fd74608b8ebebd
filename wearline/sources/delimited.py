"""Parse incoming CSV files, each against its own header.

Spark's CSV reader maps columns by position across all files and parses values leniently. Incoming files vary in column
order, case and quoting, so they are read as text and parsed strictly with Spark expressions.
Quoted fields may contain commas and doubled quotes, but not line breaks.
"""

import codecs
import io
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    col,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from wearline.functions import named, text
from wearline.schema import FILE_KEYWORD_TO_TABLE, MACHINE, TABLES, TIME
from wearline.session import shuffle_partitions
from wearline.sources.inbox import DELIVERY, table_word
from wearline.tasks import resolve_arrow_path, map_partition_rows

BLOCK_BYTES_SETTING = "spark.wearline.csvBlockBytes"
_DEFAULT_BLOCK_BYTES = 16 << 20
QUARANTINE = "quarantine"
_PARSERS = {
    "timestamp_ntz": text.parse_timestamp,
    "bigint": text.parse_identifier,
    "int": text.parse_whole_number,
    "double": text.parse_double,
    "string": lambda field: nullif(field, lit("")),
}


def read_blocks(files_df: DataFrame) -> DataFrame:
    """Read the listed files in parallel blocks, returning the delivery metadata, `header` fields, `block` and `lines`.

    The header is a file's first non-empty line after any byte-order mark, and is also the first line of block 0.
    Every other non-empty line belongs to the block in which it starts. Files with no lines produce no blocks.
    """
    spark = files_df.sparkSession
    block_size = int(spark.conf.get(BLOCK_BYTES_SETTING, None) or _DEFAULT_BLOCK_BYTES)
    offsets = posexplode(
        sequence(lit(0), col("size_bytes") - 1, lit(block_size))
    ).alias("block", "start")
    ranges_df = (
        files_df.where("size_bytes > 0")
        .select("*", offsets)
        .withColumn("stop", col("start") + block_size)
    )
    schema = "file_id long, file_name string, arrived_at timestamp_ntz, block int, first_line string, text string"
    blocks_df = map_partition_rows(
        ranges_df.repartition(shuffle_partitions(spark)), _read_ranges, schema
    )
    header = text.split_fields(col("first_line"))
    lines = array_remove(F.split("text", "\n"), "")
    return blocks_df.select(
        *DELIVERY, header.alias("header"), "block", lines.alias("lines")
    )


def _read_ranges(ranges: Iterator[dict]) -> Iterator[tuple]:
    for split in ranges:
        file_system, path = resolve_arrow_path(split["path"])
        with io.BufferedReader(file_system.open_input_file(path)) as file:
            first_line = file.readline().removeprefix(codecs.BOM_UTF8)
            while first_line in (b"\n", b"\r\n", b"\r"):
                first_line = file.readline()
            if split["start"] > file.tell():
                file.seek(split["start"] - 1)
                file.readline()
            content = file.read(
                max(min(split["stop"], split["size_bytes"]) - file.tell(), 0)
            )
            if content and not content.endswith(b"\n"):
                content += file.readline()
        if first_line:
            lines = content if split["block"] else first_line + content
            yield *map(split.get, DELIVERY), split["block"], _decode_lines(
                first_line
            ), _decode_lines(lines)


def _decode_lines(lines: bytes) -> str:
    """Decode complete lines, normalizing CRLF to LF and stripping the final line ending."""
    return (
        lines.removesuffix(b"\n")
        .removesuffix(b"\r")
        .replace(b"\r\n", b"\n")
        .decode(errors="replace")
    )


def split_lines(
    files_df: DataFrame,
    transform_blocks: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per `line` of the listed files, with its `position` in the block, `fields` and `is_header` flag.

    `transform_blocks` is applied to the output of `read_blocks`, and may replace `header` with a value that is cheaper
    to repeat on every line.
    """
    return (
        transform_blocks(read_blocks(files_df))
        .select(
            *DELIVERY, "header", "block", posexplode("lines").alias("position", "line")
        )
        .withColumn("is_header", (col("block") == 0) & (col("position") == 0))
        .withColumn("fields", text.split_fields(col("line")))
    )


def is_csv_of(keywords: Sequence[str]) -> Column:
    """Return a predicate on `file_name` that matches CSV files for the given `FILE_KEYWORD_TO_TABLE` keywords."""
    return col("file_name").endswith(".csv") & table_word(col("file_name")).isin(
        *keywords
    )


def parse_delimited_files(files_df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Parse the given tables' files using their declared schemas. The result has the columns of all those tables.

    Valid lines have their table as `destination`. Rejected lines, and the header of any file with a missing column,
    are routed to `QUARANTINE` with the raw `line` and a `reason`.
    """
    schemas = {keyword: TABLES[FILE_KEYWORD_TO_TABLE[keyword]] for keyword in keywords}
    columns = {
        name: dtype for schema in schemas.values() for name, dtype in schema.items()
    }
    header = col("header")

    def resolve_column_positions(blocks_df: DataFrame) -> DataFrame:
        """Find each column's 1-based position: 0 if missing from the file, null if not in the table's schema."""
        table = col("table")
        lowercase_header = transform(header, lambda name: lower(name))
        positions = [
            when(
                table.isin(
                    [keyword for keyword in keywords if name in schemas[keyword]]
                ),
                array_position(header, name),
            )
            for name in columns
        ]
        layout = {
            "table": table,
            "width": size(header),
            "at": array(*positions).cast("array<int>"),
        }
        blocks_df = blocks_df.withColumns(
            {"table": table_word(col("file_name")), "header": lowercase_header}
        )
        return blocks_df.withColumn("header", struct(*named(layout)))

    column_positions = {name: header.at[index] for index, name in enumerate(columns)}
    has_missing_column = array_min(header.at) == 0
    parsed_df = (
        split_lines(files_df.where(is_csv_of(keywords)), resolve_column_positions)
        .where(col("is_header") == has_missing_column)
        .withColumns(
            {name: get("fields", column_positions[name] - 1) for name in columns}
        )
        .withColumns(
            {name: _PARSERS[dtype](col(name)) for name, dtype in columns.items()}
        )
    )
    reason = when(has_missing_column, "file lacks a column").when(
        size("fields") != header.width, "wrong number of fields"
    )
    for name in sorted(columns.keys() & {TIME, MACHINE}):
        reason = reason.when(
            column_positions[name].isNotNull() & col(name).isNull(), f"bad {name}"
        )
    is_rejected = col("reason").isNotNull()
    return parsed_df.withColumn("reason", reason).select(
        *DELIVERY,
        *columns,
        "reason",
        when(is_rejected, col("line")).alias("line"),
        when(is_rejected, QUARANTINE).otherwise(header.table).alias("destination"),
    )
