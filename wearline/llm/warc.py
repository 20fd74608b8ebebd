"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files into a DataFrame.

Payloads are never shuffled. One pass over the ARC files indexes their digests, Spark picks the original among duplicate
payloads, and a second pass streams each ARC file into one WARC file.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import basename
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct

from wearline.llm.archive_files import open_archive, write_archive
from wearline.llm.archive_formats import (
    VERSION_BLOCK_PREFIX,
    ArcRecord,
    digest,
    parse_headers,
    read_arc,
    read_warc,
    split_http_response,
    serialise_warc_record,
)
from wearline.llm.frames import salted_left_join, materialise
from wearline.session import shuffle_partitions
from wearline.storage import exists, qualify_path
from wearline.tasks import map_partition_rows

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURES_SCHEMA = "path string, offset long, digest string, rank long, date string, record_id string, uri string"
_READ_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    rank_header: str | None = None,
    on_damage: str = "fail",
) -> DataFrame:
    """Convert every `.arc` and `.arc.gz` file in `source` to a `.warc.gz` file in the new folder `target`.

    Version blocks become `warcinfo` records, HTTP captures `response` records and other captures `resource` records.
    Response payloads of at least `min_revisit_bytes` are deduplicated: the first response keeps the payload and the
    rest become `revisit` records. Duplicates are ordered by the integer in the HTTP header `rank_header`, if given
    (nulls last), then by timestamp, then by record id. Ids are derived from file name, offset, timestamp and URI, so
    reruns produce byte-identical output. Returns (source, target, records, revisits, damage).

    A malformed or truncated file fails the job before anything is written, with an error naming the file. With
    `on_damage="salvage"` the records before the corruption are converted instead, and `damage` holds the error
    message; it is null for an intact file.
    """
    if on_damage not in ("fail", "salvage"):
        raise ValueError("on_damage must be 'fail' or 'salvage'")
    if exists(spark, target):
        raise FileExistsError(target)
    files = _list_files(spark, source, "*.{arc,arc.gz}")
    salvage = on_damage == "salvage"
    index_partition = partial(
        _index_captures,
        min_bytes=min_revisit_bytes,
        header=rank_header,
        salvage=salvage,
    )
    captures = materialise(map_partition_rows(files, index_partition, _CAPTURES_SCHEMA))
    sort_key = struct(
        isnull("rank").alias("unranked"), "rank", "date", "record_id", "uri"
    )
    originals = (
        captures.groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    revisits = salted_left_join(captures, originals, "digest", "record_id").where(
        "record_id != original.record_id"
    )
    work_items = files.unionByName(
        revisits.select("path", "offset", "original"), allowMissingColumns=True
    )
    work_items = work_items.repartition(
        shuffle_partitions(spark), "path"
    ).sortWithinPartitions("path")
    schema = "source string, target string, records long, revisits long, damage string"
    return materialise(
        map_partition_rows(
            work_items,
            partial(
                _convert_partition, target=qualify_path(spark, target), salvage=salvage
            ),
            schema,
        )
    )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into one row per record, verifying each block digest.

    The columns are path, record_type, record_id, date, uri, refers_to, payload_digest, http_headers (keyed by lowercase
    name) and payload (empty for revisit records). A folder without archives yields an empty DataFrame.
    """
    fields = ", ".join(f"{name} string" for name in _READ_FIELDS)
    schema = f"path string, {fields}, http_headers map<string, string>, payload binary"
    return map_partition_rows(
        _list_files(spark, folder, "*.{warc,warc.gz}"), _read_warc_partition, schema
    )


def _list_files(spark: SparkSession, folder: str, names: str) -> DataFrame:
    paths = spark.read.load(folder, "binaryFile", pathGlobFilter=names).select("path")
    return paths.repartition(shuffle_partitions(spark))


@dataclass
class _ArcFile:
    """ARC record reader. With `salvage`, a parse error ends iteration and is stored in `damage` instead of raised."""

    path: str
    salvage: bool
    damage: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            with open_archive(self.path) as stream:
                yield from read_arc(stream)
        except ValueError as error:
            if not self.salvage:
                raise
            self.damage = str(error)


def _get_target_uri(record: ArcRecord) -> str:
    return quote(record.fields["url"], safe=punctuation, errors="surrogateescape")


def _make_record_id(path: str, record: ArcRecord) -> str:
    name = f"{basename(path)} {record.offset} {record.fields['date']} {_get_target_uri(record)}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _index_captures(
    files: Iterator[dict], min_bytes: int, header: str | None, salvage: bool
) -> Iterator[tuple]:
    for path in map(itemgetter("path"), files):
        for record in _ArcFile(path, salvage):
            http_head, payload = split_http_response(record.block)
            if http_head and len(payload) >= min_bytes:
                id_fields = (
                    record.timestamp,
                    _make_record_id(path, record),
                    _get_target_uri(record),
                )
                yield path, record.offset, digest(payload), (
                    _parse_rank(http_head, header) if header else None
                ), *id_fields


def _parse_rank(http_head: bytes, header: str) -> int | None:
    value = parse_headers(http_head).get(header.lower(), "")
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def _convert_partition(
    rows: Iterator[dict], target: str, salvage: bool
) -> Iterator[tuple]:
    for path, file_rows in groupby(rows, itemgetter("path")):
        originals = {
            row["offset"]: row["original"] for row in file_rows if row["original"]
        }
        source = _ArcFile(path, salvage)
        name = f"{basename(path)}.warc.gz"
        record_count = write_archive(
            f"{target}/{name}", _iter_warc_records(source, name, originals)
        )
        yield path, f"{target}/{name}", record_count, len(originals), source.damage


def _iter_warc_records(
    source: _ArcFile, name: str, originals: Mapping[int, dict]
) -> Iterator[bytes]:
    warcinfo_id = None
    for record in source:
        id_fields = {
            "WARC-Record-ID": _make_record_id(source.path, record),
            "WARC-Date": record.timestamp,
        }
        if record.fields["url"].startswith(VERSION_BLOCK_PREFIX):
            warcinfo_id = id_fields["WARC-Record-ID"]
            fields, block = _build_warcinfo_record(record, name)
        else:
            fields, block = _build_capture_record(record, originals.get(record.offset))
            fields["WARC-Warcinfo-ID"] = warcinfo_id
        yield serialise_warc_record(fields | id_fields, block)


def _build_warcinfo_record(record: ArcRecord, name: str) -> tuple[dict, bytes]:
    """Build a `warcinfo` record that preserves the ARC version block as the WARC file's description."""
    description = b" ".join(
        [b"Converted from", _get_target_uri(record).encode(), *record.block.split()]
    )
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return (
        fields,
        b"format: WARC File Format 1.1\r\ndescription: " + description + b"\r\n",
    )


def _build_capture_record(
    record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    (http_head, payload), ip_address = (
        split_http_response(record.block),
        record.fields["ip"],
    )
    content_type = (
        record.fields["content_type"]
        if "/" in record.fields["content_type"]
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": "revisit" if original else "response" if http_head else "resource",
        "WARC-Target-URI": _get_target_uri(record),
        "WARC-IP-Address": None if ip_address in ("-", "0", "0.0.0.0") else ip_address,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if http_head else content_type
        ),
    }
    if not original:
        return fields, record.block
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, http_head


def _read_warc_partition(files: Iterator[dict]) -> Iterator[tuple]:
    for path in map(itemgetter("path"), files):
        with open_archive(path) as stream:
            for fields, block in read_warc(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                http_head, payload = (
                    split_http_response(block) if is_http else (b"", block)
                )
                yield path, *map(fields.get, _READ_FIELDS.values()), parse_headers(
                    http_head
                ), payload
