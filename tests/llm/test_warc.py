"""Tests for converting hand-written ARC files to WARC and reading them back. Captures and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import PythonException

from wearline.llm.archive_formats import read_arc, read_warc, serialise_warc_record
from wearline.llm.warc import convert_arc_files, read_warc_files

ADVERSARIAL_PAYLOAD = b"\nhttp://fake.example/ 192.0.2.9 20000101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"
LARGE_PAYLOAD = b"<p>long</p>" * 500_000


def make_arc_record(version: int, header_prefix: str, block: bytes) -> bytes:
    return (
        f"{header_prefix}{' 200 - - 0 made-up.arc' * (version - 1)} {len(block)}\n".encode(
            "latin-1"
        )
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    description = f"{version} 0 Example Crawler\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    return make_arc_record(
        version, "filedesc://made-up.arc 0.0.0.0 19990101000000 text/plain", description
    )


def make_capture_record(
    version: int, name: str, year: int, payload: bytes, rank: object = ""
) -> bytes:
    http_header = f"HTTP/1.0 200 OK\r\nX-Rank: {rank}\r\n\r\n".encode()
    return make_arc_record(
        version,
        f"http://example.org/{name} 192.0.2.1 {year}0203040506 text/html",
        http_header + payload,
    )


@pytest.fixture
def crawl(tmp_path):
    crawl_dir = tmp_path / "old crawl"
    crawl_dir.mkdir()
    v1_records = [
        make_version_block(1),
        make_capture_record(1, "late", 2003, ADVERSARIAL_PAYLOAD, 1),
        make_capture_record(1, "long", 2001, LARGE_PAYLOAD),
        *[make_capture_record(1, "empty", 2001, b"")] * 2,
        make_arc_record(
            1,
            "ftp://example.org/a café 0.0.0.0 200102030405 text/plain; charset=x",
            b"plain",
        ),
    ]
    v2_records = [
        make_version_block(2),
        make_capture_record(2, "early", 2000, ADVERSARIAL_PAYLOAD),
        make_capture_record(2, "middle", 2002, ADVERSARIAL_PAYLOAD, 2),
    ]
    (crawl_dir / "one.arc").write_bytes(b"".join(v1_records))
    (crawl_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    return str(crawl_dir)


def read_records_by_name(spark, warc_dir) -> dict:
    return {
        row.uri.rpartition("/")[2]: row
        for row in read_warc_files(spark, str(warc_dir)).collect()
        if row.uri
    }


def test_converts_both_arc_versions_losslessly(spark, crawl, tmp_path):
    manifest = convert_arc_files(spark, crawl, str(tmp_path / "a")).collect()
    assert sorted((row.records, row.revisits) for row in manifest) == [(3, 1), (6, 2)]
    records = read_records_by_name(spark, tmp_path / "a")
    original = records["early"]
    resource = records["a%20caf%E9"]
    assert (original.record_type, original.date, original.payload) == (
        "response",
        "2000-02-03T04:05:06Z",
        ADVERSARIAL_PAYLOAD,
    )
    assert (
        original.payload_digest
        == "sha1:"
        + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    for revisit in (records["late"], records["middle"]):
        assert (revisit.record_type, revisit.refers_to, revisit.payload) == (
            "revisit",
            original.record_id,
            b"",
        )
        assert (
            revisit.payload_digest == original.payload_digest
            and "x-rank" in revisit.http_headers
        )
    assert (resource.record_type, resource.date, resource.payload) == (
        "resource",
        "2001-02-03T04:05:00Z",
        b"plain",
    )
    assert records["long"].payload == LARGE_PAYLOAD

    convert_arc_files(spark, crawl, str(tmp_path / "b"))
    outputs = [
        {path.name: path.read_bytes() for path in (tmp_path / run).iterdir()}
        for run in "ab"
    ]
    assert outputs[0] == outputs[1]
    ((fields, block),) = read_warc(
        io.BytesIO(zlib.decompressobj(31).decompress(outputs[0]["one.arc.warc.gz"]))
    )
    assert fields["warc-type"] == "warcinfo" and b"Example Crawler" in block
    with pytest.raises(FileExistsError):
        convert_arc_files(spark, crawl, str(tmp_path / "a"))


def test_deduplication_selects_original_by_rank_and_skips_small_payloads(
    spark, crawl, tmp_path
):
    manifest = convert_arc_files(
        spark, crawl, str(tmp_path / "a"), min_revisit_bytes=1, rank_header="X-Rank"
    )
    records = read_records_by_name(spark, tmp_path / "a")
    assert sum(row.revisits for row in manifest.collect()) == 2
    assert (
        records["early"].refers_to
        == records["middle"].refers_to
        == records["late"].record_id
    )


def test_corruption_fails_by_default_and_salvage_mode_keeps_preceding_records(
    spark, tmp_path
):
    def make_gzip_members(name: str) -> bytes:
        return gzip.compress(make_version_block(1)) + gzip.compress(
            make_capture_record(1, name, 2005, b"same")
        )

    source_dir = tmp_path / "crawl"
    lost_member = gzip.compress(make_capture_record(1, "lost", 2000, b"same"))
    source_dir.mkdir()
    suffixes = {
        "intact": b"",
        "cut": lost_member[:40],
        "garbled": lost_member[:10] + b"\xff" * 40,
    }
    for name, suffix in suffixes.items():
        (source_dir / f"{name}.arc.gz").write_bytes(make_gzip_members(name) + suffix)

    with pytest.raises(PythonException, match=r"(cut|garbled)\.arc\.gz"):
        convert_arc_files(spark, str(source_dir), str(tmp_path / "a"))
    manifest = convert_arc_files(
        spark, str(source_dir), str(tmp_path / "a"), on_damage="salvage"
    ).orderBy("source")
    assert [(row.records, row.damage is None) for row in manifest.collect()] == [
        (2, False),
        (2, False),
        (2, True),
    ]
    records = read_records_by_name(spark, tmp_path / "a")
    (original_id,) = (
        row.record_id for row in records.values() if row.record_type == "response"
    )
    assert set(records) == set(suffixes) and {
        row.refers_to for row in records.values()
    } == {None, original_id}


def test_directory_without_archives_returns_no_rows(spark, tmp_path):
    assert convert_arc_files(spark, str(tmp_path), str(tmp_path / "a")).collect() == []
    assert read_warc_files(spark, str(tmp_path)).collect() == []


def test_version_block_length_may_include_trailing_blank_line():
    version_block = (
        b"filedesc://made-up.arc 0.0.0.0 19990101000000 text/plain 13\n1 0 Example\n\n"
    )
    records = read_arc(
        io.BytesIO(version_block + make_capture_record(1, "a", 2000, b"x"))
    )
    assert [record.offset for record in records] == [0, len(version_block)]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (make_capture_record(1, "a", 2000, b"x"), "no version block"),
        (make_version_block(3), "no version block"),
        (
            make_version_block(2) + make_capture_record(1, "a", 2000, b"x"),
            "no version block",
        ),
        (
            make_version_block(1) + make_capture_record(1, "a", 2000, b"cut off")[:-3],
            "follow",
        ),
        (
            make_version_block(1)
            + make_capture_record(1, "a", 2000, b"x")[:-1]
            + b"more\n",
            "longer",
        ),
        (make_version_block(1) + b"stray line\n", "no length"),
        (
            make_version_block(1)
            + b"http://example.org/ 192.0.2.1 20000101000000 text/html "
            + b"9" * 30
            + b"\n",
            "follow",
        ),
        (
            make_version_block(1)
            + make_arc_record(
                1, "http://example.org/ 192.0.2.1 20001301000000 text/html", b""
            ),
            "month",
        ),
    ],
)
def test_rejects_malformed_arc_files(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_arc(io.BytesIO(content)))


def test_modified_warc_block_fails_digest_check():
    with pytest.raises(ValueError, match="digest"):
        list(
            read_warc(
                io.BytesIO(
                    serialise_warc_record({"WARC-Type": "resource"}, b"right").replace(
                        b"right", b"wrong"
                    )
                )
            )
        )
