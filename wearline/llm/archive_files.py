"""Streaming archive files from and to shared storage inside a task, through PyArrow's file systems."""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from wearline.tasks import resolve_arrow_path

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """The content of a plain or gzipped file. Damage to it raises a ValueError that names the file."""
    file_system, location = resolve_arrow_path(path)
    with io.BufferedReader(
        file_system.open_input_stream(location, compression=None), 1 << 20
    ) as stream:
        try:
            yield (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2).startswith(_GZIP_MAGIC)
                else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path}: {error}") from error


def write_archive(path: str, records: Iterable[bytes]) -> int:
    """Write each record as a gzip member of its own, so that readers can seek to it, and return their number.

    The file gets its name only when it is complete, so a task that is lost or run twice leaves no half archive.
    """
    file_system, location = resolve_arrow_path(path)
    folder = location.rpartition("/")[0]
    file_system.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}.partial"
    written = 0
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
            written += 1
    file_system.move(draft, location)
    return written
