"""Executor-side handlers that process one landed file or file split (`piece`).

Spark cannot read ZIP files or split a file with quoted line breaks. These helpers decompress archive members
and find record boundaries, leaving field parsing to Spark. The module is pickled by value for the executors,
so it must not import anything else from the package.
"""

from __future__ import annotations

import codecs
import io
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, filterfalse
from typing import Any
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

_SMALL_ARCHIVE_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 18
_BATCH_ROWS = 256
_RECORDS_PER_ROW = 256

# A segment of a CSV record. A quote opens a quoted field only at the start of a field.
_CSV_SEGMENT_PATTERN = rb'[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])"'
_TERMINATED_RECORD_RE = re.compile(rb"(?:%s)*+[\r\n]" % _CSV_SEGMENT_PATTERN)
_TERMINATED_RECORDS_RE = re.compile(rb"(?:%s)*+" % _TERMINATED_RECORD_RE.pattern)
_RECORD_RE = re.compile(rb'(?:%s|".*+)++' % _CSV_SEGMENT_PATTERN, re.DOTALL)
_LINE_END_RE = re.compile(rb"[\r\n]")

# Raised by zipfile and the decompressors for corrupt data, encryption and unsupported compression methods.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class CorruptFileError(Exception):
    """Raised when a file's contents are corrupt. Not retryable."""


class StorageError(Exception):
    """Raised when a storage read fails. This fails the task so that Spark retries it."""


class _ArchiveSource(io.RawIOBase):
    """File adapter for zipfile that raises StorageError to distinguish read failures from decompression errors."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._size = source.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("the position lies before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        try:
            content = (
                self._source.read_at(
                    remaining if size < 0 else min(size, remaining), self._position
                )
                if remaining
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(content)
        return content


class Storage:
    """Per-task file access that caches file system connections and the most recently opened archive."""

    def __init__(self) -> None:
        self._systems: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}
        self._archive: tuple[str, zipfile.ZipFile] | None = None

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to an Arrow file system and a path within it."""
        parts = urlsplit(uri)
        cache_key = (parts.scheme, parts.netloc)
        path = unquote(parts.path)
        if cache_key not in self._systems:
            filesystem, full_path = fs.FileSystem.from_uri(
                re.sub(r"^s3[an]:", "s3:", uri)
            )
            self._systems[cache_key] = filesystem, full_path.removesuffix(path)
        filesystem, bucket = self._systems[cache_key]
        return filesystem, bucket + path

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.locate(uri)
        return filesystem.open_input_file(path)

    def archive(self, uri: str) -> zipfile.ZipFile:
        if self._archive is None or self._archive[0] != uri:
            source = self.open(uri)
            content = (
                io.BytesIO(source.read())
                if source.size() <= _SMALL_ARCHIVE_BYTES
                else _ArchiveSource(source)
            )
            with _translate_zip_errors():
                self._archive = uri, zipfile.ZipFile(content)
        return self._archive[1]


Task = dict[str, Any]
Handler = Callable[[Storage, Task], Iterator[Task]]


def run_tasks(
    batches: Iterator[pa.RecordBatch], handle: Handler, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply a handler to each input row and yield its output as record batches. For use with mapInArrow."""
    storage = Storage()
    rows = (
        row
        for batch in batches
        for task in batch.to_pylist()
        for row in handle(storage, task)
    )
    for output_rows in batched(rows, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def list_folder(storage: Storage, folder: Task, root_uri: str) -> Iterator[Task]:
    """List a folder's files and subfolders non-recursively. file_path is relative to `root_uri`."""
    filesystem, root = storage.locate(root_uri)
    for info in filesystem.get_file_info(
        fs.FileSelector(f"{root}/{folder['file_path']}", allow_not_found=True)
    ):
        path = info.path.removeprefix(f"{root}/")
        if info.is_file:
            uri = f"{root_uri}/{quote(path)}"
            yield {
                "file_path": path,
                "uri": uri,
                "bytes": info.size,
                "modified_ns": info.mtime_ns,
            }
        elif info.type == fs.FileType.Directory:
            yield {"file_path": path}


def plan_archive(storage: Storage, archive: Task, piece_bytes: int) -> Iterator[Task]:
    """Yield a single split with all CSV headers for a small archive, or one split per member for a large one."""
    try:
        members = list(_list_members(storage, archive))
        if (
            uncompressed_bytes := sum(member["bytes"] for member in members)
        ) > piece_bytes:
            yield from members
        else:
            headers = {
                _read_header(_read_member_chunks(storage, member))[0]
                for member in filter(_is_csv, members)
            }
            yield {**archive, "bytes": uncompressed_bytes, "headers": list(headers)}
    except CorruptFileError as error:
        yield _mark_corrupt(archive, error)


def unpack_member(storage: Storage, member: Task, scratch_uri: str) -> Iterator[Task]:
    """Validate a member and, if it is CSV, extract it to a scratch file, since deflate streams are not splittable."""
    filesystem, folder = storage.locate(scratch_uri)
    filesystem.create_dir(folder)
    name = f"{uuid.uuid4().hex}.csv"
    try:
        with (
            filesystem.open_output_stream(f"{folder}/{name}")
            if _is_csv(member)
            else pa.MockOutputStream()
        ) as sink:
            for chunk in _read_member_chunks(storage, member):
                sink.write(chunk)
    except CorruptFileError as error:
        yield _mark_corrupt(member, error)
        return
    if _is_csv(member):
        yield from find_header(storage, {**member, "uri": f"{scratch_uri}/{name}"})


def find_header(
    storage: Storage, plain: Task, names: Sequence[str] = ()
) -> Iterator[Task]:
    """Read an uncompressed file's header and yield a split covering the rest of the file.

    A header that is not valid UTF-8 must contain all `names`, or the file is marked corrupt.
    """
    try:
        with storage.open(plain["uri"]) as source:
            header, start = _read_header(iter(lambda: source.read(_CHUNK_BYTES), b""))
        if not _is_utf8(header) and not all(name.encode() in header for name in names):
            raise CorruptFileError(
                "the header is not UTF-8, and not all columns can be found in it"
            )
        yield {
            **plain,
            "start": start,
            "bytes": plain["bytes"] - start,
            "headers": [header.decode(errors="replace")],
        }
    except CorruptFileError as error:
        yield _mark_corrupt(plain, error)


def probe_block(storage: Storage, block: Task) -> Iterator[Task]:
    """Speculatively scan the lines that begin in a block, for both initial states: unquoted and quoted."""
    with storage.open(block["uri"]) as source:
        start = _find_line_start(source, block["start"], block["stop"])
        if start == block["stop"]:
            return
        end = _find_line_start(source, block["stop"], block["bytes"])
        lines = source.read_at(end - start, start) + b"\n"
    continued_record = _TERMINATED_RECORD_RE.match(b'"' + lines)
    yield {
        **block,
        "start": start,
        "start_if_quoted": (
            min(start + continued_record.end() - 1, end) if continued_record else None
        ),
        "ends_quoted": not _TERMINATED_RECORDS_RE.fullmatch(lines),
        "ends_quoted_if_quoted": not _TERMINATED_RECORDS_RE.fullmatch(b'"' + lines),
    }


def cut_records(
    storage: Storage, piece: Task, first_member_only: bool
) -> Iterator[Task]:
    """Yield the record count and batches of raw records for each CSV body in a split.

    Records with invalid UTF-8 or an unterminated quote are emitted without a header.
    """
    try:
        bodies = [
            body
            for body in _read_csv_bodies(storage, piece)
            if not (first_member_only and body[0]["member_no"])
        ]
    except CorruptFileError as error:
        yield _mark_corrupt(piece, error)
        return
    for metadata, header, body in bodies:
        records, malformed = _records(body, header is None)
        yield {**metadata, "found_rows": len(records) + len(malformed)}
        yield from (
            {**metadata, "header": header, "records": batch}
            for batch in batched(records, _RECORDS_PER_ROW)
        )
        yield from (
            {**metadata, "records": batch}
            for batch in batched(malformed, _RECORDS_PER_ROW)
        )


def _read_header(chunks: Iterable[bytes]) -> tuple[bytes, int]:
    """Return the first record and its end offset, skipping any leading blank lines."""
    buffer, end = bytearray(), 0
    for chunk_count, chunk in enumerate(chunks, 1):
        buffer += (
            chunk
            if buffer
            else chunk.removeprefix(b"" if end else codecs.BOM_UTF8).lstrip(b"\r\n")
        )
        end += len(chunk)
        # Rescan only when the chunk count has doubled, to avoid quadratic time on a very long header.
        if chunk_count.bit_count() == 1 and _TERMINATED_RECORD_RE.match(buffer):
            break
    header = _TERMINATED_RECORD_RE.match(buffer + b"\n")
    if not header:
        raise CorruptFileError("a quote in the header is never closed")
    return bytes(header[0][:-1]), min(end - len(buffer) + header.end(), end)


def _records(body: bytes, left_open: bool) -> tuple[list[bytes], list[str]]:
    """Split a CSV body into valid and malformed records, escaping any invalid UTF-8 bytes.

    Each non-empty line of a record with an unterminated quote becomes a separate malformed record.
    """
    records, malformed = [body] if left_open else _RECORD_RE.findall(body), []
    if left_open or (records and not _TERMINATED_RECORD_RE.match(records[-1] + b"\n")):
        malformed = list(filter(None, records.pop().splitlines()))
    if not _is_utf8(body):
        records, malformed = list(filter(_is_utf8, records)), [
            *filterfalse(_is_utf8, records),
            *malformed,
        ]
    return records, [record.decode(errors="backslashreplace") for record in malformed]


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _read_csv_bodies(
    storage: Storage, piece: Task
) -> Iterator[tuple[Task, bytes | None, bytes]]:
    """Yield (metadata, header, body) for an uncompressed byte range, or for each CSV member of a small archive."""
    if piece["error"]:
        raise CorruptFileError(piece["error"])
    if piece["start"] is not None:
        header = piece["headers"][0].encode() if piece["headers"] else None
        with storage.open(piece["uri"]) as source:
            yield piece, header, source.read_at(piece["bytes"], piece["start"])
        return
    for member in _list_members(storage, piece):
        content = b"".join(_read_member_chunks(storage, member))
        if _is_csv(member):
            header, start = _read_header([content])
            yield member, header, content[start:]


def _find_line_start(source: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after `position`, capped at `limit`."""
    for offset in range(position - 1, limit, _CHUNK_BYTES):
        line_end = _LINE_END_RE.search(
            source.read_at(min(_CHUNK_BYTES, limit - offset), offset)
        )
        if line_end:
            return offset + line_end.end()
    return limit


def _list_members(storage: Storage, archive: Task) -> Iterator[Task]:
    for index, member in enumerate(storage.archive(archive["uri"]).infolist()):
        yield {
            **archive,
            "member_no": index,
            "member_name": member.filename,
            "bytes": member.file_size,
        }


def _is_csv(member: Task) -> bool:
    return member["member_name"].endswith(".csv")


def _read_member_chunks(storage: Storage, member: Task) -> Iterator[bytes]:
    """Yield a member's decompressed chunks. Reading to the end verifies its checksum and that CSV data is UTF-8."""
    archive = storage.archive(member["uri"])
    info = archive.infolist()[member["member_no"]]
    if not 0 <= info.header_offset < archive.start_dir:
        raise CorruptFileError("the directory points outside the archive")
    decoder = codecs.getincrementaldecoder("utf-8" if _is_csv(member) else "latin-1")()
    with _translate_zip_errors(), archive.open(info) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            decoder.decode(chunk)
            yield chunk
        decoder.decode(b"", final=True)


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    try:
        yield
    except _ZIP_ERRORS as error:
        raise CorruptFileError(f"{type(error).__name__}: {error}") from error


def _mark_corrupt(task: Task, error: CorruptFileError) -> Task:
    return {**task, "bytes": 0, "error": str(error)}
