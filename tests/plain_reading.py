"""Single-process reference readers that parse landed files with the standard library."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path

from pedalcover.sources.schemas import TRIP_FIELDS, Field
from tests.building import read_table_rows


def read_landed_files(data_dir: Path, *tables: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["content"]
        for table in tables
        for row in read_table_rows(data_dir, table)
    }


def read_csv(content: bytes, fields: Sequence[Field]) -> tuple[list[tuple], int]:
    """Return the accepted records and the rejected count. An appended sentinel line detects unclosed quotes."""
    lines = io.StringIO(content.decode("utf-8-sig") + "\nend", newline="").readlines()
    reader = csv.reader(lines)
    rows_by_end_line = {
        reader.line_num: row for row in reader if reader.line_num < len(lines)
    }
    raw_rows = list(filter(None, rows_by_end_line.values()))
    unterminated_lines = lines[max(rows_by_end_line, default=0) : -1]
    records = [
        dict(zip(raw_rows[0], row, strict=True))
        for row in raw_rows[1:]
        if len(row) == len(raw_rows[0])
    ]
    rows = [
        tuple(_cast_value(record.get(field.header), field.type) for field in fields)
        for record in records
    ]
    return rows, len(raw_rows[1:]) - len(records) + sum(
        bool(line.strip("\r\n")) for line in unterminated_lines
    )


def read_exports(
    files: Mapping[str, bytes], file_name: str, fields: Sequence[Field]
) -> list[tuple]:
    matching_contents = [
        content
        for path, content in files.items()
        if path.rpartition("/")[2] == file_name
    ]
    return [
        row for content in matching_contents for row in read_csv(content, fields)[0]
    ]


def read_archives(files: Mapping[str, bytes]) -> tuple[list[tuple], list[tuple]]:
    """Return the trip records and a manifest with one entry per archive.

    Each entry holds the path, a readability flag, and the counts of CSV members, accepted rows,
    rejected rows and accepted rows from the first member.
    """
    trips, manifest = [], []
    for path, content in files.items():
        if not re.fullmatch(r"2025..-tripdata\.zip", path.rpartition("/")[2]):
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            manifest.append((path, False, 0, 0, 0, 0))
            continue
        names = archive.namelist()
        members = {
            name: read_csv(archive.read(name), TRIP_FIELDS)
            for name in names
            if name.endswith(".csv")
        }
        rows = [
            (*row, path, name)
            for name, (accepted, _) in members.items()
            for row in accepted
        ]
        n_rejected = sum(count for _, count in members.values())
        manifest.append(
            (
                path,
                True,
                len(members),
                len(rows),
                n_rejected,
                sum(row[-1] == names[0] for row in rows),
            )
        )
        trips += rows
    return trips, manifest


def _cast_value(text: str | None, data_type: str) -> object:
    if not text or data_type == "string":
        return text or None
    try:
        number = int(text) if data_type == "bigint" else float(text)
    except ValueError:
        return None
    return None if math.isnan(number) else number
