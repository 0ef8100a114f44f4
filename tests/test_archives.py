"""Zip archives from the archive table: the scan equals a plain zipfile reading, ingest equals parse of the scan."""

from __future__ import annotations

import io
import zipfile

import duckdb
import pytest

from support import data_dir, normalise
from traffic_lake.operators.parse import lines_to_requests
from traffic_lake.plans import catalog


def brute_force_lines(folder: str):
    rows = duckdb.connect().execute(f"SELECT path, content FROM read_parquet('{folder}/log_archives.parquet')").fetchall()
    lines, unreadable = [], []
    for path, content in rows:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            if archive.testzip() is not None:
                raise zipfile.BadZipFile("crc")
        except Exception:
            unreadable.append(path)
            continue
        for info in archive.infolist():
            if info.is_dir():
                continue
            data = archive.read(info)
            parts = data.split(b"\n")
            last_has_break = data.endswith(b"\n")
            if last_has_break:
                parts.pop()
            for number, part in enumerate(parts, start=1):
                if number < len(parts) or last_has_break:
                    part = part[:-1] if part.endswith(b"\r") else part
                lines.append((path, info.filename, number, part.decode("utf-8", errors="replace")))
    return lines, unreadable


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_equals_zipfile_reading(spark, scale):
    folder = data_dir(scale)
    expected, unreadable = brute_force_lines(folder)
    got = [tuple(r) for r in catalog.scan_zipped_logs(spark, folder).collect()]
    assert normalise(got) == normalise(expected)
    assert unreadable, "the archive table is promised to hold damaged archives"


def test_ingest_equals_parsing_the_scan(spark):
    folder = data_dir("sf0.01")
    ingested = catalog.ingest_zipped_logs(spark, folder)
    lines = catalog.scan_zipped_logs(spark, folder)
    expected, _ = lines_to_requests(lines, keys=["archive", "member", "line_no"])
    assert ingested.columns == expected.columns
    assert normalise(map(tuple, ingested.collect())) == normalise(map(tuple, expected.collect()))
