"""Scans and sinks: text files, zip archives, save modes, partitions, formats, schema merging."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from traffic_lake import schemas
from traffic_lake.sources.tables import write_table


def _zip(members: dict[str, bytes], folders=()) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder in folders:
            archive.writestr(zipfile.ZipInfo(folder), b"")
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def _requests(spark):
    rows = [
        ("a,\"b\"\nc", "GET", "", "HTTP/1.1", 200, 5, dt.datetime(2024, 1, 1, 1, 2, 3), dt.date(2024, 1, 1)),
        ("", "GET", None, "HTTP/1.1", None, None, None, None),
        (" b ", "get", "/café", "HTTP/2.0", 404, 3000000000, dt.datetime(2024, 2, 29, 23, 59, 59), dt.date(2024, 2, 29)),
        (" b ", "get", "/café", "HTTP/2.0", 404, 3000000000, dt.datetime(2024, 2, 29, 23, 59, 59), dt.date(2024, 2, 29)),
    ]
    return spark.createDataFrame(rows, schemas.REQUESTS)


def test_unknown_save_mode_is_an_error(spark, scratch):
    try:
        write_table(_requests(spark), os.path.join(scratch, "t"), mode="merge")
    except ValueError:
        return
    raise AssertionError("unknown modes must fail")
