"""Zip archives read in place give the same rows as the same CSV unpacked."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from aqweave import catalog
from aqweave.operators.ingest import ingest_readings
from aqweave.sources.archives import bad_archives, scan_zip
from aqweave.sources.csv_objects import scan_csv
from tests.fixtures import csv_text, golden_records


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_zip_equals_unpacked(spark, tmp_path):
    by_code: dict[str, list] = {}
    for code, rec in golden_records():
        by_code.setdefault(code, []).append(rec)
    reordered = list(reversed(catalog.RAW_COLUMNS))
    archives, loose = [], tmp_path / "loose"
    loose.mkdir()
    for i, (code, recs) in enumerate(sorted(by_code.items())):
        member = f"hourly_{code}_1999_{i:03d}.csv"
        columns = reordered if code == "42401" else catalog.RAW_COLUMNS
        members = {f"inner/{member}": csv_text(recs, columns)}
        if code == "88101":
            members["readme.txt"] = "notes, not data"
        content = _zip(members)
        archives.append((f"incoming/{code}.zip", dt.datetime(2021, 1, 1), len(content), content))
        with open(os.path.join(loose, member), "w", encoding="utf-8", newline="") as fh:
            fh.write(csv_text(recs))
    broken = b"PK\x03\x04 truncated"  # made up for the test: not a valid zip
    archives.append(("incoming/partial.zip.part", dt.datetime(2021, 1, 1), len(broken), broken))
    table = spark.createDataFrame(archives, "path string, modification_time timestamp, length bigint, content binary")

    from_zip = ingest_readings(scan_zip(table))
    from_csv = ingest_readings(scan_csv(spark, str(loose)))
    assert sorted(map(tuple, from_zip.collect()), key=str) == sorted(map(tuple, from_csv.collect()), key=str)
    assert from_zip.count() > 0
    assert [r.path for r in bad_archives(table).collect()] == ["incoming/partial.zip.part"]
