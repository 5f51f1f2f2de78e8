"""Small hand-made inputs for the tests (invented readings, not real measurements)."""

from __future__ import annotations

import io
import os

from aqweave import catalog
from aqweave.sources.csv_objects import title_of

# Golden rows: code, state, county, site, latitude, longitude, GMT date, GMT hour,
# parameter code, parameter name, POC, measurement, MDL.
GOLDEN = [
    ("TEMP", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "0", "Temperature", "1", "30", ""),
    ("TEMP", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "0", "Temperature", "1", "30", ""),
    ("TEMP", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "0", "Temperature", "2", "30", ""),
    ("TEMP", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "01:00", "0", "Temperature", "1", "36", ""),
    ("WIND", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "61103", "Wind Speed", "1", "5", ""),
    ("WIND", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "61104", "Wind Direction", "1", "270", ""),
    ("RH_DP", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "0", "Relative Humidity ", "1", "60", ""),
    ("RH_DP", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "0", "Dew Point", "1", "20", ""),
    ("42401", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "42401", "SO2", "1", "2", "0.5"),
    ("42401", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-01", "00:00", "42401", "SO2", "2", "4", "2"),
    ("TEMP", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-02", "00:00", "0", "Temperature", "1", "40", ""),
    ("42401", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-02", "05:00", "42401", "SO2", "1", "9", "0.5"),
    ("TEMP", "Connecticut", "New Haven", "0009", "41.5", "-73.0", "1999-01-02", "00:00", "0", "Temperature", "1", "", ""),
    ("42401", "Connecticut", "New Haven", "0009", "41.50", "-73.0", "1999-01-02", "00:00", "42401", "SO2", "1", "12", "0.5"),
    ("TEMP", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-03", "00:00", "0", "Temperature", "1", "100", ""),
    ("88101", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-03", "00:00", "88101", "PM2.5", "1", "15", "2"),
    ("42401", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-01-04", "00:00", "42401", "SO2", "1", "50", "0.5"),
    ("PRESS", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-02-01", "00:00", "0", "Pressure", "1", "1010", ""),
    ("44201", "Connecticut", "New Haven", "0027", "41.3", "-72.9", "1999-02-01", "00:00", "44201", "Ozone", "1", "0.04", "0.005"),
    ("TEMP", "Connecticut", "", "0001", "41.0", "-72.0", "1999-01-01", "00:00", "0", "Temperature", "1", "1", ""),
    ("42401", "Connecticut", "", "0001", "41.0", "-72.0", "1999-01-01", "00:00", "42401", "SO2", "1", "1", "0.5"),
]

_GOLDEN_FIELDS = ("state_name", "county_name", "site_num", "latitude", "longitude", "date_gmt",
                  "time_gmt", "parameter_code", "parameter_name", "poc", "sample_measurement", "mdl")


def golden_records():
    """Golden rows as (code, raw column dict)."""
    out = []
    for row in GOLDEN:
        code, values = row[0], dict(zip(_GOLDEN_FIELDS, row[1:]))
        record = {c: values.get(c, "") for c in catalog.RAW_COLUMNS}
        out.append((code, record))
    return out


def csv_text(records, columns=catalog.RAW_COLUMNS) -> str:
    """CSV text with a title-case header; empty fields unquoted, others quoted."""
    buf = io.StringIO()
    buf.write(",".join(f'"{title_of(c)}"' for c in columns) + "\n")
    for rec in records:
        buf.write(",".join(f'"{rec[c]}"' if rec[c] not in ("", None) else "" for c in columns) + "\n")
    return buf.getvalue()


def write_golden_csv(folder: str, year: int = 1999) -> list[str]:
    """One ``hourly_<code>_<year>.csv`` object per code, as a download lands them."""
    by_code: dict[str, list] = {}
    for code, rec in golden_records():
        by_code.setdefault(code, []).append(rec)
    paths = []
    for code, recs in by_code.items():
        path = os.path.join(folder, f"hourly_{code}_{year}.csv")
        with open(path, "w", newline="", encoding="utf-8") as fh:
            fh.write(csv_text(recs))
        paths.append(path)
    return paths


def raw_rows(records_with_names):
    """Rows shaped like the stored raw table: file_name plus the 24 text columns (empty -> NULL)."""
    rows = []
    for name, rec in records_with_names:
        rows.append(tuple([name] + [rec[c] if rec[c] != "" else None for c in catalog.RAW_COLUMNS]))
    return rows


RAW_DDL = "file_name string, " + ", ".join(f"{c} string" for c in catalog.RAW_COLUMNS)


def golden_raw(spark, year: int = 1999):
    names = [(f"hourly_{code}_{year}.csv", rec) for code, rec in golden_records()]
    return spark.createDataFrame(raw_rows(names), RAW_DDL)
