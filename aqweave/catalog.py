"""The parameter catalog: which file codes are loaded and how they are named.

Codes, families and wide-column names below must equal those of the stored
tables, so they are stated once here.  Display labels and units are data and
come from the ``parameter_catalog`` table.
"""

from __future__ import annotations

# Loaded parameters as (file code, family, wide column name), in the column
# order of the stored tables: four weather series, four gases, three
# particulate measures.
PARAMETERS: tuple[tuple[str, str, str], ...] = (
    ("PRESS", "weather", "pressure"),
    ("RH_DP", "weather", "relative_humidity"),
    ("TEMP", "weather", "temperature"),
    ("WIND", "weather", "winds"),
    ("42101", "gases", "CO"),
    ("42401", "gases", "SO2"),
    ("42602", "gases", "NO2"),
    ("44201", "gases", "ozone"),
    ("81102", "particulates", "PM10_mass"),
    ("88101", "particulates", "PM2point5_FRM"),
    ("88502", "particulates", "PM2point5_nonFRM"),
)

# Display labels of the loaded parameters, by code (the dashboard's choices).
LABELS: dict[str, str] = {
    "PRESS": "Barometric Pressure",
    "RH_DP": "Relative Humidity",
    "TEMP": "Temperature",
    "WIND": "Wind Speed",
    "42101": "CO",
    "42401": "SO2",
    "42602": "NO2",
    "44201": "Ozone",
    "81102": "PM10 Mass",
    "88101": "PM2.5 FRM",
    "88502": "PM2.5 non FRM",
}

# Series filters inside multi-series files: the humidity file also holds dew
# point, the wind file also holds wind direction.
HUMIDITY_CODE = "RH_DP"
HUMIDITY_PARAMETER_NAME = "Relative Humidity"
WIND_CODE = "WIND"
WIND_SPEED_PARAMETER_CODE = "61103"

# File-name prefixes of hourly inputs (case-sensitive).
HOURLY_PREFIXES = ("hourly", "Hourly")

FAMILIES = ("weather", "gases", "particulates")

CODES: tuple[str, ...] = tuple(p[0] for p in PARAMETERS)
FAMILY_OF: dict[str, str] = {p[0]: p[1] for p in PARAMETERS}
COLUMN_OF: dict[str, str] = {p[0]: p[2] for p in PARAMETERS}
CODE_OF_LABEL: dict[str, str] = {label: code for code, label in LABELS.items()}


def codes_of(family: str) -> tuple[str, ...]:
    """Codes of one family, in stored column order."""
    if family not in FAMILIES:
        raise ValueError(f"unknown family {family!r}; expected one of {FAMILIES}")
    return tuple(c for c, f, _ in PARAMETERS if f == family)


def resolve_label(label: str, families: tuple[str, ...] = FAMILIES) -> str:
    """Code of a display label; an unknown label, or one outside ``families``, raises."""
    code = CODE_OF_LABEL.get(label)
    if code is None or FAMILY_OF[code] not in families:
        allowed = [LABELS[c] for c in CODES if FAMILY_OF[c] in families]
        raise ValueError(f"unknown parameter label {label!r}; expected one of {allowed}")
    return code


# The 24 text columns of an hourly CSV object besides its name, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "state_code", "county_code", "site_num", "parameter_code", "poc",
    "latitude", "longitude", "datum", "parameter_name", "date_local",
    "time_local", "date_gmt", "time_gmt", "sample_measurement",
    "units_of_measure", "mdl", "uncertainty", "qualifier", "method_type",
    "method_code", "method_name", "state_name", "county_name",
    "date_of_last_change",
)

# Columns identifying one hourly reading across re-issued files.
READING_ID_COLUMNS: tuple[str, ...] = (
    "code", "source_year", "state_code", "county_code", "site_num",
    "parameter_code", "poc", "date_gmt", "time_gmt",
)

# Keys of the aligned tables.
SITE_KEY = ("state_name", "county_name", "site_num")
DAILY_KEY = ("source_year", "state_name", "county_name", "site_num", "date_GMT")
HOURLY_KEY = ("source_year", "state_name", "county_name", "latitude", "longitude",
              "date_GMT", "time_GMT")
COORDINATE_KEY = ("state_name", "county_name", "latitude", "longitude", "date_GMT")
