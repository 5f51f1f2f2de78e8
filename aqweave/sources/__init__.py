"""Inputs: table loading, the object-name rule, loose CSV objects and zip archives."""

from aqweave.sources.tables import load_table
from aqweave.sources.file_names import (
    file_name_fields,
    parse_file_names,
    select_year_files,
    tag_source,
)
from aqweave.sources.csv_objects import scan_csv
from aqweave.sources.archives import read_archives, scan_zip, bad_archives, unpack_archives

__all__ = [
    "load_table", "file_name_fields", "parse_file_names", "select_year_files",
    "tag_source", "scan_csv", "read_archives", "scan_zip", "bad_archives", "unpack_archives",
]
