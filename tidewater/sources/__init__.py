"""Readers and writers for text, CSV, JSON and Parquet tables."""

from tidewater.sources.csv import (csv_record_count, load_typed_csv, scan_csv_header, scan_csv_raw,
                                   scan_csv_schema, scan_csv_typed)
from tidewater.sources.json import scan_json_multiline
from tidewater.sources.sinks import save_table
from tidewater.sources.text import scan_text
from tidewater.sources.values import from_values

__all__ = [
    "csv_record_count", "load_typed_csv", "scan_csv_header", "scan_csv_raw", "scan_csv_schema", "scan_csv_typed",
    "scan_json_multiline", "save_table", "scan_text", "from_values",
]
