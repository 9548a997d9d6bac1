"""Readers and writers: declared-schema table scans, parallel CSV, and single named CSV export."""

from salesdesk.sources.csv import publish_csv, read_csv, read_dataset, write_csv, write_csv_to_location
from salesdesk.sources.tables import read_table, read_tables

__all__ = [
    "publish_csv",
    "read_csv",
    "read_dataset",
    "read_table",
    "read_tables",
    "write_csv",
    "write_csv_to_location",
]
