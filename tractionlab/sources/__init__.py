"""Sources and sinks: Parquet tables, CSV event logs and export lines."""

from .csv_events import load_events_csv, scan_action_csv
from .export_lines import LINES_SCHEMA, load_export, parse_export_lines
from .tables import fresh_folder, read_table, shared_root, stored, table_path, write_table

__all__ = [
    "LINES_SCHEMA",
    "fresh_folder",
    "load_events_csv",
    "load_export",
    "parse_export_lines",
    "read_table",
    "scan_action_csv",
    "shared_root",
    "stored",
    "table_path",
    "write_table",
]
