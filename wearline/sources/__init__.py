"""Scans and sinks: explicit-schema readers for fleet tables and CSV, writers."""

from wearline.sources.readers import load_dataset, read_csv_table, read_fleet_table, table_path
from wearline.sources.schemas import SCHEMAS
from wearline.sources.writers import output_dir, write_predictions, write_table

__all__ = [
    "SCHEMAS", "load_dataset", "output_dir", "read_csv_table", "read_fleet_table",
    "table_path", "write_predictions", "write_table",
]
