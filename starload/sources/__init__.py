"""Sources and sinks: delivered CSV files, Parquet layers, JDBC tables and the snapshot store."""

from starload.sources.files import csv_scan, materialize, parquet_scan, read_table
from starload.sources.store import Lake, LakeState

__all__ = ["Lake", "LakeState", "csv_scan", "materialize", "parquet_scan", "read_table"]
