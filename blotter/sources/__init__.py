"""Readers and writers: Parquet tables, CSV export folders, the code file, topics."""

from blotter.sources import code_file, csv_export, tables, topics

__all__ = ["code_file", "csv_export", "tables", "topics"]
