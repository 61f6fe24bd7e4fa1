"""Readers and writers: raw extracts in, versioned tables out."""

from ribbon.sources.raw import RAW_COLUMNS, RawTables, read_raw

__all__ = ["RAW_COLUMNS", "RawTables", "read_raw"]
