"""Readers for the feeds, the registry extracts and the working tables."""

from labrador.sources.tables import FIXED, GROWING, Tables, read_table, table_path

__all__ = ["FIXED", "GROWING", "Tables", "read_table", "table_path"]
